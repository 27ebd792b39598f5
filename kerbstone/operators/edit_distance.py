"""Exact similarity joins on Levenshtein distance, in code points. Only texts that share a signature are compared."""

import itertools
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    from_json,
    levenshtein,
    lit,
    overlay,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.parallelism import repartition_by_keys

# Texts up to this length use character-deletion signatures, which are selective even for very similar texts.
# Their number grows polynomially with the length, so longer texts use segment-deletion signatures instead.
_SHORT_TEXT_LENGTH = 40
_NUM_SEGMENTS = 12
# The equivalent length limit for wildcard patterns, which are fewer per text.
_LONGEST_PATTERN = 256


def find_max_weight_neighbour(
    texts: DataFrame, text: str, weight_col: str
) -> DataFrame:
    """For each distinct `text`, return the highest-weight text within one edit as `neighbour` and `neighbour_weight`.

    A text can be its own neighbour. Ties are broken by the smallest text.
    """
    candidate = struct((-col(weight_col)).alias("lightness"), col(text).alias("text"))
    candidates = texts.select(text, candidate.alias("offer"))
    long_candidates = candidates.filter(F.length(text) >= _LONGEST_PATTERN)
    long_matches = edit_distance_join(
        long_candidates.select(text),
        text,
        long_candidates.toDF("other", "offer"),
        "other",
        1,
    )
    short_matches = _best_by_wildcard_pattern(
        candidates.filter(F.length(text) <= _LONGEST_PATTERN), text
    )
    best_candidate = F.min("offer")
    return (
        short_matches.unionByName(long_matches.select(text, "offer"))
        .groupBy(text)
        .agg(
            best_candidate["text"].alias("neighbour"),
            (-best_candidate["lightness"]).alias("neighbour_weight"),
        )
    )


def _best_by_wildcard_pattern(candidates: DataFrame, text: str) -> DataFrame:
    """Return each `text` with the best candidate (minimum `offer`) for each of its wildcard patterns.

    Two texts are within one edit if and only if they share a pattern with one wildcard, which replaces a
    character or is inserted between two. Aggregating by pattern avoids enumerating the pairs.
    """
    # Even slots are the gaps around the characters and odd slots are the characters.
    slots = repartition_by_keys(candidates, xxhash64(text)).withColumn(
        "slot", explode(sequence(lit(0), 2 * F.length(text)))
    )
    prefix_length = shiftright("slot", 1)
    remaining_text = overlay(text, lit(""), prefix_length + 1, col("slot") % 2)
    patterns = slots.withColumns({"before": prefix_length, "rest": remaining_text})
    best_per_pattern = patterns.groupBy("rest", "before").agg(
        F.min("offer").alias("offer")
    )
    return skew_safe_join(
        patterns.drop("offer"), force_shuffle_join(best_per_pattern), ["rest", "before"]
    ).select(text, "offer")


def edit_distance_join(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct pairs of rows whose texts are at most `max_distance` edits apart, with `edit_distance`."""
    probes = _explode_signatures(left, left_text, max_distance, slack=max_distance)
    index = _explode_signatures(right, right_text, max_distance, slack=0)
    candidates = skew_safe_join(index, force_shuffle_join(probes), "_signature").drop(
        "_signature"
    )
    scored = candidates.withColumn(
        "edit_distance", levenshtein(left_text, right_text, max_distance)
    )
    return scored.filter(col("edit_distance") >= 0).distinct()


def _explode_signatures(
    df: DataFrame, name: str, max_distance: int, slack: int
) -> DataFrame:
    """Return one row per `_signature`. Texts near the length threshold get both types, so matches always share a type."""
    text, length = col(name), F.length(name)
    deletion_hashes = when(
        length <= _SHORT_TEXT_LENGTH + max_distance,
        _deletion_signatures(text, max_distance),
    )
    segment_hashes = when(
        length > _SHORT_TEXT_LENGTH, _segment_signatures(text, max_distance, slack)
    )
    signatures = flatten(array_compact(array(deletion_hashes, segment_hashes)))
    return repartition_by_keys(df, xxhash64(name)).withColumn(
        "_signature", explode(signatures)
    )


def _deletion_signatures(text: Column, max_distance: int) -> Column:
    """Hash every variant of `text` with up to `max_distance` characters deleted. Texts within that distance share a hash."""

    def generate_deletions(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(max_distance):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_signatures(text: Column, max_distance: int, slack: int) -> Column:
    """Hash every variant of `text` with `max_distance` of its `_NUM_SEGMENTS` equal segments deleted.

    The deleted segments may contain all the edits. Texts match only if they agree everywhere else, so a
    common prefix is not enough. The probe side allows those segments to be up to `slack` characters
    longer or shorter than in the other text.
    """
    delta_combinations = itertools.product(
        range(-slack, slack + 1), repeat=max_distance
    )
    deletion_specs = [
        {
            "growth": sum(length_deltas),
            "cuts": [
                [segment_indices[n], sum(length_deltas[:n]), length_deltas[n]]
                for n in reversed(range(max_distance))
            ],
        }
        for length_deltas in delta_combinations
        if sum(map(abs, length_deltas)) <= slack
        for segment_indices in itertools.combinations(
            range(_NUM_SEGMENTS), max_distance
        )
    ]

    def build_signature(spec: Column) -> Column:
        length = F.length(text) - spec["growth"]

        def delete_segment(acc: Column, deletion: Column) -> Column:
            segment_index = deletion[0]
            offset = deletion[1]
            length_delta = deletion[2]
            start, end = (
                floor(boundary * length / _NUM_SEGMENTS).cast("int")
                for boundary in (segment_index, segment_index + 1)
            )
            return overlay(acc, lit(""), start + offset + 1, end - start + length_delta)

        deletions = spec["cuts"]
        return xxhash64(
            length,
            transform(deletions, lambda deletion: deletion[0]),
            aggregate(deletions, text, delete_segment),
        )

    schema = "array<struct<growth: int, cuts: array<array<int>>>>"
    return array_distinct(
        transform(from_json(lit(json.dumps(deletion_specs)), schema), build_signature)
    )
