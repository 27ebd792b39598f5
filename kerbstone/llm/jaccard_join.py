"""Exact, size-aware Jaccard similarity self-join on word shingles.

Identical sets are deduplicated before the join. With shingles in a global order, rarest first, two
similar sets share several shingles in their short prefixes (prefix filtering). Based on Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees":

- small sets enumerate the 2-subsets of their prefixes and are joined on equal subsets;
- large sets scan the posting lists of their prefixes and count their matches with each other set;
- the size boundary between them minimizes the total cost, estimated from counts over all sets.

Both kinds of join key go into one inverted index. Candidate pairs are verified on their full texts.
"""

import functools
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbstone.llm import shingles
from kerbstone.llm.frames import lean_steps, text_or_empty, texts
from kerbstone.operators.components import connected_components, with_component
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import delete_materialized, materialize

# A large set must match a candidate in 2 posting lists, plus one more per this many shingles in the set.
SHINGLES_PER_EXTRA_MATCH = 100
# A posting list's scan cost is its length, capped here because longer lists are mostly resolved via their leaders.
LONG_POSTING_LIST_COST = 8
# Leader rounds stop once the index has at most this many unresolved pairs per original posting.
PAIRS_PER_ENTRY = 16

_SIZE_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    `sketch_cells` is the size of the sketch that ranks shingles by frequency: a power of two, at least
    256. It affects the cost of a join but never its result; increase it for larger corpora.
    """

    width: int = 5
    threshold: float = 0.8
    sketch_cells: int = 1 << 21

    def __post_init__(self):
        if not 0.5 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0.5 and at most 1")

    @functools.cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as `(numerator, denominator)`, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: int) -> int:
        """Return the maximum number of a set's shingles that a similar set can lack, plus the required matches."""
        numerator, denominator = self.ratio
        return (
            size * (denominator - numerator) // denominator
            + 2
            + size // SHINGLES_PER_EXTRA_MATCH
        )

    def holds(self, n_shared: Column, n_union: Column) -> Column:
        """Return whether the given intersection and union sizes meet the threshold."""
        numerator, denominator = self.ratio
        return denominator * n_shared >= numerator * n_union


class SimilarityJoinResult(NamedTuple):
    """`pairs` has columns `(a, b, n_shared, n_union)`; `members` has `(doc_id, n_shingles, representative)`."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct shingle sets, with `a` < `b`. Each set is represented by its smallest `doc_id`.

    The output can be quadratic in the number of near-duplicates; `cluster_similar_docs` avoids
    enumerating every pair. Nulls and duplicate IDs are handled as in that function.
    """
    docs = texts(docs)
    with lean_steps(docs.sparkSession):
        members, postings = _build_inverted_index(docs, config)
        pairs = _verify_candidates(
            _find_remaining_candidates(postings, config), docs, config
        )
    delete_materialized(postings)
    return SimilarityJoinResult(pairs, members)


def cluster_similar_docs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` per row, labelling each connected component by its smallest `doc_id`.

    The clustering is exact. Each set is first compared with one leader from its posting lists, which
    resolves a large cluster of near-duplicates in linear time. All candidate pairs that still span
    different clusters are then verified.

    Texts are compared in full, regardless of length. A text that is null or has no words has no
    shingles and matches nothing. Rows with the same ID are treated as one document with several texts,
    a row with a null ID gets a null component, and other columns are ignored.
    """
    docs = texts(docs)
    with lean_steps(docs.sparkSession):
        members, postings = _build_inverted_index(docs, config)
        pair_budget = PAIRS_PER_ENTRY * postings.count()
        links = []
        n_unresolved = math.inf
        for iteration in itertools.count():
            links.append(
                _verify_candidates(
                    _find_leader_candidates(postings, config, iteration), docs, config
                )
            )
            prev_unresolved = n_unresolved
            postings, n_unresolved = _prune_resolved_postings(
                postings, connected_components(_links_to_edges(links)), config
            )
            if n_unresolved <= pair_budget or n_unresolved > 0.75 * prev_unresolved:
                break
        links.append(
            _verify_candidates(
                _find_remaining_candidates(postings, config), docs, config
            )
        )
        components = connected_components(
            _links_to_edges(links).union(members.select("doc_id", "representative"))
        )
    delete_materialized(postings, *links)
    return with_component(
        members.select("doc_id", "n_shingles"), "doc_id", components, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each cluster and preserving all columns.

    If several rows have that ID, the one whose text sorts first is kept. Rows with a null ID are always kept.
    """
    clusters = (
        cluster_similar_docs(docs, config).groupBy("doc_id", "component_id").count()
    )
    duplicates = clusters.filter(
        "doc_id != component_id OR (doc_id = component_id AND count > 1)"
    )
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS stays"),
        "near-duplicates",
    )
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty(), struct("*")).toDF(
        "doc_id", "text", "row"
    )
    deduplicated = rows.join(duplicates, "doc_id", "left_anti").select("row")
    repeated_ids = duplicates.filter("stays")
    if not repeated_ids.isEmpty():
        first_rows = (
            rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_by("row", "text").alias("row"))
        )
        deduplicated = deduplicated.union(first_rows.select("row"))
    return deduplicated.select("row.*")


def size_boundary(sets: DataFrame) -> int:
    """Return the cost-minimizing size at which sets switch from enumerating subsets to scanning posting lists.

    `sets` holds each set's `size`, its `shared` prefix shingles and the `scan_cost` of their posting lists.
    """
    n_shared = F.size("shared").cast("double")
    extra_cost = F.sum(n_shared * (n_shared - 1) / 2 - col("scan_cost"))
    bands = sets.groupBy(floor(log2("size") * _SIZE_BANDS_PER_DOUBLING)).agg(
        F.max("size"), extra_cost
    )
    bands = sorted(bands.collect())
    cumulative_costs = itertools.accumulate((cost for _, _, cost in bands), initial=0)
    return min(zip(cumulative_costs, [0, *(max_size + 1 for _, max_size, _ in bands)]))[
        1
    ]


def _build_inverted_index(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the member documents of each distinct shingle set, and the postings for those sets."""
    sketch = shingles.build_frequency_sketch(docs, config.width, config.sketch_cells)
    signatures = materialize(
        shingles.signatures(docs, config.width, sketch, config.prefix_length),
        "signatures",
    )
    distinct_sets = (
        signatures.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("representative"), F.first("prefix").alias("prefix"))
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    members = skew_safe_join(
        signatures.drop("prefix"),
        distinct_sets.select("digest", "representative"),
        "digest",
        "left",
    )
    representative = coalesce("representative", "doc_id").alias("representative")
    members = materialize(
        members.select("doc_id", col("size").alias("n_shingles"), representative),
        "members",
    )
    delete_materialized(signatures)

    sets = materialize(_find_shared_prefixes(distinct_sets), "shared-prefixes")
    postings = materialize(
        _build_postings(sets, size_boundary(sets), config), "entries"
    )
    delete_materialized(distinct_sets, sets)
    return members, postings


def _find_shared_prefixes(distinct_sets: DataFrame) -> DataFrame:
    """Collect each set's prefix shingles that also occur in another prefix into `shared`, as sorted `(place, key)`."""
    postings = distinct_sets.selectExpr(
        "representative AS doc_id", "size", "posexplode(prefix) AS (place, key)"
    )
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    return (
        skew_safe_join(force_shuffle_join(postings), shared_keys, "key")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("place", "key"))).alias("shared"),
            F.sum(least("count", lit(LONG_POSTING_LIST_COST))).alias("scan_cost"),
        )
        .filter(F.size("shared") >= 2)
    )


def _build_postings(
    sets: DataFrame, boundary: int, config: SimilarityConfig
) -> DataFrame:
    """Return a `(key, doc_id, group, outside, profile)` posting per set and key. Each set starts as its own cluster.

    The profile holds the set's `size`, a lower bound on its unmatched shingles if this key is one of a
    pair's first matches (`lost`), the required number of matches (`needed`), and whether the set probes
    this posting list (`seeks`). Small sets that could be similar to a large set are also indexed by
    single shingle, but do not probe those lists.
    """
    size, shared = col("size"), col("shared")
    is_large = size >= boundary
    required_matches = 2 + floor(size / SHINGLES_PER_EXTRA_MATCH)

    def make_posting(
        key: Column, n_unmatched: Column, min_matches: Column, is_probe: Column
    ) -> Column:
        count_fields = [
            n_unmatched.cast("bigint").alias("lost"),
            min_matches.cast("bigint").alias("needed"),
        ]
        return struct(
            key.alias("key"),
            struct(size, *count_fields, is_probe.alias("seeks")).alias("profile"),
        )

    def make_shingle_posting(shingle: Column, index: Column) -> Column:
        return make_posting(
            shingle["key"],
            shingle["place"] - least(index, required_matches - 1),
            required_matches,
            is_large,
        )

    def make_subset_postings(second: Column, index: Column) -> Column:
        def make_subset_posting(first: Column) -> Column:
            return make_posting(
                xxhash64(first["key"], second["key"]),
                second["place"] - 1,
                lit(1),
                lit(True),
            )

        return transform(F.slice(shared, 1, index), make_subset_posting)

    shingle_postings = when(
        config.holds(size, lit(boundary).cast("bigint")),
        transform(shared, make_shingle_posting),
    )
    subset_postings = when(~is_large, flatten(transform(shared, make_subset_postings)))
    postings = sets.select(
        "doc_id",
        inline(flatten(array_compact(array(shingle_postings, subset_postings)))),
    )
    return postings.select(
        "key",
        "doc_id",
        col("doc_id").alias("group"),
        lit(True).alias("outside"),
        "profile",
    )


def _can_meet_threshold(a: Column, b: Column, config: SimilarityConfig) -> Column:
    """Return whether either profile probes the posting list and their maximum overlap meets the threshold."""
    max_overlap = least(a["size"] - a["lost"], b["size"] - b["lost"])
    return (a["seeks"] | b["seeks"]) & config.holds(
        max_overlap, a["size"] + b["size"] - max_overlap
    )


def _alias_as_other(postings: DataFrame) -> DataFrame:
    return postings.select(
        "key",
        *(
            col(name).alias(f"other_{name}")
            for name in postings.columns
            if name != "key"
        ),
    )


def _filter_by_min_matches(matches: DataFrame, a: Column, b: Column) -> DataFrame:
    """Return `(a, b, matches, needed)` for pairs from different clusters that match in enough posting lists."""
    return (
        matches.filter("group != other_group")
        .groupBy(a.alias("a"), b.alias("b"))
        .agg(
            count("*").alias("matches"),
            F.min(least("profile.needed", "other_profile.needed")).alias("needed"),
        )
        .filter("matches >= needed")
    )


def _find_leader_candidates(
    postings: DataFrame, config: SimilarityConfig, iteration: int
) -> DataFrame:
    """Pair each set with the posting list leader that it matches most often.

    In the first iteration, a list's leader is the set with the fewest unmatched shingles, which is
    likely the original of any near-duplicates. Later iterations pick a pseudorandom set from outside
    the list's largest cluster.
    """
    sort_key = xxhash64("doc_id", lit(iteration)) if iteration else col("profile.lost")
    leader = min_by(
        struct("doc_id", "group", "profile"), struct(sort_key, "doc_id")
    ).alias("leader")
    leaders = (
        postings.filter("outside").groupBy("key").agg(leader).select("key", "leader.*")
    )
    matches = skew_safe_join(postings, _alias_as_other(leaders), "key")
    matches = matches.filter(
        _can_meet_threshold(col("profile"), col("other_profile"), config)
    )
    candidates = _filter_by_min_matches(matches, col("doc_id"), col("other_doc_id"))
    best_pairs = candidates.groupBy("a").agg(
        min_by("b", struct(-col("matches"), "b")).alias("b")
    )
    return best_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_remaining_candidates(
    postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs that could merge two clusters.

    Only sets `outside` a posting list's largest cluster scan that list. They are joined to its distinct
    profiles first, and then only to the sets with a compatible profile.
    """
    profiles = _alias_as_other(postings.select("key", "profile").distinct())
    compatible = skew_safe_join(
        force_shuffle_join(postings.filter("outside")), profiles, "key"
    )
    compatible = compatible.filter(
        _can_meet_threshold(col("profile"), col("other_profile"), config)
    )
    matches = force_shuffle_join(compatible).join(
        _alias_as_other(postings), ["key", "other_profile"]
    )
    unique_matches = matches.filter("NOT other_outside OR doc_id < other_doc_id")
    return _filter_by_min_matches(
        unique_matches,
        least("doc_id", "other_doc_id"),
        greatest("doc_id", "other_doc_id"),
    ).select("a", "b")


def _prune_resolved_postings(
    postings: DataFrame, components: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, float]:
    """Return the postings that could still merge two components, and an estimate of their unresolved pairs.

    A posting is resolved if its list contains only one component, or if no set size in the list's range
    could meet the threshold. The materialized `postings` and `components` inputs are deleted.
    """
    regrouped = with_component(
        postings.select("key", "doc_id", "profile"), "doc_id", components, "group"
    )
    regrouped = materialize(regrouped, "regrouped")
    size_range = F.min("smallest").alias("smallest"), F.max("biggest").alias("biggest")
    key_stats = (
        regrouped.withColumns(
            {"smallest": col("profile.size"), "biggest": col("profile.size")}
        )
        .groupBy("key", "group")
        .agg(count("*").alias("count"), *size_range)
        .groupBy("key")
        .agg(
            F.max(struct("count", "group")).alias("largest"),
            F.sum("count").alias("length"),
            *size_range,
        )
        .filter("largest.count < length")
    )
    max_overlap = least(expr("profile.size - profile.lost"), "biggest")
    can_match = config.holds(
        max_overlap,
        col("profile.size") + greatest(max_overlap, "smallest") - max_overlap,
    )
    unresolved = skew_safe_join(regrouped, key_stats, "key").filter(can_match)
    is_outside_largest = expr("group != largest.group AS outside")
    unresolved = materialize(
        unresolved.select(*regrouped.columns, is_outside_largest, "length"), "entries"
    )
    delete_materialized(postings, components, regrouped)
    return (
        unresolved,
        unresolved.filter("outside").agg(F.sum(col("length").cast("double"))).first()[0]
        or 0,
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(a, b, n_shared, n_union)` for the `candidates` that meet the similarity threshold."""
    candidates = materialize(candidates, "candidates")
    candidate_ids = materialize(
        candidates.select(explode(array("a", "b")).alias("doc_id")).distinct(), "wanted"
    )
    candidate_docs = materialize(
        docs.join(candidate_ids, "doc_id", "left_semi"), "texts"
    )
    pairs = skew_safe_join(
        skew_safe_join(candidates, candidate_docs.toDF("b", "b_text"), "b"),
        candidate_docs.toDF("a", "a_text"),
        "a",
    )
    overlaps = shingles.measure_pairs(pairs, config.width)
    links = materialize(
        overlaps.filter(config.holds(col("n_shared"), col("n_union"))), "links"
    )
    delete_materialized(candidates, candidate_ids, candidate_docs)
    return links


def _links_to_edges(links: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, links).select("a", "b")
