"""Score document quality by count heuristics and similarity to trusted text, using only DataFrame operations.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial is fitted on the
trusted documents and one on the full corpus, and a document's score is its mean log-likelihood ratio
per n-gram (based on Xie et al., "Data Selection for Language Models via Importance Resampling").
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    col,
    concat_ws,
    explode_outer,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbstone.functions.binding import bind_once
from kerbstone.llm.frames import texts

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Weights are fixed-point integers (millionths of a nat), so sums do not depend on order or platform.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for keeping a document: minimum word count, maximum repetition and minimum score in nats."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    docs: DataFrame,
    trusted_df: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 10,
    max_trusted: int = 500_000,
) -> list[int]:
    """Fit each bucket's weight in one pass over `docs`, using those with a `doc_id` in `trusted_df` as the target.

    The target is limited to a hash-based sample of `max_trusted` ids so that it can be broadcast.
    `smoothing` is added to both a bucket's target count and the count expected from the corpus, which
    shrinks the weights of rare buckets towards 0. All weights are 0 if there is no trusted text.
    """
    trusted_sample = sample_ids(trusted_df, max_trusted).withColumn(
        "is_trusted", lit(True)
    )
    flagged_df = texts(docs).join(broadcast(trusted_sample), "doc_id", "left")
    tokens_df = flagged_df.select("is_trusted", _tokenize().alias("tokens")).select(
        "*", posexplode_outer("tokens")
    )
    token = col("col")
    next_token = get("tokens", col("pos") + 1)
    unigram = when(token.isNotNull(), _bucket(num_buckets, token))
    bigram = when(next_token.isNotNull(), _bucket(num_buckets, token, next_token))
    counts = (
        tokens_df.unpivot(
            "is_trusted",
            [unigram.alias("unigram"), bigram.alias("bigram")],
            "order",
            "bucket",
        )
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("in_target"), F.count("*").alias("in_corpus"))
    )
    counts = [row for row in counts.collect() if row.bucket is not None]

    target_fraction = sum(row.in_target for row in counts) / max(
        sum(row.in_corpus for row in counts), 1
    )
    weights = [0] * num_buckets
    for bucket, target_count, corpus_count in counts:
        ratio = (target_count + smoothing) / (
            corpus_count * target_fraction + smoothing
        )
        weights[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return weights


def sample_ids(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` distinct `doc_id` values, choosing those with the smallest hashes.

    Spark evaluates an ordered limit in a single task that reads `size` rows from every partition.
    Pre-filtering hashes far too large to be selected reduces that task's input to about twice `size`.
    """
    ids = df.select(col("doc_id").cast("bigint").alias("doc_id")).dropna()
    sample_fraction = (2 * size + 100) / max(
        ids.agg(approx_count_distinct("doc_id")).first()[0], 1
    )
    id_hash = xxhash64("doc_id")
    return (
        ids.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .distinct()
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def evaluate_quality(
    docs: DataFrame, weights: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics on each full text and apply `rules`, without a shuffle.

    Returns `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` (words covered by a trigram
    that occurs more than once), `base_failed` (too short or too repetitive), `kept` and
    `log_ratio`. Words are split on ASCII whitespace, and the score threshold is inclusive.

    A null text is treated as empty: its counts and score are 0, and it fails the checks. Duplicate
    rows are preserved, `doc_id` may be null, and other columns are ignored.
    """
    text, words = col("text"), col("words")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind_once(
            non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words, col("windows")),
    }
    counts = [count.cast("bigint").alias(name) for name, count in counts.items()]
    df = _with_non_inlined_column(
        texts(docs), "words", _split_words(text, r"[\x09-\x0D]")
    )
    df = _with_non_inlined_column(df, "windows", _hash_windows(words))
    df = _with_non_inlined_column(
        df, "measures", struct(*counts, _mean_log_ratio(weights).alias("log_ratio"))
    )
    metrics_df = df.select("doc_id", "measures.*")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    is_kept = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so the optimizer cannot inline it into a later lambda or filter."""
    return df.withColumn(name, explode_outer(array(value)))


def _split_words(text: Column, separator_pattern: str) -> Column:
    """Split on spaces and `separator_pattern`. Splitting on a plain space costs half as much as matching each word."""
    return array_remove(split(regexp_replace(text, separator_pattern, " "), " "), "")


def _tokenize() -> Column:
    """Tokenize lowercased `text`. ASCII punctuation runs are separate tokens, as they help tell junk from prose."""
    return _split_words(
        regexp_replace(lower("text"), r"\p{Punct}+", " $0 "), r"\p{Cntrl}"
    )


def _bucket(num_buckets: int, *tokens: Column) -> Column:
    return pmod(F.hash(*tokens), lit(num_buckets))


def _mean_log_ratio(weights: list[int]) -> Column:
    weight_table = from_json(lit(json.dumps(weights)), "array<bigint>")

    def mean_weight(tokens: Column) -> Column:
        def token_weight(token: Column, index: Column) -> Column:
            bigram_weight = when(
                index > 0,
                weight_table[_bucket(len(weights), get(tokens, index - 1), token)],
            ).otherwise(0)
            return weight_table[_bucket(len(weights), token)] + bigram_weight

        total = aggregate(
            transform(tokens, token_weight),
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return total / greatest(2 * F.size(tokens) - 1, lit(1)) / _UNITS_PER_NAT

    return bind_once(_tokenize(), mean_weight)


def _hash_windows(words: Column) -> Column:
    """Return the sorted 3-word windows as bigints: hash in the upper 32 bits, start index in the lower 32."""

    def pack_window(word: Column, start: Column) -> Column:
        window_hash = F.hash(word, get(words, start + 1), get(words, start + 2))
        return shiftleft(window_hash.cast("bigint"), 32).bitwiseOR(start)

    return sort_array(transform(words, pack_window))


def _count_repeated_words(words: Column, hashed_windows: Column) -> Column:
    """Count the words covered by duplicate windows. Only windows with matching hashes are compared by content."""

    def has_duplicate_hash(packed: Column, index: Column) -> Column:
        return shiftright(packed, 32).isin(
            *(shiftright(get(hashed_windows, index + step), 32) for step in (-1, 1))
        )

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        # The last two windows have fewer than three words, so they never match another window.
        window_text = concat_ws(" ", *(get(words, start + step) for step in range(3)))
        return struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(
            sort_array(
                transform(F.filter(hashed_windows, has_duplicate_hash), unpack_window)
            ),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
