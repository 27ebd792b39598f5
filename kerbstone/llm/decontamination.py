"""Detect documents that contain benchmark passages, using word-level Wu-Manber search.

The benchmark is split into blocks of bounded size. Each block is broadcast and the corpus is scanned
in place, so only the matches are shuffled. A larger benchmark costs more passes, not more memory.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    sort_array,
    struct,
    xxhash64,
)

from kerbstone.llm import batches
from kerbstone.llm.frames import lean_steps, share, text_or_empty, texts
from kerbstone.llm.wu_manber import PatternSet
from kerbstone.operators.joins import skew_safe_join
from kerbstone.workspace import materialize

WINDOW_WORDS = 10
BLOCK_CHARACTERS = 8 << 20

_MATCHES_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
    "item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, item_ids, spans)` for each row of `docs`, searching its full text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a `benchmark` item (`item_id`, `text`); a shorter item is a
    single window. `spans` are the zero-based, end-exclusive word ranges covered by matching windows,
    and `n_hit` is the number of words covered. `item_ids` lists the matched items as sorted strings.

    Null and empty texts have no words and never match. An item with a null ID can match but is left
    out of `item_ids`. Duplicate rows each get a result, IDs may be null or non-unique, and other
    columns are ignored.
    """

    def collect_distinct(column: str):
        return sort_array(array_distinct(flatten(collect_set(column)))).alias(column)

    def accumulate_coverage(acc, span):
        max_end = greatest(acc["reached"], span["end"])
        n_covered = acc["hit"] + max_end - greatest(acc["reached"], span["start"])
        return struct(n_covered.alias("hit"), max_end.alias("reached"))

    block_results = _search_benchmark_blocks(
        docs, benchmark, window_words, block_characters, with_clean=True
    )
    row_key = struct("doc_id", "text_hash").alias("row")
    hits = _union_hits(block_results).withColumn("item_ids", array_compact("item_ids"))
    hits = materialize(
        hits.groupBy(row_key).agg(
            collect_distinct("item_ids"), collect_distinct("spans")
        ),
        "hits",
    )
    result = skew_safe_join(
        block_results[0].select(row_key, "n_words"), hits, "row", "left"
    )
    result = result.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )
    n_hit = aggregate(
        "spans", expr("struct(0L AS hit, 0L AS reached)"), accumulate_coverage
    )["hit"]
    return result.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, preserving all columns."""
    hits = _union_hits(
        _search_benchmark_blocks(
            docs, benchmark, window_words, block_characters, with_clean=False
        )
    )
    hits = materialize(hits.select("doc_id", "text_hash"), "contaminated")
    join_condition = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (
        xxhash64(text_or_empty()) == hits["text_hash"]
    )
    return docs.join(hits, join_condition, "left_anti")


class _WindowIndex(NamedTuple):
    """Index of distinct windows of one length. Window `w` occurs in `items[item_offsets[w]:item_offsets[w + 1]]`."""

    patterns: PatternSet
    items: np.ndarray
    item_offsets: np.ndarray


class _BenchmarkBlock:
    """A block of benchmark items, with their windows dictionary-encoded against the block's vocabulary."""

    def __init__(self, items: list[Row], window_words: int):
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        words = batches.split_words(
            pa.array([item.text for item in items], pa.string()),
            batches.NON_ALPHANUMERIC,
        )
        self.vocabulary = words.vocabulary
        # Build one shift table per window length, since a table's shortest pattern limits all its shifts.
        lengths = np.minimum(np.diff(words.offsets), window_words)
        self.windows = [
            _build_window_index(words, np.flatnonzero(lengths == n), n)
            for n in np.unique(lengths[lengths > 0])
        ]

    def search(self, documents: pa.Array) -> dict[str, pa.Array]:
        """Return `n_words`, `spans` and `item_ids` for each text in a batch."""
        vocabulary, codes, offsets = batches.split_words(
            documents, batches.NON_ALPHANUMERIC
        )
        codes = (
            batches.lookup_indices(vocabulary, self.vocabulary)
            .astype(np.int32)
            .take(codes)
        )
        match_spans = [np.empty((0, 2), np.int64)]
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for patterns, items, item_offsets in self.windows:
            starts, window_ids = patterns.find(codes)
            rows = np.searchsorted(offsets, starts, "right") - 1
            within_document = starts + patterns.length <= offsets[rows + 1]
            match_spans.append(
                np.column_stack([starts, starts + patterns.length])[within_document]
            )
            rows, window_ids = np.unique(
                np.column_stack([rows, window_ids])[within_document], axis=0
            ).T
            item_counts = item_offsets[window_ids + 1] - item_offsets[window_ids]
            matched_items = items[
                batches.concat_ranges(item_offsets[window_ids], item_counts)
            ]
            row_item_pairs.append(
                np.column_stack([np.repeat(rows, item_counts), matched_items])
            )

        rows, items = np.unique(np.concatenate(row_item_pairs), axis=0).T
        return {
            "n_words": np.diff(offsets),
            "spans": _merge_spans(np.concatenate(match_spans), offsets),
            "item_ids": batches.to_list_array(
                self.item_ids.take(items),
                np.searchsorted(rows, np.arange(len(offsets))),
            ),
        }


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    block_characters: int,
    with_clean: bool,
) -> list[DataFrame]:
    """Return a DataFrame of matching rows per benchmark block. If `with_clean` is set, the first has all rows."""
    corpus = texts(docs).withColumn("text_hash", xxhash64("text"))
    block_results = []
    for items in _iter_item_blocks(benchmark, block_characters):
        block = share(docs.sparkSession, _BenchmarkBlock(items, window_words))
        scanned = corpus.mapInArrow(
            functools.partial(_search_batches, block=block), _MATCHES_SCHEMA
        )
        with lean_steps(docs.sparkSession):
            block_results.append(
                materialize(
                    (
                        scanned
                        if with_clean and not block_results
                        else _union_hits([scanned])
                    ),
                    "findings",
                )
            )
        block.unpersist()
    return block_results


def _union_hits(block_results: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, block_results).filter(F.size("spans") > 0)


def _iter_item_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    """Yield at least one block of items. Only a single-item block can exceed `block_characters`."""
    block, size = [], 0
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    for item in items.filter("text != ''").toLocalIterator():
        if block and size + len(item.text) > block_characters:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def _search_batches(
    rows: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches.limit_batch_size(rows, "text"):
        keys = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
        yield pa.record_batch(keys | block.value.search(batch["text"]))


def _build_window_index(
    words: batches.EncodedWords, items: np.ndarray, length: int
) -> _WindowIndex:
    window_counts = np.diff(words.offsets)[items] - length + 1
    starts = batches.concat_ranges(words.offsets[items], window_counts)
    all_windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[starts]
    patterns, window_ids = np.unique(all_windows, axis=0, return_inverse=True)
    window_ids, item_indices = np.unique(
        np.column_stack([window_ids.ravel(), np.repeat(items, window_counts)]), axis=0
    ).T
    return _WindowIndex(
        PatternSet(patterns),
        item_indices,
        batches.lengths_to_offsets(np.bincount(window_ids)),
    )


def _merge_spans(match_spans: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    """Merge overlapping `(start, end)` spans and group them by text, relative to each text's first word."""
    starts, ends = match_spans[np.argsort(match_spans[:, 0])].T
    max_ends = np.maximum.accumulate(np.concatenate([[0], ends]))
    first_indices = np.flatnonzero(starts >= max_ends[:-1])
    starts = starts[first_indices]
    ends = max_ends[np.append(first_indices, len(ends))[1:]]
    text_starts = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return batches.to_list_array(spans, np.searchsorted(starts, text_offsets))
