"""Pack documents into training sequences with the minimum bin slack heuristic.

The packing depends only on the histogram of piece lengths, whose size is bounded by the sequence
capacity. It is solved once on that histogram, producing patterns with repeat counts (based on
Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem"). The pieces
are then ranked globally by length, and each piece's placement is computed from its rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
)

from kerbstone.llm.batches import (
    to_binary_array,
    limit_batch_size,
    lengths_to_offsets,
    concat_ranges,
)
from kerbstone.llm.frames import lean_steps, share, texts
from kerbstone.llm.tokenizer import Tokenizer
from kerbstone.operators.ordering import with_row_number
from kerbstone.workspace import materialize

BYTES_PER_TOKEN_ID = 4


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each holding `counts[length]` pieces of each length."""

    counts: dict[int, int]
    repeats: int


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split those exceeding `capacity` into full pieces plus a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids` (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing
    only `end_id`. Duplicate rows are preserved, `doc_id` may be null, and other columns are ignored.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    return texts(docs).mapInArrow(
        partial(
            _tokenize_and_split,
            tokenizer=broadcast_tokenizer,
            end_id=end_id,
            capacity=capacity,
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces` must have `doc_id`, `start` and `length`; other columns are passed through. Sequences are
    numbered from 0 and filled contiguously. Pieces of equal length are ordered by `doc_id` and
    `start`, so the result does not depend on partitioning. Empty input returns no rows.
    """
    piece_struct = struct("*").alias("piece")
    keyed_df = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("key"), piece_struct
    )
    with lean_steps(pieces.sparkSession):
        keyed_df = materialize(keyed_df, "pieces")
    lengths_df = keyed_df.select("key", "piece.length", "piece.doc_id", "piece.start")

    # Out-of-range lengths are grouped under null, so at most `capacity` + 1 rows are collected.
    histogram = dict(
        lengths_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placement = _placement_for_rank(
        pieces.sparkSession, plan_packing_patterns(histogram, capacity)
    )
    placements_df = with_row_number(
        lengths_df, "rank", "length", "doc_id", "start", "key"
    ).select("key", placement.alias("place"))
    return keyed_df.join(placements_df, "key").select("piece.*", "place.*")


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return `(sequence_id, doc_ids, lengths, ids)` for each packed sequence, with `ids` padded to `capacity`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little") * capacity)
    padded_ids = substring(
        concat(ids, padding), 1, capacity * BYTES_PER_TOKEN_ID
    ).alias("ids")
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.length", padded_ids
    ).toDF("sequence_id", "doc_ids", "lengths", "ids")


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build packing patterns greedily from a histogram of piece lengths.

    Each pattern starts with the longest remaining piece, is filled to minimize slack, and is
    repeated as many times as the remaining pieces allow.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        counts = find_best_fit(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        counts[longest] += 1
        repeats = min(remaining[length] // count for length, count in counts.items())
        patterns.append(
            PackingPattern(dict(sorted(counts.items(), reverse=True)), repeats)
        )
        for length, count in counts.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fit(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of `available` lengths with the largest sum up to `capacity`, preferring earlier lengths.

    Solves bounded subset sum with a bitset: bit `s` of `reachable` is set if a subset of the pieces
    considered so far sums to `s`. Pieces of equal length are added in groups of 1, 2, 4 and so on
    (binary splitting), which can represent any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    counts = Counter()
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            counts[length] += group_size
            total -= length * group_size
    return counts


def _placement_for_rank(spark: SparkSession, patterns: list[PackingPattern]) -> Column:
    """Map the `rank` column (1-based, ordered by length) to a `(sequence_id, offset)` struct.

    The slots for one length in one pattern cover a run of consecutive ranks. Each pattern at least
    halves the remaining pieces of some length, so the number of runs grows slowly with corpus size.
    """
    runs, first_sequence = [], 0
    for counts, repeats in patterns:
        first_offset = 0
        for length, count in counts.items():
            runs.append((length, first_sequence, first_offset, count, repeats))
            first_offset += length * count
        first_sequence += repeats
    broadcast_runs = share(spark, np.array(sorted(runs), np.int64).reshape(-1, 5).T)

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def compute_placement(ranks: pa.Array) -> pa.Array:
        lengths, first_sequences, first_offsets, counts, repeats = broadcast_runs.value
        first_ranks = lengths_to_offsets(counts * repeats) + 1
        run_index = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        repeat_index, slot = np.divmod(
            ranks.to_numpy() - first_ranks[run_index], counts[run_index]
        )
        placements = [
            first_sequences[run_index] + repeat_index,
            first_offsets[run_index] + slot * lengths[run_index],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return compute_placement("rank")


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "text"):
        ids, offsets = tokenizer.value.encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        doc_tokens = np.diff(offsets)[row_indices]
        starts = concat_ranges(np.zeros(len(batch), np.int64), piece_counts) * capacity
        lengths = np.minimum(doc_tokens - starts, capacity)
        pieces = {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(pieces)
