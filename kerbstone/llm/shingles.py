"""Word shingle sets, with rarest-first prefixes for similarity joins and exact overlap counts for pairs.

A text's shingle set holds the 64-bit hashes of its distinct `width`-word n-grams. A shorter text has
one shingle covering all its words. Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from kerbstone.llm.batches import (
    WHITESPACE,
    to_binary_array,
    to_list_array,
    limit_batch_size,
    lengths_to_offsets,
    split_words,
)
from kerbstone.llm.frames import share
from kerbstone.parallelism import repartition_by_keys

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_STRIPES = 256
_MAX_COUNT = (1 << 31) - 1


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text in a batch."""
    vocabulary, codes, offsets = split_words(texts, WHITESPACE)
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    ).take(codes)
    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    shingle_sets = []
    for start, word_count in zip(
        (offsets + (width - 1) * np.arange(len(offsets))).tolist(),
        np.diff(offsets).tolist(),
    ):
        shingles = np.sort(
            hashes[
                start : start + max(word_count - width + 1, min(word_count, 1))
            ].view(np.int64)
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def build_frequency_sketch(docs: DataFrame, width: int, cells: int) -> np.ndarray:
    """Count shingles per hash bucket across the shingle sets of `docs`. The bucket count `cells` must be a power of two."""
    schema = "stripe bigint, counts binary"
    stripes = docs.select("text").mapInArrow(
        partial(_count_cells, width=width, cells=cells), schema
    )
    sketch = np.zeros((_SKETCH_STRIPES, cells // _SKETCH_STRIPES), np.int32)
    for stripe, counts in (
        repartition_by_keys(stripes, "stripe")
        .mapInArrow(_sum_stripes, schema)
        .collect()
    ):
        sketch[stripe] = np.frombuffer(counts, np.int32)
    return sketch.ravel()


def signatures(
    docs: DataFrame, width: int, sketch: np.ndarray, prefix_length: Callable[[int], int]
) -> DataFrame:
    """Return `(doc_id, size, digest, prefix)` for each document's shingle set.

    The prefix holds the rarest shingles according to `sketch`, with ties broken by hash.
    """
    broadcast_sketch = share(docs.sparkSession, sketch)
    return docs.mapInArrow(
        partial(
            _compute_signatures,
            width=width,
            sketch=broadcast_sketch,
            prefix_length=prefix_length,
        ),
        "doc_id bigint, size bigint, digest binary, prefix array<bigint>",
    )


def measure_pairs(pairs: DataFrame, width: int) -> DataFrame:
    """Return shingle intersection and union sizes as `(a, b, n_shared, n_union)` for `pairs` with `a_text` and `b_text`."""
    return pairs.mapInArrow(
        partial(_compute_overlap, width=width),
        "a bigint, b bigint, n_shared bigint, n_union bigint",
    )


def _to_stripe_batch(stripes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    clipped_counts = np.minimum(counts, _MAX_COUNT).astype(np.int32)
    offsets = np.arange(len(stripes) + 1) * clipped_counts.shape[1]
    return pa.record_batch(
        {"stripe": stripes, "counts": to_binary_array(clipped_counts.ravel(), offsets)}
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int, cells: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(cells, np.int64)
    for batch in limit_batch_size(batches, "text"):
        np.add.at(
            counts,
            np.concatenate(build_shingle_sets(batch["text"], width)) & (cells - 1),
            1,
        )
    if counts.any():
        yield _to_stripe_batch(
            np.arange(_SKETCH_STRIPES), counts.reshape(_SKETCH_STRIPES, -1)
        )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in limit_batch_size(batches, "counts"):
        for stripe, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            sums[stripe] = sums.get(stripe, 0) + np.frombuffer(counts, np.int32).astype(
                np.int64
            )
    if sums:
        yield _to_stripe_batch(np.array(list(sums)), np.stack(list(sums.values())))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch],
    width: int,
    sketch: Broadcast,
    prefix_length: Callable[[int], int],
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "text"):
        shingle_sets = build_shingle_sets(batch["text"], width)
        shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
        sort_keys = sketch.value.take(shingles & (len(sketch.value) - 1)).astype(
            np.int64
        ) << 32 | np.arange(len(shingles))
        bounds = itertools.pairwise(offsets.tolist())
        prefix_keys = [
            np.sort(sort_keys[start:end])[: prefix_length(end - start)]
            for start, end in bounds
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set.tobytes())
                for shingle_set in shingle_sets
            ],
            "prefix": to_list_array(
                shingles[np.concatenate(prefix_keys) & 0xFFFFFFFF],
                lengths_to_offsets([len(keys) for keys in prefix_keys]),
            ),
        }
        yield pa.record_batch(columns)


def _compute_overlap(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "a_text", "b_text"):
        encoded_texts = pa.concat_arrays(
            [batch["a_text"], batch["b_text"]]
        ).dictionary_encode()
        shingle_sets = build_shingle_sets(encoded_texts.dictionary, width)
        n_shared, n_union = [], []
        for a, b in encoded_texts.indices.to_numpy().reshape(2, -1).T.tolist():
            merged = np.sort(np.concatenate([shingle_sets[a], shingle_sets[b]]))
            n_shared.append(np.count_nonzero(merged[1:] == merged[:-1]))
            n_union.append(len(merged) - n_shared[-1])
        yield pa.record_batch(
            {"a": batch["a"], "b": batch["b"], "n_shared": n_shared, "n_union": n_union}
        )
