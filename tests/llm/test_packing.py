"""Test minimum bin slack packing against exhaustive search, and packed sequences against reference token IDs."""

import itertools
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing_patterns,
    find_best_fit,
)
from kerbstone.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4)


def filled(counts):
    return sum(length * count for length, count in counts.items())


@settings(deadline=None, database=None)
@given(available=HISTOGRAMS, room=st.integers(0, 70))
def test_best_fit_matches_exhaustive_search(available, room):
    count_combinations = itertools.product(
        *(range(count + 1) for count in available.values())
    )
    subset_sums = {
        filled(dict(zip(available, counts))) for counts in count_combinations
    }
    best_fit = find_best_fit(available, room)
    assert best_fit <= Counter(available) and filled(best_fit) == max(
        total for total in subset_sums if total <= room
    )


@settings(deadline=None, database=None)
@given(histogram=st.dictionaries(st.integers(1, 40), st.integers(0, 10**12)))
def test_patterns_use_every_piece_once(histogram):
    used_counts = Counter()
    for counts, repeats in plan_packing_patterns(histogram, 40):
        assert filled(counts) <= 40 and repeats > 0
        used_counts.update(
            {length: count * repeats for length, count in counts.items()}
        )
    assert used_counts == Counter(histogram)


def test_uses_fewer_bins_than_first_fit_decreasing():
    assert plan_packing_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_sequences_contain_every_token_once_with_low_padding(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:40_000],
        " a" * 127,
        *(generate_text(seed, seed % 70) for seed in range(300)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), Tokenizer(), end_id=1, capacity=128),
        128,
    ).cache()

    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == len(
            sequences[piece.sequence_id]
        ) and piece.length == len(unpack_token_ids(piece.ids))
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(unpack_token_ids(piece.ids), piece.start)
        )
    encoded_docs = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assert (
        list(sequences) == list(range(len(sequences)))
        and 128 * len(sequences) < 1.01 * packed_tokens.total()
    )

    assembled = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df, 128, pad_id=9).collect()
    }
    assert assembled == {
        sequence_id: ids + [9] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    packed_df.unpersist()


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), Tokenizer(), 1, 128), 128
        ).collect()
        == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
