"""Test Wu-Manber search and benchmark contamination detection against a brute-force search."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm.decontamination import drop_contaminated, find_contamination
from kerbstone.llm.wu_manber import PatternSet
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text, table

PASSAGE = generate_text("passage", 25)
ITEMS = [
    (9, PASSAGE),
    (10, PASSAGE.upper()),
    (10, "Two, words"),
    (5, generate_text(5, 10)),
]
ITEMS += [(3, None), (4, "?!"), (None, "漢字")]


def benchmark(spark, items):
    columns = {
        "item_id": [item_id for item_id, _ in items],
        "text": [text for _, text in items],
    }
    return table(spark, columns, item_id=pa.int64())


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text):
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in ITEMS if words(item_text)
    ):
        length = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    excerpts = [
        " - ".join(PASSAGE.split()[start : start + rng.randint(8, 13)])
        for start in range(16)
    ]
    parts = [
        *excerpts,
        "two",
        "words",
        "TWO WORDS",
        generate_text(5, 10),
        *(generate_text(seed, 4) for seed in range(40)),
    ]
    texts = [*EDGE_CASE_TEXTS, f"{LONG_TEXT} {PASSAGE}", *["words two"] * 9]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(200)]
    return [
        *enumerate(texts),
        (4, "one"),
        (4, PASSAGE),
        (4, PASSAGE),
        (None, PASSAGE),
        (None, "clean"),
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_pattern_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.choice([-1, 0, 0, 0, 1, 1, 1], 3000)
    patterns = np.unique(rng.integers(0, 2, (9, length)), axis=0)
    starts, pattern_indices = PatternSet(patterns).find(text)
    assert sorted(zip(starts, pattern_indices)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns.tolist())
        if text[start : start + length].tolist() == pattern
    ]


@pytest.mark.parametrize("block_characters", [10_000, 200])
def test_contamination_matches_brute_force_across_block_sizes(
    spark, rows, block_characters
):
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, ITEMS),
        block_characters=block_characters,
    )
    assert Counter(
        (*row[:3], tuple(row.item_ids)) for row in result_df.collect()
    ) == Counter((doc_id, *brute_force_contamination(text)) for doc_id, text in rows)


def test_drops_only_contaminated_rows(spark, rows):
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        row for row in rows if not brute_force_contamination(row[1])[1]
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, 0, [], [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
