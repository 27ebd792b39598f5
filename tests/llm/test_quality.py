"""Test quality metrics against a Python reference and the log-likelihood ratio against a hand-computed example."""

import math
import random
import re
from collections import Counter

import pytest

from kerbstone.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    sample_ids,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "#c\n", "\n", " \r\n", "é😀\t", "d|", " "]
    unique_words = " ".join(f"w{i}" for i in range(25))
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a a a",
        "a a a a",
        "a " * 25 + unique_words,
        "a " * 26 + unique_words,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    actual = evaluate_quality(
        documents(spark, rows), [0], QualityRules(min_log_ratio=0)
    ).collect()
    expected = [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert Counter(row[:-1] for row in actual) == Counter(expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(spark, [(1, "Good text"), (2, "good!!"), (3, None)])
    weights = fit_log_ratios(
        docs, documents(spark, [(1, ""), (1, ""), (None, ""), (7, "")]), smoothing=1
    )
    # The target set has 3 of the 6 n-grams. "good" occurs at the corpus rate; the rest occur only inside or outside it.
    expected = {1: 2 * math.log(2 / 1.5) / 3, 2: 2 * math.log(1 / 1.5) / 3, 3: 0}
    actual = evaluate_quality(docs, weights, QualityRules(min_words=1)).collect()
    assert {row.doc_id: row.log_ratio for row in actual} == pytest.approx(
        expected, abs=1e-6
    )
    assert [row.doc_id for row in actual if row.kept] == [1]


def test_weights_are_zero_for_empty_corpus_or_target_set(spark):
    empty_df = documents(spark, [])
    assert not any(
        fit_log_ratios(empty_df, empty_df)
        + fit_log_ratios(documents(spark, [(1, "text")]), empty_df)
    )
    assert evaluate_quality(empty_df, [0]).collect() == []


def test_sample_ids_returns_distinct_ids_with_smallest_hashes(spark):
    ids_df = spark.range(20_000).selectExpr("nullif(id % 10000, 7) AS doc_id")
    hashed = ids_df.dropna().selectExpr("xxhash64(doc_id)", "doc_id").collect()
    ids_by_hash = [doc_id for _, doc_id in sorted(set(hashed))]
    for size in (1, 300, 50_000):
        assert [
            row.doc_id for row in sample_ids(ids_df, size).collect()
        ] == ids_by_hash[:size]
