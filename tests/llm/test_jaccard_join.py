"""Test the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from kerbstone.llm import jaccard_join
from kerbstone.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_docs,
    find_similar_pairs,
    size_boundary,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text


def families(seed):
    """Generate texts of varying length, each with variants derived by successive edits, insertions and deletions."""
    rng = random.Random(seed)
    texts = []
    for size in (1, 2, 3, 5, 8, 11, 12, 15, 20, 30, 40, 45, 60, 90, 110, 200, 450):
        variants = [generate_text(rng.random(), size).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 60)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    ["x", "Y", "ba"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [rng.choice(" \n").join(words) for words in variants]
    rng.shuffle(texts)
    return texts


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(texts, config):
    sets = [shingle_set(text, config.width) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return sets, [
        pair
        for pair in candidates
        if Fraction(*pair[2:]) >= Fraction(str(config.threshold))
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"), [(3, 0.9, 0), (5, 0.8, 38), (1, 0.6, 10**6)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "size_boundary", lambda sets: boundary)
    texts = families(boundary)
    config = SimilarityConfig(width, threshold, sketch_cells=1 << 12)
    sets, similar_pairs = brute_force_similar_pairs(texts, config)
    result = find_similar_pairs(documents(spark, enumerate(texts)), config)
    assert sorted(result.pairs.collect()) == [
        pair
        for pair in similar_pairs
        if all(sets.index(sets[n]) == n for n in pair[:2])
    ]
    assert sorted(result.members.collect()) == [
        (n, len(s), sets.index(s) if s else n) for n, s in enumerate(sets)
    ]


@pytest.mark.parametrize(
    "pairs_per_entry",
    [jaccard_join.PAIRS_PER_ENTRY, 0],
    ids=["one leader", "several leaders"],
)
def test_clustering_is_exact_and_scales_linearly_with_near_duplicates(
    spark, monkeypatch, pairs_per_entry
):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", pairs_per_entry)
    verified_counts = []
    original_measure_pairs = jaccard_join.shingles.measure_pairs

    def spy_measure_pairs(pairs_df, width):
        verified_counts.append(pairs_df.count())
        return original_measure_pairs(pairs_df, width)

    monkeypatch.setattr(jaccard_join.shingles, "measure_pairs", spy_measure_pairs)
    base_words = generate_text("crowd", 150).split()
    near_duplicates = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *families(1),
        *near_duplicates,
        LONG_TEXT,
        LONG_TEXT + " more",
        LONG_TEXT[:500_000],
        *EDGE_CASE_TEXTS,
    ]
    config = SimilarityConfig(3, 0.9, sketch_cells=1 << 16)
    sets, similar_pairs = brute_force_similar_pairs(texts, config)
    component_ids = list(range(len(texts)))
    for a, b, *_ in similar_pairs:
        if len(merged_ids := {component_ids[a], component_ids[b]}) == 2:
            component_ids = [
                min(merged_ids) if current_id in merged_ids else current_id
                for current_id in component_ids
            ]

    result_df = cluster_similar_docs(
        documents(spark, [*enumerate(texts), (4, "one"), (None, "one")]), config
    )
    expected = [(n, len(sets[n]), component_ids[n]) for n in range(len(texts))] + [
        (4, 1, 4),
        (None, 1, None),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert sum(verified_counts) < 2 * len(texts) < len(similar_pairs) / 20


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [(1, text), (5, other_text), (6, None), (7, None), (None, text)]
    docs_df = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text.upper()),
            (3, text + " more"),
            (3, text + " more"),
        ],
    )
    result_df = drop_near_duplicates(docs_df, SimilarityConfig(sketch_cells=256))
    assert result_df.columns == docs_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)


@pytest.mark.parametrize(
    ("scan_costs", "boundary"), [((2, 10, 10), 0), ((9, 10, 10), 11), ((2, 60, 10), 51)]
)
def test_size_boundary_minimizes_total_cost(spark, scan_costs, boundary):
    # The subset enumeration costs for these sets are 3, 45 and 4950.
    rows = "(10, sequence(1, 3), {}), (50, sequence(1, 10), {}), (500, sequence(1, 100), {})".format(
        *scan_costs
    )
    assert (
        size_boundary(spark.sql(f"VALUES {rows}").toDF("size", "shared", "scan_cost"))
        == boundary
    )
