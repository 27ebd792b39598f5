"""Test edit-distance matching against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from kerbstone.operators import edit_distance
from kerbstone.operators.edit_distance import (
    find_max_weight_neighbour,
    edit_distance_join,
)
from kerbstone.plans.bikes.queries import match_station_names
from tests.support import assert_same_rows, latest_by_id, read_rows, get_tag_pairs


def edits_between(a, b):
    if abs(len(a) - len(b)) > 2:
        return 3
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def generate_similar_texts(seed):
    """Generate random typos of base words from empty to long, including lengths where the algorithm switches."""
    word_rng = random.Random(0)
    edit_rng = random.Random(seed)
    texts = set()
    for length in (0, 1, 3, 9, 39, 40, 41, 42, 43, 90):
        word = "".join(word_rng.choices("abcø🚲", k=length))
        for _ in range(10):
            text = word
            for _ in range(edit_rng.randrange(3)):
                pos = edit_rng.choice([0, len(text), edit_rng.randrange(len(text) + 1)])
                text = (
                    text[:pos]
                    + edit_rng.choice(["", "a", "🚲"])
                    + text[pos + edit_rng.randrange(2) :]
                )
            texts.add(text)
    return sorted(texts)


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark):
    left = generate_similar_texts(1)
    right = generate_similar_texts(2)
    dfs = [
        spark.createDataFrame(zip(texts), f"{name} string")
        for name, texts in (("a", left), ("b", right))
    ]
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edits_between(a, b)) <= 2
    ]
    assert_same_rows(
        edit_distance_join(dfs[0], "a", dfs[1], "b", 2).select(
            "a", "b", "edit_distance"
        ),
        expected,
    )


@pytest.mark.parametrize("longest_pattern", [256, 41])
def test_finds_max_weight_neighbour(spark, monkeypatch, longest_pattern):
    monkeypatch.setattr(edit_distance, "_LONGEST_PATTERN", longest_pattern)
    rng = random.Random(3)
    weights = {text: rng.randrange(1, 5) for text in generate_similar_texts(3)}
    best_matches = {
        a: min(
            (-weight, b) for b, weight in weights.items() if edits_between(a, b) <= 1
        )
        for a in weights
    }
    result_df = find_max_weight_neighbour(
        spark.createDataFrame(weights.items(), "name string, n bigint"), "name", "n"
    )
    assert_same_rows(
        result_df,
        [
            (text, neighbour, -negated_weight)
            for text, (negated_weight, neighbour) in best_matches.items()
        ],
    )


def test_common_prefix_does_not_create_extra_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    names = [
        ("Avenida Presidente Juscelino " + "".join(rng.choices("abcdefghij", k=16)),)
        for _ in range(300)
    ]
    left_df, right_df = (
        spark.createDataFrame(names, f"{name} string") for name in "ab"
    )
    monkeypatch.setattr(
        edit_distance.F, "levenshtein", lambda *_: edit_distance.F.lit(0)
    )
    assert edit_distance_join(left_df, "a", right_df, "b", 2).count() == len(names)


def test_long_strings_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(4).choices("abc", k=5000))
    texts_df = spark.createDataFrame(
        [(prefix, 1), (prefix + "x", 9), (prefix + "yyy", 99)], "name string, n bigint"
    )
    result_df = find_max_weight_neighbour(texts_df, "name", "n").selectExpr(
        "length(name) - 5000", "neighbour_weight"
    )
    assert_same_rows(result_df, [(0, 9), (1, 9), (3, 99)])


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_station_names_match_closest_street_name(spark, request, tables):
    def normalize(text):
        return re.sub(" +", " ", text.lower().strip(" "))

    def find_best_match(name):
        candidates = [
            (edits_between(normalize(name), normalize(street)), -n, street)
            for street, n in street_counts.items()
            if normalize(street)
        ]
        distance, _, street = min(candidates)
        return (street, distance) if distance <= 2 and normalize(name) else (None, None)

    data_dir = request.getfixturevalue(tables)
    elements = [
        row
        for kind in ("nodes", "ways", "relations")
        for row in latest_by_id(read_rows(data_dir, f"map_{kind}")).values()
    ]
    street_counts = Counter(
        v
        for row in elements
        for k, v in get_tag_pairs(row)
        if k == "addr:street" and v is not None
    )
    names = {
        trip["start_station_name"] for trip in read_rows(data_dir, "bike_trips")
    } - {None}
    assert_same_rows(
        match_station_names(spark, data_dir),
        [(name, *find_best_match(name)) for name in names],
    )
