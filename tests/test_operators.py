"""Test the general-purpose column functions and operators against results computed in Python."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, concat, desc, least, lit

from kerbstone.functions.parsing import parse_int, parse_utc_time
from kerbstone.functions.text import split_on_space, tokenize_whitespace
from kerbstone.functions.times import utc_date, utc_hour
from kerbstone.operators.aggregates import argmax_per_group
from kerbstone.operators.ordering import (
    with_row_number,
    ranked_top_k,
    sort_desc,
    with_previous_row,
    with_running_total,
)
from tests.support import assert_same_rows, collect_rows


def evaluate_on_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", column_fn(col("text"))
    )
    return dict(collect_rows(df))


def test_split_on_space(spark):
    expected = {
        "": [""],
        "  ": [],
        " a  b  ": ["", "a", "", "b"],
        "a\tb \t": ["a\tb", "\t"],
        None: None,
    }
    assert evaluate_on_texts(spark, split_on_space, expected) == expected


def test_tokenize_whitespace(spark):
    expected = {
        "": [],
        " \t": [],
        "\fa \r\nb\t": ["a", "b"],
        "a\u00a0b\x0bc": ["a\u00a0b\x0bc"],
    }
    assert evaluate_on_texts(spark, tokenize_whitespace, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_accepts_only_ascii_integers_in_int64_range(
    spark, spark_settings, ansi
):
    spark_settings({"spark.sql.ansi.enabled": ansi})
    expected = {"007": 7, "+5": 5, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    expected |= dict.fromkeys(
        [str(2**63), " 1", "1\n", "1.0", "1e3", "1L", "٣", "-", "", None]
    )
    assert evaluate_on_texts(spark, parse_int, expected) == expected


def test_parse_utc_time_accepts_only_valid_timestamps(spark):
    def format_date_and_hour(text):
        timestamp = parse_utc_time(text)
        return concat(
            utc_date(timestamp).cast("string"),
            lit("/"),
            utc_hour(timestamp).cast("string"),
        )

    expected = {
        "2023-03-12 02:30:00": "2023-03-12/2",
        "1969-12-31 23:59:59": "1969-12-31/23",
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 10:00:60",
            "2023-1-1 1:00:00",
        ]
    )
    assert evaluate_on_texts(spark, format_date_and_hour, expected) == expected


def test_ordering_breaks_ties_ascending_with_nulls_last(spark):
    ranked = [
        ("a", 2, 9),
        ("a", 3, 9),
        ("a", None, 9),
        ("b", None, -(2**63)),
        ("b", 1, None),
    ]
    df = spark.createDataFrame(ranked[::-1], "doc string, id bigint, version bigint")
    assert collect_rows(sort_desc(df, "version", "id")) == ranked
    assert_same_rows(
        ranked_top_k(df, "version", "id", 3),
        [(*row, rank) for rank, row in enumerate(ranked[:3], 1)],
    )
    assert_same_rows(
        argmax_per_group(df, "doc", "id", "version"), [ranked[0], ranked[3]]
    )


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(3000).withColumn("size", least(col("id") % 7, lit(2)))
    sorted_ids = sorted(range(3000), key=lambda row_id: (-min(row_id % 7, 2), row_id))
    numbered_df = with_row_number(df, "rank_no", desc("size"), "id").select(
        "rank_no", "id"
    )
    assert_same_rows(numbered_df, list(enumerate(sorted_ids, 1)))


def test_running_total_and_previous_row_span_bucket_boundaries(spark):
    rng = random.Random(1)
    groups = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in {"hot": 250, "sparse": 9, "one": 1}.items()
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, at bigint",
    )

    expected_totals = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, itertools.accumulate(values), strict=True)
    ]
    assert_same_rows(
        with_running_total(df, "at", "total", ["key"], "at", bucket_bits=3),
        expected_totals,
    )
    expected_previous = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [None, *values], strict=False)
    ]
    assert_same_rows(
        with_previous_row(df, ["key"], "at", bucket_bits=3).select(
            "key", "at", "previous.at"
        ),
        expected_previous,
    )
