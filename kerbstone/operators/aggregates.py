"""Aggregations with explicit handling of ties, zeros and empty input. All use partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
)


def count_by(df: DataFrame, key: Column | str, output_col: str = "n") -> DataFrame:
    """Count rows per value of `key`, which may be a predicate. Null forms its own group; absent values get no row."""
    return df.groupBy(key).agg(count("*").alias(output_col))


def count_if_by(
    df: DataFrame, key: Column | str, condition: Column, output_col: str = "n"
) -> DataFrame:
    """Count rows matching `condition` per value of `key`. Groups with no matching rows get 0."""
    return df.groupBy(key).agg(count_if(condition).alias(output_col))


def integer_mean(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Compute the mean of `value_col`, truncated to an integer. Empty input returns no rows."""
    return df.agg(
        call_function("div", F.sum(value_col), count(value_col)).alias(output_col)
    ).dropna()


def argmax(value_col: str, score_col: str) -> Column:
    """Build an aggregate for the value with the highest integer score. Ties go to the smallest value; nulls rank last in both columns."""
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    return F.min(
        struct(
            isnull(score_col),
            bitwise_not(score_col),
            isnull(value_col),
            col(value_col).alias("best"),
        )
    )["best"]


def argmax_per_group(
    df: DataFrame, group_col: str, value_col: str, score_col: str
) -> DataFrame:
    """Return each group's highest score and the corresponding value, handling ties and nulls as in `argmax`."""
    return df.groupBy(group_col).agg(
        argmax(value_col, score_col).alias(value_col), F.max(score_col).alias(score_col)
    )


def collapse_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Deduplicate by `key`, keeping the maximum `value_col` so that the result does not depend on row order."""
    return df.groupBy(key).agg(F.max(value_col).alias(value_col))


def total(column: Column | str) -> Column:
    """Build an aggregate that sums `column`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Build a `total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in columns]
