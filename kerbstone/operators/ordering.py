"""Sorting, ranking and running aggregates that avoid sending a whole table or group to a single task."""

import itertools
import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from kerbstone.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_desc(df: DataFrame, score_col: str, tiebreak_col: str) -> DataFrame:
    """Sort by `score_col` descending, then `tiebreak_col` ascending, with nulls last in both."""
    return df.orderBy(desc_nulls_last(score_col), asc_nulls_last(tiebreak_col))


def top_k(df: DataFrame, score_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the first `k` rows of `sort_desc`. Spark keeps `k` rows per task instead of doing a full sort."""
    return sort_desc(df, score_col, tiebreak_col).limit(k)


def ranked_top_k(df: DataFrame, score_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return `top_k` with a 1-based `rank_no`. The `k` rows are ranked in a single array; `score_col` must be numeric."""
    sort_keys = [
        isnull(score_col),
        -col(score_col),
        isnull(tiebreak_col),
        col(tiebreak_col),
    ]
    sorted_rows = sort_array(
        collect_list(struct(*sort_keys, struct(*df.columns).alias("row")))
    )
    ranked = (
        top_k(df, score_col, tiebreak_col, k)
        .agg(sorted_rows["row"].alias("ranking"))
        .select(posexplode("ranking"))
    )
    return ranked.select("col.*", (col("pos") + 1).cast("bigint").alias("rank_no"))


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first `n` rows sorted by all columns from left to right, nulls last, so the preview is deterministic."""
    return df.orderBy(*(asc_nulls_last(name) for name in df.columns)).limit(n)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort bytewise by `key` cast to a string, so that 10 comes before 9. Nulls come first."""
    return df.orderBy(col(key).cast("string"))


def row_index_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def range_partition_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort `df` into range partitions of similar size, adding the partition id (`slice`) and 0-based row index (`place`).

    The ranges use the full sort key, so rows that share its leading columns are still spread across partitions.
    The boundaries come from a sample; materializing the result keeps them stable across later reads and retries.
    """
    partitioned = df.orderBy(*order_by).withColumns(
        {"slice": spark_partition_id(), "place": row_index_in_partition()}
    )
    return materialize(partitioned, "slices")


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add `output_col`, a global 1-based row number ordered by `order_by`."""
    partitioned = range_partition_and_sort(df, *order_by)
    # Collects only one count per shuffle partition, regardless of the number of rows.
    partition_sizes = dict(partitioned.groupBy("slice").count().collect())
    offsets = itertools.accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "slice")
    return partitioned.select(*df.columns, (offset + col("place")).alias(output_col))


def with_running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_col: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_col` within `keys`, including the current row.

    `order_col` must be an integer column that is unique within `keys`. Each group is summed in buckets of
    2**bucket_bits consecutive values, and the bucket totals in larger buckets, so that no task receives a
    whole group however `order_col` is distributed.
    """
    return _with_running_aggregate(
        df,
        F.sum,
        operator.add,
        value_col,
        output_col,
        keys,
        order_col,
        [bucket_bits, (64 - bucket_bits) // 2],
    )


def with_running_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_col: str,
    bucket_bits: int,
) -> DataFrame:
    """Like `with_running_total`, but for the cumulative maximum. A single task receives one row per bucket of a group."""
    return _with_running_aggregate(
        df, F.max, greatest, value_col, output_col, keys, order_col, [bucket_bits]
    )


def _with_running_aggregate(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_col: str,
    bucket_bits: Sequence[int],
    frame_end: int = Window.currentRow,
) -> DataFrame:
    def aggregate_over_window(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return aggregate(value_col).over(window)

    if not bucket_bits:
        return df.withColumn(output_col, aggregate_over_window(*keys))
    bucket_col = f"_bucket_{len(bucket_bits)}"
    bucketed = df.withColumn(bucket_col, shiftright(order_col, bucket_bits[0]))
    bucket_totals = bucketed.groupBy(*keys, bucket_col).agg(
        aggregate(value_col).alias("_total")
    )
    preceding_totals = _with_running_aggregate(
        bucket_totals,
        aggregate,
        combine,
        "_total",
        "_earlier",
        keys,
        bucket_col,
        bucket_bits[1:],
        -1,
    )
    joined = bucketed.join(
        preceding_totals.drop("_total"), [*keys, bucket_col]
    ).withColumn("_own", aggregate_over_window(*keys, bucket_col))
    combined = combine(col("_earlier"), col("_own"))
    return joined.select(
        *df.columns, coalesce(combined, "_earlier", "_own").alias(output_col)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *columns: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Add `previous`, a struct of `order_col` and `columns` from the preceding row within `keys`, or null if there is none.

    `order_col` must be an integer column that is unique within `keys`. Each group is processed in buckets of
    2**bucket_bits consecutive values, and only the first and last row of each bucket are sent to a single task.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    previous_row = lag(struct(order_col, *columns)).over(bucket_window)
    is_interior_row = (
        lag(order_col).over(bucket_window).isNotNull()
        & lead(order_col).over(bucket_window).isNotNull()
    )
    return (
        df.withColumn("_bucket", shiftright(order_col, bucket_bits))
        .withColumns(
            {"previous": previous_row, "_bucket": when(is_interior_row, col("_bucket"))}
        )
        .select(*df.columns, coalesce("previous", previous_row).alias("previous"))
    )
