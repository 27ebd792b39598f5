"""Approximate distinct counts, frequent items and quantiles with bounded error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    first_tag_value,
    has_key,
    array_length,
)
from kerbstone.functions.times import utc_date
from kerbstone.operators.elements import get_latest_elements, explode_tags

# HyperLogLog sketches with 2**13 buckets take at most 4 kB and have a standard error of about 1%.
_HLL_PRECISION_BITS = 13
# Maximum quantile rank error, as a fraction of a group's rows.
_RANK_ERROR = 0.001
# A frequent-items sketch of this size has a count error below 1/2000 of the total item count.
_MAX_TRACKED_TAGS = 6000
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_NUM_MERGE_GROUPS = 64
_DAYS_PER_WEEK = 7


def _distinct_sketch(*columns: str) -> Column:
    """Aggregate `columns` into an HLL sketch. Values are hashed first so that empty strings are counted too."""
    return hll_sketch_agg(
        when(isnotnull(columns[0]), xxhash64(*columns)), _HLL_PRECISION_BITS
    )


def _union_and_estimate(sketch: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch)).alias(sketch)


def distinct_tag_values(elements: DataFrame) -> DataFrame:
    """Estimate `(k, doc, distinct_values)` per tag key and extract. Rows with a null `doc` cover all extracts."""
    tags = explode_tags(elements, "doc").dropna()
    sketches = tags.groupBy("k", "doc").agg(
        _distinct_sketch("v").alias("distinct_values")
    )
    return sketches.groupingSets([["k", "doc"], ["k"]], "k", "doc").agg(
        _union_and_estimate("distinct_values")
    )


def frequent_tags(elements: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Estimate `(k, v, n, total_tags)` for the most frequent tags of the latest elements in a single pass.

    Every tag with a relative frequency of at least `1 / inverse_support` is returned, and none below half of that.
    """
    tags = explode_tags(get_latest_elements(elements, "tags")).dropna()
    # The sketch counts plain strings, so prefix the key length to be able to split key and value afterwards.
    items = tags.select(concat_ws(":", length("k"), concat("k", "v")).alias("item"))
    max_tracked = max(_MAX_TRACKED_TAGS, 30 * inverse_support)
    partial_sketches = items.groupBy(
        (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        count("*").alias("tags"),
    )
    # Spark cannot combine zero sketches; grouping by a constant returns no rows for empty input instead.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr("approx_top_k_combine(sketch)").alias("sketch"),
        F.sum("tags").alias("total_tags"),
    )
    top_items = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        "total_tags",
    )
    parts = split("item", ":", 2)
    key_length = parts[0].cast("int")
    return top_items.filter(
        col("count") * inverse_support >= 0.75 * col("total_tags")
    ).select(
        left(parts[1], key_length).alias("k"),
        substr(parts[1], key_length + 1).alias("v"),
        col("count").alias("n"),
        "total_tags",
    )


def way_size_quantiles(ways: DataFrame) -> DataFrame:
    """Return exact `ways` and `max_nodes` and approximate `p50`, `p90` and `p99` per building and highway type (`k`, `v`)."""
    type_tags = [
        when(has_key(key), struct(lit(key).alias("k"), first_tag_value(key).alias("v")))
        for key in (BUILDING_KEY, HIGHWAY_KEY)
    ]
    way_sizes = get_latest_elements(
        ways, array(*type_tags).alias("types"), array_length("node_refs").alias("size")
    )
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], round(1 / _RANK_ERROR))
    return (
        way_sizes.select(inline("types"), "size")
        .dropna(subset="k")
        .groupBy("k", "v")
        .agg(
            count("*").alias("ways"),
            F.max("size").alias("max_nodes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def weekly_edited_elements(edits: DataFrame) -> DataFrame:
    """Return exact `edits` and approximate distinct `elements` and `editors` over a sliding 7-day window.

    There is one window ending on each UTC date with edits. Each day is aggregated once, and its
    sketches are merged into the seven windows that contain it.
    """
    deduplicated_edits = edits.select(
        "edit_id", utc_date("edited_at").alias("day"), "kind", "id", "uid"
    ).distinct()
    daily_sketches = deduplicated_edits.groupBy("day").agg(
        count("*").alias("edits"),
        _distinct_sketch("id", "kind").alias("elements"),
        _distinct_sketch("uid").alias("editors"),
    )
    return (
        daily_sketches.withColumn("later", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(date_add("day", "later").alias("week_end"))
        .agg(
            F.min("later").alias("idle_days"),
            F.sum("edits").alias("edits"),
            _union_and_estimate("elements"),
            _union_and_estimate("editors"),
        )
        .filter("idle_days = 0")
        .drop("idle_days")
    )
