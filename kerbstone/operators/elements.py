"""Deduplicate, flatten and filter map elements."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    when,
)

from kerbstone.functions.geo import has_valid_coordinates
from kerbstone.functions.tags import Tag, has_key, has_tag, array_length
from kerbstone.operators.joins import skew_safe_join
from kerbstone.schemas import ELEMENT_KINDS


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_elements(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame | None = None
) -> DataFrame:
    """Union the element tables, adding `kind` to distinguish elements with the same id."""
    tables = zip(ELEMENT_KINDS, (nodes, ways, relations), strict=True)
    return union_all(
        *(
            df.select(lit(kind).alias("kind"), "*")
            for kind, df in tables
            if df is not None
        )
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *columns: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Select `keys` and `columns`, or all columns by default.

    `columns` are computed before the shuffle, and each task first keeps only its own top row per
    key, so neither wide rows nor hot keys inflate the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    output_cols = [*keys, *columns] if columns else ["*"]
    return (
        df.select(*output_cols, row_number.alias("_place"))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def get_latest_elements(elements: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate elements from overlapping extracts, keeping the highest `version` (nulls last), then the smallest `doc`.

    The result has `id`, `kind` if the input has it, and `columns`. Without `columns`, all columns are kept.
    """
    keys = ["id", "kind"] if "kind" in elements.columns else ["id"]
    return first_per_key(elements, keys, [desc_nulls_last("version"), "doc"], *columns)


def filter_latest_elements(
    elements: DataFrame, condition: Column, **columns: Column | str
) -> DataFrame:
    """Return the elements whose latest version satisfies `condition`, with the named `columns`.

    The filter cannot run before deduplication, since a non-matching row may supersede a matching one.
    Instead, the payload of non-matching rows is set to null before the shuffle.
    """
    payload = [
        when(condition, col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]
    return (
        get_latest_elements(elements, condition.alias("_kept"), *payload)
        .filter("_kept")
        .drop("_kept")
    )


def ways_with_key(ways: DataFrame, key: str, **columns: Column | str) -> DataFrame:
    """Return `way_id`, `node_refs` and the named `columns` of the ways whose latest version has a tag with `key`."""
    return filter_latest_elements(
        ways, has_key(key), node_refs="node_refs", **columns
    ).withColumnRenamed("id", "way_id")


def nodes_with_tag(nodes: DataFrame, tag: Tag) -> DataFrame:
    """Return the `node_id` of each node whose latest version has `tag`."""
    return filter_latest_elements(nodes, has_tag(tag)).withColumnRenamed(
        "id", "node_id"
    )


def located_nodes(nodes: DataFrame, **columns: Column | str) -> DataFrame:
    """Return `node_id`, `lat`, `lon` and the named `columns` of the nodes whose latest version has valid coordinates."""
    return filter_latest_elements(
        nodes, has_valid_coordinates(), lat="lat", lon="lon", **columns
    ).withColumnRenamed("id", "node_id")


def explode_tags(elements: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per tag: `columns`, `pos` (0-based), `k` and `v`. Untagged elements are dropped."""
    tags = elements.select(*columns, posexplode("tags").alias("pos", "_tag"))
    return tags.select("*", "_tag.k", "_tag.v").drop("_tag")


def explode_node_refs(ways: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per entry of `node_refs`: `columns`, `pos` (0-based) and `node_id`. Duplicates and nulls are kept."""
    return ways.select(*columns, posexplode("node_refs").alias("pos", "node_id"))


def explode_distinct_node_refs(ways: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per way and distinct non-null node reference: `columns` and `node_id`."""
    refs = ways.select(*columns, explode(array_distinct("node_refs")).alias("node_id"))
    return refs.filter(isnotnull("node_id"))


def with_node_count(ways: DataFrame) -> DataFrame:
    """Add `node_count`, the number of node references, if it is missing. A closed way counts its first node twice."""
    return (
        ways
        if "node_count" in ways.columns
        else ways.withColumn("node_count", array_length("node_refs"))
    )


def filter_tags(
    tags: DataFrame, key: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows whose `k` is `key` and, if `values` is given, whose `v` is in `values`."""
    matching_tags = tags.filter(col("k") == key)
    return (
        matching_tags
        if values is None
        else matching_tags.filter(col("v").isin(list(values)))
    )


def count_tag_pairs(
    tags: DataFrame, key: str, values: Sequence[str], other_tag: Tag
) -> DataFrame:
    """Return `(id, v, pairs)`: per id, how often the tag `key=v` co-occurs with `other_tag`, for each of `values`.

    This equals the row count of a self-join on `id`, but is computed in one pass by multiplying counts.
    """
    k, v = col("k"), col("v")
    is_other_tag = (k == other_tag.k) & (v == other_tag.v)
    pair_counts = array(
        *(
            count_if((k == key) & (v == value)) * count_if(is_other_tag)
            for value in values
        )
    )
    counts_by_id = (
        tags.filter((is_other_tag | (k == key)) & isnotnull("id"))
        .groupBy("id")
        .agg(pair_counts.alias("pairs"))
    )
    return counts_by_id.select(
        "id", inline(arrays_zip(lit(list(values)).alias("v"), "pairs"))
    ).filter("pairs > 0")


def filter_by_tag_value(df: DataFrame, col_name: str, tags: DataFrame) -> DataFrame:
    """Keep the rows whose `col_name` equals the `v` of any tag. The semi join avoids duplicating rows for frequent values."""
    return skew_safe_join(
        df, tags.select(col("v").alias(col_name)).distinct(), col_name, "left_semi"
    )
