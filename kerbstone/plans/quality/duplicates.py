"""Detect features that were mapped more than once under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    replace,
    size,
    sort_array,
)

from kerbstone.functions.tags import BUILDING_KEY, STREET_KEY, first_tag_value, has_key
from kerbstone.functions.text import normalise_name
from kerbstone.operators.elements import (
    filter_latest_elements,
    located_nodes,
    ways_with_key,
)
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.outlines import complete_outlines


def duplicate_buildings(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(way_id, keep_id, copies)` for buildings with exactly the same corner coordinates as another.

    Node ids, order, direction and ring closure are ignored. `keep_id` is the smallest id among the duplicates.
    """
    buildings = complete_outlines(
        ways_with_key(ways, BUILDING_KEY), located_nodes(nodes)
    )
    outlines = buildings.select(
        "way_id", sort_array(array_distinct("points")).alias("corners")
    )
    outlines = outlines.filter(size("corners") >= 3)
    outline_counts = outlines.groupBy("corners").agg(
        F.min("way_id").alias("keep_id"), count("*").alias("copies")
    )
    return skew_safe_join(
        outlines, outline_counts.filter("copies > 1"), "corners"
    ).drop("corners")


def duplicate_addresses(elements: DataFrame) -> DataFrame:
    """Return the addresses shared by multiple current elements, ignoring case and spacing.

    Each row has the normalised `city` (empty if unknown), `street` and `house_number`, the number of
    `elements` and of `nodes` among them, and the number of distinct `spellings` of the street.
    """
    raw_addresses = filter_latest_elements(
        elements,
        has_key(STREET_KEY),
        city=first_tag_value("addr:city"),
        spelling=first_tag_value(STREET_KEY),
        house_number=first_tag_value("addr:housenumber"),
    )
    addresses = raw_addresses.withColumns(
        {
            "city": coalesce(normalise_name(col("city")), lit("")),
            "street": normalise_name(col("spelling")),
            "house_number": replace(lower("house_number"), lit(" ")),
        }
    )
    return (
        addresses.filter((col("street") != "") & (col("house_number") != ""))
        .groupBy("city", "street", "house_number")
        .agg(
            count("*").alias("elements"),
            count_if(col("kind") == "node").alias("nodes"),
            count_distinct("spelling").alias("spellings"),
        )
        .filter("elements > 1")
    )
