"""Merge overlapping extracts into one deduplicated map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, max_by

from kerbstone.functions.tags import array_length
from kerbstone.operators.elements import union_elements, get_latest_elements
from kerbstone.sinks.tables import write_tables


def merge_extracts(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame, output_dir: str
) -> DataFrame:
    """Deduplicate elements to their latest version and write the three map tables to a new data directory.

    Returns one row per element: the `version`, `doc`, `tag_count` and `ref_count` of the retained row,
    the number of extracts containing the element (`docs`), and how many of them have an older version (`stale_docs`).
    """
    tables = {
        "map_nodes.parquet": nodes,
        "map_ways.parquet": ways,
        "map_relations.parquet": relations,
    }
    merged = write_tables(
        nodes.sparkSession,
        {name: get_latest_elements(df) for name, df in tables.items()},
        output_dir,
    )
    latest_df = union_elements(*merged.values()).select(
        "kind",
        "id",
        "version",
        "doc",
        array_length("tags").alias("tag_count"),
        coalesce(array_length("node_refs"), array_length("members"), lit(0)).alias(
            "ref_count"
        ),
    )
    overlap_df = _summarize_overlap(union_elements(nodes, ways, relations))
    return latest_df.join(overlap_df, ["id", "kind"]).select(
        *latest_df.columns, "docs", "stale_docs"
    )


def _summarize_overlap(elements: DataFrame) -> DataFrame:
    docs_per_version = elements.groupBy("id", "kind", "version").agg(
        count_distinct("doc").alias("holders")
    )
    total_docs = F.sum("holders")
    current_docs = coalesce(max_by("holders", "version"), total_docs)
    return docs_per_version.groupBy("id", "kind").agg(
        total_docs.alias("docs"), (total_docs - current_docs).alias("stale_docs")
    )
