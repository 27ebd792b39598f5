"""Export a tag-filtered subset of the map, such as its highways, as an XML extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, explode, lit

from kerbstone.filesystem import published
from kerbstone.functions.tags import HIGHWAY_KEY, has_key, get_tag_values
from kerbstone.operators.elements import (
    union_elements,
    get_latest_elements,
    filter_latest_elements,
)
from kerbstone.operators.joins import force_shuffle_join
from kerbstone.sinks.xml import write_extract


def export_ways(
    nodes: DataFrame,
    ways: DataFrame,
    output_dir: str,
    key: str = HIGHWAY_KEY,
    values: Sequence[str] | None = None,
) -> None:
    """Write the latest ways tagged with `key` (and one of `values`, if given) and their nodes to a new directory."""
    predicate = (
        has_key(key)
        if values is None
        else arrays_overlap(get_tag_values(key), lit(list(values)))
    )
    matched_ways = filter_latest_elements(
        ways, predicate, **{name: name for name in ways.columns if name != "id"}
    )
    node_ids = matched_ways.select(explode("node_refs").alias("id")).distinct()
    with published(nodes.sparkSession, output_dir) as staging_dir:
        write_extract(
            union_elements(
                get_latest_elements(nodes).join(force_shuffle_join(node_ids), "id"),
                matched_ways,
            ),
            staging_dir,
        )
