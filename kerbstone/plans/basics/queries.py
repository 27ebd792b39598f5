"""One query per building block. Trips are deduplicated, and each element is read at its latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode

from kerbstone.functions import parsing, tags, text
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    MINOR_HIGHWAY_TYPES,
    STREET_KEY,
)
from kerbstone.operators import aggregates, elements, ordering
from kerbstone.operators.elements import get_latest_elements
from kerbstone.operators.joins import skew_safe_join, lookup_nodes
from kerbstone.operators.trips import distinct_trips
from kerbstone.plans.reports.answers import BUILDING_TOKEN
from kerbstone.sinks.text import write_key_values, write_lines
from kerbstone.sources.lines import read_lines
from kerbstone.sources.tables import Tables
from kerbstone.workspace import new_scratch_path


def _read_current_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_elements(Tables(spark, data_dir).ways)


def _deduplicate_per_extract(df: DataFrame) -> DataFrame:
    return elements.first_per_key(df, ["id", "doc"], ["version"])


def _read_trip_starts(tables: Tables) -> DataFrame:
    return distinct_trips(tables.trips, "start_station_name")


def _read_element_tags(tables: Tables) -> DataFrame:
    return elements.explode_tags(
        get_latest_elements(tables.elements), "kind", "id"
    ).drop("pos")


def _read_way_tags(tables: Tables) -> DataFrame:
    return elements.explode_tags(get_latest_elements(tables.ways), "id").drop("pos")


def _way_node_counts(ways: DataFrame) -> DataFrame:
    return elements.with_node_count(ways).select(
        col("id").alias("way_id"), "node_count"
    )


def _count_trips_by_station_name(tables: Tables) -> DataFrame:
    return aggregates.count_by(
        _read_trip_starts(tables), "start_station_name", "trip_count"
    )


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracts as numbered lines of plain text."""
    return read_lines(spark, Tables(spark, data_dir).path("extract_lines"))


def sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines of the trip files as text to one directory, and read them back."""
    output_dir = new_scratch_path(spark, "lines")
    write_lines(Tables(spark, data_dir).trip_lines, "line", output_dir)
    return read_lines(spark, output_dir).select("line")


def sink_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip count per start station name as tab-separated lines, and read them back."""
    counts = _count_trips_by_station_name(Tables(spark, data_dir))
    output_dir = new_scratch_path(spark, "counts")
    write_key_values(counts, col("start_station_name"), col("trip_count"), output_dir)
    return read_lines(spark, output_dir).select("line")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each node's id and version, aliased to the column names used in reports."""
    nodes = get_latest_elements(Tables(spark, data_dir).nodes)
    return nodes.select(col("id").alias("node_id"), col("version").alias("updates"))


def project_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the role of every relation member, without reading the other member fields."""
    return get_latest_elements(Tables(spark, data_dir).relations).select(
        "id", explode("members.role").alias("role")
    )


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every tag of every way."""
    return _read_way_tags(Tables(spark, data_dir))


def explode_node_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every node reference of every way."""
    return elements.explode_node_refs(
        _read_current_ways(spark, data_dir), col("id").alias("way_id")
    ).drop("pos")


def filter_tag_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the street tags of all elements."""
    return elements.filter_tags(_read_element_tags(Tables(spark, data_dir)), STREET_KEY)


def filter_tag_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the speed-hump tags of all elements."""
    return elements.filter_tags(
        _read_element_tags(Tables(spark, data_dir)), HUMP_TAG.k, [HUMP_TAG.v]
    )


def filter_tag_value_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that mark a way as a minor highway."""
    return elements.filter_tags(
        _read_way_tags(Tables(spark, data_dir)), HIGHWAY_KEY, MINOR_HIGHWAY_TYPES
    )


def filter_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the document and line number of each building token in the raw extracts."""
    lines = Tables(spark, data_dir).extract_lines.filter(
        col("line").contains(BUILDING_TOKEN)
    )
    tokens = lines.select(
        "doc", "line_no", explode(text.tokenize_whitespace(col("line"))).alias("token")
    )
    return tokens.filter(col("token") == BUILDING_TOKEN)


def tag_precedes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each highway tag is preceded by a lift-gate tag."""
    highways = elements.filter_tags(
        elements.explode_tags(_read_current_ways(spark, data_dir), "id", "tags"),
        HIGHWAY_KEY,
    )
    return highways.select(
        "id",
        "v",
        tags.has_tag_before(LIFT_GATE_TAG, col("pos")).alias("after_lift_gate"),
    )


def join_tags_on_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minor highways that are also tagged as lift gates, with the count of matching tag pairs."""
    return elements.count_tag_pairs(
        _read_way_tags(Tables(spark, data_dir)),
        HIGHWAY_KEY,
        MINOR_HIGHWAY_TYPES,
        LIFT_GATE_TAG,
    )


def join_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every node reference to the latest version of its node, dropping dangling references."""
    tables = Tables(spark, data_dir)
    refs = elements.explode_node_refs(
        get_latest_elements(tables.ways), col("id").alias("way_id")
    )
    nodes = aggregates.collapse_by_key(tables.nodes, "id", "version").toDF(
        "node_id", "node_version"
    )
    return lookup_nodes(refs, nodes).select("way_id", *nodes.columns)


def join_tags_to_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tag whose value is a start station name to that station's trip count."""
    tables = Tables(spark, data_dir)
    joined = skew_safe_join(
        _read_element_tags(tables),
        _count_trips_by_station_name(tables).toDF("v", "trip_count"),
        "v",
    )
    return joined.select("kind", "id", "k", "v", "trip_count")


def join_tags_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose start station name matches a tag value."""
    tables = Tables(spark, data_dir)
    matched_trips = elements.filter_by_tag_value(
        _read_trip_starts(tables), "start_station_name", _read_element_tags(tables)
    )
    return matched_trips.select("trip_id", "start_station_name")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per start station name."""
    return _count_trips_by_station_name(Tables(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the node reference counts of each extract's ways."""
    ways = _deduplicate_per_extract(Tables(spark, data_dir).ways)
    return ways.groupBy("doc").agg(
        F.sum(tags.array_length("node_refs")).alias("node_refs")
    )


def count_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ways that are buildings and those that are not."""
    return aggregates.count_by(
        _read_current_ways(spark, data_dir),
        tags.has_key(BUILDING_KEY).alias("is_building"),
    )


def count_if_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lift-gate nodes of each extract, including zero counts."""
    nodes = _deduplicate_per_extract(Tables(spark, data_dir).nodes)
    return aggregates.count_if_by(
        nodes, "doc", tags.has_tag(LIFT_GATE_TAG), "lift_gates"
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of nodes per way."""
    return _way_node_counts(_read_current_ways(spark, data_dir)).agg(
        avg("node_count").alias("avg_nodes")
    )


def integer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of nodes per way as an integer."""
    return aggregates.integer_mean(
        _way_node_counts(_read_current_ways(spark, data_dir)), "node_count", "avg_nodes"
    )


def argmax_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the way with the highest version in each extract."""
    return aggregates.argmax_per_group(
        Tables(spark, data_dir).ways, "doc", "id", "version"
    )


def collapse_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version for each node id."""
    return aggregates.collapse_by_key(Tables(spark, data_dir).nodes, "id", "version")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs of start station name and description."""
    return (
        Tables(spark, data_dir)
        .trips.select("start_station_name", "start_station_description")
        .distinct()
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all ways by node count in descending order."""
    return ordering.sort_desc(
        _way_node_counts(_read_current_ways(spark, data_dir)), "node_count", "way_id"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten start station names with the most trips."""
    return ordering.top_k(
        _count_trips_by_station_name(Tables(spark, data_dir)),
        "trip_count",
        "start_station_name",
        10,
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 streets in alphabetical order with their address tag counts."""
    streets = elements.filter_tags(
        _read_element_tags(Tables(spark, data_dir)), STREET_KEY
    )
    return ordering.preview_rows(aggregates.count_by(streets, col("v").alias("street")))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the highways lexicographically by id, as in a key-value report."""
    return ordering.sort_by_key(
        _way_node_counts(
            _read_current_ways(spark, data_dir).filter(tags.has_key(HIGHWAY_KEY))
        ),
        "way_id",
    )


def split_on_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and empty space-separated tokens in each extract."""
    lines = Tables(spark, data_dir).extract_lines
    tokens = lines.select(
        "doc", explode(text.split_on_space(col("line"))).alias("token")
    )
    empty_tokens = count_if(col("token") == "").alias("empty_tokens")
    return tokens.groupBy("doc").agg(count("*").alias("tokens"), empty_tokens)


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word occurs in the raw extracts."""
    lines = Tables(spark, data_dir).extract_lines
    return aggregates.count_by(
        lines.select(explode(text.tokenize_whitespace(col("line"))).alias("token")),
        "token",
    )


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the node references of every way."""
    return _way_node_counts(_read_current_ways(spark, data_dir))


def format_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line text label for every way."""
    values = (
        col("id"),
        tags.array_length("node_refs"),
        tags.has_key(BUILDING_KEY),
        tags.first_tag_value(tags.NAME_KEY),
    )
    label = text.format_label("Way %s has %s nodes; building: %s; name: %s", *values)
    return _read_current_ways(spark, data_dir).select("id", label.alias("label"))


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each house number as an integer where possible."""
    house_numbers = elements.filter_tags(
        _read_element_tags(Tables(spark, data_dir)), "addr:housenumber"
    )
    return house_numbers.select(
        "kind", "id", "v", parsing.parse_int(col("v")).alias("number")
    )
