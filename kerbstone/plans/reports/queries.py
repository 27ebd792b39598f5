"""Standard report queries over the line tables in a data directory. Output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.reports import jobs
from kerbstone.plans.reports.batch import run_reports
from kerbstone.sources.tables import Tables
from kerbstone.workspace import new_scratch_path


def _get_report_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    tables = Tables(spark, data_dir)
    return (
        tables.path("extract_lines"),
        tables.path("trip_lines"),
        new_scratch_path(spark, "report"),
    )


def _run_report(report: jobs.Report, spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_report(spark, report, *_get_report_paths(spark, data_dir))


def building_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings from the raw text of the extracts."""
    return _run_report(jobs.BUILDING_COUNT, spark, data_dir)


def building_token_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the building tokens and all other tokens in the extracts."""
    return _run_report(jobs.BUILDING_TOKEN_SPLIT, spark, data_dir)


def addr_tags_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address tags per street across all element kinds."""
    return _run_report(jobs.ADDR_TAGS_PER_STREET, spark, data_dir)


def node_addr_tags_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address tags per street, for nodes only."""
    return _run_report(jobs.NODE_ADDR_TAGS_PER_STREET, spark, data_dir)


def most_updated_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the node with the highest version."""
    return _run_report(jobs.MOST_UPDATED_NODE, spark, data_dir)


def most_updated_node_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the node with the highest version in each extract."""
    return _run_report(jobs.MOST_UPDATED_NODE_PER_DOCUMENT, spark, data_dir)


def top_highways_by_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 highways with the most nodes."""
    return _run_report(jobs.TOP_HIGHWAYS_BY_NODES, spark, data_dir)


def highway_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes of every highway."""
    return _run_report(jobs.HIGHWAY_NODE_COUNTS, spark, data_dir)


def avg_building_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of nodes per building way."""
    return _run_report(jobs.AVG_BUILDING_NODES, spark, data_dir)


def avg_building_nodes_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of nodes per building way, truncated to an integer."""
    return _run_report(jobs.AVG_BUILDING_NODES_TRUNCATED, spark, data_dir)


def lift_gate_ways_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ways tagged as lift gates, for four highway types."""
    return _run_report(jobs.LIFT_GATE_WAYS_BY_TYPE, spark, data_dir)


def lift_gate_ways_by_type_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ways whose lift-gate tag precedes their highway tag, for four highway types."""
    return _run_report(jobs.LIFT_GATE_WAYS_BY_TYPE_ORDERED, spark, data_dir)


def top_ways_by_humps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 ways with the most references to speed humps."""
    return _run_report(jobs.TOP_WAYS_BY_HUMPS, spark, data_dir)


def top_bike_start_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10 mapped places where the most bike trips start."""
    return _run_report(jobs.TOP_BIKE_START_PLACES, spark, data_dir)


def bike_stations_in_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bike stations whose name matches a tag value, with their descriptions."""
    return _run_report(jobs.BIKE_STATIONS_IN_EXTRACT, spark, data_dir)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write all standard reports, and return the row count of each."""
    return run_reports(spark, *_get_report_paths(spark, data_dir))
