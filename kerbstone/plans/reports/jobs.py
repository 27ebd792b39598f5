"""Job definitions for the standard reports: their inputs and how their results are written or printed."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbstone.filesystem import published, rename
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    STREET_KEY,
)
from kerbstone.functions.text import format_label
from kerbstone.operators.ordering import preview_rows, sort_by_key
from kerbstone.parallelism import run_concurrently
from kerbstone.plans.reports import answers
from kerbstone.plans.reports.inputs import AuditSpec, AuditedInputs, ReportInputs
from kerbstone.sinks.text import key_value_line, write_lines
from kerbstone.workspace import materialize

log = logging.getLogger(__name__)

# Subdirectory for the malformed records a report skipped. Text readers ignore paths with a leading underscore.
SKIPPED_FOLDER = "_skipped"

# Templates for the key part of each output line.
MOST_UPDATED_LABEL = "Node with id %s has been updated most times. Numbers of updates: "
AVERAGE_NODES_LABEL = "The average number of nodes used to form the building ways is: "
LIFT_GATE_LABEL = "Number of ways of type highway=%s with the tag barrier=lift_gate: "


@dataclass(frozen=True)
class TextFormat:
    """Text output with one line per row: `label` formatted with the `key` column, a tab, then the `value` column.

    Lines are sorted by `key`. If `label` is None, only `value` is written.
    """

    value: str
    key: str | None = None
    label: str | None = "%s"

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write `df` as text to a new directory."""
        write_lines(
            sort_by_key(df, self.key) if self.key else df, self._line(), output_dir
        )

    def _line(self) -> Column:
        if self.label is None:
            return col(self.value)
        key = format_label(self.label, col(self.key)) if self.key else lit(self.label)
        return key_value_line(key, col(self.value))


@dataclass(frozen=True)
class Report:
    """A report definition. The result is written to a directory if `text` is set, and printed otherwise.

    `audit` specifies which malformed records are written alongside the text output.
    `preview` limits the number of rows printed for an unbounded result.
    """

    name: str
    answer: Callable[[ReportInputs], DataFrame]
    text: TextFormat | None = None
    audit: AuditSpec | None = None
    preview: int | None = None
    reads_trips: bool = False

    def write_text(self, df: DataFrame, inputs: ReportInputs, output_dir: str) -> None:
        """Write the report lines and any skipped records to a new directory within a staging area."""
        if not self.audit:
            self.text.write(df, output_dir)
            return
        observation = Observation()
        temp_dir = f"{output_dir}{SKIPPED_FOLDER}"
        skipped_df = inputs.skipped(self.audit.kind).observe(
            observation, count("*").alias("n")
        )
        run_concurrently(
            inputs.spark,
            lambda: self.text.write(df, output_dir),
            lambda: skipped_df.write.json(temp_dir),
        )
        rename(inputs.spark, temp_dir, f"{output_dir}/{SKIPPED_FOLDER}")
        log.info(
            "%s skipped %d malformed %s records",
            self.name,
            observation.get["n"],
            self.audit.kind,
        )

    def show(self, df: DataFrame) -> None:
        """Print the result. Rankings keep their order and fit within the default limit of 20 rows."""
        if self.preview:
            preview_rows(df, self.preview).show(self.preview, truncate=False)
        else:
            df.show(truncate=False)


BUILDING_COUNT = Report(
    "building_count",
    lambda inputs: answers.building_count(inputs.lines),
    text=TextFormat("n", label=answers.BUILDING_TOKEN),
)
BUILDING_TOKEN_SPLIT = Report(
    "building_token_split",
    lambda inputs: answers.building_token_split(inputs.lines),
    text=TextFormat("label", label=None),
)
ADDR_TAGS_PER_STREET = Report(
    "addr_tags_per_street",
    lambda inputs: answers.addr_tags_per_street(inputs.tags(STREET_KEY)),
    preview=20,
)
NODE_ADDR_TAGS_PER_STREET = Report(
    "node_addr_tags_per_street",
    lambda inputs: answers.node_addr_tags_per_street(inputs.elements("node")),
    text=TextFormat("n", key="street"),
    audit=AuditSpec("node", keys=[STREET_KEY]),
)
MOST_UPDATED_NODE = Report(
    "most_updated_node",
    lambda inputs: answers.most_updated_node(inputs.elements("node")),
)
MOST_UPDATED_NODE_PER_DOCUMENT = Report(
    "most_updated_node_per_document",
    lambda inputs: answers.most_updated_node_per_document(inputs.elements("node")),
    text=TextFormat("version", key="node_id", label=MOST_UPDATED_LABEL),
    audit=AuditSpec("node", ["id", "version"]),
)
TOP_HIGHWAYS_BY_NODES = Report(
    "top_highways_by_nodes",
    lambda inputs: answers.top_highways_by_nodes(inputs.elements("way", HIGHWAY_KEY)),
)
HIGHWAY_NODE_COUNTS = Report(
    "highway_node_counts",
    lambda inputs: answers.highway_node_counts(inputs.elements("way")),
    text=TextFormat("node_count", key="way_id"),
    audit=AuditSpec("way", ["id", "node_count"], [HIGHWAY_KEY]),
)
AVG_BUILDING_NODES = Report(
    "avg_building_nodes",
    lambda inputs: answers.avg_building_nodes(inputs.elements("way", BUILDING_KEY)),
)
AVG_BUILDING_NODES_TRUNCATED = Report(
    "avg_building_nodes_truncated",
    lambda inputs: answers.avg_building_nodes_truncated(inputs.elements("way")),
    text=TextFormat("avg_nodes", label=AVERAGE_NODES_LABEL),
    audit=AuditSpec("way", ["id", "node_count"], [BUILDING_KEY]),
)
LIFT_GATE_WAYS_BY_TYPE = Report(
    "lift_gate_ways_by_type",
    lambda inputs: answers.lift_gate_ways_by_type(inputs.elements("way")),
    preview=20,
)
LIFT_GATE_WAYS_BY_TYPE_ORDERED = Report(
    "lift_gate_ways_by_type_ordered",
    lambda inputs: answers.lift_gate_ways_by_type_ordered(inputs.elements("way")),
    text=TextFormat("n", key="highway_type", label=LIFT_GATE_LABEL),
    audit=AuditSpec("way", keys=[HIGHWAY_KEY, LIFT_GATE_TAG.k]),
)
TOP_WAYS_BY_HUMPS = Report(
    "top_ways_by_humps",
    lambda inputs: answers.top_ways_by_humps(
        inputs.elements("way", cut_kinds=["node", "way"]),
        inputs.elements("node", HUMP_TAG.k, cut_kinds=["node", "way"]),
    ),
)
TOP_BIKE_START_PLACES = Report(
    "top_bike_start_places",
    lambda inputs: answers.top_bike_start_places(
        inputs.tags(inputs.station_key), inputs.trips()
    ),
    reads_trips=True,
)
BIKE_STATIONS_IN_EXTRACT = Report(
    "bike_stations_in_extract",
    lambda inputs: answers.bike_stations_in_extract(
        inputs.tags(inputs.station_key), inputs.trips()
    ),
    preview=50,
    reads_trips=True,
)

REPORTS = {
    report.name: report
    for report in (
        BUILDING_COUNT,
        BUILDING_TOKEN_SPLIT,
        ADDR_TAGS_PER_STREET,
        NODE_ADDR_TAGS_PER_STREET,
        MOST_UPDATED_NODE,
        MOST_UPDATED_NODE_PER_DOCUMENT,
        TOP_HIGHWAYS_BY_NODES,
        HIGHWAY_NODE_COUNTS,
        AVG_BUILDING_NODES,
        AVG_BUILDING_NODES_TRUNCATED,
        LIFT_GATE_WAYS_BY_TYPE,
        LIFT_GATE_WAYS_BY_TYPE_ORDERED,
        TOP_WAYS_BY_HUMPS,
        TOP_BIKE_START_PLACES,
        BIKE_STATIONS_IN_EXTRACT,
    )
}


def run_report(
    spark: SparkSession,
    report: Report,
    extracts_path: str,
    trips_path: str | None = None,
    output: str | None = None,
    station_key: str | None = None,
) -> DataFrame:
    """Run one report and return its result. Reports with a text format are also written to `output`.

    `output` must not already exist and is published atomically.
    """
    inputs = ReportInputs(spark, extracts_path, trips_path, station_key)
    if report.text is None:
        return report.answer(inputs)
    if output is None:
        raise ValueError(f"{report.name} needs an output folder")
    with published(spark, output) as staging_dir:
        # The result is both written and returned, so materialize either it or its input to avoid reparsing.
        if report.audit:
            inputs = AuditedInputs(spark, extracts_path, report.audit)
        result_df = (
            report.answer(inputs)
            if report.audit
            else materialize(report.answer(inputs), report.name)
        )
        report.write_text(result_df, inputs, staging_dir)
    return result_df
