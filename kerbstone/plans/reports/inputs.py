"""Lazily parsed inputs for the standard reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, lit, struct, when

from kerbstone.functions.tags import has_key
from kerbstone.operators.elements import filter_tags, union_all, with_node_count
from kerbstone.sources.lines import read_lines, read_markup
from kerbstone.sources.trip_files import scan_trips
from kerbstone.sources.xml_cutting import (
    split_records,
    split_records_and_tags,
    may_contain_key,
)
from kerbstone.sources.xml_parsing import (
    is_parsed,
    parse_records,
    parse_tags,
    scan_tags,
)
from kerbstone.workspace import materialize


@dataclass(frozen=True)
class AuditSpec:
    """Input requirements of a report that lists the malformed records of `kind`.

    From well-formed records, the report needs `columns` and the tags whose key is in `keys`.
    If `keys` is non-empty, it needs only the records that have the first key.
    """

    kind: str
    columns: Sequence[str] = ()
    keys: Sequence[str] = ()


class ReportInputs:
    """Single-pass inputs: nothing is materialized, and irrelevant records are filtered out before parsing.

    `station_key` restricts station name matching to tags with that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: str,
        trips: str | None = None,
        station_key: str | None = None,
    ):
        self.spark = spark
        self.extracts_path = extracts
        self.trips_path = trips
        self.station_key = station_key

    @property
    def lines(self) -> DataFrame:
        """The extracts as plain text lines."""
        return read_lines(self.spark, self.extracts_path)

    @cached_property
    def _markup(self) -> DataFrame:
        return read_markup(self.spark, self.extracts_path)

    def tags(self, key: str | None) -> DataFrame:
        """Return the tags with `key`, or all tags if `key` is None."""
        return scan_tags(self._markup, key).select("k", "v")

    def records(
        self, kind: str, key: str | None = None, cut_kinds: Sequence[str] = ()
    ) -> DataFrame:
        """Return the records of `kind`, including malformed ones. Records without a `key` tag may be omitted.

        Within a query, calls with the same `cut_kinds` share one file scan and one shuffle.
        """
        records = split_records(self._markup, cut_kinds or [kind])
        return _parse_elements(
            records.filter((col("kind") == kind) & may_contain_key(key))
        )

    def elements(
        self, kind: str, key: str | None = None, cut_kinds: Sequence[str] = ()
    ) -> DataFrame:
        """Return only the well-formed rows of `records`."""
        return self.records(kind, key, cut_kinds).filter(is_parsed())

    def skipped(self, kind: str) -> DataFrame:
        """Return `(doc, xml_text)` for the malformed records of `kind`."""
        return (
            self.records(kind)
            .filter(~is_parsed())
            .select("doc", col("malformed_text").alias("xml_text"))
        )

    def trips(self) -> DataFrame:
        """Return the start station name and description of every trip."""
        if self.trips_path is None:
            raise ValueError("this report needs the path of the trip files")
        lines = read_lines(self.spark, self.trips_path)
        return scan_trips(
            lines, "start_station_name string, start_station_description string"
        )


class AuditedInputs(ReportInputs):
    """Inputs for one audited report. A single pass materializes only its required data and the malformed records."""

    def __init__(self, spark: SparkSession, extracts: str, audit: AuditSpec):
        super().__init__(spark, extracts)
        records = super().records(audit.kind)
        columns = ["doc", "parsed_kind", "malformed_text", *audit.columns]
        if audit.keys:
            tags = F.filter("tags", lambda tag: tag["k"].isin(*audit.keys)).alias(
                "tags"
            )
            # The generator blocks predicate pushdown, which would extract the tags a second time.
            records = records.select(inline_outer(array(struct(*columns, tags))))
            records = records.filter(~is_parsed() | has_key(audit.keys[0]))
            columns = [*columns, "tags"]
        self._records = materialize(records.select(*columns), audit.kind)

    def records(
        self, kind: str, key: str | None = None, cut_kinds: Sequence[str] = ()
    ) -> DataFrame:
        return self._records


class StagedInputs(ReportInputs):
    """Thread-safe inputs shared by multiple reports. Files are split, parsed and materialized once, on first access."""

    def __init__(
        self,
        spark: SparkSession,
        extracts: str,
        trips: str | None = None,
        station_key: str | None = None,
    ):
        super().__init__(spark, extracts, trips, station_key)
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def tags(self, key: str | None) -> DataFrame:
        tags = self.records("tag").select("k", "v")
        return tags if key is None else filter_tags(tags, key)

    def records(
        self, kind: str, key: str | None = None, cut_kinds: Sequence[str] = ()
    ) -> DataFrame:
        return self._staged("extracts", self._records_and_tags).filter(
            col("kind") == kind
        )

    def trips(self) -> DataFrame:
        return self._staged("trips", super().trips)

    def _records_and_tags(self) -> DataFrame:
        records, tags = split_records_and_tags(self._markup, ["node", "way"])
        return union_all(
            _parse_elements(records),
            parse_tags(tags).select(lit("tag").alias("kind"), "k", "v"),
        )

    def _staged(self, name: str, parse_fn: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._tables:
                self._tables[name] = materialize(parse_fn(), name)
            return self._tables[name]


def _parse_elements(records: DataFrame) -> DataFrame:
    malformed_text = when(~is_parsed(), col("xml_text")).alias("malformed_text")
    columns = [
        "doc",
        "kind",
        "parsed_kind",
        "id",
        "version",
        "node_refs",
        "tags",
        malformed_text,
    ]
    return with_node_count(parse_records(records).select(*columns))
