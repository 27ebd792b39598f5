"""Ingestion of XML extracts into map tables, with a quarantine for invalid records and an audit ledger."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    split_part,
    when,
)

from kerbstone import schemas
from kerbstone.filesystem import exists, list_names
from kerbstone.functions.tags import array_length
from kerbstone.operators.aggregates import total
from kerbstone.operators.joins import skew_safe_join
from kerbstone.sinks.tables import write_tables
from kerbstone.sources.xml_cutting import find_complete_files, split_records
from kerbstone.sources.xml_parsing import select_elements, is_parsed, parse_records
from kerbstone.workspace import materialize, read_parquet_folders

_TABLE_SCHEMAS = {
    "nodes": schemas.NODES,
    "ways": schemas.WAYS,
    "relations": schemas.RELATIONS,
    "quarantine": "doc string, kind string, reason string, xml_text string",
    "ledger": (
        "doc string, kind string, loaded bigint, malformed bigint, bad_id bigint, tag_count bigint, "
        "ref_count bigint, max_version bigint, file_closed boolean"
    ),
}


@dataclass(frozen=True)
class ExtractWarehouse:
    """The `nodes`, `ways`, `relations`, `quarantine` and `ledger` tables, stored under one folder.

    Each load atomically commits its rows for all five tables by renaming a single subfolder. An interrupted
    load therefore leaves no visible data, and the ledger always reflects which files are loaded. A load
    that re-ingests a file records that file's earlier load in `replaced`. Concurrent loads are not supported.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Return all loaded rows of the named table."""
        return self._with_loads(name).drop("load")

    def _with_loads(self, name: str) -> DataFrame:
        load_paths = [
            f"{self.folder}/{load_name}"
            for load_name in list_names(self.spark, self.folder)
        ]
        rows = read_parquet_folders(
            self.spark, [f"{path}/{name}" for path in load_paths], _TABLE_SCHEMAS[name]
        )
        rows = rows.withColumn(
            "load", split_part("_metadata.file_path", lit("/"), lit(-3))
        )
        replaced_paths = [
            f"{path}/replaced"
            for path in load_paths
            if exists(self.spark, f"{path}/replaced")
        ]
        if not replaced_paths:
            return rows
        replaced = read_parquet_folders(
            self.spark, replaced_paths, "doc string, load string"
        )
        return skew_safe_join(rows, replaced, replaced.columns, "left_anti").select(
            *rows.columns
        )

    def load(self, lines: DataFrame) -> None:
        """Load the files in `lines` whose `doc` is not yet in the ledger, and reload truncated files that have grown.

        A record is quarantined as `malformed` if it is not well-formed, or as `bad_id` if it has no
        integer id. Any other unparseable attribute is loaded as null.
        """
        existing_ledger = self._with_loads("ledger")
        if list_names(self.spark, self.folder):
            lines = skew_safe_join(
                lines,
                existing_ledger.filter("file_closed").select("doc"),
                "doc",
                "left_anti",
            )
        reason = when(~is_parsed(), "malformed").when(isnull("id"), "bad_id")
        rejected_text = when(reason.isNotNull(), col("xml_text"))
        parsed = parse_records(split_records(lines)).withColumns(
            {"reason": reason, "xml_text": rejected_text}
        )
        records = materialize(parsed, "records")
        ledger, output_tables = _build_ledger(records, lines), {}
        if not (truncated := existing_ledger.filter("NOT file_closed")).isEmpty():
            changed_files = materialize(
                ledger.subtract(truncated.drop("load")).select("doc").distinct(),
                "changed-files",
            )
            records, ledger = (
                skew_safe_join(df, changed_files, "doc", "left_semi")
                for df in (records, ledger)
            )
            output_tables["replaced"] = (
                truncated.join(changed_files, "doc").select("doc", "load").distinct()
            )
        if records.isEmpty():
            return
        output_tables |= {
            **{
                f"{kind}s": select_elements(records.filter(isnull("reason")), kind)
                for kind in schemas.ELEMENT_KINDS
            },
            "quarantine": records.filter(isnotnull("reason")).select(
                "doc", "kind", "reason", "xml_text"
            ),
            "ledger": ledger,
        }
        write_tables(
            self.spark, output_tables, f"{self.folder}/load-{uuid.uuid4().hex}"
        )


def _build_ledger(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute load statistics per file and element kind, and flag whether each file was complete."""
    is_loaded = isnull("reason")
    counts = records.groupBy("doc", "kind").agg(
        count_if(is_loaded).alias("loaded"),
        count_if(col("reason") == "malformed").alias("malformed"),
        count_if(col("reason") == "bad_id").alias("bad_id"),
        total(when(is_loaded, array_length("tags"))).alias("tag_count"),
        total(
            when(is_loaded, array_length("node_refs") + array_length("members"))
        ).alias("ref_count"),
        F.max(when(is_loaded, col("version"))).alias("max_version"),
    )
    complete_files = find_complete_files(lines).withColumn("file_closed", lit(True))
    return counts.join(complete_files, "doc", "left").fillna({"file_closed": False})
