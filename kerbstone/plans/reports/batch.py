"""Resumable batch execution of multiple reports over the same input files."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from kerbstone.filesystem import list_names, published, read_text_file, write_text_file
from kerbstone.operators.elements import union_all
from kerbstone.parallelism import run_concurrently
from kerbstone.plans.reports.inputs import StagedInputs
from kerbstone.plans.reports.jobs import REPORTS, Report
from kerbstone.workspace import write_table

_MANIFEST_FILE = "inputs.json"


def run_reports(
    spark: SparkSession,
    extracts_path: str,
    trips_path: str | None,
    output: str,
    report_names: Sequence[str] = tuple(REPORTS),
    station_key: str | None = None,
) -> DataFrame:
    """Write each named report to `<output>/<name>` and return `(job, row_count)` for all of them.

    A report's directory contains `rows` (Parquet) and, if it has a text format, `text`. Each directory
    is published atomically, so a rerun skips completed reports and runs the rest. Raises `ValueError`
    if an existing report's `inputs.json` manifest shows it was built from different files or options.

    The XML is split and parsed once for all reports. A failing report does not stop the others;
    failures are raised together at the end as an `ExceptionGroup`.
    """
    reports = [REPORTS[name] for name in dict.fromkeys(report_names)]
    completed = list_names(spark, output)
    inputs = StagedInputs(spark, extracts_path, trips_path, station_key)
    manifests = _build_manifests(reports, inputs)
    existing = [name for name in manifests if name in completed]
    if stale := [
        name
        for name in existing
        if read_text_file(spark, f"{output}/{name}/{_MANIFEST_FILE}") != manifests[name]
    ]:
        raise ValueError(
            f"{output} holds {', '.join(stale)} from other files or options; use another folder"
        )
    pending = [report for report in reports if report.name not in completed]
    errors = run_concurrently(
        spark,
        *(
            partial(_try_write_report, r, inputs, manifests[r.name], output)
            for r in pending
        ),
    )
    failures = {
        report.name: error
        for report, error in zip(pending, errors, strict=True)
        if error
    }
    if failures:
        raise ExceptionGroup(
            f"reports failed: {', '.join(failures)}", list(failures.values())
        )
    return union_all(
        *(_count_report_rows(spark, output, report.name) for report in reports)
    )


def _build_manifests(reports: Sequence[Report], inputs: StagedInputs) -> dict[str, str]:
    """Map each report name to a JSON manifest of the inputs and options that determine its result."""
    extracts, trips = {
        "extracts": _fingerprint_files(inputs.spark, inputs.extracts_path)
    }, {}
    if inputs.trips_path and any(report.reads_trips for report in reports):
        trips = {
            "trips": _fingerprint_files(inputs.spark, inputs.trips_path),
            "station_key": inputs.station_key,
        }
    return {
        report.name: json.dumps(extracts | trips if report.reads_trips else extracts)
        for report in reports
    }


def _fingerprint_files(spark: SparkSession, path: str) -> dict:
    """Return the path and a hash of its files' names, sizes and modification times.

    A missing path is tolerated here so that only the reports that read it fail.
    """
    try:
        files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    except AnalysisException:
        return {"path": path}
    return {
        "path": path,
        "files": files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0],
    }


def _try_write_report(
    report: Report, inputs: StagedInputs, origin: str, output: str
) -> Exception | None:
    try:
        with published(inputs.spark, f"{output}/{report.name}") as staging_dir:
            result_df = write_table(report.answer(inputs), f"{staging_dir}/rows")
            write_text_file(inputs.spark, f"{staging_dir}/{_MANIFEST_FILE}", origin)
            if report.text:
                report.write_text(result_df, inputs, f"{staging_dir}/text")
    except Exception as error:
        return error
    return None


def _count_report_rows(spark: SparkSession, output: str, name: str) -> DataFrame:
    report_df = spark.read.schema(StructType()).parquet(f"{output}/{name}/rows")
    return report_df.agg(lit(name).alias("job"), count("*").alias("row_count"))
