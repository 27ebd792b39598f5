"""Splitting of oversized or single-line extracts into line-delimited files that other tools can read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, struct, when

from kerbstone.filesystem import published
from kerbstone.parallelism import run_concurrently
from kerbstone.sinks.xml import write_markup
from kerbstone.sources.xml_cutting import split_numbered_records
from kerbstone.sources.xml_parsing import is_well_formed_xml
from kerbstone.workspace import materialize

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def split_extracts(
    markup: DataFrame, folder: str, files: int | None = None
) -> DataFrame:
    """Split extracts, as returned by `read_markup`, into records and write them to a new `folder`.

    Well-formed records go to `extracts`, as XML `files` with one record per line; line breaks within a
    record are replaced with spaces. Malformed records go to the Parquet table `quarantine`. Returns every
    record as `(doc, record_no, kind, xml_text, status)`, where `status` is `written` or `quarantined`.
    """
    spark = markup.sparkSession
    with published(spark, folder) as staging_dir:
        status = when(is_well_formed_xml(), "written").otherwise("quarantined")
        records = _materialize_by_status(
            split_numbered_records(markup).withColumn("status", status)
        )
        single_line_xml = regexp_replace("xml_text", r"\r\n?|\n", " ").alias("markup")
        valid_records = records.filter("status = 'written'").select(
            "kind", struct("doc", "record_no").alias("id"), single_line_xml
        )
        run_concurrently(
            spark,
            lambda: write_markup(valid_records, f"{staging_dir}/extracts", files),
            lambda: records.filter("status = 'quarantined'")
            .drop("status")
            .write.parquet(f"{staging_dir}/quarantine"),
        )
    return records


def _materialize_by_status(records: DataFrame) -> DataFrame:
    """Materialize the records partitioned by status, so that each output reads only its own partition."""
    conf = records.sparkSession.conf
    original_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
    # Allow more concurrent writers than there are statuses; otherwise each task sorts all its records by status.
    conf.set(_MAX_FILE_WRITERS_CONF, 3)
    try:
        return materialize(records, "records", partition_by="status")
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)
