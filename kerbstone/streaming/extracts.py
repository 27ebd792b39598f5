"""Streaming jobs that process map extracts line by line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, size, when

from kerbstone.functions.text import tokenize_whitespace
from kerbstone.operators.aggregates import total
from kerbstone.plans.reports.answers import BUILDING_TOKEN
from kerbstone.sources.xml_cutting import OSM_END_TAG
from kerbstone.streaming.job import UpsertJob


class BuildingCounts(UpsertJob):
    """Count lines and raw building tokens per extract, and flag whether its end tag was seen (`file_closed`)."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "doc string, line_count bigint, buildings bigint, file_closed boolean"
        self._counts = self._table("counts", schema, ["doc"])

    def result(self) -> DataFrame:
        return self._counts.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        line = col("line")
        building_count = size(
            F.filter(tokenize_whitespace(line), lambda token: token == BUILDING_TOKEN)
        )
        return stream_df.groupBy("doc").agg(
            count("*").alias("line_count"),
            total(when(line.contains(BUILDING_TOKEN), building_count)).alias(
                "buildings"
            ),
            bool_or(line.contains(OSM_END_TAG)).alias("file_closed"),
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_id, changes_df)
