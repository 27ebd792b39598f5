"""Read the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone import schemas
from kerbstone.filesystem import is_file
from kerbstone.operators.elements import union_elements
from kerbstone.operators.joins import skew_safe_join

TABLE_SCHEMAS = {
    "extract_lines": schemas.LINES,
    "trip_lines": schemas.LINES,
    "xml_records": schemas.XML_RECORDS,
    "map_nodes": schemas.NODES,
    "map_ways": schemas.WAYS,
    "map_relations": schemas.RELATIONS,
    "map_edits": schemas.EDITS,
    "bike_stations": schemas.STATIONS,
    "bike_trips": schemas.TRIPS,
    "survey_nodes": schemas.NODES,
    "survey_ways": schemas.WAYS,
    "survey_relations": schemas.RELATIONS,
}


@dataclass(frozen=True)
class Tables:
    """A catalog of the tables in a folder, each stored as a file or subfolder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of `table`."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read `table` as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def with_traffic_rules(self, kind: str) -> DataFrame:
        """Return the map table for `kind` with the survey elements upserted by id."""
        survey_elements = self.read(f"survey_{kind}s")
        return skew_safe_join(
            self.read(f"map_{kind}s"), survey_elements.select("id"), "id", "left_anti"
        ).unionByName(survey_elements)

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read `table` as a stream of its existing and newly arriving files."""
        path = self.path(table)
        if is_file(self.spark, path):
            # The file stream source requires a folder or glob, so use a glob that matches only this file.
            path = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @property
    def extract_lines(self) -> DataFrame:
        return self.read("extract_lines")

    @property
    def trip_lines(self) -> DataFrame:
        return self.read("trip_lines")

    @property
    def xml_records(self) -> DataFrame:
        return self.read("xml_records")

    @property
    def nodes(self) -> DataFrame:
        return self.read("map_nodes")

    @property
    def ways(self) -> DataFrame:
        return self.read("map_ways")

    @property
    def relations(self) -> DataFrame:
        return self.read("map_relations")

    @property
    def elements(self) -> DataFrame:
        """The union of nodes, ways and relations, distinguished by the `kind` column."""
        return union_elements(self.nodes, self.ways, self.relations)

    @property
    def edits(self) -> DataFrame:
        return self.read("map_edits")

    @property
    def stations(self) -> DataFrame:
        return self.read("bike_stations")

    @property
    def trips(self) -> DataFrame:
        return self.read("bike_trips")
