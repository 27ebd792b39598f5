"""Node and way tables updated incrementally from the edit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbstone import schemas
from kerbstone.operators.edits import (
    ELEMENT_KEY,
    is_deletion,
    filter_superseding_edits,
    get_latest_edits,
)
from kerbstone.operators.elements import union_elements, get_latest_elements
from kerbstone.sinks.tables import KeyedTable
from kerbstone.workspace import materialize

_SCHEMA = f"kind string, {schemas.NODES}, node_refs array<bigint>, edit_id bigint, deleted boolean"
_STATE_COLUMNS = ("edited_at", "changeset", "uid", "lat", "lon", "node_refs", "tags")


class StoredMap:
    """The current nodes and ways, persisted in one directory.

    Both are updated in one atomic commit, so an interrupted update leaves either the old map or the new one.
    A deleted element leaves a tombstone with its version, so that a late-arriving older edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._elements = KeyedTable(spark, path, _SCHEMA, ELEMENT_KEY)

    def start_from(self, nodes: DataFrame, ways: DataFrame) -> None:
        """Initialize the map with the latest elements from the extracts. No-op if the map already exists."""
        latest_df = union_elements(
            get_latest_elements(nodes), get_latest_elements(ways)
        )
        self._elements.replace(
            0,
            latest_df.withColumns(
                {"edit_id": lit(None).cast("bigint"), "deleted": lit(False)}
            ),
        )

    def apply(self, edits: DataFrame) -> None:
        """Upsert or delete each element whose latest edit is newer than the stored row."""
        null_doc = lit(None).cast("string").alias("doc")
        latest_df = materialize(
            get_latest_edits(
                edits, *_STATE_COLUMNS, null_doc, is_deletion().alias("deleted")
            ),
            "edits",
        )
        updates_df = filter_superseding_edits(
            latest_df,
            self._elements.rows_for(latest_df).select(
                *ELEMENT_KEY, "version", "edit_id"
            ),
        )
        self._elements.upsert(
            self._elements.last_commit() + 1, updates_df.drop("stored")
        )

    def table(self, kind: str) -> DataFrame:
        """Return the non-deleted nodes or ways. `edit_id` identifies a row's source edit, and `doc` its source extract."""
        active_df = self._elements.read().filter(
            (col("kind") == kind) & ~col("deleted")
        )
        return active_df.select(*schemas.ELEMENT_COLUMNS[kind], "edit_id")
