"""Streaming jobs for the map edit stream, which can contain out-of-order versions and duplicate messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from kerbstone import schemas
from kerbstone.functions.tags import STREET_KEY, get_tag_values
from kerbstone.functions.times import to_micros, epoch_period_index
from kerbstone.operators.aggregates import count_by, sum_columns
from kerbstone.operators.edits import (
    ELEMENT_KEY,
    is_deletion,
    filter_superseding_edits,
    get_latest_edits,
)
from kerbstone.operators.elements import union_elements, get_latest_elements, union_all
from kerbstone.streaming.job import UpsertJob
from kerbstone.workspace import cached


class LatestElements(UpsertJob):
    """Track each element's latest edit, including deletions, and its distinct version count (`versions_seen`).

    The latest edit has the highest version, with ties broken by highest `edit_id`, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "kind string, id bigint, version bigint, edit_id bigint, deleted boolean, "
            f"tags {schemas.TAGS}, versions_seen bigint"
        )
        self._elements = self._table("elements", schema, ELEMENT_KEY)

    def result(self) -> DataFrame:
        return self._elements.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        # Count deduplicated versions instead of collecting a set, so each element's aggregation state has a fixed size.
        versions_df = stream_df.select(*ELEMENT_KEY, "version").dropDuplicates()
        edit = struct("version", "edit_id", is_deletion().alias("deleted"), "tags")
        edits_df = stream_df.select(*ELEMENT_KEY, edit.alias("edit"))
        return (
            union_all(edits_df, versions_df)
            .groupBy(*ELEMENT_KEY)
            .agg(F.max("edit").alias("latest"), count("version").alias("versions_seen"))
            .select(*ELEMENT_KEY, "latest.*", "versions_seen")
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._elements.upsert(batch_id, changes_df)


class StreetAddressCounts(UpsertJob):
    """Count `addr:street` tags per street in the initial snapshot (`n_before`) and after edits so far (`n_after`).

    Each element's streets are also stored, so an edit can retract the element's previous
    contribution to the counts. Commit 0 of both tables holds the initial snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, nodes: DataFrame, ways: DataFrame
    ):
        super().__init__(spark, folder)
        schema = "id bigint, kind string, version bigint, edit_id bigint, streets array<string>"
        self._elements = self._table("elements", schema, ELEMENT_KEY)
        self._counts = self._table(
            "counts", "street string, n_before bigint, n_after bigint", ["street"]
        )
        streets = array_compact(get_tag_values(STREET_KEY)).alias("streets")
        self._elements.replace(
            0, get_latest_elements(union_elements(nodes, ways), "version", streets)
        )
        counts_df = count_by(
            self._elements.read().select(explode("streets").alias("street")),
            "street",
            "n_before",
        )
        self._counts.replace(0, counts_df.withColumn("n_after", col("n_before")))

    def result(self) -> DataFrame:
        return self._counts.read().filter("n_before > 0 OR n_after > 0")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        streets = when(~is_deletion(), array_compact(get_tag_values(STREET_KEY)))
        return stream_df.select(
            *ELEMENT_KEY, "version", "edit_id", streets.alias("streets")
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        commit_id = batch_id + 1
        stored_df = self._elements.rows_for(changes_df, before=commit_id)
        with cached(
            filter_superseding_edits(get_latest_edits(changes_df, "streets"), stored_df)
        ) as edits_df:
            self._counts.upsert(
                commit_id,
                self._moved_counts(edits_df, self._counts.read(before=commit_id)),
            )
            self._elements.upsert(commit_id, edits_df.drop("stored"))

    @staticmethod
    def _moved_counts(edits_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Return updated counts for the streets where `edits_df` adds or removes an address."""
        streets_by_sign = create_map(
            lit(1), col("streets"), lit(-1), col("stored.streets")
        )
        deltas_df = (
            edits_df.select(explode(streets_by_sign).alias("sign", "streets"))
            .select("sign", explode("streets").alias("street"))
            .groupBy("street")
            .agg(F.sum("sign").alias("delta"))
        )
        joined_df = deltas_df.join(counts_df, "street", "left").fillna(0)
        return joined_df.select(
            "street", "n_before", (col("n_after") + col("delta")).alias("n_after")
        )


class EditSessions(UpsertJob):
    """Sessionize each editor's edits, starting a new session after inactivity longer than `gap`.

    New edits are pre-aggregated into time buckets of length `gap`, so a bucket never spans two sessions.
    Buckets are merged only with nearby stored sessions, so a batch never rewrites an editor's full
    history. A session merged into an earlier-starting one remains as a tombstone with zero edits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        schema = "uid bigint, session_start timestamp, session_end timestamp, edits bigint, creates bigint, deletes bigint"
        self._sessions = self._table("sessions", schema, ["uid", "session_start"])

    def result(self) -> DataFrame:
        return self._sessions.read().filter("edits > 0")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        user_edits_df = stream_df.select(
            "edit_id", "uid", "edited_at", "change_type"
        ).dropna(subset="uid")
        return user_edits_df.dropDuplicates(["edit_id"])

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        buckets_df = changes_df.groupBy(
            "uid", epoch_period_index("edited_at", self._gap).alias("slot")
        ).agg(
            F.min("edited_at").alias("session_start"),
            F.max("edited_at").alias("session_end"),
            count("*").alias("edits"),
            count_if(col("change_type") == "create").alias("creates"),
            count_if(is_deletion()).alias("deletes"),
        )
        stored_df = self._sessions.read(before=batch_id).filter("edits > 0")
        bucket_range = sequence(
            epoch_period_index("session_start", self._gap) - 1,
            epoch_period_index("session_end", self._gap) + 1,
        )
        nearby_df = stored_df.withColumn("slot", explode(bucket_range)).join(
            buckets_df, ["uid", "slot"], "left_semi"
        )
        nearby_df = (
            nearby_df.drop("slot")
            .distinct()
            .withColumn("stored_start", col("session_start"))
        )

        merged_df = self._merged(union_all(buckets_df, nearby_df))
        starts_df = merged_df.withColumn(
            "start", explode(array_union(array("session_start"), "stored_starts"))
        )
        edit_count = when(col("start") == col("session_start"), col("edits")).otherwise(
            0
        )
        updates_df = starts_df.withColumns(
            {"session_start": col("start"), "edits": edit_count}
        )
        self._sessions.upsert(batch_id, updates_df.select(stored_df.columns))

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("uid").orderBy("session_start", "stored_start")
        latest_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("session_start") - unix_micros(latest_end)
        return (
            intervals_df.withColumn("after_break", idle_micros > to_micros(self._gap))
            .withColumn(
                "session",
                count_if("after_break").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy("uid", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sum_columns("edits", "creates", "deletes"),
                collect_list("stored_start").alias("stored_starts"),
            )
        )
