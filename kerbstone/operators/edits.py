"""Select the edits to apply. Precedence is by version, not timestamp, so edits may be duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from kerbstone.operators.elements import first_per_key

ELEMENT_KEY = ("id", "kind")


def is_deletion() -> Column:
    """Return whether an edit deletes its element. Every other change type upserts the whole element."""
    return col("change_type") == "delete"


def get_latest_edits(edits: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest edit of each node and way, by `version` and then `edit_id`, with `columns`."""
    order_by = [desc("version"), desc("edit_id")]
    node_and_way_edits = edits.filter(col("kind").isin("node", "way"))
    return first_per_key(
        node_and_way_edits, ELEMENT_KEY, order_by, "version", "edit_id", *columns
    )


def filter_superseding_edits(latest_edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the `latest_edits` that supersede their element's row in `stored`, adding that row as the struct `stored`.

    A higher version always supersedes. At an equal version, an edit supersedes a row with a lower
    `edit_id`, but not a row loaded from an extract, whose `edit_id` is null.
    """
    existing = stored.select(*ELEMENT_KEY, struct(*stored.columns).alias("stored"))
    version = col("version")
    stored_version = col("stored.version")
    is_later_same_version = (version == stored_version) & (
        col("edit_id") > col("stored.edit_id")
    )
    supersedes = (
        stored_version.isNull() | (version > stored_version) | is_later_same_version
    )
    return latest_edits.join(existing, list(ELEMENT_KEY), "left").filter(supersedes)
