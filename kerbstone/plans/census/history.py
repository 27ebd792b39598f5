"""Map edit history: update counts, freshness, reverts and tag changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
    year,
)

from kerbstone.functions.tags import format_tags
from kerbstone.functions.times import utc_date
from kerbstone.operators.edits import ELEMENT_KEY, is_deletion
from kerbstone.operators.elements import first_per_key, union_all
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.ordering import with_previous_row
from kerbstone.workspace import materialize


def most_updated_objects(elements: DataFrame) -> DataFrame:
    """Return the elements of any kind with the highest version in each extract, including ties.

    `overall` flags those with the highest version across all extracts.
    """
    max_versions = materialize(
        elements.groupBy("doc").agg(F.max("version").alias("version")), "top-versions"
    )
    at_max_version = skew_safe_join(elements, max_versions, ["doc", "version"])
    most_updated = at_max_version.select(
        "doc", "kind", "id", "version", format_tags().alias("tags")
    ).distinct()
    return most_updated.withColumn(
        "overall", col("version") == max_versions.agg(F.max("version")).scalar()
    )


def extract_freshness(elements: DataFrame) -> DataFrame:
    """Count elements, updates, editors and changesets, rolled up by extract and UTC year.

    Subtotals have a null `edit_year`; the grand total also has a null `doc`. Rows without `edited_at` are dropped.
    """
    upload_key = ("doc", "edit_year", "uid", "changeset")
    dated_elements = elements.dropna(subset="edited_at").withColumn(
        "edit_year", year(utc_date("edited_at"))
    )
    # Pre-aggregate by upload, because the rollup and distinct counts expand each input row nine times.
    uploads = (
        dated_elements.select("id", "kind", "version", *upload_key)
        .distinct()
        .groupBy(*upload_key)
        .agg(
            count("*").alias("n"),
            count_if(col("version") > 1).alias("updates"),
            F.max("version").alias("top"),
        )
    )
    return uploads.rollup("doc", "edit_year").agg(
        F.sum("n").alias("elements"),
        F.sum("updates").alias("updated"),
        F.max("top").alias("max_version"),
        count_distinct("uid").alias("editors"),
        count_distinct("changeset").alias("changesets"),
    )


def edit_wars(edits: DataFrame) -> DataFrame:
    """Return `(kind, id, versions, reverts, editors)` for elements that were reverted at least once.

    An element's state consists of whether it exists, its coordinates or node references, and its tags
    (ignoring order). A revert is a change to a state already seen at a lower version in the feed.
    """
    content = struct("lat", "lon", "node_refs", sort_array("tags").alias("tags"))
    state = struct(when(~is_deletion(), content)).alias("state")
    versions = first_per_key(
        edits, [*ELEMENT_KEY, "version"], [desc("edit_id")], state, "uid"
    )
    state_change_count = count_if(~equal_null("state", "previous.state"))
    return (
        with_previous_row(versions, ELEMENT_KEY, "version", "state")
        .groupBy("kind", "id")
        .agg(
            count("*").alias("versions"),
            (state_change_count - count_distinct("state")).alias("reverts"),
            count_distinct("uid").alias("editors"),
        )
        .filter("reverts > 0")
    )


def tag_change_history(elements: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per tag key `added`, `removed` or `changed` in a node or way version, with `old_v` and `new_v`.

    Each version in the extracts or edits is diffed against the previous known version. The earliest is
    diffed against an empty tag set if it is version 1, and skipped otherwise. Conflicting records for a
    version are resolved by highest `edit_id`, then lowest `doc`.
    """
    non_null_tags = F.filter(
        "tags", lambda tag: tag["k"].isNotNull() & tag["v"].isNotNull()
    )
    versions = first_per_key(
        union_all(elements, edits).filter(
            col("kind").isin("node", "way") & isnotnull("version")
        ),
        [*ELEMENT_KEY, "version"],
        [desc_nulls_last("edit_id"), "doc"],
        when(is_deletion(), array()).otherwise(non_null_tags).alias("tags"),
    )
    version_pairs = with_previous_row(versions, ELEMENT_KEY, "version", "tags").filter(
        "previous IS NOT NULL OR version = 1"
    )
    tag_keys = array_union("tags.k", coalesce("previous.tags.k", array()))
    value_pairs = version_pairs.withColumn("k", explode(tag_keys)).withColumns(
        {
            "old_v": _lookup_tag_value("previous.tags"),
            "new_v": _lookup_tag_value("tags"),
        }
    )
    change_kind = (
        when(isnull("old_v"), "added")
        .when(isnull("new_v"), "removed")
        .otherwise("changed")
    )
    return value_pairs.filter(~equal_null("old_v", "new_v")).select(
        "kind",
        "id",
        "version",
        "k",
        col("previous.version").alias("previous_version"),
        change_kind.alias("change_kind"),
        "old_v",
        "new_v",
    )


def _lookup_tag_value(tags_col: str) -> Column:
    return get(
        f"{tags_col}.v", (array_position(f"{tags_col}.k", col("k")) - 1).cast("int")
    )
