"""Joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbstone.workspace import materialize


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Make the next join of `rows` shuffle both its sides.

    The planner does not count the rows that exploding a list adds. It would take the references of
    all ways for a small table, and try to broadcast them.
    """
    return rows.hint("merge")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, in which a key may be very hot, to a `table` with few rows per key.

    Adaptive execution splits a hot partition over many tasks, but only if both sides of the join
    come straight from a shuffle. A `table` that was just grouped or ranked by the key would reuse
    that partitioning and so pin the hot key to one task. The extra key makes the join ask for
    shuffles of its own. Whether to broadcast instead is still decided by the measured size.

    The key columns must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def lookup_nodes(refs: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join exploded references to `nodes` on `node_id`. Both grow with the map, so neither is broadcast."""
    return skew_safe_join(force_shuffle_join(refs), nodes, "node_id", how)


def filter_refs_to_nodes(refs: DataFrame, few_nodes: DataFrame) -> DataFrame:
    """The exploded references whose `node_id` is among `few_nodes`, such as the humps or gates of a map.

    The nodes are stored first, and only that side of this kind of join can be broadcast. While their
    measured size allows it, the references are therefore neither shuffled nor sorted.
    """
    return skew_safe_join(
        refs,
        materialize(few_nodes.select("node_id"), "few-nodes"),
        "node_id",
        "left_semi",
    )


def flag_refs_to_nodes(refs: DataFrame, few_nodes: DataFrame, name: str) -> DataFrame:
    """Like `refs_to`, but keep all references and add the boolean `name`. No id may repeat in `few_nodes`."""
    flags = materialize(few_nodes.select("node_id"), "few-nodes").withColumn(
        name, lit(True)
    )
    return skew_safe_join(refs, flags, "node_id", "left").fillna({name: False})
