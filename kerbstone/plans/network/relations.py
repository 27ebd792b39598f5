"""Transitive closure of nested relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, lit

from kerbstone.operators.elements import get_latest_elements
from kerbstone.operators.joins import skew_safe_join
from kerbstone.schemas import ELEMENT_KINDS
from kerbstone.workspace import delete_materialized, materialize


def expand_relations(relations: DataFrame) -> DataFrame:
    """Return `(relation_id, kind, member_id, depth)` for each direct or transitive member, at its minimum depth.

    Members are listed whether or not they exist, and a relation in a cycle contains itself. Only
    relation-to-relation edges are iterated over, and each iteration doubles the resolved depth.
    """
    raw_members = get_latest_elements(relations, "members").select(
        col("id").alias("relation_id"), inline("members")
    )
    valid_members = raw_members.filter(
        col("kind").isin(*ELEMENT_KINDS) & isnotnull("ref")
    )
    members = valid_members.select(
        "relation_id", "kind", col("ref").alias("member_id"), lit(1).alias("depth")
    )
    members = materialize(members.distinct(), "members")

    closure = members.filter(col("kind") == "relation")
    resolved_depth = 1
    # Any longer shortest path starts with a shortest path of exactly `resolved_depth` edges.
    while not (frontier := closure.filter(col("depth") == resolved_depth)).isEmpty():
        previous_closure = closure
        closure = materialize(
            _expand_nested_members(closure, through=frontier), "nested-relations"
        )
        if resolved_depth > 1:
            delete_materialized(previous_closure)
        resolved_depth *= 2
    return _expand_nested_members(members, through=closure)


def _expand_nested_members(members: DataFrame, through: DataFrame) -> DataFrame:
    """Extend `members` so that each parent in `through` inherits its child relation's members, at the minimum depth."""
    parent_edges = through.select(
        col("relation_id").alias("outer_id"),
        col("member_id").alias("relation_id"),
        col("depth").alias("above"),
    )
    joined = skew_safe_join(members, parent_edges, "relation_id")
    inherited_members = joined.select(
        "outer_id", "kind", "member_id", col("above") + col("depth")
    )
    return (
        members.union(inherited_members)
        .groupBy("relation_id", "kind", "member_id")
        .agg(F.min("depth").alias("depth"))
    )
