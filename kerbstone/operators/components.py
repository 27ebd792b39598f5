"""Connected components by iterative local contraction.

The edges are split into partitions of bounded size. Within each partition, every component is contracted
to one random vertex. Vertices that appear in several partitions link these into a smaller graph, which is
contracted in turn. The number of iterations grows with the logarithm of the graph's size, not with its
diameter (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions").
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    pmod,
    shiftright,
    xxhash64,
)

from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import delete_materialized, materialize

EDGES_PER_SHARE = 2_000_000
# The partition count shrinks by at most this factor per iteration. The first has at least one partition per core.
FAN_IN = 8
# Adjacent vertices tend to have similar ids, so each run of 2**8 ids stays in one partition.
_RUN_BITS = 8

_EDGES_SCHEMA = "a bigint, b bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(vertex, component)` for the endpoints of undirected `edges`, given as two integer columns.

    `component` is the smallest reachable vertex. Vertices with no edge to another vertex are omitted.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"), "edges")
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while edge_count := edges.count():
        num_partitions = max(
            min_partitions, math.ceil(2 * edge_count / EDGES_PER_SHARE)
        )
        levels.append(_contract_edges(edges, num_partitions, seed=len(levels) + 1))
        delete_materialized(edges)
        label_edges = levels[-1].select(
            array_min("labels").alias("a"), explode("labels").alias("b")
        )
        edges = materialize(label_edges.where("a != b").distinct(), "edges")
        min_partitions = num_partitions // FAN_IN
    if not levels:
        return materialize(edges.toDF("vertex", "component"), "components")

    components = _select_parents(levels[-1]).toDF("vertex", "component")
    stale_df = levels.pop()
    for labels in reversed(levels):
        components = materialize(
            with_component(_select_parents(labels), "parent", components).drop(
                "parent"
            ),
            "components",
        )
        delete_materialized(labels, stale_df)
        stale_df = components
    min_vertices = components.groupBy("component").agg(
        F.min("vertex").alias("smallest")
    )
    relabelled = skew_safe_join(components, min_vertices, "component").select(
        "vertex", col("smallest").alias("component")
    )
    relabelled = materialize(relabelled, "components")
    delete_materialized(edges, stale_df)
    return relabelled


def with_component(
    df: DataFrame, vertex: str, components: DataFrame, name: str = "component"
) -> DataFrame:
    """Add the component of each row's `vertex` as column `name`. An isolated vertex is its own component."""
    labelled = skew_safe_join(df, components.toDF(vertex, name), vertex, "left")
    return labelled.select(*df.columns, coalesce(name, vertex).alias(name))


def edges_by_shared_key(df: DataFrame, vertex: str, keys: Sequence[str]) -> DataFrame:
    """Build edges from each vertex to the smallest vertex with the same `keys`, rather than one edge per pair."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(vertex).alias("hub"), F.max(vertex).alias("last"))
        .where("hub != last")
    )
    return skew_safe_join(force_shuffle_join(df), hubs, keys).select(vertex, "hub")


def _select_parents(labels: DataFrame) -> DataFrame:
    return labels.select("vertex", array_min("labels").alias("parent"))


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Contract each partition locally and return the `labels` of each `vertex`, at most one per partition.

    A partition holds all edges of its vertices. Before the shuffle, each batch of edges is replaced by
    star graphs with random centres, which reduces a high-degree vertex to one edge per batch.
    """
    star_edges = edges.mapInArrow(
        lambda batches: (_build_star_edges(batch, seed) for batch in batches),
        _EDGES_SCHEMA,
    ).where("a != b")
    symmetric_edges = star_edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    keyed_edges = symmetric_edges.withColumn(
        "share", pmod(xxhash64(shiftright("a", _RUN_BITS)), num_partitions)
    )
    grouped_edges = keyed_edges.repartition(num_partitions, "share").groupBy("share")
    labelled = grouped_edges.applyInArrow(
        lambda partition: pa.table(_build_star_edges(partition, seed)), _EDGES_SCHEMA
    )
    return materialize(
        labelled.groupBy("a").agg(collect_set("b")).toDF("vertex", "labels"), "labels"
    )


def _build_star_edges(edges: pa.RecordBatch | pa.Table, seed: int) -> pa.RecordBatch:
    """Return an edge from each vertex to its component's root, the first vertex in a random order set by `seed`."""
    endpoint_indices, vertices = pd.factorize(
        np.column_stack([edges["a"].to_numpy(), edges["b"].to_numpy()]).ravel()
    )
    permutation = np.argsort(
        pd.util.hash_array(pd.util.hash_array(vertices) + np.uint64(seed))
    )
    vertices = vertices[permutation]
    endpoint_indices = np.argsort(permutation)[endpoint_indices]
    roots = _find_roots(endpoint_indices[0::2], endpoint_indices[1::2], len(vertices))
    return pa.record_batch({"a": vertices, "b": vertices[roots]})


def _find_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest index connected to each index, using vectorized union-find with path compression."""
    parent = np.arange(size)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent
