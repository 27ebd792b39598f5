"""PageRank of the bike stations, weighted by the number of trips between them.

Random jumps and the rank of dangling nodes are distributed uniformly, so the scores are proportional
to the solution of `weight = 1 + damping * inflow`, found by iterating a join and a sum. Neither side
of that join is broadcast, since that would collect it on the driver in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from kerbstone.operators.aggregates import sum_columns
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.trips import count_trips_between_stations
from kerbstone.workspace import delete_materialized, materialize

# Convergence threshold: iteration stops when no weight's relative change exceeds this value.
TOLERANCE = 1e-10
_ITERATIONS_PER_CHECKPOINT = 6


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return `(station_id, score)`, computed from the trips between distinct stations. The scores sum to 1."""
    flows = materialize(
        count_trips_between_stations(trips).toDF("station_id", "to_id", "trips"),
        "flows",
    )
    departures = flows.groupBy("station_id").agg(F.sum("trips").alias("departures"))
    edge_weight = (damping * col("trips") / col("departures")).alias("passed_on")
    edges = materialize(
        _join_station_values(flows, departures).select(
            "station_id", "to_id", edge_weight
        ),
        "links",
    )
    weights = _compute_pagerank(edges, damping)
    delete_materialized(flows, edges)
    return weights.select(
        "station_id",
        (col("weight") / weights.agg(F.sum("weight")).scalar()).alias("score"),
    )


def _join_station_values(edges: DataFrame, station_values: DataFrame) -> DataFrame:
    """Join per-station values to the edges, using a shuffle hash join to avoid sorting the edges."""
    return skew_safe_join(edges, station_values.hint("shuffle_hash"), "station_id")


def _compute_pagerank(edges: DataFrame, damping: float) -> DataFrame:
    stations = edges.select(
        explode(array("station_id", "to_id")).alias("station_id")
    ).distinct()
    checkpoint = materialize(
        stations.withColumn("weight", lit(1 / (1 - damping))), "weights"
    )
    max_change = 1.0
    while max_change > TOLERANCE:
        weights = checkpoint
        base_weights = checkpoint.select(
            "station_id", lit(1.0).alias("weight"), col("weight").alias("before")
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            inflow = _join_station_values(edges, weights).selectExpr(
                "to_id", "weight * passed_on", "NULL"
            )
            weights = (
                base_weights.union(inflow)
                .groupBy("station_id")
                .agg(*sum_columns("weight", "before"))
            )
        previous_checkpoint = checkpoint
        checkpoint = materialize(weights, "weights")
        delete_materialized(previous_checkpoint)
        max_change = (
            checkpoint.agg(F.max(expr("abs(weight - before) / weight"))).first()[0] or 0
        )
    return checkpoint
