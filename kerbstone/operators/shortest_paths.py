"""Exact shortest paths on a road graph of any size.

Relaxing one arc per Spark job would take as many jobs as the longest route has segments. Instead the
arcs are sorted along a space-filling curve and partitioned into fixed-size cells. A region is one cell
plus its closest neighbours. In each iteration, every search runs to convergence within its current
region. Spark then keeps the best distance to each exit (a vertex with arcs outside the region) and
propagates the improved ones to the adjacent regions, pruning those whose straight-line lower bound
exceeds the distance bound of every goal. Local routes take one iteration and long ones take one per
region crossed. A task holds one region and one batch of searches, regardless of graph size or skew.
Every iteration shuffles a cell to each region that needs it, so its arcs are compressed once and
stored as a single binary value.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_union,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from kerbstone.functions.geo import to_cartesian, z_order_index
from kerbstone.operators import region_search
from kerbstone.operators.elements import first_per_key, union_all
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.parallelism import repartition_by_keys
from kerbstone.workspace import (
    delete_materialized,
    materialize,
    materialize_all,
    read_parquet_folders,
    new_scratch_path,
    write_table,
)

ARCS_PER_CELL = 2**14
CELLS_PER_REGION = 9
SEARCHES_PER_TASK = 256
RADIUS_GROWTH_FACTOR = 4

_LEGS_SCHEMA = (
    "array<struct<region: bigint, entry: bigint, exit: bigint, length_m: double>>"
)
# A label records that a search starting at `origin` reached `vertex` at `distance_m` via `legs`.
_LABEL_COLUMNS = ("search", "vertex", "distance_m", "origin", "radius_m", "legs")


@dataclass(frozen=True)
class RoadGraph:
    """A partitioned road graph backed by materialized tables.

    `cells` holds each cell's packed arcs, `homes` each vertex's cells and Cartesian point, `regions`
    each region's cells, and `exits` each region's exit vertices (None if no region has any).
    """

    cells: DataFrame
    homes: DataFrame
    regions: DataFrame
    exits: DataFrame | None
    directed: bool
    backward: bool = False

    @classmethod
    def of(cls, arcs: DataFrame, directed: bool) -> "RoadGraph":
        """Build a graph by partitioning `arcs` into cells and regions.

        An arc runs from `tail` at `lat`, `lon` to `head` at `next_lat`, `next_lon`. Its `length_m` must
        be at least the straight-line distance. An optional `alias` replaces its head in output paths.
        """
        alias = (
            col("alias")
            if "alias" in arcs.columns
            else lit(None).cast("bigint").alias("alias")
        )
        arcs = arcs.select(
            "tail", "lat", "lon", "head", "next_lat", "next_lon", "length_m", alias
        )
        z_ordered = arcs.withColumn("z", z_order_index()).orderBy("z", "tail", "head")
        cell = call_function("div", monotonically_increasing_id(), lit(ARCS_PER_CELL))
        arcs = materialize(z_ordered.withColumn("cell", cell).drop("z"), "arcs")
        endpoints = arcs.select("tail", "cell", "lat", "lon").union(
            arcs.select("head", "cell", "next_lat", "next_lon")
        )
        point = array(*(F.min(coordinate) for coordinate in to_cartesian())).alias(
            "point"
        )
        cells = sort_array(collect_set("cell")).alias("cells")
        by_cell = arcs.select("cell", "tail", "head", "length_m", "alias").groupBy(
            "cell"
        )
        homes, packed_cells = materialize_all(
            homes=endpoints.groupBy(col("tail").alias("vertex")).agg(cells, point),
            cells=by_cell.applyInArrow(
                region_search.pack_cell, "cell bigint, arcs binary"
            ),
        )
        delete_materialized(arcs)
        regions = materialize(_build_regions(homes), "regions")
        exits = materialize(_find_region_exits(homes, regions), "exits")
        return cls(
            packed_cells, homes, regions, None if exits.isEmpty() else exits, directed
        )

    def reversed(self) -> "RoadGraph":
        """Return the graph with every arc reversed."""
        return replace(self, backward=not self.backward)

    def region_arcs(self) -> DataFrame:
        """Return `(region, arcs)`, with one row of packed arcs for each cell of each region."""
        regions_by_cell = self.regions.groupBy("cell").agg(
            collect_list("region").alias("regions")
        )
        # The left join and explode_outer ensure that only the small side can be broadcast.
        return self.cells.join(regions_by_cell, "cell", "left").select(
            explode_outer("regions").alias("region"), "arcs"
        )


def _build_regions(homes: DataFrame) -> DataFrame:
    """Return `(region, region_cells, cell)`, grouping each cell with those it shares the most vertices with.

    The remaining neighbours are reached through exits.
    """
    shared_vertex_counts = (
        homes.select(explode("cells").alias("region"), "cells")
        .select("region", explode(F.slice("cells", 1, CELLS_PER_REGION)).alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    ranked_cells = sort_array(collect_list(struct("count", "cell")), asc=False)["cell"]
    region_cells = F.slice(
        array_union(array("region"), ranked_cells), 1, CELLS_PER_REGION
    )
    return (
        shared_vertex_counts.groupBy("region")
        .agg(region_cells.alias("region_cells"))
        .withColumn("cell", explode("region_cells"))
    )


def _find_region_exits(homes: DataFrame, regions: DataFrame) -> DataFrame:
    """Return `(region, vertex, point, beyond)`, where `beyond` lists the vertex's cells outside the region."""
    boundary_vertices = (
        homes.filter(size("cells") > 1)
        .withColumn("cell", explode("cells"))
        .join(regions, "cell")
    )
    exits = boundary_vertices.select(
        "region",
        "vertex",
        "point",
        array_except("cells", "region_cells").alias("beyond"),
    )
    return exits.filter(size("beyond") > 0)


def nearest_origins(graph: RoadGraph, origins: DataFrame, radius_m: float) -> DataFrame:
    """Return `(vertex, origin, distance_m)` with the nearest origin of every vertex within `radius_m` of one.

    `origins` has the columns `(vertex, origin)`. Ties go to the smaller origin. This is a single
    multi-source search, so the cost does not grow with the number of origins.
    """
    seeds = origins.groupBy("vertex").agg(F.min("origin").alias("origin"))
    seeds = seeds.withColumns(
        {"search": lit(0).cast("bigint"), "radius_m": lit(float(radius_m))}
    )
    labels = _propagate_labels(graph, seeds, goals=None).dropna(subset="vertex")
    return first_per_key(
        labels, ["vertex"], ["distance_m", "origin"], "origin", "distance_m"
    )


def shortest_routes(graph: RoadGraph, pairs: DataFrame) -> DataFrame:
    """Return `(source, target, distance_m, legs)` for each distinct vertex pair in `pairs` that has a route.

    A pair's `radius_m` is only the initial search radius. Unresolved pairs are retried from the other
    end with a larger radius, until a route is found or one end exhausts its reachable vertices. Route
    length is therefore unbounded, and an isolated target does not make its source search the whole graph.
    `legs` are the route's per-region sections, used by `with_leg_paths`.
    """
    pending = pairs.groupBy("source", "target").agg(F.max("radius_m").alias("radius_m"))
    attempts = []
    while not attempts or not pending.isEmpty():
        attempts.append(
            materialize(
                _search_routes(graph, pending, backward=len(attempts) % 2 == 1),
                "routes",
            )
        )
        unresolved = attempts[-1].filter(
            "distance_m IS NULL AND searched_m IS NOT NULL"
        )
        next_radius = greatest("radius_m", col("searched_m") * RADIUS_GROWTH_FACTOR)
        pending = unresolved.select("source", "target", next_radius.alias("radius_m"))
    return (
        union_all(*attempts).dropna(subset="distance_m").drop("radius_m", "searched_m")
    )


def with_leg_paths(graph: RoadGraph, legs: DataFrame) -> DataFrame:
    """Add `path`, the leg's vertices after its entry, to rows of `(region, entry, exit, length_m, ...)`."""
    trace = partial(
        region_search.trace, directed=graph.directed, backward=graph.backward
    )
    return _run_region_batches(
        graph.region_arcs(),
        materialize(legs, "legs"),
        "entry",
        trace,
        "path array<bigint>",
    )


def _search_routes(graph: RoadGraph, pairs: DataFrame, backward: bool) -> DataFrame:
    """Search from one end of each pair. `searched_m` is the distance at which the search was truncated, or null."""
    start_col, goal_col = ("target", "source") if backward else ("source", "target")
    goals = pairs.select(
        col(start_col).alias("search"), col(goal_col).alias("vertex"), "radius_m"
    )
    pair_radii = _limit_hub_radii(pairs) if backward else pairs
    seeds = pair_radii.groupBy(col(start_col).alias("search")).agg(
        F.max("radius_m").alias("radius_m")
    )
    seeds = seeds.withColumns({"vertex": col("search"), "origin": col("search")})
    labels = _propagate_labels(graph.reversed() if backward else graph, seeds, goals)
    best_labels = first_per_key(
        labels, ["vertex", "search"], ["distance_m", "legs"], "distance_m", "legs"
    )
    truncated = (
        labels.filter(isnull("vertex"))
        .groupBy("search")
        .agg(F.min("distance_m").alias("searched_m"))
    )
    return skew_safe_join(
        goals.join(best_labels, ["vertex", "search"], "left"),
        truncated,
        "search",
        "left",
    ).select(
        col("search").alias(start_col),
        col("vertex").alias(goal_col),
        "distance_m",
        (transform(reverse("legs"), _reverse_leg) if backward else col("legs")).alias(
            "legs"
        ),
        "radius_m",
        "searched_m",
    )


def _limit_hub_radii(pairs: DataFrame) -> DataFrame:
    """Scale down the radii so that a hub's many targets together search no more area than one batch would."""
    batch_counts = pairs.groupBy("source").agg(
        ceil(count("*") / SEARCHES_PER_TASK).alias("batches")
    )
    return skew_safe_join(pairs, batch_counts, "source").withColumn(
        "radius_m", col("radius_m") / sqrt("batches")
    )


def _reverse_leg(leg: Column) -> Column:
    return leg.withField("entry", leg["exit"]).withField("exit", leg["entry"])


def _propagate_labels(
    graph: RoadGraph, seeds: DataFrame, goals: DataFrame | None
) -> DataFrame:
    """Run searches from `seeds` up to their radius, and return every label emitted by a region.

    The minimum label of each `(search, vertex)` in `goals` (or of every one, if `goals` is None) is its
    exact distance. A label with a null vertex marks a search that was truncated by its radius.
    """
    spark = seeds.sparkSession
    output_dir = new_scratch_path(seeds.sparkSession, "reached")
    regions = graph.region_arcs().withColumn("exit", lit(None).cast("bigint"))
    if graph.exits is not None:
        regions = union_all(
            regions, graph.exits.select("region", col("vertex").alias("exit"))
        )
    advance = partial(
        region_search.advance,
        directed=graph.directed,
        backward=graph.backward,
        everywhere=goals is None,
    )

    seeds = seeds.join(graph.homes, "vertex")
    if goals is not None:
        seeds = materialize(seeds, "seeds")
        goals = materialize(_locate_goals(graph, seeds, goals), "goals")
    initial_requests = materialize(
        _build_initial_requests(graph, seeds, goals), "requests"
    )
    requests = initial_requests
    best_labels = None
    iteration_dirs = []
    pruned = []
    while True:
        iteration_dirs.append(f"{output_dir}/{len(iteration_dirs)}")
        results = _run_region_batches(
            regions, requests, "search", advance, "reached bigint, reached_m double"
        )
        labels = write_table(_results_to_labels(results), iteration_dirs[-1])
        if graph.exits is None:
            return labels
        all_labels = read_parquet_folders(spark, iteration_dirs, labels.schema)
        exit_labels = skew_safe_join(
            labels, graph.exits, ["vertex", "region"]
        ).withColumn("is_promising", lit(True))
        if goals is not None:
            exit_labels = materialize(
                _flag_promising_labels(
                    exit_labels, _compute_goal_bounds(goals, all_labels, labels)
                ),
                "leaving",
            )
            pruned.append(
                exit_labels.filter("NOT is_promising").select(
                    "search", col("radius_m").alias("distance_m")
                )
            )
        previous_best = best_labels
        best_labels = materialize(
            _merge_best_labels(best_labels, exit_labels.filter("is_promising")),
            "exit-labels",
        )
        if previous_best is not None:
            delete_materialized(previous_best)
        if best_labels.filter("is_new").isEmpty():
            return union_all(all_labels, *pruned)
        frontier = best_labels.filter("is_new").select(
            explode("beyond").alias("region"), *_LABEL_COLUMNS
        )
        frontier_keys = frontier.select("region", "search")
        goal_requests = skew_safe_join(
            initial_requests.filter(isnull("distance_m")),
            frontier_keys,
            frontier_keys.columns,
            "left_semi",
        )
        requests = frontier.unionByName(goal_requests)


def _locate_goals(graph: RoadGraph, seeds: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each goal with its `cells`, its `point` and its `direction` from the start of its search."""
    located_goals = skew_safe_join(goals, graph.homes, "vertex")
    located_goals = skew_safe_join(
        located_goals, seeds.selectExpr("search", "point AS start"), "search", "left"
    )
    direction = zip_with(
        "point", "start", lambda goal_coord, start_coord: goal_coord > start_coord
    )
    return located_goals.select(
        "search", "vertex", "cells", "point", direction.alias("direction")
    )


def _compute_goal_bounds(
    goals: DataFrame, all_labels: DataFrame, latest_labels: DataFrame
) -> DataFrame:
    """Return a few bounding `boxes` around each search's goals, each with an upper bound `bound_m` on route distance.

    Goals are grouped by their direction from the search's start. Goals not yet reached have no bound.
    Only the searches in `latest_labels` are still active, so the others are not shuffled again.
    """
    active_searches = latest_labels.select("search").distinct()
    goals, all_labels = (
        skew_safe_join(df, active_searches, "search", "left_semi")
        for df in (goals, all_labels)
    )
    best_distances = all_labels.groupBy("search", "vertex").agg(
        F.min("distance_m").alias("bound_m")
    )
    bounded_goals = force_shuffle_join(goals).join(
        best_distances, ["search", "vertex"], "left"
    )
    coordinates = [col("point")[axis] for axis in range(3)]
    box = struct(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
        F.max("bound_m").alias("bound_m"),
    )
    boxes = bounded_goals.groupBy("search", "direction", isnull("bound_m")).agg(
        box.alias("box")
    )
    return boxes.groupBy("search").agg(collect_list("box").alias("boxes"))


def _flag_promising_labels(exit_labels: DataFrame, goal_bounds: DataFrame) -> DataFrame:
    """Set `is_promising` if the label's distance plus the straight line to some box is within that box's bound."""

    def is_within_bound(box: Column) -> Column:
        point = col("point")
        gaps = (
            greatest(
                box["low"][axis] - point[axis],
                point[axis] - box["high"][axis],
                lit(0.0),
            )
            for axis in range(3)
        )
        lower_bound_m = col("distance_m") + sqrt(sum(gap**2 for gap in gaps))
        return lower_bound_m <= coalesce(box["bound_m"], "radius_m")

    return (
        skew_safe_join(exit_labels, goal_bounds, "search")
        .withColumn("is_promising", exists("boxes", is_within_bound))
        .drop("boxes")
    )


def _build_initial_requests(
    graph: RoadGraph, seeds: DataFrame, goals: DataFrame | None
) -> DataFrame:
    """Assign each seed to the region around its own cell, and each goal (null distance) to all regions containing it."""
    initial_columns = {
        "region": get("cells", 0),
        "distance_m": lit(0.0),
        "legs": array().cast(_LEGS_SCHEMA),
    }
    requests = seeds.withColumns(initial_columns)
    if goals is not None:
        requests = union_all(
            requests,
            skew_safe_join(
                goals.withColumn("cell", explode("cells")), graph.regions, "cell"
            ),
        )
    return requests.select("region", *_LABEL_COLUMNS)


def _results_to_labels(results: DataFrame) -> DataFrame:
    leg = struct("region", "vertex", "reached", col("reached_m") - col("distance_m"))
    return results.select(
        "region",
        "search",
        col("reached").alias("vertex"),
        col("reached_m").alias("distance_m"),
        "origin",
        "radius_m",
        concat("legs", array(leg).cast(_LEGS_SCHEMA)).alias("legs"),
    )


def _merge_best_labels(
    best_labels: DataFrame | None, exit_labels: DataFrame
) -> DataFrame:
    """Return the best label per exit for each active search, with `is_new` set if it improves on `best_labels`."""
    labels = exit_labels.withColumn("is_new", lit(True))
    if best_labels is not None:
        active_labels = skew_safe_join(
            best_labels, exit_labels.select("search").distinct(), "search", "left_semi"
        )
        previous_labels = active_labels.select(
            "vertex", "search", "distance_m", "origin", lit(False).alias("is_new")
        )
        labels = union_all(labels, previous_labels)
    return first_per_key(
        labels, ["vertex", "search"], ["distance_m", "origin", "is_new", "legs"]
    )


def _run_region_batches(
    regions: DataFrame,
    requests: DataFrame,
    search: str,
    func: Callable,
    added_columns_ddl: str,
) -> DataFrame:
    """Apply `func` to each requested region and batch of its searches. Skewed regions are replicated across tasks."""
    search_counts = (
        requests.dropna()
        .groupBy("region")
        .agg(approx_count_distinct(search, 0.2).alias("searches"))
    )
    # One row per region. Broadcasting it keeps the regions without requests out of the shuffle.
    batch_counts = broadcast(
        search_counts.select(
            "region", ceil(col("searches") / SEARCHES_PER_TASK).alias("batch")
        )
    )
    replicated_regions = regions.join(batch_counts, "region").withColumn(
        "batch", explode(sequence(lit(0), col("batch") - 1))
    )
    salted_requests = skew_safe_join(requests, batch_counts, "region").withColumn(
        "batch", pmod(xxhash64(search), "batch")
    )
    keys = ("region", "batch")
    cogrouped = (
        repartition_by_keys(replicated_regions, *keys)
        .groupBy(*keys)
        .cogroup(repartition_by_keys(salted_requests, *keys).groupBy(*keys))
    )
    schema = f"{salted_requests.schema.toNullable().toDDL()}, {added_columns_ddl}"
    return cogrouped.applyInArrow(lambda arcs, batch: func(arcs, batch), schema).drop(
        "batch"
    )
