"""Split the map into grid tiles, including each way in full in every tile that contains one of its nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from kerbstone import schemas
from kerbstone.filesystem import published
from kerbstone.functions.geo import grid_cell, has_valid_coordinates
from kerbstone.operators.elements import (
    get_latest_elements,
    explode_distinct_node_refs,
    union_all,
)
from kerbstone.operators.joins import skew_safe_join, lookup_nodes, force_shuffle_join
from kerbstone.workspace import materialize, materialize_all

TILES_PER_DEGREE = 128

# Partitioning by tile would create millions of small files. Partition by regions of 2**7 by 2**7 tiles
# instead and sort by tile, so that reading one tile prunes the other partitions and most pages in its own.
_REGION_BITS = 7
# Each file contains one or more bands of 2**3 tile rows.
_BAND_BITS = 3
_REGION_COLUMNS = ("region_y", "region_x")
_SCHEMA = (
    f"tile_y bigint, tile_x bigint, role string, {schemas.NODES}, node_refs array<bigint>, "
    "region_y bigint, region_x bigint"
)


def split_into_tiles(nodes: DataFrame, ways: DataFrame, folder: str) -> DataFrame:
    """Write the tiles to a new folder and return per-tile counts of `home_nodes`, `ways` and `extra_nodes`.

    A tile contains the nodes located in it (home nodes), the ways that reference any of them, and
    all other existing nodes that those ways reference (extra nodes).
    """
    spark = nodes.sparkSession
    region_cols = {
        "region_y": shiftright("tile_y", _REGION_BITS),
        "region_x": shiftright("tile_x", _REGION_BITS),
    }
    with published(spark, folder) as staging_path:
        contents = _build_tile_contents(nodes, ways).withColumns(
            {**region_cols, "band": shiftright("tile_y", _BAND_BITS)}
        )
        # Rebalancing also splits skewed bands that are too large for one task.
        rebalanced = contents.hint("rebalance", "region_x", "band").drop("band")
        rebalanced.sortWithinPartitions(
            *_REGION_COLUMNS, "tile_y", "tile_x"
        ).write.partitionBy(*_REGION_COLUMNS).parquet(staging_path)
    role_counts = [
        count_if(col("role") == role).alias(f"{role}s")
        for role in ("home_node", "way", "extra_node")
    ]
    return (
        spark.read.schema(_SCHEMA)
        .parquet(folder)
        .groupBy("tile_y", "tile_x")
        .agg(*role_counts)
    )


def read_tile(
    spark: SparkSession, folder: str, tile_y: int, tile_x: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and ways of one tile, using the map table schemas."""
    df = spark.read.schema(_SCHEMA).parquet(folder)
    for axis, tile_index in (("y", tile_y), ("x", tile_x)):
        df = df.filter(
            (col(f"region_{axis}") == tile_index >> _REGION_BITS)
            & (col(f"tile_{axis}") == tile_index)
        )
    is_way = col("role") == "way"
    columns = schemas.ELEMENT_COLUMNS
    return df.filter(~is_way).select(*columns["node"]), df.filter(is_way).select(
        *columns["way"]
    )


def _build_tile_contents(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    node_tile = struct(
        grid_cell("lat", TILES_PER_DEGREE).alias("tile_y"),
        grid_cell("lon", TILES_PER_DEGREE).alias("tile_x"),
    )
    nodes, ways = materialize_all(
        nodes=get_latest_elements(nodes).withColumn(
            "tile", when(has_valid_coordinates(), node_tile)
        ),
        ways=get_latest_elements(ways),
    )
    way_tiles = materialize(_assign_ways_to_tiles(ways, nodes), "way-tiles")
    extra_node_refs = way_tiles.select(
        "tile", explode("foreign_nodes").alias("id")
    ).distinct()
    contents = union_all(
        nodes.filter(isnotnull("tile")).withColumn("role", lit("home_node")),
        way_tiles.select("id", "tile").join(ways, "id").withColumn("role", lit("way")),
        skew_safe_join(
            force_shuffle_join(extra_node_refs), nodes.drop("tile"), "id"
        ).withColumn("role", lit("extra_node")),
    )
    return contents.select("tile.*", "*").drop("tile")


def _assign_ways_to_tiles(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per way `id` and `tile` it has a node in. `foreign_nodes` lists its nodes outside that tile."""
    foreign_nodes = F.filter(
        "stops", lambda node: ~node["tile"].eqNullSafe(col("tile"))
    )["node_id"]
    return (
        lookup_nodes(
            explode_distinct_node_refs(ways, "id"),
            nodes.select(col("id").alias("node_id"), "tile"),
        )
        .groupBy("id")
        .agg(collect_list(struct("node_id", "tile")).alias("stops"))
        .withColumn("tile", explode(array_distinct("stops.tile")))
        .filter(isnotnull("tile"))
        .select("id", "tile", foreign_nodes.alias("foreign_nodes"))
    )
