"""Map tiling: feature counts per zoom level and capacity-bounded quadtree cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
)

from topostack.functions.geometry import centre, with_geometry_stats
from topostack.functions.grid import (
    TILE_RANGE_COLUMNS,
    explode_tiles,
    tile_index_columns,
    tile_range_columns,
)
from topostack.model import GEOMETRY

# Tile side length in metres per zoom level; each is twice the previous one.
ZOOM_SIDES = (125, 250, 500, 1_000, 2_000, 4_000, 8_000)

# Quadtree cells have sides from 1 to 2**16 metres and are computed in blocks of 2**8 metres.
_TOP_LEVEL, _BLOCK_LEVEL = 16, 8
_LOAD_COLUMNS = ("n_features", "n_bytes")


def compute_pyramid_counts(features: DataFrame) -> DataFrame:
    """Count the features whose envelope intersects each tile, per dataset and zoom level.

    Features with the same tile range at the finest zoom level are aggregated before exploding.
    """
    tile_ranges = (
        with_geometry_stats(features)
        .dropna(subset=["kind"])
        .withColumns(tile_range_columns(ZOOM_SIDES[0]))
        .groupBy("dataset", "layer", *TILE_RANGE_COLUMNS)
        .agg(count("*").alias("n_features"), F.sum("n_vertices").alias("n_vertices"))
        .select("*", posexplode(lit(list(ZOOM_SIDES))).alias("step", "side_m"))
        .withColumns(
            {name: expr(f"shiftright({name}, step)") for name in TILE_RANGE_COLUMNS}
        )
    )
    return (
        explode_tiles(tile_ranges, spread_by=["dataset", "side_m"])
        .groupBy("dataset", "side_m", "tile_x", "tile_y")
        .agg(
            F.sum("n_features").alias("n_features"),
            count_distinct("layer").alias("n_layers"),
            F.sum("n_vertices").alias("n_vertices"),
        )
    )


def _rollup_tile_loads(
    cells: DataFrame, cell_level: int, top_level: int, block_cols: list[str]
) -> DataFrame:
    """Roll up cell loads to each level through ``top_level``, adding the parent's feature count."""
    level = col("level")
    sibling_window = Window.partitionBy(
        *block_cols, level, shiftright("tile_x", 1), shiftright("tile_y", 1)
    )
    return (
        cells.withColumn("level", explode(sequence(lit(cell_level), lit(top_level))))
        .withColumns(
            {
                c: expr(f"shiftright({c}, level - {cell_level})")
                for c in ("tile_x", "tile_y")
            }
        )
        .groupBy(*block_cols, level, "tile_x", "tile_y")
        .agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))
        .withColumn("in_parent", F.sum("n_features").over(sibling_window))
        .drop(*block_cols)
    )


def build_quadtree_cells(features: DataFrame, capacity: int = 200) -> DataFrame:
    """Return the leaves of a quadtree that splits tiles with over ``capacity`` feature centres.

    No iteration is needed: a tile is a leaf if it is not split but its parent is. Finer levels are
    only computed inside blocks over capacity, each of which has at most 65,536 one-metre cells.
    """
    cells = (
        with_geometry_stats(features.select(GEOMETRY))
        .dropna(subset=["kind"])
        .withColumns(centre())
        .withColumns(tile_index_columns("x", "y", 1))
        .groupBy("tile_x", "tile_y")
        .agg(count("*").alias("n_features"), F.sum(length(GEOMETRY)).alias("n_bytes"))
        .withColumns(
            {f"block_{axis}": shiftright(f"tile_{axis}", _BLOCK_LEVEL) for axis in "xy"}
        )
    )
    block_cols = ["block_x", "block_y"]
    block_total = F.sum("n_features").over(Window.partitionBy(block_cols))
    dense_block_cells = cells.withColumn("in_block", block_total).filter(
        col("in_block") > capacity
    )
    blocks = (
        cells.groupBy(block_cols)
        .sum(*_LOAD_COLUMNS)
        .toDF("tile_x", "tile_y", *_LOAD_COLUMNS)
    )
    fine_tiles = _rollup_tile_loads(dense_block_cells, 0, _BLOCK_LEVEL - 1, block_cols)
    coarse_tiles = _rollup_tile_loads(blocks, _BLOCK_LEVEL, _TOP_LEVEL, [])

    is_node = (col("level") == _TOP_LEVEL) | (col("in_parent") > capacity)
    is_split = (col("level") > 0) & (col("n_features") > capacity)
    leaves = fine_tiles.unionByName(coarse_tiles).filter(is_node & ~is_split)
    return leaves.selectExpr(
        "shiftleft(1, level) AS side_m", "tile_x", "tile_y", *_LOAD_COLUMNS
    )
