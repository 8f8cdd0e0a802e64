"""Exact spatial joins: point-in-polygon, line-polygon intersection and polygon overlap.

Callers deduplicate shapes first, so duplicate geometries cost no more than a single feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
)

from topostack.functions import pieces
from topostack.functions.geometry import area_pieces, edge_pieces
from topostack.functions.grid import explode_tiles, tile_range_columns
from topostack.model import ENVELOPE, GEOMETRY
from topostack.operators.envelope_tree import WINDOW_COLUMNS, EnvelopeTree
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize


def _subdivide_polygons(
    polygons: DataFrame, subdivide: Callable[[str], Column]
) -> DataFrame:
    """Return one row per polygon piece, with its envelope, ``items`` and non-geometry columns."""
    subdivided = polygons.withColumn(GEOMETRY, subdivide(GEOMETRY))
    return subdivided.select(*subdivided.drop(GEOMETRY).columns, inline(GEOMETRY))


def point_as_segment() -> Column:
    """Convert ``x`` and ``y`` to a zero-length ``segment`` for :func:`join_covering_polygons`."""
    return expr("named_struct('x1', x, 'y1', y, 'x2', x, 'y2', y) AS segment")


def join_covering_polygons(segments: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each ``segment`` to the polygons that cover at least one of its points.

    A polygon covers its boundary and its interior by the even-odd rule, even if it self-intersects.
    The rows of each input must be distinct excluding ``geometrie``, and their columns are returned.
    If the segments have a ``zone``, it must equal the polygon's ``probe_zone``.
    """
    endpoints = {axis: (f"segment.{axis}1", f"segment.{axis}2") for axis in "xy"}
    bounds = [
        bound_fn(*endpoints[axis]) for bound_fn in (least, greatest) for axis in "xy"
    ]
    tree = EnvelopeTree.build(segments.withColumns(dict(zip(ENVELOPE, bounds))))
    probes = _subdivide_polygons(polygons, edge_pieces).withColumnsRenamed(
        dict(zip(ENVELOPE, WINDOW_COLUMNS))
    )
    pair_cols = [*segments.columns, *polygons.drop(GEOMETRY).columns]
    return (
        tree.meeting(probes, luggage=["items"])
        .select(*pair_cols, explode("items").alias("edge"))
        .select(
            *pair_cols,
            pieces.segment_intersects_edge("segment", "edge").alias("_touches"),
            pieces.ray_crosses_edge("segment", "edge").alias("_passes"),
        )
        .filter("_touches OR _passes")
        .groupBy(pair_cols)
        .agg(expr("bool_or(_touches) OR count_if(_passes) % 2 = 1 AS _covered"))
        .filter("_covered")
        .select(pair_cols)
    )


def compute_overlap_areas(polygons: DataFrame) -> DataFrame:
    """Compute the overlap area of each polygon pair in the same ``zone`` whose pieces intersect.

    ``polygons`` must not self-intersect and must have a unique ``shape`` and an ``owner``. Pairs
    with the same non-null owner are skipped. The result has ``shape_a <= shape_b``, so a shape
    with a null owner is also paired with itself.
    """
    subdivided = materialize(
        _subdivide_polygons(polygons, area_pieces).withColumn(
            "piece", monotonically_increasing_id()
        )
    )

    def join_piece_data(pairs: DataFrame, side: str) -> DataFrame:
        columns = [
            f"{name} AS {name}_{side}" for name in ("piece", "shape", "owner", "items")
        ]
        piece_data = subdivided.narrowed(lambda df: df.selectExpr(columns))
        return skew_aware_join(
            pairs, piece_data, [f"piece_{side}"], spread_by=["piece_a", "piece_b"]
        )

    owner_hash = expr("IF(owner IS NULL, 0, xxhash64(owner)) AS kin")
    tree = EnvelopeTree.build(
        subdivided.rows.select("piece", "zone", owner_hash, *ENVELOPE)
    )
    candidates = materialize(tree.pairs("piece")).rows
    trapezoids = (
        join_piece_data(join_piece_data(candidates, "a"), "b")
        .withColumn("a", explode("items_a"))
        .withColumn("b", explode("items_b"))
    )
    return (
        pieces.with_intersection_area(trapezoids, "a", "b")
        .groupBy(least("shape_a", "shape_b"), greatest("shape_a", "shape_b"))
        .sum("shared_area")
        .toDF("shape_a", "shape_b", "overlap_area")
    )


def compute_areas_per_tile(
    polygons: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Clip non-self-intersecting polygons to a grid and sum ``area_m2`` by ``keys`` and tile."""
    ranges = (
        _subdivide_polygons(polygons.select(*keys, GEOMETRY), area_pieces)
        .select(*keys, explode("items").alias("part"))
        .select("*", "part.xmin", "part.xmax")
        .withColumns(
            {"ymin": pieces.trapezoid_ymin("part"), "ymax": pieces.top("part")}
        )
        .withColumns(tile_range_columns(tile_size))
    )
    tiled = explode_tiles(ranges).withColumn("tile", pieces.tile_trapezoid(tile_size))
    intersections = pieces.with_intersection_area(tiled, "part", "tile")
    return intersections.groupBy(*keys, "tile_x", "tile_y").agg(
        F.sum("shared_area").alias("area_m2")
    )
