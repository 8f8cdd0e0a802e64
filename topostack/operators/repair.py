"""Geometry repair for swapped axes, repeated vertices and self-intersecting rings."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from topostack.frames import arrow_udf
from topostack.functions.crs import X_RANGE, Y_RANGE
from topostack.kernels import borders, planar, wkb
from topostack.kernels.rings import assign_holes
from topostack.model import GEOMETRY, LINE, POLYGON

REPAIR_FLAGS = ("swapped", "thinned", "untangled")
# Reasons a geometry cannot be repaired; the first match is reported.
REJECT_REASONS = ("no_geometry", "out_of_range", "too_few_vertices", "no_area")

# Each self-intersection repair attempt snaps to this grid first; in total a vertex moves < 1 mm.
_UNITS_PER_METRE, _ATTEMPTS = 10_000, 8


def _any_in_row(row_indices: np.ndarray, shapes: wkb.Shapes) -> np.ndarray:
    return np.bincount(row_indices, minlength=len(shapes)) > 0


def _is_out_of_range(shapes: wkb.Shapes, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _any_in_row(
        shapes.vertex_row[(x != x.clip(*X_RANGE)) | (y != y.clip(*Y_RANGE))], shapes
    )


def _drop_repeated_vertices(shapes: wkb.Shapes) -> wkb.Shapes:
    return shapes.keeping(
        np.diff([shapes.vertex_path, shapes.x, shapes.y], prepend=-1).any(axis=0)
    )


def _rebuild_even_odd(shapes: wkb.Shapes) -> wkb.Shapes:
    """Rebuild each polygon using the even-odd rule, with rings that touch only at vertices."""
    x, y = (np.rint(axis * _UNITS_PER_METRE) for axis in (shapes.x, shapes.y))
    edges, weight = planar.extract_directed_edges(replace(shapes, x=x, y=y))
    rings = [
        [
            ring
            for walk in borders.trace_closed_walks(boundary)
            for ring in borders.split_into_simple_rings(walk, corners_only=False)
        ]
        for boundary in borders.Overlay(edges, weight, edges.row).borders(
            len(shapes), even_odd=True
        )
    ]
    return assign_holes(
        _drop_repeated_vertices(borders.rings_to_shapes(rings, _UNITS_PER_METRE))
    )


def _fix_self_intersections(
    geometry: pa.Array, self_intersects: np.ndarray
) -> pa.Array:
    """Rebuild self-intersecting polygons, retrying those that still self-intersect.

    Snapping an intersection can move an edge across a nearby vertex, so each result is rechecked.
    """
    self_intersects = self_intersects.copy()
    for _ in range(_ATTEMPTS):
        if self_intersects.any():
            rebuilt = _rebuild_even_odd(wkb.decode(geometry.filter(self_intersects)))
            geometry = pc.replace_with_mask(
                geometry, self_intersects, wkb.encode(rebuilt)
            )
            self_intersects[self_intersects.nonzero()] = planar.tangled(rebuilt)
    return geometry


@arrow_udf(
    f"STRUCT<{GEOMETRY} BINARY, reason STRING, {' BOOLEAN, '.join(REPAIR_FLAGS)} BOOLEAN>"
)
def _repair_geometry_batch(geometry: pa.Array) -> pa.Array:
    shapes = wkb.decode(geometry)
    x, y = shapes.x, shapes.y
    out_of_range = _is_out_of_range(shapes, x, y)
    swapped_out_of_range = _is_out_of_range(shapes, y, x)
    x, y = np.where(out_of_range[shapes.vertex_row], [y, x], [x, y])
    deduped = _drop_repeated_vertices(replace(shapes, x=x, y=y))

    min_vertices = np.select([deduped.kind == POLYGON, deduped.kind == LINE], [4, 2], 1)
    too_few_vertices = _any_in_row(
        deduped.path_row[deduped.path_size < min_vertices[deduped.path_row]], deduped
    )
    reject_masks = [
        shapes.wkb_type == 0,
        out_of_range & swapped_out_of_range,
        too_few_vertices,
    ]
    self_intersects = planar.tangled(deduped) & ~np.any(reject_masks, axis=0)
    repaired = _fix_self_intersections(wkb.encode(deduped), self_intersects)
    reason = pa.array([None, *REJECT_REASONS]).take(
        np.select([*reject_masks, repaired.is_null()], [1, 2, 3, 4])
    )
    columns = [
        repaired,
        reason,
        out_of_range,
        planar.repeats_vertex(shapes),
        self_intersects,
    ]
    return pa.StructArray.from_arrays(columns, [GEOMETRY, "reason", *REPAIR_FLAGS])


def repair(features: DataFrame) -> DataFrame:
    """Repair feature geometries, adding a ``status`` and, for rejected features, a ``reason``.

    Axes are swapped where that brings all vertices into range, consecutive duplicate vertices are
    removed, and self-intersecting polygons are rebuilt to cover the same region. ``status`` lists
    the repairs applied, or is ``unchanged`` or ``rejected``. Rejected features keep their original
    geometry. The repair is idempotent.
    """
    is_rejected = col("_repair.reason").isNotNull()
    repairs = concat_ws(
        ",", *(when(col(f"_repair.{name}"), name) for name in REPAIR_FLAGS)
    )
    output_cols = {
        GEOMETRY: when(is_rejected, col(GEOMETRY)).otherwise(
            col(f"_repair.{GEOMETRY}")
        ),
        "status": when(is_rejected, "rejected")
        .when(repairs == "", "unchanged")
        .otherwise(repairs),
        "reason": col("_repair.reason"),
    }
    return (
        features.withColumn("_repair", _repair_geometry_batch(GEOMETRY))
        .withColumns(output_cols)
        .drop("_repair")
    )
