"""Column functions for WKB geometries.

Spark has no geometry type for the national grid, so these Arrow UDFs decode WKB into ordinary
columns. A geometry that is empty, malformed or has a non-finite coordinate is treated as null.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    sha2,
    size,
    substring,
    to_json,
    unhex,
    when,
    zip_with,
)

from topostack.frames import arrow_udf
from topostack.kernels import planar, wkb
from topostack.model import ENVELOPE, GEOMETRY, LINE, POINT, POLYGON, Rectangle

# WKB type names, ordered by type code (1 to 6).
GEOMETRY_TYPE_NAMES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

ENVELOPE_FIELDS = "xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE"
SUMMARY_FIELDS = (
    f"wkb_type INT, kind INT, n_members INT, n_vertices INT, {ENVELOPE_FIELDS}"
)

# Maximum edges or trapezoids per chunk when polygons are split for joins. This bounds the size
# of the rows that are shuffled and compared, even for large polygons such as lakes.
CHUNK_SIZE = 32

_EDGE_FIELDS = ("x1", "y1", "x2", "y2")
_TRAPEZOID_FIELDS = (
    "xmin",
    "xmax",
    "lower_left",
    "lower_right",
    "upper_left",
    "upper_right",
)


def _to_struct_array(columns: dict, absent: np.ndarray | None = None) -> pa.StructArray:
    mask = None if absent is None else pa.array(absent)
    return pa.StructArray.from_arrays(list(columns.values()), list(columns), mask=mask)


def _to_list_array(sizes: np.ndarray, items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(wkb.offsets(sizes).astype(np.int32), items)


def build_summary_array(
    shapes: wkb.Shapes, **extra_columns: np.ndarray
) -> pa.StructArray:
    """Build a struct array of each geometry's :data:`SUMMARY_FIELDS`, then any extra columns."""
    int_columns = {
        "wkb_type": shapes.wkb_type,
        "kind": shapes.kind,
        "n_members": np.bincount(shapes.member_row, minlength=len(shapes)),
        "n_vertices": np.bincount(shapes.path_row, shapes.path_size, len(shapes)),
    }
    columns = {name: values.astype(np.int32) for name, values in int_columns.items()}
    columns.update(zip(ENVELOPE, planar.compute_envelopes(shapes), strict=True))
    return _to_struct_array(columns | extra_columns, absent=shapes.wkb_type == 0)


@arrow_udf(f"STRUCT<{SUMMARY_FIELDS}>")
def outline(geometry: pa.Array) -> pa.Array:
    """Return the geometry summary: type, member and vertex counts, and envelope."""
    return build_summary_array(wkb.decode(geometry))


@arrow_udf(
    f"STRUCT<{SUMMARY_FIELDS}, area_m2 DOUBLE, length_m DOUBLE, perimeter_m DOUBLE>"
)
def measures(geometry: pa.Array) -> pa.Array:
    """Return the summary plus polygon area and perimeter and line length (0 if not applicable)."""
    shapes = wkb.decode(geometry)
    lengths = planar.lengths(shapes)
    return build_summary_array(
        shapes,
        area_m2=planar.areas(shapes),
        length_m=np.where(shapes.kind == LINE, lengths, 0.0),
        perimeter_m=np.where(shapes.kind == POLYGON, lengths, 0.0),
    )


@arrow_udf(f"STRUCT<{SUMMARY_FIELDS}, tangled BOOLEAN, repeats_vertex BOOLEAN>")
def flaws(geometry: pa.Array) -> pa.Array:
    """Return the summary plus flags for self-intersections and consecutive duplicate vertices."""
    shapes = wkb.decode(geometry)
    return build_summary_array(
        shapes,
        tangled=planar.tangled(shapes),
        repeats_vertex=planar.repeats_vertex(shapes),
    )


@arrow_udf(
    "ARRAY<STRUCT<is_hole BOOLEAN, area DOUBLE, xy ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>>"
)
def paths(geometry: pa.Array) -> pa.Array:
    """Return all points, lines or rings in stored order; anticlockwise rings have positive area."""
    shapes = wkb.decode(geometry)
    columns = {
        "is_hole": shapes.path_is_hole,
        "area": planar.compute_ring_areas(shapes),
        "xy": _to_list_array(
            shapes.path_size, _to_struct_array({"x": shapes.x, "y": shapes.y})
        ),
    }
    return _to_list_array(
        np.bincount(shapes.path_row, minlength=len(shapes)), _to_struct_array(columns)
    )


@arrow_udf("BINARY")
def promoted(geometry: pa.Array) -> pa.Array:
    """Promote a geometry to its multi type as little-endian WKB, preserving vertex order."""
    return wkb.encode(wkb.decode(geometry))


@arrow_udf("STRUCT<flat BINARY, z ARRAY<DOUBLE>, m ARRAY<DOUBLE>>")
def axes(geometry: pa.Array) -> pa.Array:
    """Split a geometry into 2D WKB and its per-vertex Z and M values, where present."""
    shapes = wkb.decode(geometry, z_and_m=True)
    vertex_counts = np.bincount(shapes.vertex_row, minlength=len(shapes))
    zm = np.zeros((len(shapes.x), 2)) if shapes.zm is None else shapes.zm
    columns = {"flat": wkb.encode(replace(shapes, extra_axes=0, zm=None))}
    for name, axis_flag, values in zip("zm", (wkb.HAS_Z, wkb.HAS_M), zm.T):
        columns[name] = pc.if_else(
            shapes.extra_axes & axis_flag > 0,
            _to_list_array(vertex_counts, values),
            None,
        )
    return _to_struct_array(columns)


@arrow_udf("BINARY")
def point(x: pa.Array, y: pa.Array) -> pa.Array:
    """Encode a coordinate pair as a WKB MultiPoint."""
    indices = np.arange(len(x))
    ones = np.ones(len(x), np.int64)
    return wkb.encode(
        wkb.Shapes(ones * POINT, indices, indices, ones, x.to_numpy(), y.to_numpy())
    )


def simplify_geometry(geometry: Column | str, tolerance: float) -> Column:
    """Simplify a geometry to within ``tolerance`` and promote it to its multi type."""

    @arrow_udf("BINARY")
    def simplify(values: pa.Array) -> pa.Array:
        return wkb.encode(planar.simplify(wkb.decode(values), tolerance))

    return simplify(geometry)


def _chunk_array_type(item_fields: tuple[str, ...]) -> str:
    fields_ddl = ", ".join(f"{name} DOUBLE" for name in item_fields)
    return f"ARRAY<STRUCT<{ENVELOPE_FIELDS}, items ARRAY<STRUCT<{fields_ddl}>>>>"


def _split_into_chunks(
    item_counts: np.ndarray, items: dict, bounds: Sequence[np.ndarray]
) -> pa.Array:
    """Split each row's consecutive items into chunks, each with the envelope of its items."""
    starts = np.flatnonzero(wkb.positions_within_runs(item_counts) % CHUNK_SIZE == 0)
    reducers = (np.minimum, np.minimum, np.maximum, np.maximum)
    chunks = {
        name: reducer.reduceat(bound, starts)
        for name, reducer, bound in zip(ENVELOPE, reducers, bounds)
    }
    chunks["items"] = _to_list_array(
        np.diff(starts, append=item_counts.sum()), _to_struct_array(items)
    )
    return _to_list_array(np.ceil(item_counts / CHUNK_SIZE), _to_struct_array(chunks))


@arrow_udf(_chunk_array_type(_EDGE_FIELDS))
def edge_pieces(geometry: pa.Array) -> pa.Array:
    """Return a polygon's edges in chunks. Points and lines yield no chunks.

    For ray casting, each chunk's envelope extends west to the polygon's ``xmin``, so it contains
    every point of the polygon whose eastward ray could intersect one of the chunk's edges.
    """
    shapes = wkb.decode(geometry)
    row, _, y1, x2, y2 = edges = planar.extract_polygon_edges(shapes)
    bounds = (
        planar.compute_envelopes(shapes)[0][row],
        np.minimum(y1, y2),
        x2,
        np.maximum(y1, y2),
    )
    return _split_into_chunks(
        np.bincount(row, minlength=len(shapes)),
        dict(zip(_EDGE_FIELDS, edges[1:])),
        bounds,
    )


@arrow_udf(_chunk_array_type(_TRAPEZOID_FIELDS))
def area_pieces(geometry: pa.Array) -> pa.Array:
    """Decompose a polygon into non-overlapping trapezoids, returned in chunks.

    Each trapezoid has vertical sides and is defined by the y coordinates of its corners. Points,
    lines and self-intersecting polygons yield no chunks.
    """
    shapes = wkb.decode(geometry)
    edges = planar.extract_polygon_edges(shapes)
    edges, row = planar.split_into_bands(edges.take(~planar.tangled(shapes)[edges.row]))
    lower, upper, left, right = planar.decompose_into_trapezoids(edges)
    corners = [
        edges.take(edge).y_at(x) for edge in (lower, upper) for x in (left, right)
    ]
    bounds = left, np.minimum(*corners[:2]), right, np.maximum(*corners[2:])
    trapezoid_counts = np.bincount(row[lower], minlength=len(shapes))
    return _split_into_chunks(
        trapezoid_counts, dict(zip(_TRAPEZOID_FIELDS, (left, right, *corners))), bounds
    )


def with_geometry_stats(
    df: DataFrame, stats_udf: Callable[[str], Column] = outline
) -> DataFrame:
    """Add the fields of :func:`outline`, :func:`measures` or :func:`flaws` as columns.

    Unusable geometries are set to null. Filter before calling this: Spark does not push
    predicates down past the UDF.
    """
    stats_df = df.withColumn("_shape", stats_udf(GEOMETRY))
    geometry_or_null = when(col("_shape").isNotNull(), col(GEOMETRY))
    return (
        stats_df.withColumn(GEOMETRY, geometry_or_null)
        .select("*", "_shape.*")
        .drop("_shape")
    )


def filter_by_geometry_kind(
    df: DataFrame, kind: int, stats_udf: Callable[[str], Column] = outline
) -> DataFrame:
    """Keep usable geometries of the given kind (point, line or polygon) and add their stats."""
    return with_geometry_stats(df.filter(header_matches_kind(kind)), stats_udf).filter(
        col("kind") == kind
    )


def header_matches_kind(kind: int) -> Column:
    """Check whether the WKB header matches ``kind``. A cheap pre-filter that avoids decoding."""
    codes = (kind, kind + wkb.MULTI_TYPE_OFFSET)
    headers = [
        struct.pack(f"{order}BI", order == "<", code)
        for order in "<>"
        for code in codes
    ]
    return substring(GEOMETRY, 1, 5).isin([lit(header) for header in headers])


def geometry_type_name(wkb_type: str) -> Column:
    return get(lit(list(GEOMETRY_TYPE_NAMES)), col(wkb_type) - 1)


def fingerprint(geometry: str, *extra_columns: str) -> Column:
    """Return a SHA-256 digest of a geometry and any extra columns, to shuffle in their place."""
    serialized_extras = (
        [to_json(F.struct(*extra_columns)).cast("binary")] if extra_columns else []
    )
    return unhex(sha2(concat(*serialized_extras, geometry), 256))


def centre() -> dict[str, Column]:
    """Return ``x`` and ``y`` columns for the centre of the envelope."""
    return {"x": expr("(xmin + xmax) / 2"), "y": expr("(ymin + ymax) / 2")}


def envelope_intersects(bbox: Rectangle, prefix: str = "") -> Column:
    """Check whether the envelope columns with this prefix overlap or touch a bounding box."""
    west, south, east, north = map(float, bbox)
    xmin, ymin, xmax, ymax = (col(prefix + name) for name in ENVELOPE)
    return (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)


def envelope_union_aggs() -> list[Column]:
    """Return aggregate expressions for the combined envelope of a group."""
    return [
        (F.min if name.endswith("min") else F.max)(name).alias(name)
        for name in ENVELOPE
    ]


def path_segments(xy: Column) -> Column:
    """Return a path's ``(x1, y1, x2, y2)`` segments; a single vertex gives a zero-length one."""
    n_segments = greatest(size(xy) - 1, lit(1))
    return zip_with(
        F.slice(xy, 1, n_segments),
        F.slice(xy, -n_segments, n_segments),
        lambda a, b: F.struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        ),
    )
