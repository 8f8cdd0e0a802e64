"""Dissolve adjacent and overlapping polygons of the same class into seamless regions.

A region such as the road network can span the country, so regions are never collected into one
task. Polygons are partitioned over an adaptive grid that subdivides dense cells. Each cell links
its polygons to a representative of their local component and extracts its boundary fragments.
Spark then merges the links into regions and the fragments into rings. Coordinates are snapped to
the millimetre and edges are never clipped, so the result does not depend on the grid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from topostack.frames import arrow_udf, union_all
from topostack.functions.geometry import (
    ENVELOPE_FIELDS,
    SUMMARY_FIELDS,
    filter_by_geometry_kind,
    build_summary_array,
)
from topostack.functions.grid import TILE_RANGE_COLUMNS
from topostack.kernels import cell_borders, planar, wkb
from topostack.kernels.cell_borders import CELL_RESULT_TYPE, UNITS_PER_METRE
from topostack.limits import MAX_EDGES_PER_CELL
from topostack.model import ENVELOPE, GEOMETRY, POLYGON
from topostack.operators.cells import clip_batch_to_cells
from topostack.operators.components import compute_connected_components, with_component
from topostack.operators.joins import skew_aware_join
from topostack.session import ship_package, shuffle_task_count
from topostack.storage.scratch import materialize, write_scratch_table

# Cell side lengths in grid units, from about 500 m down to 13 cm.
_REFINEMENT_FACTOR = 4
_CELL_SIDES = [256 * _REFINEMENT_FACTOR**step for step in reversed(range(7))]

_GRID_KEY = ["side", "tile_x", "tile_y"]
_CELL_KEY = ["class_no", *_GRID_KEY]
_PART_SCHEMA = f"""area_no BIGINT, class_no BIGINT, side INT, tile_x BIGINT, tile_y BIGINT,
    {GEOMETRY} BINARY, n_edges BIGINT, fills BOOLEAN, {ENVELOPE_FIELDS}"""
_AREAS_PER_TASK = 100_000

_findings_udf = arrow_udf(from_arrow_type(pa.list_(CELL_RESULT_TYPE)).simpleString())(
    cell_borders.findings
)
_join_rings_udf = arrow_udf("BINARY")(cell_borders.joined_rings)


@arrow_udf(f"STRUCT<{SUMMARY_FIELDS}, stays BOOLEAN>")
def _inspect_geometry(geometry: pa.Array) -> pa.Array:
    """Summarise each polygon; ``stays`` marks self-intersecting or zero-area ones to keep as is."""
    shapes = wkb.decode(geometry)
    has_area = planar.areas(cell_borders.snap_to_grid(shapes)) > 0
    return build_summary_array(shapes, stays=planar.tangled(shapes) | ~has_area)


@arrow_udf(f"ARRAY<STRUCT<signed_m2 DOUBLE, {GEOMETRY} BINARY>>")
def _split_into_rings(geometry: pa.Array, is_merged: pa.Array) -> pa.Array:
    """Return each ring as a separate polygon with its signed area (negative for holes)."""
    shapes = wkb.decode(geometry)
    ring_areas = planar.compute_ring_areas(shapes)
    ring_idx = np.arange(len(shapes.path_size))
    is_hole = np.where(
        np.asarray(is_merged)[shapes.path_row], ring_areas > 0, shapes.path_is_hole
    )
    ring_shapes = replace(
        shapes,
        wkb_type=np.full(len(ring_idx), POLYGON),
        member_row=ring_idx,
        path_member=ring_idx,
    )
    columns = [np.where(is_hole, -1, 1) * np.abs(ring_areas), wkb.encode(ring_shapes)]
    rings = pa.StructArray.from_arrays(columns, ["signed_m2", GEOMETRY])
    rings_per_row = np.bincount(shapes.path_row, minlength=len(shapes))
    return pa.ListArray.from_arrays(wkb.offsets(rings_per_row), rings)


def _clip_areas(
    in_metres: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-cell parts of each polygon in grid units, with their cell coverage."""
    for batch in batches:
        if in_metres:
            normalized = cell_borders.normalize_polygon(batch[GEOMETRY])
            batch = batch.drop_columns(GEOMETRY).append_column(GEOMETRY, normalized)
        for parts in clip_batch_to_cells(batch, ["area_no", "class_no", "side"]):
            coverage = cell_borders.compute_cell_coverage(
                *parts.select([GEOMETRY, *_GRID_KEY]).columns
            )
            names = parts.schema.names + coverage.type.names
            yield pa.record_batch(parts.columns + coverage.flatten(), names)


def _partition_into_cells(areas: DataFrame) -> Iterator[DataFrame]:
    """Yield, for each cell size, the polygon parts in cells that are not subdivided further.

    ``linked_to`` identifies a polygon that fully covers the part's cell, if there is one.
    """
    # Overlapping polygons have crossing edges, so weight the edge count by the overlap depth.
    overlap_depth = """try_divide(sum((xmax - xmin) * (ymax - ymin)),
                          (max(xmax) - min(xmin)) * (max(ymax) - min(ymin)))"""
    is_dense = f"sum(n_edges) * greatest({overlap_depth} / 2, 1) > {MAX_EDGES_PER_CELL.get(areas.sparkSession)}"
    is_split = expr(
        f"{is_dense} AND side > {_CELL_SIDES[-1]} AND NOT bool_or(fills) AS is_split"
    )
    covering_area = expr("min(IF(fills, area_no, NULL)) AS linked_to")

    tile_ranges = {
        name: floor(2 * rint(col(bound) * UNITS_PER_METRE / 2) / _CELL_SIDES[0])
        for name, bound in zip(TILE_RANGE_COLUMNS, ENVELOPE)
    }
    ship_package(areas.sparkSession)
    pending = areas
    for cell_size in _CELL_SIDES:
        grid_columns = {"side": lit(cell_size), "margin": lit(1)} | tile_ranges
        clipped = (
            pending.withColumns(grid_columns)
            .select("area_no", "class_no", GEOMETRY, *grid_columns)
            .mapInArrow(partial(_clip_areas, pending is areas), _PART_SCHEMA)
        )
        parts = write_scratch_table(clipped.where("n_edges > 0 OR fills"), "cells").rows
        flagged_cells = materialize(
            parts.groupBy(_CELL_KEY)
            .agg(is_split, covering_area)
            .where("is_split OR linked_to IS NOT NULL"),
            n_split=count_if("is_split"),
        )
        classified = skew_aware_join(
            parts, flagged_cells, _CELL_KEY, "left", spread_by=["area_no"]
        )
        yield classified.where("is_split IS NOT TRUE")
        if not flagged_cells.totals["n_split"]:
            return
        first_child = [col(f"tile_{axis}") * _REFINEMENT_FACTOR for axis in "xy"]
        tile_ranges = dict(
            zip(
                TILE_RANGE_COLUMNS,
                first_child + [tile + _REFINEMENT_FACTOR - 1 for tile in first_child],
            )
        )
        pending = classified.where("is_split").repartition(
            shuffle_task_count(areas.sparkSession), "area_no"
        )


def analyze_cells(areas: DataFrame, n_areas: int = 0) -> DataFrame:
    """Compute the polygon links and boundaries within each grid cell.

    ``areas`` must have ``area_no``, ``class_no`` and an envelope, and must not self-intersect.

    A cell fully covered by one polygon has no boundary, so its polygons are linked without being
    compared. Overlaps of any depth therefore need work only along their outer boundary, in cells
    with a bounded number of edges.
    """
    parts = union_all(_partition_into_cells(areas))
    covered_links = parts.where("area_no != linked_to").select("area_no", "linked_to")
    return (
        parts.where("linked_to IS NULL")
        .repartition(
            shuffle_task_count(areas.sparkSession, n_areas, _AREAS_PER_TASK), *_CELL_KEY
        )
        .groupBy(_CELL_KEY)
        .agg(collect_list(struct("area_no", GEOMETRY)).alias("areas"))
        .select(_findings_udf("areas", *_GRID_KEY).alias("findings"))
        .select(inline("findings"))
        .unionByName(covered_links, allowMissingColumns=True)
    )


def _assemble_rings(cell_results: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``(area_no, rings)``: the closed boundaries, each with one polygon it encloses."""
    fragments = cell_results.dropna(subset="steps").join(
        areas.select("area_no", "class_no"), "area_no"
    )
    fragments = materialize(
        fragments.withColumn("piece_no", monotonically_increasing_id())
    ).rows
    endpoints = fragments.select("piece_no", "class_no", explode("ends").alias("end"))
    assembled = (
        with_component(fragments, endpoints, ["class_no", "end"], node="piece_no")
        .repartition(shuffle_task_count(areas.sparkSession), "component")
        .groupBy("component")
        .agg(F.min("area_no").alias("area_no"), collect_list("steps").alias("pieces"))
        .select("area_no", _join_rings_udf("pieces").alias("rings"))
    )
    return assembled.union(cell_results.select("area_no", "rings").dropna())


def dissolve(polygons: DataFrame, by: Sequence[str]) -> DataFrame:
    """Dissolve polygons with equal ``by`` columns into regions of any size, one row per ring.

    Each row has the ``by`` columns, the region's ``region_id``, ``n_areas`` and ``region_m2``, and
    the ring's ``is_hole`` and ``geometrie``. Identical polygons are deduplicated. Self-intersecting
    and zero-area polygons each form their own region, with their rings unchanged.
    """
    deduplicated = polygons.select(struct(*by).alias("class"), GEOMETRY).distinct()
    id_columns = {
        "area_no": monotonically_increasing_id(),
        "class_no": xxhash64(to_json("class")),
    }
    materialized = materialize(
        filter_by_geometry_kind(deduplicated, POLYGON, _inspect_geometry).withColumns(
            id_columns
        )
    )
    areas = materialized.rows
    analyzed = analyze_cells(areas.where("NOT stays"), materialized.n_rows)
    cell_results = write_scratch_table(analyzed, "findings").rows

    links = (
        cell_results.selectExpr("area_no AS a", "linked_to AS b").dropna().distinct()
    )
    labels = compute_connected_components(links).narrowed(
        lambda df: df.toDF("area_no", "region")
    )

    def with_region(df: DataFrame) -> DataFrame:
        labelled = skew_aware_join(
            df, labels, ["area_no"], "left", spread_by=["area_no"]
        )
        return labelled.withColumn("region", coalesce("region", "area_no"))

    merged = _assemble_rings(cell_results, areas).withColumn("is_merged", lit(True))
    boundaries = merged.union(
        areas.where("stays").select("area_no", GEOMETRY, lit(False))
    )
    ring_arrays = boundaries.select(
        "area_no", _split_into_rings("rings", "is_merged").alias("rings")
    )
    rings = with_region(
        materialize(ring_arrays.select("area_no", inline("rings"))).rows
    )

    area_ids = areas.select(
        "area_no", "class", xxhash64("class_no", GEOMETRY).alias("area_id")
    )
    region_stats = (
        with_region(area_ids)
        .groupBy("region", "class")
        .agg(F.min("area_id").alias("region_id"), count("*").alias("n_areas"))
    )
    # Sum as decimals so the result does not depend on row order.
    region_area = expr("double(sum(signed_m2::DECIMAL(28, 8))) AS region_m2")
    regions = materialize(
        region_stats.join(rings.groupBy("region").agg(region_area), "region")
    )
    return skew_aware_join(
        rings, regions, ["region"], spread_by=["area_no"]
    ).selectExpr(
        "class.*",
        "region_id",
        "n_areas",
        "region_m2",
        "signed_m2 < 0 AS is_hole",
        GEOMETRY,
    )
