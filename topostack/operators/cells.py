"""Split geometries across grid cells, keeping only the part relevant to each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topostack.functions.grid import TILE_RANGE_COLUMNS
from topostack.kernels import wkb
from topostack.model import GEOMETRY
from topostack.session import ship_package

_VERTICES_PER_BATCH = 200_000


def _prune_outside_vertices(shapes: wkb.Shapes, bbox: np.ndarray) -> wkb.Shapes:
    """Drop vertices that lie outside the same side of the bounding box as both their neighbours."""
    for axis, sign, bound in zip("xyxy", (-1, -1, 1, 1), bbox):
        is_outside = sign * (getattr(shapes, axis) - bound[shapes.vertex_row]) > 0
        if is_outside.any():
            is_redundant = is_outside & is_outside[shapes.successor]
            is_redundant[shapes.successor] &= is_outside
            shapes = shapes.keeping(~is_redundant)
    return shapes


def bisect_to_cells(
    shapes: wkb.Shapes, ranges: np.ndarray, side: np.ndarray, margin: np.ndarray
) -> Iterator:
    """Bisect each row's tile range into single cells; yield row indices, cells and pruned shapes."""
    pending = [(np.arange(len(shapes)), ranges, shapes)]
    while pending:
        row, ranges, shapes = pending.pop()
        low = ranges[:2] * side[row] - margin[row]
        high = (ranges[2:] + 1) * side[row] + margin[row]
        shapes = _prune_outside_vertices(shapes, np.vstack([low, high]))
        non_empty = np.bincount(shapes.vertex_row, minlength=len(row)) > 0
        extent = ranges[2:] - ranges[:2]
        leaves, to_split = (
            np.flatnonzero(non_empty & (extent.any(axis=0) == split))
            for split in (False, True)
        )
        if len(leaves):
            yield row[leaves], ranges[:2, leaves], shapes.take(leaves)
        parents, axis = np.repeat(to_split, 2), np.repeat(
            extent[:, to_split].argmax(axis=0), 2
        )
        halves, half_idx = ranges[:, parents], np.arange(len(parents))
        middle = (halves[axis, half_idx] + halves[axis + 2, half_idx]) // 2
        is_upper = half_idx % 2
        halves[axis + 2 * (1 - is_upper), half_idx] = middle + is_upper
        sizes = np.bincount(shapes.vertex_row, minlength=len(row))[parents]
        chunks = (
            slice(*bounds)
            for bounds in wkb.chunks(sizes, _VERTICES_PER_BATCH)
            if len(parents)
        )
        pending += (
            (row[parents[chunk]], halves[:, chunk], shapes.take(parents[chunk]))
            for chunk in chunks
        )


def clip_batch_to_cells(
    batch: pa.RecordBatch, keep_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`clip_to_cells` to one Arrow batch in a task, passing ``keep_cols`` through."""
    ranges = np.array([batch[name].to_numpy() for name in TILE_RANGE_COLUMNS])
    sizes = batch["side"].to_numpy(), batch["margin"].to_numpy()
    for row, cells, parts in bisect_to_cells(
        wkb.decode(batch[GEOMETRY]), ranges, *sizes
    ):
        columns = [
            *batch.select(keep_cols).take(row).columns,
            *cells,
            wkb.encode(parts),
        ]
        yield pa.record_batch(columns, [*keep_cols, "tile_x", "tile_y", GEOMETRY])


def clip_to_cells(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per cell ``(tile_x, tile_y)`` that its geometry may intersect.

    Cells lie in the range given by :data:`TILE_RANGE_COLUMNS` and have the row's ``side`` length,
    buffered by its ``margin``. Edges are never cut: those that intersect the cell are unchanged,
    and the rest collapse into a few edges outside it. The vertices of a large geometry, such as a
    river or province, are therefore processed once per bisection level rather than once per cell.
    """
    passthrough_schema = rows.drop(GEOMETRY, "margin", *TILE_RANGE_COLUMNS).schema
    schema = (
        f"{passthrough_schema.toDDL()}, tile_x BIGINT, tile_y BIGINT, {GEOMETRY} BINARY"
    )

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from clip_batch_to_cells(batch, passthrough_schema.names)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(clip_partition, schema)
