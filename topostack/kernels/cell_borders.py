"""Vectorised kernels that compute the partial polygon union within each grid cell."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topostack.kernels import borders, planar, wkb
from topostack.kernels.graphs import label_connected_components
from topostack.model import ENVELOPE

# In these units, vertices are even and cell borders are odd, so no vertex lies on a cell border.
UNITS_PER_METRE = 2_000

# An area ID with one of: a link to another area, closed rings, or an open walk and its endpoints.
CELL_RESULT_TYPE = pa.struct(
    {
        "area_no": pa.int64(),
        "linked_to": pa.int64(),
        "rings": pa.binary(),
        "steps": pa.binary(),
        "ends": pa.list_(pa.binary()),
    }
)

_MAX_BATCH_BYTES = 1 << 18


def _compute_cell_bounds(
    cell_size: pa.Array, tile_x: pa.Array, tile_y: pa.Array
) -> np.ndarray:
    corner = np.array([tile_x, tile_y], float)
    return np.vstack([corner, corner + 1]) * np.asarray(cell_size) - 1


def snap_to_grid(shapes: wkb.Shapes) -> wkb.Shapes:
    """Convert coordinates from metres to grid units, rounding to the nearest even value."""
    x, y = (2 * np.rint(axis * UNITS_PER_METRE / 2) for axis in (shapes.x, shapes.y))
    return replace(shapes, x=x, y=y)


def normalize_polygon(geometry: pa.Array) -> pa.Array:
    """Snap polygons to the grid and orient each ring with the interior on its right.

    Returns null for polygons with no area.
    """
    shapes = snap_to_grid(wkb.decode(geometry))
    oriented = shapes.reversing(
        (planar.compute_ring_areas(shapes) > 0) != shapes.path_is_hole
    )
    return pc.if_else(planar.areas(shapes) > 0, wkb.encode(oriented), None)


def compute_cell_coverage(geometry: pa.Array, *cell: pa.Array) -> pa.Array:
    """Compute how each polygon covers its cell.

    Returns the number of edges that intersect the cell, whether the polygon fills the cell, and
    the polygon's envelope clipped to the cell.
    """
    shapes = wkb.decode(geometry)
    cell_bounds = _compute_cell_bounds(*cell)
    row, x1, y1, x2, y2 = edges = planar.extract_polygon_edges(shapes)
    west, south, east, north = cell_bounds[:, row]
    corner_sides = np.array(
        [edges.side(x, y) for x in (west, east) for y in (south, north)]
    )
    intersects = (
        (corner_sides.min(axis=0) < 0)
        & (corner_sides.max(axis=0) > 0)
        & (x1 < east)
        & (x2 > west)
    )
    intersects &= (np.minimum(y1, y2) < north) & (np.maximum(y1, y2) > south)
    n_edges = np.bincount(row[intersects], minlength=len(shapes))

    crosses_ray = (
        (x1 <= west + 1) & (west + 1 < x2) & (edges.side(west + 1, south + 1) < 0)
    )
    fills_cell = (n_edges == 0) & (
        np.bincount(row[crosses_ray], minlength=len(shapes)) % 2 == 1
    )
    envelope = planar.compute_envelopes(shapes).clip(
        cell_bounds[[0, 1, 0, 1]], cell_bounds[[2, 3, 2, 3]]
    )
    return pa.StructArray.from_arrays(
        [n_edges, fills_cell, *envelope], ["n_edges", "fills", *ENVELOPE]
    )


def _build_cell_overlay(
    geometry: pa.Array, area_cell: np.ndarray, cell_bounds: np.ndarray
) -> borders.Overlay:
    """Overlay the polygons in each cell, splitting their edges at the cell's four sides."""
    edges, weight = planar.extract_directed_edges(wkb.decode(geometry))
    (west, south, east, north), cells = cell_bounds, np.arange(cell_bounds.shape[1])
    cell_edges = [
        *((cells, x, south, x, north) for x in (west, east)),
        *((cells, west, y, east, y) for y in (south, north)),
    ]
    columns = map(
        np.concatenate, zip(edges._replace(row=area_cell[edges.row]), *cell_edges)
    )
    weight, owner = np.pad([weight, edges.row], [(0, 0), (0, cell_bounds.size)])
    return borders.Overlay(planar.Edges(*columns), weight, owner, cell_bounds)


def _build_area_results(
    area_no: np.ndarray, **field_values: np.ndarray | pa.Array
) -> pa.Array:
    """Build one :data:`CELL_RESULT_TYPE` struct per area, with omitted fields set to null."""
    field_values["area_no"] = area_no
    columns = [
        field_values.get(field.name, pa.nulls(len(area_no), field.type))
        for field in CELL_RESULT_TYPE
    ]
    return pa.StructArray.from_arrays(columns, fields=list(CELL_RESULT_TYPE))


def _to_binary_array(items: np.ndarray, sizes: np.ndarray) -> pa.Array:
    byte_offsets = items.itemsize * wkb.offsets(sizes)
    return wkb.binary_array(
        items.view(np.uint8), byte_offsets, np.ones(len(sizes), bool)
    )


def _trace_junction_walks(
    segments: np.ndarray, cell: np.ndarray, cell_bounds: np.ndarray
) -> tuple[list[list[borders.BorderSegment]], list[list[borders.BorderSegment]]]:
    """Trace borders that need segment-by-segment traversal; return the closed and open walks."""
    closed_walks, open_walks = [], []
    for cell_idx, cell_segments in borders.group_segments_by_row(
        segments, cell
    ).items():
        bounds = cell_bounds[:, cell_idx].tolist()
        stop_points = {
            s.end
            for s in cell_segments
            if s.end.real in bounds[::2] or s.end.imag in bounds[1::2]
        }
        for walk in borders.walks(cell_segments, stop_points):
            is_closed = (
                walk[0].start == walk[-1].end and walk[-1].end not in stop_points
            )
            (closed_walks if is_closed else open_walks).append(walk)
    return closed_walks, open_walks


def _compute_cell_results(areas: pa.ListArray, cell_bounds: np.ndarray) -> pa.Array:
    area_no, geometry = areas.flatten().flatten()
    area_no = area_no.to_numpy()
    area_cell = np.repeat(np.arange(len(areas)), areas.value_lengths())
    overlay = _build_cell_overlay(geometry, area_cell, cell_bounds)
    root = label_connected_components(*overlay.links, len(area_no))
    linked_idx = np.flatnonzero(root != np.arange(len(root)))

    segments, cell = overlay.steps()
    is_stop = (
        np.tile([segments["end"].real, segments["end"].imag], (2, 1))
        == cell_bounds[:, cell]
    ).any(axis=0)
    order, sizes, is_closed = borders.trace_simple_walks(segments, cell, is_stop)
    closed_walks, open_walks = _trace_junction_walks(
        np.delete(segments, order), np.delete(cell, order), cell_bounds
    )
    closed_segments, open_segments = (
        segments[order[np.repeat(is_closed, sizes) == flag]] for flag in (True, False)
    )

    simple_rings = borders.build_simple_rings(
        closed_segments, sizes[is_closed], UNITS_PER_METRE
    )
    junction_rings = borders.rings_to_shapes(
        [list(borders.split_into_simple_rings(walk)) for walk in closed_walks],
        UNITS_PER_METRE,
    )
    rings = pa.concat_arrays([wkb.encode(simple_rings), wkb.encode(junction_rings)])
    ring_owners = closed_segments["owner"][wkb.offsets(sizes[is_closed])[:-1]]
    ring_owners = np.r_[
        ring_owners, np.array([walk[0].owner for walk in closed_walks], np.int64)
    ]

    open_segments = np.r_[
        open_segments,
        np.array(
            [tuple(segment) for walk in open_walks for segment in walk],
            borders.BORDER_SEGMENT_DTYPE,
        ),
    ]
    sizes = np.r_[
        sizes[~is_closed], np.array([len(walk) for walk in open_walks], np.int64)
    ]
    first = open_segments[wkb.offsets(sizes)[:-1]]
    last = open_segments[wkb.offsets(sizes)[1:] - 1]
    # Adding zero normalises -0.0 to 0.0, so equal endpoints have identical bytes.
    points = np.column_stack([first["start"], last["end"]]).ravel() + 0j
    endpoints = pa.ListArray.from_arrays(
        2 * np.arange(len(sizes) + 1),
        _to_binary_array(points, np.ones(len(points), np.int64)),
    )
    results = [
        _build_area_results(area_no[linked_idx], linked_to=area_no[root[linked_idx]]),
        _build_area_results(area_no[ring_owners], rings=rings),
        _build_area_results(
            area_no[first["owner"]],
            steps=_to_binary_array(open_segments, sizes),
            ends=endpoints,
        ),
    ]
    cell = area_cell[np.r_[linked_idx, ring_owners, first["owner"]]]
    list_offsets = wkb.offsets(np.bincount(cell, minlength=len(areas)))
    return pa.ListArray.from_arrays(
        list_offsets, pa.concat_arrays(results).take(np.argsort(cell))
    )


def findings(areas: pa.Array, *cell: pa.Array) -> pa.Array:
    """Compute a list of :data:`CELL_RESULT_TYPE` from each cell's ``(area_no, geometry)`` list.

    An area is linked only to the first area of its connected component within the cell.
    """
    byte_offsets = wkb.offsets(pc.binary_length(areas.flatten().field(1)))
    cell_bytes = np.diff(byte_offsets[wkb.offsets(areas.value_lengths())])
    cell_bounds = _compute_cell_bounds(*cell)
    batches = (
        _compute_cell_results(areas[start:end], cell_bounds[:, start:end])
        for start, end in wkb.chunks(cell_bytes, _MAX_BATCH_BYTES)
    )
    return pa.concat_arrays(batches)


def joined_rings(pieces: pa.Array) -> pa.Array:
    """Assemble each list of open border walks into closed rings."""
    row_buffers = [b"".join(row_pieces) for row_pieces in pieces.to_pylist()]
    segments = np.frombuffer(b"".join(row_buffers), borders.BORDER_SEGMENT_DTYPE)
    n_segments = (
        np.array([len(buffer) for buffer in row_buffers], np.int64)
        // borders.BORDER_SEGMENT_DTYPE.itemsize
    )
    row = np.repeat(np.arange(len(row_buffers)), n_segments)
    order, sizes, is_closed = borders.trace_simple_walks(
        segments, row, np.zeros(len(segments), bool)
    )
    walk_row = row[order[wkb.offsets(sizes)[:-1]]]
    is_single_ring = is_closed & (sizes == n_segments[walk_row])
    order = order[np.repeat(is_single_ring, sizes)]
    simple_rings = borders.build_simple_rings(
        segments[order], sizes[is_single_ring], UNITS_PER_METRE
    )

    remaining_rows = np.delete(np.arange(len(row_buffers)), walk_row[is_single_ring])
    remaining_segments = borders.group_segments_by_row(
        np.delete(segments, order), np.delete(row, order)
    )
    rings_per_row = [
        [
            ring
            for walk in borders.trace_closed_walks(remaining_segments[row_idx])
            for ring in borders.split_into_simple_rings(walk)
        ]
        for row_idx in remaining_rows.tolist()
    ]
    rings = [
        wkb.encode(simple_rings),
        wkb.encode(borders.rings_to_shapes(rings_per_row, UNITS_PER_METRE)),
    ]
    return pa.concat_arrays(rings).take(
        np.argsort(np.r_[walk_row[is_single_ring], remaining_rows])
    )
