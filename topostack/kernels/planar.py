"""Per-feature planar geometry operations, vectorised over a batch.

Operations that relate two features are Spark joins; see :mod:`topostack.operators.spatial`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from topostack.kernels.wkb import Shapes, chunks, offsets, positions_within_runs
from topostack.model import POLYGON

# Number of edge-point or edge-slab pairs held in memory per chunk.
_PAIRS_AT_ONCE = 1 << 18
# Edge count above which a polygon is split into bands, and band height in mean edge heights.
_UNBANDED_EDGES, _EDGES_PER_BAND = 64, 8


class Edges(NamedTuple):
    """Polygon edges, each directed so that ``x1 <= x2``."""

    row: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, selection: np.ndarray) -> Edges:
        return Edges(*(column[selection] for column in self))

    def y_at(self, x: np.ndarray) -> np.ndarray:
        return self.y1 + (self.y2 - self.y1) * ((x - self.x1) / (self.x2 - self.x1))

    def side(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a point's orientation: positive left of the edge, negative right, 0 collinear."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def holds(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return whether a point with ``x1 <= x <= x2`` lies on the edge."""
        return (self.side(x, y) == 0) & ((y - self.y1) * (y - self.y2) <= 0)

    def separates(self, other: Edges) -> np.ndarray:
        """Return whether the endpoints of ``other`` lie strictly on opposite sides of this edge."""
        return (
            np.sign(self.side(other.x1, other.y1))
            * np.sign(self.side(other.x2, other.y2))
            < 0
        )

    def spanning(
        self, row: np.ndarray, x: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (edge, point) index pairs that share a row and have ``x1 <= x <= x2``."""
        # Complex numbers sort by real part first, so they act as a composite (row, x) sort key.
        point_order = np.argsort(row + 1j * x)
        sorted_keys = (row + 1j * x)[point_order]
        first = np.searchsorted(sorted_keys, self.row + 1j * self.x1)
        sizes = (
            np.searchsorted(sorted_keys, self.row + 1j * self.x2, side="right") - first
        )
        for start, end in chunks(sizes, _PAIRS_AT_ONCE):
            edge_idx = np.repeat(np.arange(start, end), sizes[start:end])
            yield edge_idx, point_order[
                first[edge_idx] + positions_within_runs(sizes[start:end])
            ]

    def banded(self) -> tuple[Edges, np.ndarray, np.ndarray]:
        """Replicate each edge into every horizontal band it overlaps, with one row per band.

        Also returns each copy's original edge index and its band's lower and upper bounds. A sweep
        along x within a band only visits edges that are close on both axes, regardless of the
        polygon's orientation.
        """
        ymin = np.minimum(self.y1, self.y2)
        ymax = np.maximum(self.y1, self.y2)
        n_edges = np.bincount(self.row)[self.row]
        total_dy = np.bincount(self.row, ymax - ymin)[self.row]
        is_banded = (n_edges > _UNBANDED_EDGES) & (total_dy > 0)
        # Dividing by a power of two is exact, so a shared vertex maps to one band for all edges.
        band_height = np.ldexp(1.0, np.frexp(_EDGES_PER_BAND * total_dy / n_edges)[1])
        first_band, last_band = (
            np.where(is_banded, np.floor(y / band_height), 0) for y in (ymin, ymax)
        )
        n_bands = (last_band - first_band + 1).astype(np.int64)
        edge_idx = np.repeat(np.arange(len(ymin)), n_bands)
        band = first_band[edge_idx] + positions_within_runs(n_bands)
        band_bounds = np.where(
            is_banded[edge_idx],
            [band, band + 1] * band_height[edge_idx],
            [[-np.inf], [np.inf]],
        )
        row = (
            np.unique(self.row[edge_idx] + 1j * band, return_inverse=True)[1]
            if is_banded.any()
            else self.row
        )
        return self.take(edge_idx)._replace(row=row), edge_idx, band_bounds

    def crossings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of edges in the same row that cross at a point interior to both.

        The output may contain duplicate pairs.
        """
        edges, edge_idx, _ = self.banded()
        ymin = np.minimum(edges.y1, edges.y2)
        ymax = np.maximum(edges.y1, edges.y2)
        for a, b in edges.spanning(edges.row, edges.x1):
            is_candidate = (
                (ymin[a] < ymax[b])
                & (ymin[b] < ymax[a])
                & (edges.x1[b] < edges.x2[a])
                & (a != b)
            )
            edges_a = edges.take(a[is_candidate])
            edges_b = edges.take(b[is_candidate])
            crosses = edges_a.separates(edges_b) & edges_b.separates(edges_a)
            yield edge_idx[a[is_candidate][crosses]], edge_idx[b[is_candidate][crosses]]

    def ordered(self) -> tuple[Edges, np.ndarray]:
        """Order each edge's endpoints by (x, y); also return a sign, -1 if reversed, else 1."""
        sign = np.where(self.x1 + 1j * self.y1 <= self.x2 + 1j * self.y2, 1, -1)
        return (
            Edges(self.row, *np.where(sign > 0, self[1:], self[3:] + self[1:3])),
            sign,
        )

    def _depth(self, row: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Count the edges in each point's row that intersect the vertical line through it."""
        starts, ends = (
            np.sort(self.row + 1j * endpoint_x) for endpoint_x in (self.x1, self.x2)
        )
        return np.searchsorted(starts, row + 1j * x, "right") - np.searchsorted(
            ends, row + 1j * x
        )

    def sight_lines(self, row: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
        """Partition points by which ray-casting direction, north or west, tests fewer edges.

        Yields the original edges, then the edges rotated by 90 degrees, so rays always point north.
        Each tuple also holds the signs from :meth:`ordered`, the indices of the selected points,
        and their coordinates in that frame.
        """
        rotated, sign = Edges(self.row, self.y1, -self.x1, self.y2, -self.x2).ordered()
        cast_west = rotated._depth(row, points.imag) < self._depth(row, points.real)
        yield self, np.ones_like(sign), np.flatnonzero(~cast_west), points[~cast_west]
        yield rotated, sign, np.flatnonzero(cast_west), -1j * points[cast_west]


def compute_envelopes(shapes: Shapes) -> np.ndarray:
    """Return xmin, ymin, xmax and ymax per row."""
    has_geometry = shapes.wkb_type > 0
    starts = np.searchsorted(shapes.vertex_row, np.flatnonzero(has_geometry))
    bounds = np.zeros((4, len(shapes)))
    bounds[:, has_geometry] = [
        reducer.reduceat(axis, starts)
        for reducer in (np.minimum, np.maximum)
        for axis in (shapes.x, shapes.y)
    ]
    return bounds


def compute_ring_areas(shapes: Shapes) -> np.ndarray:
    """Return the signed area per path (shoelace formula), positive for anticlockwise rings."""
    # Translate to the first vertex to avoid precision loss for small areas at large coordinates.
    origin = shapes.path_bounds[shapes.vertex_path]
    x = shapes.x - shapes.x[origin]
    y = shapes.y - shapes.y[origin]
    cross_products = x * y[shapes.successor] - y * x[shapes.successor]
    return np.bincount(shapes.vertex_path, cross_products, len(shapes.path_size)) / 2


def areas(shapes: Shapes) -> np.ndarray:
    """Return each row's shell area minus hole area, ignoring winding; 0 for points and lines."""
    signed_areas = np.abs(compute_ring_areas(shapes)) * np.where(
        shapes.path_is_hole, -1, 1
    )
    return np.where(
        shapes.kind == POLYGON,
        np.bincount(shapes.path_row, signed_areas, len(shapes)),
        0.0,
    )


def _steps(shapes: Shapes) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and length of each segment between consecutive vertices of a path."""
    same_path = np.diff(shapes.vertex_path) == 0
    return (
        shapes.vertex_row[1:][same_path],
        np.hypot(np.diff(shapes.x), np.diff(shapes.y))[same_path],
    )


def lengths(shapes: Shapes) -> np.ndarray:
    """Return the total length of all lines or rings per row."""
    return np.bincount(*_steps(shapes), len(shapes))


def repeats_vertex(shapes: Shapes) -> np.ndarray:
    """Flag rows where a line or ring has consecutive duplicate vertices."""
    row, length = _steps(shapes)
    return np.bincount(row[length == 0], minlength=len(shapes)) > 0


def extract_polygon_edges(shapes: Shapes) -> Edges:
    """Return the edges of all polygon rings, closing any open ring."""
    x = shapes.x
    y = shapes.y
    successor = shapes.successor
    closes_ring = (
        (successor < np.arange(len(x))) & (x == x[successor]) & (y == y[successor])
    )
    start = np.flatnonzero((shapes.kind[shapes.vertex_row] == POLYGON) & ~closes_ring)
    end = successor[start]
    is_forward = x[start] <= x[end]
    left = np.where(is_forward, start, end)
    right = np.where(is_forward, end, start)
    return Edges(shapes.vertex_row[start], x[left], y[left], x[right], y[right])


def extract_directed_edges(shapes: Shapes) -> tuple[Edges, np.ndarray]:
    """Return all ring edges of non-zero length and their signs; see :meth:`Edges.ordered`."""
    x, y = shapes.x, shapes.y
    edges = Edges(shapes.vertex_row, x, y, x[shapes.successor], y[shapes.successor])
    return edges.take((edges.x1 != edges.x2) | (edges.y1 != edges.y2)).ordered()


def split_into_bands(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Clip polygons to horizontal bands and close them along the band boundaries.

    Returns the edges, with one row per band, and the original row of each edge.
    """
    band_edges, edge_idx, (bottom, top) = edges.banded()
    inverse_slope = np.divide(
        band_edges.x2 - band_edges.x1,
        band_edges.y2 - band_edges.y1,
        out=np.zeros(len(edge_idx)),
        where=band_edges.y1 != band_edges.y2,
    )

    def interpolate_x(y: np.ndarray, selection: np.ndarray) -> np.ndarray:
        subset = band_edges.take(selection)
        y = y[selection]
        return np.where(
            y == subset.y2,
            subset.x2,
            (subset.x1 + (y - subset.y1) * inverse_slope[selection]).clip(
                subset.x1, subset.x2
            ),
        )

    endpoints = []
    for x, y in (
        (band_edges.x1.copy(), band_edges.y1),
        (band_edges.x2.copy(), band_edges.y2),
    ):
        clipped_y = y.clip(bottom, top)
        x[clipped_y != y] = interpolate_x(clipped_y, clipped_y != y)
        endpoints += [x, clipped_y]
    parts = [(edge_idx, band_edges.row, *endpoints)]
    exit_masks = (
        np.minimum(band_edges.y1, band_edges.y2) < bottom,
        np.maximum(band_edges.y1, band_edges.y2) >= top,
    )
    for y, exit_idx in zip((bottom, top), map(np.flatnonzero, exit_masks)):
        x = interpolate_x(y, exit_idx)
        left, right = np.lexsort((x, band_edges.row[exit_idx])).reshape(-1, 2).T
        left_edge = exit_idx[left]
        parts.append(
            (
                edge_idx[left_edge],
                band_edges.row[left_edge],
                x[left],
                y[left_edge],
                x[right],
                y[left_edge],
            )
        )
    edge_idx, *columns = map(np.concatenate, zip(*parts))
    band_order = np.argsort(columns[0], kind="stable")
    return Edges(*columns).take(band_order), edges.row[edge_idx[band_order]]


def tangled(shapes: Shapes) -> np.ndarray:
    """Flag rows whose polygon self-intersects: two edges cross at a point interior to both."""
    edges = extract_polygon_edges(shapes)
    self_intersects = np.zeros(len(shapes), bool)
    for edge_idx, _ in edges.crossings():
        self_intersects[edges.row[edge_idx]] = True
    return self_intersects


def decompose_into_trapezoids(
    edges: Edges,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decompose polygons into trapezoids: lower edge, upper edge, left x and right x.

    Polygons must not self-intersect. In each slab between adjacent vertex x coordinates, edges are
    paired from bottom to top (even-odd rule). The result is sorted by lower edge index.
    """
    # Complex numbers sort by real part first, so x coordinates are indexed polygon by polygon.
    endpoint_keys = np.concatenate(
        [edges.row + 1j * edges.x1, edges.row + 1j * edges.x2]
    )
    columns, column_idx = np.unique(endpoint_keys, return_inverse=True)
    xs, (first, last) = columns.imag, column_idx.reshape(2, -1)
    edges_per_slab = np.cumsum(
        np.bincount(first, minlength=len(xs)) - np.bincount(last, minlength=len(xs))
    )

    trapezoids = []
    for chunk_start, chunk_end in chunks(edges_per_slab, _PAIRS_AT_ONCE):
        start = np.clip(first, chunk_start, chunk_end)
        stop = np.clip(last, chunk_start, chunk_end)
        edge_idx = np.repeat(np.arange(len(start)), stop - start)
        slab = start[edge_idx] + positions_within_runs(stop - start)
        y_order = np.lexsort(
            (edges.take(edge_idx).y_at((xs[slab] + xs[slab + 1]) / 2), slab)
        )
        pairs = np.stack(
            [slab[y_order[::2]], edge_idx[y_order[1::2]], edge_idx[y_order[::2]]]
        )
        slab, upper, lower = pairs = pairs[:, np.argsort(pairs[2], kind="stable")]
        # Merge adjacent slabs bounded by the same two edges into one trapezoid.
        is_run_start = (np.diff(pairs, prepend=-2) != [[1], [0], [0]]).any(axis=0)
        is_run_end = np.roll(is_run_start, -1)
        trapezoids.append(
            (
                lower[is_run_start],
                upper[is_run_start],
                xs[slab[is_run_start]],
                xs[slab[is_run_end] + 1],
            )
        )
    columns = [np.concatenate(column) for column in zip(*trapezoids, strict=True)]
    lower_edge_order = np.argsort(columns[0], kind="stable")
    return tuple(column[lower_edge_order] for column in columns)


def simplify(shapes: Shapes, tolerance: float) -> Shapes:
    """Simplify all paths with Douglas-Peucker, leaving rings that would collapse unchanged."""
    points = shapes.x + 1j * shapes.y
    is_nonempty = shapes.path_size > 0
    start = shapes.path_bounds[:-1][is_nonempty]
    stop = shapes.path_bounds[1:][is_nonempty] - 1
    keep = np.zeros(len(points), bool)
    keep[start] = keep[stop] = True
    while (has_interior := stop - start > 1).any():
        start = start[has_interior]
        stop = stop[has_interior]
        sizes = stop - start - 1
        span = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = start[span] + 1 + positions_within_runs(sizes)
        chord = (points[stop] - points[start])[span]
        offset = points[interior_idx] - points[start][span]
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        distance = np.abs(offset - chord * np.clip(projection, 0, 1))
        max_distance = np.maximum.reduceat(distance, offsets(sizes)[:-1])
        farthest = np.flatnonzero(
            (distance == max_distance[span]) & (distance > tolerance)
        )
        farthest = farthest[np.diff(span[farthest], prepend=-1) > 0]
        split = span[farthest]
        pivot = interior_idx[farthest]
        keep[pivot] = True
        start = np.concatenate([start[split], pivot])
        stop = np.concatenate([pivot, stop[split]])

    sizes = np.bincount(shapes.vertex_path[keep], minlength=len(is_nonempty))
    is_collapsed = (sizes < 4) & (shapes.kind[shapes.path_row] == POLYGON)
    keep |= is_collapsed[shapes.vertex_path]
    sizes = np.where(is_collapsed, shapes.path_size, sizes)
    return replace(shapes, path_size=sizes, x=shapes.x[keep], y=shapes.y[keep])
