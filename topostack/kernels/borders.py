"""Compute the boundary rings of a union of overlapping polygons from their edges.

Edge endpoints have integer coordinates, so intersection and collinearity tests are exact.
Edges are split into segments at intersections, and ray casting counts the polygons on each side.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from topostack.kernels.graphs import label_connected_components
from topostack.kernels.planar import Edges
from topostack.kernels.wkb import Shapes, offsets, positions_within_runs
from topostack.model import POLYGON

BORDER_SEGMENT_DTYPE = np.dtype(
    [("start", complex), ("end", complex), ("heading", float), ("owner", np.int64)]
)


class BorderSegment(NamedTuple):
    """A directed border segment with the interior on its right; ``owner`` is a source polygon."""

    start: complex
    end: complex
    heading: float
    owner: int


def _find_split_points(edges: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge indices and the points where those edges end, touch a vertex or cross an edge."""
    banded, edge_ids, _ = edges.banded()
    row = np.tile(banded.row, 2)
    x = np.r_[banded.x1, banded.x2]
    y = np.r_[banded.y1, banded.y2]
    endpoints = x + 1j * y
    y_min = np.minimum(banded.y1, banded.y2)
    y_max = np.maximum(banded.y1, banded.y2)
    yield np.tile(edge_ids, 2), endpoints
    for edge, vertex in banded.spanning(row, x):
        in_y_range = np.flatnonzero(
            (y_min[edge] <= y[vertex]) & (y[vertex] <= y_max[edge])
        )
        edge = edge[in_y_range]
        point = endpoints[vertex[in_y_range]]
        interior = np.flatnonzero(
            (point != endpoints[edge]) & (point != endpoints[edge + len(edge_ids)])
        )
        edge, point = edge[interior], point[interior]
        on_edge = banded.take(edge).holds(point.real, point.imag)
        yield edge_ids[edge[on_edge]], point[on_edge]
    for a, b in edges.crossings():
        # Python integers are exact, so all edges through an intersection get the same coordinates.
        edges_a, edges_b = (
            Edges(*(n.astype(np.int64).astype(object) for n in edges.take(e)))
            for e in (a, b)
        )
        start_side, end_side = edges_b.side(edges_a.x1, edges_a.y1), edges_b.side(
            edges_a.x2, edges_a.y2
        )
        x, y = (
            (start_side * q - end_side * p) / (start_side - end_side)
            for p, q in ((edges_a.x1, edges_a.x2), (edges_a.y1, edges_a.y2))
        )
        yield np.r_[a, b], np.tile(x.astype(float) + 1j * y.astype(float), 2)


def _find_edges_above(
    edges: Edges, source_ids: np.ndarray, origins: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield point and edge indices pairing each ray origin with every edge that passes above it.

    Each origin lies on its edge in ``source_ids``. Edges collinear with that edge are excluded.
    """
    for edge, point in edges.spanning(edges.row[source_ids], origins.real):
        candidates = edges.take(edge)
        origin = origins[point]
        spans = (candidates.x1 + 1j * candidates.y1 <= origin) & (
            origin < candidates.x2 + 1j * candidates.y2
        )
        above = np.flatnonzero(spans & (candidates.side(origin.real, origin.imag) < 0))
        candidates = candidates.take(above)
        sources = edges.take(source_ids[point[above]])
        above = above[
            (candidates.side(sources.x1, sources.y1) != 0)
            | (candidates.side(sources.x2, sources.y2) != 0)
        ]
        yield point[above], edge[above]


class Overlay:
    """Each row's edges split into segments, with the number of polygons on either side.

    ``weight`` is 1 for an edge with its ``owner`` polygon on the right, -1 on the left, and 0 for
    an edge that only splits others. Given a ``bbox`` per row, only segments inside it are
    processed. ``links`` pairs the owners that overlap or are adjacent along those segments.
    """

    def __init__(
        self,
        edges: Edges,
        weight: np.ndarray,
        owner: np.ndarray,
        bbox: np.ndarray | None = None,
    ):
        edge, point = map(np.concatenate, zip(*_find_split_points(edges)))
        point_order = np.lexsort((point, edge))
        edge = edge[point_order]
        start = point[point_order][:-1]
        end = point[point_order][1:]
        mask = (np.diff(edge) == 0) & (start != end) & (weight[edge[1:]] != 0)
        if bbox is not None:
            (west, south, east, north), midpoints = (
                bbox[:, edges.row[edge[1:]]],
                (start + end) / 2,
            )
            mask &= (
                (west < midpoints.real)
                & (midpoints.real < east)
                & (south < midpoints.imag)
                & (midpoints.imag < north)
            )
        edge = edge[1:][mask]
        start = start[mask]
        end = end[mask]
        segment_order = np.lexsort((end, start, edges.row[edge]))
        edge = edge[segment_order]
        start = start[segment_order]
        end = end[segment_order]
        is_first = np.diff([edges.row[edge], start, end], prepend=-1).any(axis=0)
        segment_ids = np.cumsum(is_first) - 1
        source_ids = edge[is_first]

        self.lines = edges.take(source_ids)
        self.owner = owner[source_ids]
        self.start = start[is_first]
        self.end = end[is_first]
        self.more_on_right = np.bincount(segment_ids, weight[edge])
        self.on_left = np.zeros(len(source_ids))
        links = [[owner[edge], self.owner[segment_ids]]]
        for oriented_edges, sign, selected, midpoints in edges.sight_lines(
            self.lines.row, (self.start + self.end) / 2
        ):
            point, hit_edge = map(
                np.concatenate,
                zip(
                    *_find_edges_above(oriented_edges, source_ids[selected], midpoints)
                ),
            )
            winding_delta = (weight * sign)[hit_edge]
            side_correction = np.where(
                sign[source_ids[selected]] < 0, self.more_on_right[selected], 0
            )
            self.on_left[selected] = (
                np.bincount(point, winding_delta, len(selected)) - side_correction
            )
            pairs, pair_ids = np.unique(
                selected[point] << 32 | owner[hit_edge], return_inverse=True
            )
            covered_segments, covering_owners = np.divmod(
                pairs[np.bincount(pair_ids, winding_delta) > 0], 1 << 32
            )
            links.append([self.owner[covered_segments], covering_owners])
        self.links = np.hstack(links)

    def steps(self, even_odd: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`borders` as a :data:`BORDER_SEGMENT_DTYPE` array and each segment's row."""
        coverage_counts = self.on_left, self.on_left + self.more_on_right
        left, right = (
            count % 2 == 1 if even_odd else count > 0 for count in coverage_counts
        )
        direction = np.array(
            [self.lines.y2 - self.lines.y1, self.lines.x2 - self.lines.x1], np.int64
        )
        heading = np.arctan2(
            *(np.where(left, -direction, direction) // np.gcd(*direction))
        )
        endpoints = np.where(left, self.end, self.start), np.where(
            left, self.start, self.end
        )
        segments = np.empty(len(heading), BORDER_SEGMENT_DTYPE)
        for name, column in zip(
            BORDER_SEGMENT_DTYPE.names, (*endpoints, heading, self.owner)
        ):
            segments[name] = column
        return segments[left != right], self.lines.row[left != right]

    def borders(self, n_rows: int, even_odd: bool = False) -> list[list[BorderSegment]]:
        """Return the border segments of each row's polygon union, or of its even-odd fill."""
        segments_by_row = group_segments_by_row(*self.steps(even_odd))
        return [segments_by_row[row] for row in range(n_rows)]


def group_segments_by_row(
    steps: np.ndarray, rows: np.ndarray
) -> defaultdict[int, list[BorderSegment]]:
    segments_by_row = defaultdict(list)
    for row, segment in zip(rows.tolist(), map(BorderSegment._make, steps.tolist())):
        segments_by_row[row].append(segment)
    return segments_by_row


def trace_simple_walks(
    steps: np.ndarray, row: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trace the junction-free :func:`walks` of all rows; ``stops`` marks segments that end a walk.

    Returns the segment indices in traversal order, each walk's size, and whether it is closed.
    """
    indices = np.arange(len(steps))
    points = np.r_[steps["start"], steps["end"]]
    vertex_keys = np.array([points.imag, points.real, np.tile(row, 2)])
    key_order = np.lexsort(vertex_keys)
    vertex_ids = np.empty(len(points), np.int64)
    vertex_ids[key_order] = (
        np.cumsum(np.diff(vertex_keys[:, key_order], prepend=-1).any(axis=0)) - 1
    )
    start, end = vertex_ids.reshape(2, -1)
    out_degree, in_degree = (
        np.bincount(ids, minlength=len(points)) for ids in (start, end[~stops])
    )
    is_junction = (out_degree > 1) | (in_degree > 1)
    incoming = np.full(len(points), -1)
    incoming[end[~stops]] = indices[~stops]

    is_start = incoming[start] < 0
    predecessor = np.where(is_start, indices, incoming[start])
    walk_ids = label_connected_components(indices, predecessor, len(steps))
    is_closed = np.bincount(walk_ids[is_start], minlength=len(steps)) == 0
    is_simple = (
        np.bincount(
            walk_ids[is_junction[start] | is_junction[end]], minlength=len(steps)
        )
        == 0
    )
    predecessor = np.where(
        ~is_simple[walk_ids] | (is_closed[walk_ids] & (walk_ids == indices)),
        indices,
        predecessor,
    )
    # List ranking by pointer jumping: each pass doubles the distance to the predecessor.
    rank = (predecessor != indices).astype(np.int64)
    while (predecessor_rank := rank[predecessor]).any():
        rank = rank + predecessor_rank
        predecessor = predecessor[predecessor]

    simple_indices = np.flatnonzero(is_simple[walk_ids])
    sizes = np.bincount(walk_ids[simple_indices], minlength=len(steps))
    order = np.empty_like(simple_indices)
    order[offsets(sizes)[walk_ids[simple_indices]] + rank[simple_indices]] = (
        simple_indices
    )
    return order, sizes[sizes > 0], is_closed[sizes > 0]


def build_simple_rings(
    steps: np.ndarray, sizes: np.ndarray, units_per_metre: int
) -> Shapes:
    """Convert consecutive closed, junction-free walks to rings, one row per walk.

    Rings are normalized as in :func:`split_into_simple_rings`.
    """
    walk_ids = np.arange(len(sizes))
    points = steps["start"]
    rings = Shapes(
        np.full(len(sizes), POLYGON),
        walk_ids,
        walk_ids,
        sizes,
        points.real,
        points.imag,
    )
    is_corner = np.empty(len(steps), bool)
    is_corner[rings.successor] = steps["heading"] != steps["heading"][rings.successor]
    rings = rings.keeping(is_corner)
    is_ring = rings.path_size > 2
    ring_starts = rings.path_bounds[:-1][is_ring]
    sizes = rings.path_size[is_ring]
    min_offsets = (
        np.lexsort((rings.y, rings.x, rings.vertex_path))[ring_starts] - ring_starts
    )
    ring_ids = np.repeat(np.arange(len(sizes)), sizes + 1)
    vertex_ids = (
        ring_starts[ring_ids]
        + (min_offsets[ring_ids] + positions_within_runs(sizes + 1)) % sizes[ring_ids]
    )
    x = rings.x[vertex_ids] / units_per_metre
    y = rings.y[vertex_ids] / units_per_metre
    return Shapes(
        POLYGON * is_ring, walk_ids[is_ring], np.arange(len(sizes)), sizes + 1, x, y
    )


def walks(
    steps: Sequence[BorderSegment], stops: Collection[complex] = ()
) -> Iterator[list[BorderSegment]]:
    """Chain segments into walks that end when they close or reach a point in ``stops``.

    At a junction, a walk takes the sharpest right turn regardless of where it started.
    """
    outgoing = defaultdict(list)
    for segment in steps:
        outgoing[segment.start].append(segment)
    unvisited = set(steps)
    ends = {segment.end for segment in steps}.difference(stops)
    for segment in sorted(steps, key=lambda segment: segment.start in ends):
        walk = []
        while segment in unvisited:
            unvisited.remove(segment)
            walk.append(segment)
            candidates, reverse_heading = (
                () if segment.end in stops else outgoing[segment.end]
            ), segment.heading - math.pi
            segment = min(
                candidates,
                key=lambda candidate: (candidate.heading - reverse_heading) % math.tau,
                default=None,
            )
        if walk:
            yield walk


def trace_closed_walks(steps: Sequence[BorderSegment]) -> Iterator[list[BorderSegment]]:
    """Yield all closed walks of a complete border. Rounding can drop a segment far shorter than a
    micrometre; such gaps are bridged by continuing at the nearest start of an open walk.
    """
    open_walks = []
    for walk in walks(steps):
        if walk[-1].end == walk[0].start:
            yield walk
        else:
            open_walks.append(walk)
    while open_walks:
        nearest = min(
            range(len(open_walks)),
            key=lambda i: abs(open_walks[i][0].start - open_walks[0][-1].end),
        )
        if nearest:
            open_walks[0].extend(open_walks.pop(nearest))
        else:
            yield open_walks.pop(0)


def split_into_simple_rings(
    walk: Sequence[BorderSegment], corners_only: bool = True
) -> Iterator[list[complex]]:
    """Split a closed walk into simple closed rings, each starting at its smallest (x, y) vertex."""
    stack, index_by_vertex = [], {}
    for segment in (*walk, walk[0]):
        if segment.start in index_by_vertex:
            cycle = stack[index_by_vertex[segment.start] :]
            del stack[index_by_vertex[segment.start] :]
            for cycle_segment in cycle:
                del index_by_vertex[cycle_segment.start]
            adjacent_pairs = zip(cycle[-1:] + cycle, cycle)
            ring = [
                b.start
                for a, b in adjacent_pairs
                if a.heading != b.heading or not corners_only
            ]
            if len(ring) > 2:
                min_index = ring.index(
                    min(ring, key=lambda vertex: (vertex.real, vertex.imag))
                )
                yield ring[min_index:] + ring[: min_index + 1]
        index_by_vertex[segment.start] = len(stack)
        stack.append(segment)


def rings_to_shapes(
    rings_by_row: Sequence[Sequence[list[complex]]], units_per_metre: int
) -> Shapes:
    """Convert each row's rings to geometries in metres, with every ring as a separate member."""
    n_rings = np.array([len(rings) for rings in rings_by_row], np.int64)
    sizes = np.array([len(ring) for rings in rings_by_row for ring in rings], np.int64)
    vertices = np.array(
        [vertex for rings in rings_by_row for ring in rings for vertex in ring], complex
    )
    members = np.repeat(np.arange(len(rings_by_row)), n_rings), np.arange(len(sizes))
    x = vertices.real / units_per_metre
    y = vertices.imag / units_per_metre
    return Shapes(POLYGON * (n_rings > 0), *members, sizes, x, y)
