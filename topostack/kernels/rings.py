"""Assemble individual rings into polygons with holes."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from topostack.kernels.planar import extract_polygon_edges, compute_ring_areas
from topostack.kernels.wkb import Shapes, positions_within_runs
from topostack.model import POLYGON


def _find_containing_rings(
    shapes: Shapes, ring_areas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (hole, shell) index pairs where the shell covers every vertex of the hole.

    Holes are anticlockwise rings and shells are clockwise rings.
    """
    n_rings, row = len(ring_areas), shapes.path_row
    is_shell = (ring_areas < 0) & np.isin(row, row[ring_areas > 0])
    ring_shapes = replace(
        shapes, wkb_type=POLYGON * is_shell, member_row=np.arange(n_rings)
    )
    shell_edges = extract_polygon_edges(ring_shapes)
    edges = shell_edges._replace(row=row[shell_edges.row])
    hole_vertices = np.flatnonzero(ring_areas[shapes.vertex_path] > 0)

    # Pack each index pair into a single integer to use as a grouping key.
    hit_keys, on_edge_flags = [], []
    points = (shapes.x + 1j * shapes.y)[hole_vertices]
    for frame_edges, _, selected_idx, ray_origins in edges.sight_lines(
        shapes.vertex_row[hole_vertices], points
    ):
        for edge_idx, point_idx in frame_edges.spanning(
            shapes.vertex_row[hole_vertices[selected_idx]], ray_origins.real
        ):
            candidates = frame_edges.take(edge_idx)
            x = ray_origins.real[point_idx]
            y = ray_origins.imag[point_idx]
            on_edge = candidates.holds(x, y)
            is_hit = on_edge | ((x < candidates.x2) & (candidates.side(x, y) < 0))
            hit_keys.append(
                (
                    hole_vertices[selected_idx[point_idx]] * n_rings
                    + shell_edges.row[edge_idx]
                )[is_hit]
            )
            on_edge_flags.append(on_edge[is_hit])
    pair_keys, pair_idx = np.unique(np.concatenate(hit_keys), return_inverse=True)
    is_covered = (np.bincount(pair_idx) % 2 == 1) | (
        np.bincount(pair_idx, np.concatenate(on_edge_flags)) > 0
    )
    vertex, shell = np.divmod(pair_keys[is_covered], n_rings)
    hole_shell_keys, n_covered = np.unique(
        shapes.vertex_path[vertex] * n_rings + shell, return_counts=True
    )
    return np.divmod(
        hole_shell_keys[n_covered == shapes.path_size[hole_shell_keys // n_rings]],
        n_rings,
    )


def assign_holes(shapes: Shapes) -> Shapes:
    """Group rings into polygons with holes, given shapes with one ring per member.

    An anticlockwise ring becomes a hole of the smallest clockwise ring that contains it. Every
    other ring starts a polygon. Ring order is otherwise preserved, as are winding and start vertex.
    """
    ring_areas = compute_ring_areas(shapes) * (shapes.kind[shapes.path_row] == POLYGON)
    hole, shell = _find_containing_rings(shapes, ring_areas)
    smallest_first = np.argsort(-ring_areas[shell], kind="stable")
    hole, first_idx = np.unique(hole[smallest_first], return_index=True)
    parent_shell = np.arange(len(ring_areas))
    parent_shell[hole] = shell[smallest_first][first_idx]

    starts_polygon = parent_shell == np.arange(len(ring_areas))
    order = np.lexsort((~starts_polygon, parent_shell))
    sizes = shapes.path_size[order]
    vertices = np.repeat(shapes.path_bounds[order], sizes) + positions_within_runs(
        sizes
    )
    return Shapes(
        wkb_type=shapes.wkb_type,
        member_row=shapes.path_row[starts_polygon],
        path_member=np.cumsum(starts_polygon[order]) - 1,
        path_size=sizes,
        x=shapes.x[vertices],
        y=shapes.y[vertices],
        extra_axes=shapes.extra_axes,
        zm=None if shapes.zm is None else shapes.zm[vertices],
    )
