"""Vectorised conversion between well-known binary (WKB) and flat coordinate arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topostack.model import POINT, POLYGON

# Offset from a single geometry type code to the corresponding multi-geometry type code.
MULTI_TYPE_OFFSET = 3
# ISO WKB adds 1000 times these flags to the type code of a geometry with Z or M coordinates.
HAS_Z, HAS_M = 1, 2


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run sizes."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def chunks(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges that each total about ``target_size``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return pairwise([0, *split_points.tolist(), len(sizes)])


def binary_array(
    data: np.ndarray, value_offsets: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from a byte buffer, offsets and a validity mask."""
    validity = np.packbits(is_valid, bitorder="little")
    buffers = [
        pa.py_buffer(buf) for buf in (validity, value_offsets.astype(np.int64), data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(is_valid), buffers).cast(
        pa.binary()
    )


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _vertex_size_bytes(extra_axes: np.ndarray) -> np.ndarray:
    return 16 + 8 * np.bitwise_count(extra_axes).astype(np.int64)


@dataclass
class Shapes:
    """A columnar batch of geometries, nested as rows, members, paths and vertices.

    A path is a point, a line or a ring. A row without a valid geometry has ``wkb_type`` 0.
    If Z or M coordinates were decoded, ``extra_axes`` holds each row's dimension flags and ``zm``
    holds the per-vertex values.
    """

    wkb_type: np.ndarray
    member_row: np.ndarray
    path_member: np.ndarray
    path_size: np.ndarray
    x: np.ndarray
    y: np.ndarray
    extra_axes: np.ndarray | int = 0
    zm: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.wkb_type)

    @cached_property
    def kind(self) -> np.ndarray:
        return np.where(
            self.wkb_type > MULTI_TYPE_OFFSET,
            self.wkb_type - MULTI_TYPE_OFFSET,
            self.wkb_type,
        )

    @cached_property
    def path_row(self) -> np.ndarray:
        return self.member_row[self.path_member]

    @cached_property
    def path_is_hole(self) -> np.ndarray:
        return np.diff(self.path_member, prepend=-1) == 0

    @cached_property
    def path_bounds(self) -> np.ndarray:
        return offsets(self.path_size)

    @cached_property
    def vertex_path(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.path_size)), self.path_size)

    @cached_property
    def vertex_row(self) -> np.ndarray:
        return np.repeat(self.path_row, self.path_size)

    @cached_property
    def successor(self) -> np.ndarray:
        """The index of the next vertex on the path, wrapping from the last to the first."""
        next_vertex = np.arange(1, len(self.x) + 1)
        non_empty = self.path_size > 0
        next_vertex[self.path_bounds[1:][non_empty] - 1] = self.path_bounds[:-1][
            non_empty
        ]
        return next_vertex

    def keeping(self, vertices: np.ndarray) -> Shapes:
        """Return a copy with only the selected vertices, each on its original path."""
        sizes = np.bincount(self.vertex_path[vertices], minlength=len(self.path_size))
        return replace(self, path_size=sizes, x=self.x[vertices], y=self.y[vertices])

    def reversing(self, path_mask: np.ndarray) -> Shapes:
        """Return a copy with the vertex order of the selected paths reversed."""
        path = self.vertex_path
        vertex = np.arange(len(self.x))
        reversed_vertex = (
            self.path_bounds[path] + self.path_bounds[path + 1] - 1 - vertex
        )
        return self.keeping(np.where(path_mask[path], reversed_vertex, vertex))

    def take(self, rows: np.ndarray) -> Shapes:
        """Select rows by index, dropping empty members and empty holes."""
        member_size = np.bincount(self.path_member, self.path_size)[self.path_member]
        valid_paths = np.flatnonzero(
            np.where(self.path_is_hole, self.path_size, member_size) > 0
        )
        start, stop = (
            np.searchsorted(self.path_row[valid_paths], rows, side)
            for side in ("left", "right")
        )
        paths = valid_paths[
            np.repeat(start, stop - start) + positions_within_runs(stop - start)
        ]
        sizes = self.path_size[paths]
        is_first = ~self.path_is_hole[paths]
        vertices = np.repeat(self.path_bounds[paths], sizes) + positions_within_runs(
            sizes
        )
        members = (
            np.repeat(np.arange(len(rows)), stop - start)[is_first],
            np.cumsum(is_first) - 1,
        )
        return Shapes(
            self.wkb_type[rows], *members, sizes, self.x[vertices], self.y[vertices]
        )


class Cursors:
    """A WKB reader with one cursor per value, all advanced in lockstep one header at a time."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, value_offsets, data = values.buffers()
        value_offsets = np.frombuffer(
            value_offsets, np.int64, len(values) + 1, 8 * values.offset
        )
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = value_offsets[:-1].copy()
        self.end = value_offsets[1:]
        self.readable = np.ones(len(values), bool)
        self.big_endian = np.zeros(len(values), bool)
        self.extra_axes = np.zeros(len(values), np.int64)

    def require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        self.readable[rows[~condition]] = False

    def skip(self, rows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        start = self.position[rows]
        self.require(rows, start + n_bytes <= self.end[rows])
        self.position[rows] = np.minimum(start + n_bytes, self.end[rows])
        return start

    def numbers(
        self, positions: np.ndarray, dtype: str, swap_bytes: np.ndarray | bool = False
    ) -> np.ndarray:
        values = _unaligned_view(self.data, dtype)[positions]
        return (
            np.where(swap_bytes, values.byteswap(), values)
            if np.any(swap_bytes)
            else values
        )

    def integer(self, rows: np.ndarray) -> np.ndarray:
        return self.numbers(self.skip(rows, 4), "<u4", self.big_endian[rows]).astype(
            np.int64
        )

    def count(self, rows: np.ndarray, has_count: np.ndarray) -> np.ndarray:
        """Read the count field for rows that have one, defaulting to 1 for the rest."""
        counts = np.ones(len(rows), np.int64)
        counts[has_count] = self.integer(rows[has_count])
        return counts

    def header(self, rows: np.ndarray) -> np.ndarray:
        byte_order = self.data[self.skip(rows, 1)]
        self.require(rows, byte_order <= 1)
        self.big_endian[rows] = byte_order == 0
        return self.integer(rows)

    def repeat(self, rows: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the readable rows with at least one item, then at least two, and so on."""
        while (remaining := (counts > 0) & self.readable[rows]).any():
            rows = rows[remaining]
            counts = counts[remaining] - 1
            yield rows

    def shapes(
        self, wkb_type: np.ndarray, n_members: np.ndarray, paths: np.ndarray
    ) -> Shapes:
        """Read the vertices of ``paths``, stacked as (row, member, size, position, big-endian).

        Geometries that are unreadable, empty or have a non-finite coordinate get no members.
        """
        row, member, size, start, big_endian = paths[:, self.readable[paths[0]]]
        vertex_bytes = np.repeat(_vertex_size_bytes(self.extra_axes)[row], size)
        positions = np.repeat(start, size) + vertex_bytes * positions_within_runs(size)
        swap_bytes = np.repeat(big_endian.astype(bool), size)
        x, y = (
            self.numbers(positions + offset, "<f8", swap_bytes) for offset in (0, 8)
        )

        vertex_row = np.repeat(row, size)
        is_valid = np.bincount(row, size, len(wkb_type)) > 0
        is_valid[vertex_row[~(np.isfinite(x) & np.isfinite(y))]] = False
        n_members, zm_kwargs = n_members * is_valid, {}
        if self.extra_axes.any():
            zm = [
                self.numbers(positions + offset, "<f8", swap_bytes)
                for offset in (16, vertex_bytes - 8)
            ]
            zm = np.column_stack(zm)[is_valid[vertex_row]]
            zm_kwargs = {"extra_axes": self.extra_axes * is_valid, "zm": zm}
        return Shapes(
            wkb_type=wkb_type * is_valid,
            member_row=np.repeat(np.arange(len(is_valid)), n_members),
            path_member=(offsets(n_members)[row] + member)[is_valid[row]],
            path_size=size[is_valid[row]],
            x=x[is_valid[vertex_row]],
            y=y[is_valid[vertex_row]],
            **zm_kwargs,
        )


def decode(values: pa.Array, z_and_m: bool = False) -> Shapes:
    """Decode WKB points, lines, polygons and their multi variants, in either byte order.

    Geometries with Z or M coordinates are treated as unreadable unless ``z_and_m`` is set.
    """
    cursors = Cursors(values)
    all_rows = np.arange(len(values))
    wkb_type = cursors.header(all_rows)
    if z_and_m:
        cursors.extra_axes = np.minimum(wkb_type // 1_000, HAS_Z + HAS_M)
    wkb_type -= 1_000 * cursors.extra_axes
    cursors.require(
        all_rows, (wkb_type >= POINT) & (wkb_type <= POLYGON + MULTI_TYPE_OFFSET)
    )
    is_multi = wkb_type > MULTI_TYPE_OFFSET
    kind = wkb_type - MULTI_TYPE_OFFSET * is_multi
    n_members = cursors.count(all_rows, is_multi)
    # A single geometry is its own first member, so rewind to read its header again.
    cursors.position[cursors.readable & ~is_multi] -= 5

    path_batches = [np.empty((5, 0), np.int64)]
    for member_idx, members in enumerate(cursors.repeat(all_rows, n_members)):
        member_type = kind[members] + 1_000 * cursors.extra_axes[members]
        cursors.require(members, cursors.header(members) == member_type)
        for rows in cursors.repeat(
            members, cursors.count(members, kind[members] == POLYGON)
        ):
            size = cursors.count(rows, kind[rows] != POINT)
            start = cursors.skip(
                rows, _vertex_size_bytes(cursors.extra_axes[rows]) * size
            )
            member = np.full_like(rows, member_idx)
            path_batches.append(
                np.stack([rows, member, size, start, cursors.big_endian[rows]])
            )
    cursors.require(all_rows, cursors.position == cursors.end)
    paths = np.concatenate(path_batches, axis=1)
    return cursors.shapes(
        wkb_type, n_members, paths[:, np.argsort(paths[0], kind="stable")]
    )


def encode(shapes: Shapes) -> pa.Array:
    """Encode each row as little-endian WKB, promoted to its multi-geometry type."""
    is_valid = shapes.wkb_type > 0
    member_kind = shapes.kind[shapes.member_row]
    has_count = shapes.kind[shapes.path_row] != POINT
    n_members = np.bincount(shapes.member_row, minlength=len(shapes))
    n_paths = np.bincount(shapes.path_member, minlength=len(member_kind))
    extra_axes = np.broadcast_to(shapes.extra_axes, len(shapes))
    stride = _vertex_size_bytes(extra_axes)[shapes.path_row]

    # An item's byte offset is the total size of all preceding row headers, member headers and paths.
    row_bytes = offsets(9 * is_valid)
    member_bytes = offsets(np.where(member_kind == POLYGON, 9, 5))
    path_bytes = offsets(4 * has_count + stride * shapes.path_size)
    member_offsets = member_bytes + path_bytes[offsets(n_paths)]
    value_offsets = row_bytes + member_offsets[offsets(n_members)]
    row_pos = value_offsets[:-1][is_valid]
    member_pos = row_bytes[shapes.member_row + 1] + member_offsets[:-1]
    path_pos = row_bytes[shapes.path_row + 1] + member_bytes[shapes.path_member + 1]
    path_pos += path_bytes[:-1]
    vertex_bytes = np.repeat(stride, shapes.path_size)
    vertex_pos = np.repeat(path_pos + 4 * has_count, shapes.path_size)
    vertex_pos += vertex_bytes * positions_within_runs(shapes.path_size)

    data = np.zeros(value_offsets[-1] + 8, np.uint8)
    integers = _unaligned_view(data, "<u4")
    doubles = _unaligned_view(data, "<f8")
    data[row_pos] = data[member_pos] = 1
    integers[row_pos + 1] = (shapes.kind + MULTI_TYPE_OFFSET + 1_000 * extra_axes)[
        is_valid
    ]
    integers[row_pos + 5] = n_members[is_valid]
    integers[member_pos + 1] = member_kind + 1_000 * extra_axes[shapes.member_row]
    integers[member_pos[member_kind == POLYGON] + 5] = n_paths[member_kind == POLYGON]
    integers[path_pos[has_count]] = shapes.path_size[has_count]
    doubles[vertex_pos], doubles[vertex_pos + 8] = shapes.x, shapes.y
    if shapes.zm is not None:
        for axis, offset, coords in zip(
            (HAS_Z, HAS_M), (16, vertex_bytes - 8), shapes.zm.T
        ):
            has_axis = extra_axes[shapes.vertex_row] & axis > 0
            doubles[(vertex_pos + offset)[has_axis]] = coords[has_axis]
    return binary_array(data, value_offsets, is_valid)
