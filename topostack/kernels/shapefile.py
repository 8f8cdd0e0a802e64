"""Vectorised parsing of .shp shape records and .dbf rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topostack.kernels.rings import assign_holes
from topostack.kernels.wkb import (
    HAS_M,
    HAS_Z,
    MULTI_TYPE_OFFSET,
    Cursors,
    Shapes,
    binary_array,
    offsets,
    positions_within_runs,
)
from topostack.model import LINE, POINT, POLYGON

# Shape type codes from the shapefile specification.
_NULL = 0
_POINT = 1
_POLYLINE = 3
_POLYGON = 5
_MULTIPOINT = 8
_KIND_BY_SHAPE_TYPE = {
    _POINT: POINT,
    _POLYLINE: LINE,
    _POLYGON: POLYGON,
    _MULTIPOINT: POINT,
}
# Offsets from a base type code to its Z (elevation) and M (measure only) variants.
_Z_TYPES, _M_TYPES = 10, 20
# M values below this threshold mean "no data".
_MEASURE_NODATA_THRESHOLD = -1e38


def _with_z_and_m(
    shapes: Shapes,
    cursors: Cursors,
    type_offset: np.ndarray,
    has_range: np.ndarray,
    n_points: np.ndarray,
) -> Shapes:
    """Add the Z and M values stored after the points. M values are optional in each record."""
    rows = np.arange(len(shapes))
    row = shapes.vertex_row
    section_bytes = 16 * has_range + 8 * n_points
    has_z = type_offset == _Z_TYPES
    z_offset = cursors.skip(rows, section_bytes * has_z)
    has_m = (type_offset > 0) & (cursors.position + section_bytes <= cursors.end)
    # Align vertices to the end of the section, because the first part may not start at point 0.
    n_vertices = np.bincount(row, minlength=len(shapes))
    value_offset = (section_bytes - 8 * n_vertices)[row] + 8 * positions_within_runs(
        n_vertices
    )
    z, m = (
        np.where(
            has_axis[row],
            cursors.numbers(
                (section_offset[row] + value_offset) * has_axis[row], "<f8"
            ),
            np.nan,
        )
        for has_axis, section_offset in (
            (has_z & cursors.readable, z_offset),
            (has_m, cursors.position),
        )
    )
    m[m < _MEASURE_NODATA_THRESHOLD] = np.nan
    has_m = np.bincount(row, ~np.isnan(m), len(shapes)) > 0
    return replace(
        shapes, extra_axes=HAS_Z * has_z + HAS_M * has_m, zm=np.column_stack([z, m])
    )


def read_shapes(
    records: pa.Array, file_type: np.ndarray, allow_zm: np.ndarray | bool = False
) -> tuple[Shapes, np.ndarray]:
    """Parse records into shapes, flagging those that are truncated or not of their file's type.

    Z and M shape types are read only where ``allow_zm`` is true.
    """
    cursors = Cursors(records)
    rows = np.arange(len(records))
    record_type = cursors.integer(rows)
    type_offset = record_type // 10 * 10
    type_offset *= allow_zm & np.isin(type_offset, (_Z_TYPES, _M_TYPES))
    kind = np.select(
        [record_type - type_offset == code for code in _KIND_BY_SHAPE_TYPE],
        list(_KIND_BY_SHAPE_TYPE.values()),
    )
    cursors.require(
        rows, (record_type == _NULL) | ((record_type == file_type) & (kind > 0))
    )

    has_parts = kind > POINT
    has_bbox = has_parts | (record_type - type_offset == _MULTIPOINT)
    cursors.skip(rows, 32 * has_bbox)
    n_parts = cursors.count(rows, has_parts)
    n_points = cursors.count(rows, has_bbox) * (kind > 0)
    parts_offset = cursors.skip(rows, 4 * n_parts * has_parts)
    points_offset = cursors.skip(rows, 16 * n_points)

    n_paths = np.where(has_parts, n_parts, n_points) * cursors.readable
    row = np.repeat(rows, n_paths)
    path_idx = positions_within_runs(n_paths)
    part_starts = cursors.numbers(parts_offset[row] + 4 * path_idx, "<u4")
    first_point = np.where(has_parts[row], part_starts, path_idx)
    size = (
        np.where(path_idx == n_paths[row] - 1, n_points[row], np.roll(first_point, -1))
        - first_point
    )
    cursors.require(row, size >= 0)
    paths = np.stack(
        [row, path_idx, size, points_offset[row] + 16 * first_point, np.zeros_like(row)]
    )
    shapes = cursors.shapes(kind + MULTI_TYPE_OFFSET, n_paths, paths)
    if type_offset.any():
        shapes = _with_z_and_m(shapes, cursors, type_offset, has_bbox, n_points)
    return assign_holes(shapes), ~cursors.readable


def _try_decode(raw_value: bytes, encoding: str) -> str | None:
    try:
        return raw_value.decode(encoding)
    except UnicodeDecodeError:
        return None


class DbfRows(NamedTuple):
    """Raw bytes of ``count`` consecutive .dbf rows; incomplete if the file is truncated."""

    data: bytes
    count: int
    row_bytes: int
    fields: Sequence[dict]
    encoding: str

    @property
    def flags(self) -> bytes:
        """The deletion flag (first byte) of each row, which is ``*`` if the row is deleted."""
        return self.data[:: self.row_bytes or 1].ljust(self.count)

    def columns(self) -> list[tuple[str | None, int]]:
        """Return ``(key, width)`` for the deletion flag, each field, and the trailing padding.

        A field's key is ``TYPE:name``. For duplicate field names, only the first gets a key.
        """
        columns, seen = [(None, 1)], set()
        for field in self.fields:
            name = field["field_name"]
            columns.append(
                (
                    None if name in seen else f"{field['data_type']}:{name}",
                    field["width"],
                )
            )
            seen.add(name)
        return [*columns, (None, self.row_bytes - sum(width for _, width in columns))]


def read_cells(tables: Sequence[DbfRows]) -> tuple[pa.MapArray, np.ndarray]:
    """Return a map of non-empty values per row, and a mask of truncated or undecodable rows."""
    layouts = [table.columns() for table in tables]
    keys, widths = zip(*(column for layout in layouts for column in layout))
    keys = pa.array(keys, pa.string())
    n_columns = np.array([len(layout) for layout in layouts])
    n_rows = np.array([table.count for table in tables])
    is_valid_layout = [layout[-1][1] >= 0 for layout in layouts]
    n_complete_rows = np.array(
        [
            len(t.data) // t.row_bytes if is_valid else 0
            for t, is_valid in zip(tables, is_valid_layout)
        ]
    )
    data = b"".join(
        table.data[: n * table.row_bytes] for table, n in zip(tables, n_complete_rows)
    )

    table_idx = np.repeat(np.arange(len(tables)), n_complete_rows * n_columns)
    row, column = np.divmod(
        positions_within_runs(n_complete_rows * n_columns), n_columns[table_idx]
    )
    row, column = (
        row + offsets(n_rows)[table_idx],
        column + offsets(n_columns)[table_idx],
    )
    has_key = np.asarray(keys.is_valid())[column]
    raw_values = binary_array(
        np.frombuffer(data, np.uint8), offsets(np.array(widths)[column]), has_key
    )
    values = pc.ascii_trim(raw_values.view(pa.string()), " ")
    nonempty_idx = np.flatnonzero(pc.binary_length(values).fill_null(0))
    values = values.take(nonempty_idx)

    # Only non-ASCII values need decoding with the table's code page.
    is_non_ascii = pc.invert(pc.string_is_ascii(values))
    non_ascii_cells = zip(
        values.filter(is_non_ascii).view(pa.binary()),
        table_idx[nonempty_idx[is_non_ascii]],
    )
    decoded = [
        _try_decode(cell.as_py(), tables[idx].encoding) for cell, idx in non_ascii_cells
    ]
    values = pc.replace_with_mask(values, is_non_ascii, pa.array(decoded, pa.string()))

    is_malformed = positions_within_runs(n_rows) >= np.repeat(n_complete_rows, n_rows)
    is_malformed[row[nonempty_idx[values.is_null()]]] = True
    map_offsets = offsets(
        np.bincount(row[nonempty_idx], minlength=len(is_malformed))
    ).astype(np.int32)
    return (
        pa.MapArray.from_arrays(map_offsets, keys.take(column[nonempty_idx]), values),
        is_malformed,
    )
