"""Builders for small test shapefiles and ZIP archives."""

from __future__ import annotations

import io
import struct
import warnings
import zipfile
from datetime import UTC, datetime
from itertools import accumulate

SHP_POINT = 1
SHP_LINE = 3
SHP_POLYGON = 5
SHP_MULTIPOINT = 8


def encode_shape_record(shape_type, parts):
    """Encode the content of one .shp record, or a null shape if parts is None."""
    if parts is None:
        return struct.pack("<i", 0)
    vertices = [vertex for part in parts for vertex in part]
    coordinates = b"".join(struct.pack("<dd", *vertex) for vertex in vertices)
    if shape_type == SHP_POINT:
        return struct.pack("<i", shape_type) + coordinates
    if shape_type == SHP_MULTIPOINT:
        return struct.pack("<i32xi", shape_type, len(vertices)) + coordinates
    part_offsets = [0, *accumulate(map(len, parts))][:-1]
    return (
        struct.pack(
            f"<i32xii{len(parts)}i",
            shape_type,
            len(parts),
            len(vertices),
            *part_offsets,
        )
        + coordinates
    )


def dbf(fields, rows, deleted=(), announced=None):
    """Encode a .dbf file. Fields are (name, type code, width, decimals); cells are text or raw bytes."""

    def to_bytes(cell):
        return cell if isinstance(cell, bytes) else str(cell).encode()

    n_rows = len(rows) if announced is None else announced
    row_bytes = 1 + sum(width for _, _, width, _ in fields)
    content = bytearray(
        struct.pack("<B3xIHH20x", 3, n_rows, 33 + 32 * len(fields), row_bytes)
    )
    for name, type_code, width, decimals in fields:
        content += struct.pack(
            "<11sc4xBB14x", to_bytes(name), to_bytes(type_code), width, decimals
        )
    content += b"\r"
    for record_number, row in enumerate(rows, 1):
        cells = (
            to_bytes(cell).ljust(field[2])
            for cell, field in zip(row, fields, strict=True)
        )
        content += (b"*" if record_number in deleted else b" ") + b"".join(cells)
    return bytes(content)


def build_shapefile(
    path, shape_type, shapes, fields=(("nr", "N", 9, 0),), rows=None, **dbf_options
):
    """Return the .shp, .shx and .dbf contents, keyed by file name.

    Each shape is a list of parts, None, or the raw bytes of a record.
    """
    body, index = bytearray(), bytearray()
    for record_number, shape in enumerate(shapes, 1):
        content = (
            shape
            if isinstance(shape, bytes)
            else encode_shape_record(shape_type, shape)
        )
        index += struct.pack(">ii", (100 + len(body)) // 2, len(content) // 2)
        body += struct.pack(">ii", record_number, len(content) // 2) + content

    def with_header(content):
        code_and_length = struct.pack(">i20xi", 9994, (100 + len(content)) // 2)
        return code_and_length + struct.pack("<ii64x", 1000, shape_type) + content

    rows = [[i] for i in range(len(shapes))] if rows is None else rows
    return {
        f"{path}.shp": with_header(body),
        f"{path}.shx": with_header(index),
        f"{path}.dbf": dbf(fields, rows, **dbf_options),
    }


def build_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from a mapping, or from (path, content) pairs to allow duplicate paths."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for path, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(path, content)
    return buffer.getvalue()


def build_store_rows(container, folder, files, day=1):
    return [
        {
            "object_name": f"{folder}/{name}",
            "container": container,
            "content_type": "application/octet-stream",
            "size_bytes": len(content),
            "last_modified": datetime(2024, 3, day, tzinfo=UTC),
            "content": content,
        }
        for name, content in files.items()
    ]
