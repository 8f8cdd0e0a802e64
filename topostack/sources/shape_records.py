"""Executor-side decoding of shapefile splits into Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from topostack.frames import BATCH_BYTES, BATCH_ROWS
from topostack.functions.geometry import SUMMARY_FIELDS, build_summary_array
from topostack.kernels import shapefile, wkb
from topostack.model import GEOMETRY
from topostack.sources.blobs import open_blob

# Reasons for rejecting a record, in order of precedence.
DELETED = "deleted"
REJECT_REASONS = (DELETED, "bad_shape", "bad_attributes")

SPLIT_COLUMNS = (
    "shp",
    "shx",
    "dbf",
    "shape_type",
    "z_and_m",
    "encoding",
    "fields",
    "header_bytes",
    "row_bytes",
    "start",
    "stop",
)
OPTIONAL_FIELDS = {
    GEOMETRY: "BINARY",
    "outline": f"STRUCT<{SUMMARY_FIELDS}>",
    "cells": "MAP<STRING, STRING>",
}

_FILE_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_INDEX_ENTRY_BYTES = 8


class _RawRecords(NamedTuple):
    """A chunk of consecutive undecoded records from a split. ``first`` is a zero-based index."""

    split_no: int
    first: int
    shapes: list[bytes]
    rows: shapefile.DbfRows


def schema(wanted: Sequence[str]) -> StructType:
    optional_ddl = "".join(f", {name} {OPTIONAL_FIELDS[name]}" for name in wanted)
    return StructType.fromDDL(f"record_no BIGINT, reason STRING{optional_ddl}")


def _read_range(source: BinaryIO, blob: dict, offset: int, length: int) -> bytes:
    """Read a byte range, truncated at the end of the file."""
    if offset >= blob["n_bytes"]:
        return b""
    source.seek(offset)
    return source.read(min(length, blob["n_bytes"] - offset))


def _read_shape_index(shx: dict, start: int, stop: int) -> np.ndarray:
    """Return each shape's byte offset and length. Records missing from the index have length 0."""
    length = _INDEX_ENTRY_BYTES * (stop - start)
    with open_blob(shx) as source:
        index = _read_range(
            source, shx, _FILE_HEADER_BYTES + _INDEX_ENTRY_BYTES * start, length
        )
    padded_index = index[: len(index) - len(index) % _INDEX_ENTRY_BYTES].ljust(
        length, b"\0"
    )
    word_ranges = np.frombuffer(padded_index, ">u4").reshape(-1, 2).astype(np.int64)
    return 2 * word_ranges + [_RECORD_HEADER_BYTES, 0]


def _read_split(split: dict, split_no: int) -> Iterator[_RawRecords]:
    """Yield a split's raw records, in multiple chunks if its shapes are very large."""
    byte_ranges = _read_shape_index(split["shx"], split["start"], split["stop"])
    row_bytes = split["row_bytes"]
    with open_blob(split["shp"]) as shp, open_blob(split["dbf"]) as dbf:
        for begin, end in wkb.chunks(byte_ranges[:, 1], BATCH_BYTES):
            first, count = split["start"] + begin, end - begin
            shapes = [
                _read_range(shp, split["shp"], *byte_range)
                for byte_range in byte_ranges[begin:end].tolist()
            ]
            dbf_offset = split["header_bytes"] + first * row_bytes
            dbf_data = _read_range(dbf, split["dbf"], dbf_offset, count * row_bytes)
            rows = shapefile.DbfRows(
                dbf_data, count, row_bytes, split["fields"], split["encoding"]
            )
            yield _RawRecords(split_no, first, shapes, rows)


def _decode_records(
    splits: pa.RecordBatch, chunks: list[_RawRecords], wanted: Sequence[str]
) -> pa.RecordBatch:
    counts = np.array([chunk.rows.count for chunk in chunks])
    split_no = np.repeat([chunk.split_no for chunk in chunks], counts)
    record_no = np.repeat(
        [chunk.first + 1 for chunk in chunks], counts
    ) + wkb.positions_within_runs(counts)
    records = pa.array(
        [shape for chunk in chunks for shape in chunk.shapes], pa.binary()
    )
    shape_type, z_and_m = (
        np.asarray(splits["split"].field(name))[split_no]
        for name in ("shape_type", "z_and_m")
    )

    shapes, has_bad_shape = shapefile.read_shapes(records, shape_type, z_and_m)
    cells, has_bad_row = shapefile.read_cells([chunk.rows for chunk in chunks])
    is_deleted = (
        np.frombuffer(b"".join(chunk.rows.flags for chunk in chunks), "S1") == b"*"
    )
    reason_code = np.select([is_deleted, has_bad_shape, has_bad_row], [1, 2, 3])

    columns = {
        name: splits[name].take(split_no)
        for name in splits.column_names
        if name != "split"
    }
    columns |= {
        "record_no": record_no,
        "reason": pa.array([None, *REJECT_REASONS]).take(reason_code),
    }
    optional_columns = {
        GEOMETRY: wkb.encode(shapes),
        "outline": build_summary_array(shapes),
        "cells": cells,
    }
    return pa.RecordBatch.from_pydict(
        columns | {name: optional_columns[name] for name in wanted}
    )


def decode_splits(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode the ``split`` column into records, passing all other columns through to each one.

    Records from small files are buffered and decoded in batches.
    """
    for splits in batches:
        chunks, n_rows, n_bytes = [], 0, 0
        for split_no, split in enumerate(splits["split"]):
            for chunk in _read_split(split.as_py(), split_no):
                chunks.append(chunk)
                n_rows += chunk.rows.count
                n_bytes += sum(map(len, chunk.shapes)) + len(chunk.rows.data)
                if n_rows >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
                    yield _decode_records(splits, chunks, wanted)
                    chunks, n_rows, n_bytes = [], 0, 0
        if chunks:
            yield _decode_records(splits, chunks, wanted)
