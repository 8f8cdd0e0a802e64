"""Validate and extract ZIP archives in one pass, parallelizing large archives across tasks.

One task reads an archive's central directory and groups its entries into splits. The task that
processes a split seeks directly to its members.
"""

from __future__ import annotations

import io
import lzma
import pickle
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, min_by, when

from topostack.frames import map_files
from topostack.limits import SPLIT_BYTES
from topostack.session import shuffle_task_count
from topostack.sources import blobs
from topostack.sources.store import (
    ORIGIN_COLUMNS,
    ORIGIN_FIELDS,
    map_objects,
    object_to_blob,
    open_object,
)

UNREADABLE = "unreadable"
CORRUPT_MEMBER = "corrupt_member"
UNSAFE_PATH = "unsafe_path"
REPORT_FIELDS = """spec_name STRING, archive_name STRING, status STRING, n_files BIGINT,
    unpacked_bytes BIGINT, n_bad BIGINT, first_bad_member STRING"""

# Errors raised by corrupt data. Storage errors are excluded so that the task fails and is retried.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_NULL_WRITER = blobs.BlobWriter()
_EMPTY_ARCHIVE = b"PK\x05\x06".ljust(22, b"\0")
_MAX_MEMBERS_PER_SPLIT = 2_000
_SPLIT_SCHEMA = f"{ORIGIN_FIELDS}, {blobs.FIELDS}, split_no INT, entries BINARY"
_MEMBER_SCHEMA = (
    f"{ORIGIN_FIELDS}, member_no INT, path STRING, fault STRING, {blobs.FIELDS}"
)


def _read_member(
    archive: zipfile.ZipFile,
    member: zipfile.ZipInfo,
    archive_bytes: int,
    writer: blobs.BlobWriter,
) -> dict:
    corrupt_result = {"fault": CORRUPT_MEMBER, "n_bytes": member.file_size}
    if not 0 <= member.header_offset < archive_bytes:
        return corrupt_result
    try:
        with archive.open(member) as source:
            blob = writer.copy(member.filename, source)
    except _CORRUPT_ARCHIVE_ERRORS:
        return corrupt_result
    except OSError as error:
        # The bzip2 decoder has no dedicated exception class.
        if member.compress_type == zipfile.ZIP_BZIP2 and error.errno is None:
            return corrupt_result
        raise
    is_unsafe_path = member.filename.startswith("/") or ".." in member.filename.split(
        "/"
    )
    return blob | {"fault": UNSAFE_PATH} if is_unsafe_path else blob


def _plan_splits(
    found: dict, writer: blobs.BlobWriter, split_bytes: int
) -> Iterator[dict]:
    """Group an archive's numbered directory entries into splits.

    An unreadable archive yields a single row without ``entries``.
    """
    origin = {name: found[name] for name in ORIGIN_COLUMNS}
    try:
        with open_object(found) as source:
            entries = enumerate(zipfile.ZipFile(source).infolist())
    except _CORRUPT_ARCHIVE_ERRORS:
        yield origin
        return
    archive_row = origin | object_to_blob(found, writer)
    offset_groups = groupby(
        entries, lambda entry: entry[1].header_offset // split_bytes
    )
    splits = [
        split
        for _, group in offset_groups
        for split in batched(group, _MAX_MEMBERS_PER_SPLIT)
    ]
    for split_no, split in enumerate(splits or [()]):
        yield archive_row | {"split_no": split_no, "entries": pickle.dumps(split)}


def _open_without_directory(source: BinaryIO) -> zipfile.ZipFile:
    """Open an archive for member access by ``ZipInfo``, without reading its central directory."""
    archive = zipfile.ZipFile(io.BytesIO(_EMPTY_ARCHIVE))
    archive.fp = source
    return archive


def _unpack_split(
    split: dict, writer: blobs.BlobWriter, layer: str | None
) -> Iterator[dict]:
    """Yield one row for the archive itself and one per selected or invalid member in the split."""
    origin = {name: split[name] for name in ORIGIN_COLUMNS}
    if split["entries"] is None:
        yield origin | {"fault": UNREADABLE}
        return
    yield origin
    with blobs.open_blob(split) as source:
        archive = _open_without_directory(source)
        for member_no, member in pickle.loads(split["entries"]):
            is_selected = layer in (
                None,
                member.filename.rpartition("/")[2].rpartition(".")[0],
            )
            result = _read_member(
                archive,
                member,
                split["n_bytes"],
                writer if is_selected else _NULL_WRITER,
            )
            if is_selected or "fault" in result:
                yield origin | {
                    "member_no": member_no,
                    "path": member.filename,
                } | result


def unpack_archives(
    archives_df: DataFrame,
    archive_writer: blobs.BlobWriter,
    member_writer: blobs.BlobWriter,
    layer: str | None = None,
) -> DataFrame:
    """Extract archive members as blobs, setting ``fault`` on those that fail validation.

    ``archive_writer`` stores the archives and ``member_writer`` stores their members. Rows with a
    null ``path`` represent the archive itself, so empty archives are not dropped. If ``layer`` is
    set, valid members of other layers are filtered out.
    """
    spark = archives_df.sparkSession
    list_splits = partial(
        _plan_splits, writer=archive_writer, split_bytes=SPLIT_BYTES.get(spark)
    )
    splits_df = map_objects(archives_df, list_splits, _SPLIT_SCHEMA, archive_writer)
    repartitioned_df = splits_df.repartition(
        shuffle_task_count(spark), "spec_name", "object_name", "split_no"
    )
    return map_files(
        repartitioned_df,
        partial(_unpack_split, writer=member_writer, layer=layer),
        _MEMBER_SCHEMA,
        member_writer.flush,
    )


def archive_report(members_df: DataFrame) -> DataFrame:
    """Summarize each archive's status, member counts, unpacked size and first invalid member."""
    fault = col("fault")
    is_file = ~col("path").endswith("/")
    is_readable = count_if(fault == UNREADABLE) == 0
    status = (
        when(~is_readable, UNREADABLE)
        .when(bool_or(fault == CORRUPT_MEMBER), CORRUPT_MEMBER)
        .when(bool_or(fault == UNSAFE_PATH), UNSAFE_PATH)
        .otherwise("ok")
    )
    metrics = {
        "n_files": count_if(is_file),
        "unpacked_bytes": F.sum(when(is_file, col("n_bytes")).otherwise(0)),
        "n_bad": count(fault),
        "first_bad_member": min_by("path", when(fault.isNotNull(), col("member_no"))),
    }
    return members_df.groupBy(
        "spec_name", col("object_name").alias("archive_name")
    ).agg(
        status.alias("status"),
        *(when(is_readable, metric).alias(name) for name, metric in metrics.items()),
    )
