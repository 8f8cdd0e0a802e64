"""File access by URI, usable on both the driver and executors.

As in Hadoop, paths are literal and are not percent-decoded. A path without a scheme is local, so
qualify any path shared with Spark using :func:`topostack.session.qualify_path`.
"""

from __future__ import annotations

import io
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, BinaryIO

from pyarrow import fs

BUFFER_BYTES = 1 << 20

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    match = _URI.fullmatch(uri)
    if match is None:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    scheme, authority, path = match.groups(default="")
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, root.rstrip("/") + path


def join(folder: str, *segments: str) -> str:
    return "/".join([folder.rstrip("/"), *segments])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(uri: str) -> bool:
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_children(uri: str) -> list[fs.FileInfo]:
    """List a folder's direct children, or return an empty list if it does not exist."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def folder_bytes(uri: str) -> int:
    """Return the total size in bytes of the files in a folder, excluding subfolders."""
    return sum(entry.size for entry in list_children(uri) if entry.is_file)


def open_file(uri: str) -> BinaryIO:
    """Open a file as a buffered, seekable binary reader."""
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def read_range(uri: str, offset: int, n_bytes: int) -> bytes:
    if not n_bytes:
        return b""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as source:
        return source.read_at(n_bytes, offset)


@contextmanager
def create(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``uri`` once it is complete.

    This prevents a lost or speculative task from leaving a partial file at the target path.
    """
    filesystem, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = join(folder, unique_name(".unfinished"))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_json(uri: str) -> Any:
    with open_file(uri) as source:
        return json.load(source)


def write_json(uri: str, value: Any) -> None:
    with create(uri) as target:
        target.write(json.dumps(value).encode())
