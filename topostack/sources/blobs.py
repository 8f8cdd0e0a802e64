"""Blob references: file content stays in shared storage, and rows hold pointers to it.

A blob consists of the columns ``n_bytes``, ``head``, ``uri`` and ``offset``. Small files are
combined into pack files and located by ``offset``; if the offset is null, ``uri`` points to a
standalone file. ``head`` holds only the header bytes, so the cost of sorting or shuffling a blob
is independent of file size. Header-only jobs leave ``uri`` null and copy no data.
"""

from __future__ import annotations

import io
from contextlib import nullcontext
from typing import BinaryIO

from topostack.limits import MIB
from topostack.storage import files

COLUMNS = ("n_bytes", "head", "uri", "offset")
FIELDS = "n_bytes BIGINT, head BINARY, uri STRING, offset BIGINT"

_PACK_BYTES = 32 * MIB
# Maximum header bytes to retain, by file extension. A .dbf declares its own header length.
_HEAD_BYTES = {"dbf": 1 << 16, "shp": 100, "shx": 100, "prj": 4_096, "cpg": 4_096}


def open_blob(blob: dict) -> BinaryIO:
    if blob["uri"] is None:
        raise RuntimeError("only the header of this file was kept")
    if blob["offset"] is None:
        return files.open_file(blob["uri"])
    return io.BytesIO(files.read_range(blob["uri"], blob["offset"], blob["n_bytes"]))


def _max_head_bytes(name: str) -> int:
    return _HEAD_BYTES.get(name.rpartition(".")[2], 0)


def _truncate_head(name: str, head: bytes) -> bytes:
    if name.endswith(".dbf"):
        return head[: max(int.from_bytes(head[8:10], "little"), 32)]
    return head[: _max_head_bytes(name)]


def blob_from_uri(name: str, uri: str, n_bytes: int) -> dict:
    """Build a blob reference to a file that is already in shared storage."""
    head = files.read_range(uri, 0, min(_max_head_bytes(name), n_bytes))
    return {
        "n_bytes": n_bytes,
        "head": _truncate_head(name, head),
        "uri": uri,
        "offset": None,
    }


class BlobWriter:
    """Copies files to ``folder``, or discards their content if it is ``None``.

    Each task has its own instance. Every file and pack gets a unique name, so retries are safe.
    Call ``flush`` before reading the blobs.
    """

    def __init__(self, packed_bytes: int = 0, folder: str | None = None):
        self.packed_bytes = packed_bytes
        self.folder = folder
        self._pack, self._pack_uri = bytearray(), None

    def copy(self, name: str, source: BinaryIO) -> dict:
        """Consume the entire stream and return its blob reference."""
        chunk = source.read(max(self.packed_bytes, _max_head_bytes(name)) + 1)
        blob = {
            "n_bytes": 0,
            "head": _truncate_head(name, chunk),
            "uri": None,
            "offset": None,
        }
        if self.folder and len(chunk) <= self.packed_bytes:
            return blob | self._packed(chunk)
        blob["uri"] = self.folder and files.join(self.folder, files.unique_name("blob"))
        with files.create(blob["uri"]) if self.folder else nullcontext() as target:
            while chunk:
                blob["n_bytes"] += len(chunk)
                if target:
                    target.write(chunk)
                chunk = source.read(files.BUFFER_BYTES)
        return blob

    def _packed(self, content: bytes) -> dict:
        if len(self._pack) >= _PACK_BYTES:
            self.flush()
        self._pack_uri = self._pack_uri or files.join(
            self.folder, files.unique_name("pack")
        )
        location = {
            "n_bytes": len(content),
            "uri": self._pack_uri,
            "offset": len(self._pack),
        }
        self._pack += content
        return location

    def flush(self) -> None:
        if self._pack_uri:
            with files.create(self._pack_uri) as target:
                target.write(self._pack)
            self._pack, self._pack_uri = bytearray(), None
