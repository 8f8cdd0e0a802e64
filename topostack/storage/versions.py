"""Atomic publishing: write data to new folders, then commit a version file that points to them.

Readers see either the old state or the new one. Nothing is overwritten or deleted, so in-flight
queries on the old state can finish. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import Any

from topostack.storage import files


def _version_path(folder: str, version: int) -> str:
    return files.join(folder, "_versions", f"{version:010d}.json")


def _newest(folder: str) -> int:
    """Return the latest version, or 0. Versions are contiguous, so bisection avoids a listing."""
    upper_bound = 1
    while files.exists(_version_path(folder, upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda n: not files.exists(_version_path(folder, n)),
    )


def current(folder: str, default: Any = None) -> Any:
    """Return a folder's latest committed state, or ``default`` if it has no commits."""
    version = _newest(folder)
    return files.read_json(_version_path(folder, version)) if version else default


def commit(folder: str, state: Any) -> None:
    """Commit ``state`` as the folder's next version."""
    files.write_json(_version_path(folder, _newest(folder) + 1), state)
