"""Utilities for the Spark session, shared scratch storage and shipping code to workers."""

from __future__ import annotations

import io
import math
import re
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from urllib.parse import urlparse
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from topostack.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

_setup_lock = threading.RLock()
_contexts_with_package: WeakSet = WeakSet()
_overrides: WeakKeyDictionary = WeakKeyDictionary()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Any other session also works."""
    spark_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(config or {}),
    }
    builder = SparkSession.builder.appName("topostack").config(map=spark_config)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values.

    Threads may set the same values concurrently; the last one to exit restores the originals.
    """
    with _setup_lock:
        overrides = _overrides.setdefault(spark, {})
        for key, value in values.items():
            overrides.setdefault(key, []).append(spark.conf.get(key, None))
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _setup_lock:
            for key in values:
                if (previous := overrides[key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path with no scheme against the default file system, so tasks and Spark agree."""
    if urlparse(path).scheme:
        return path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem.makeQualified(hadoop_path).toString().removeprefix("file:")


def scratch_root(spark: SparkSession) -> str:
    """Return the URI of this application's checkpoint directory, setting it up if needed.

    The directory is under ``spark.checkpoint.dir``. Only a local session may omit that setting,
    in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="topostack-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory URI in shared scratch storage."""
    return files.join(scratch_root(spark), files.unique_name(prefix))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, wherever Spark was started from."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [(__package__, resources.files(__package__))]
            while pending:
                path, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{path}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif path.endswith(".py"):
                    archive.writestr(path, entry.read_bytes())
        uri = new_scratch_folder(spark, __package__) + ".zip"
        with files.create(uri) as target:
            target.write(zip_buffer.getvalue())
        sc.addPyFile(uri)
        _contexts_with_package.add(sc)


def task_count(spark: SparkSession, total_size: int = 0, size_per_task: int = 1) -> int:
    """Return a task count that uses every core and gives each task at most ``size_per_task``.

    Needed when a few small rows represent a lot of work, which adaptive execution cannot detect.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def shuffle_task_count(
    spark: SparkSession, total_size: int = 0, size_per_task: int = 1
) -> int:
    """Return the larger of ``spark.sql.shuffle.partitions`` and :func:`task_count`."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, task_count(spark, total_size, size_per_task))


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
