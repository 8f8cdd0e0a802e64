"""List and read source deliveries in the object store.

A store is a DataFrame with ``container``, ``object_name``, ``content_type``, ``size_bytes`` and
``last_modified``, plus either ``content`` (table-backed) or ``uri`` (folder-backed).
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    get,
    inline,
    lit,
    size,
    split,
    when,
)

from topostack.frames import create_bounded_df, map_files, union_all
from topostack.functions.names import folder_prefixes, sql_string_literal
from topostack.session import qualify_path, task_count
from topostack.sources import blobs
from topostack.sources.specs import SourceSpec, specs_frame
from topostack.storage import files
from topostack.storage.scratch import materialize

DIRECTORY_MARKER = "application/directory"

# Lineage columns that identify the source of a fetched file.
ORIGIN_COLUMNS = ("spec_name", "dataset", "object_name", "last_modified")
ORIGIN_FIELDS = (
    "spec_name STRING, dataset STRING, object_name STRING, last_modified TIMESTAMP"
)

# Spark's default Parquet batch size (thousands of rows) is too large when each row holds a file.
CONTENT_READ_CONFIG = {"spark.sql.parquet.columnarReaderBatchSize": 8}

_DEFAULT_CONTENT_TYPE = "application/octet-stream"
_ENTRY_SCHEMA = (
    "path STRING, content_type STRING, size_bytes BIGINT, last_modified TIMESTAMP"
)
_REQUESTS_PER_TASK = 1_000


def list_folder_objects(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list a folder as a store with one unnamed container; names start with a slash.

    The listing is distributed and breadth-first. Unlike Spark's ``binaryFile`` source, it includes
    empty files and names that start with ``_`` or ``.``, and has no file size limit.
    """

    def list_folder(folder_row: dict) -> Iterator[dict]:
        for entry in files.list_children(root + folder_row["path"]):
            yield {
                "path": f"{folder_row['path']}/{entry.base_name}",
                "content_type": (
                    _DEFAULT_CONTENT_TYPE if entry.is_file else DIRECTORY_MARKER
                ),
                "size_bytes": entry.size or 0,
                "last_modified": entry.mtime,
            }

    root = qualify_path(spark, root).rstrip("/")
    is_folder = col("content_type") == DIRECTORY_MARKER
    folders_df = create_bounded_df(spark, [("",)], "path STRING")
    n_folders = 1
    listings = []
    while n_folders:
        repartitioned_df = folders_df.repartition(
            task_count(spark, n_folders, _REQUESTS_PER_TASK), "path"
        )
        entries = materialize(
            map_files(repartitioned_df, list_folder, _ENTRY_SCHEMA),
            n_folders=count_if(is_folder),
        )
        folders_df = entries.rows.filter(is_folder).select("path")
        n_folders = entries.totals["n_folders"]
        listings.append(entries)

    n_tasks = task_count(
        spark, sum(listing.n_rows for listing in listings), _REQUESTS_PER_TASK
    )
    return (
        union_all(listing.rows for listing in listings)
        .withColumns({"container": lit(""), "uri": concat(lit(root), "path")})
        .withColumnRenamed("path", "object_name")
        .repartition(n_tasks, "uri")
    )


def read_folder_store(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder as a store, treating each top-level subfolder as a container."""
    segments = split("object_name", "/", 3)
    objects_df = list_folder_objects(spark, root).filter(size(segments) == 3)
    return objects_df.withColumns(
        {"container": get(segments, 1), "object_name": get(segments, 2)}
    )


def list_objects(store_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Return one row per spec and object under its prefix; ``verdict`` is the selection status."""
    object_name = col("object_name")
    # Literal prefix predicates let the scan skip the rest of the store.
    locations = [
        (sql_string_literal(spec.container), sql_string_literal(spec.source_path))
        for spec in specs
    ]
    prefix_predicates = [
        f"container = {container} AND startswith(object_name, {path})"
        for container, path in locations
    ]
    matches_filter = coalesce(
        exists("filters", lambda substring: object_name.contains(substring)), lit(False)
    )
    selection_status = (
        when(col("content_type") == DIRECTORY_MARKER, "directory")
        .when(~matches_filter, "no_pattern")
        .when(~object_name.endswith(col("suffix")), "wrong_suffix")
        .otherwise("selected")
    )
    return (
        store_df.filter(" OR ".join(prefix_predicates) or "false")
        .join(broadcast(specs_frame(store_df.sparkSession, specs)), "container")
        .filter(object_name.startswith(col("source_path")))
        .withColumn("verdict", selection_status)
    )


def select_objects(store_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Return one row per spec and selected object."""
    return (
        list_objects(store_df, specs)
        .filter(col("verdict") == "selected")
        .drop("verdict")
    )


def count_selected(store_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Return the count and total size of selected objects per spec; an import needs at least one."""
    totals_df = (
        select_objects(store_df, specs)
        .groupBy("spec_name")
        .agg(count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    specs_df = specs_frame(store_df.sparkSession, specs).select("spec_name", "dataset")
    return specs_df.join(totals_df, "spec_name", "left").fillna(0)


def open_object(row: dict) -> BinaryIO:
    """Open the content of a store row as a binary stream."""
    return files.open_file(row["uri"]) if "uri" in row else io.BytesIO(row["content"])


def object_to_blob(row: dict, writer: blobs.BlobWriter) -> dict:
    """Convert a store row to a blob. Files are referenced in place; inline content is copied."""
    if "uri" in row:
        return blobs.blob_from_uri(row["object_name"], row["uri"], row["size_bytes"])
    return writer.copy(row["object_name"], open_object(row))


def map_objects(
    selected_df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    writer: blobs.BlobWriter,
) -> DataFrame:
    """Apply ``func`` to selected objects in the tasks that read them, to avoid shuffling content.

    ``path`` is the object name relative to its spec's folder, or null if it is outside that folder.
    """
    remainder_sql = "substring(object_name, length(source_path) + 1)"
    path_sql = f"IF(startswith({remainder_sql}, '/'), substr({remainder_sql}, 2), NULL) AS path"
    source_columns = (
        ("uri", "size_bytes") if "uri" in selected_df.columns else ("content",)
    )
    return map_files(
        selected_df.selectExpr(*ORIGIN_COLUMNS, path_sql, *source_columns),
        func,
        schema,
        writer.flush,
    )


def fetch_objects(selected_df: DataFrame, writer: blobs.BlobWriter) -> DataFrame:
    """Fetch the selected objects as blobs, each with its relative ``path``."""

    def fetch_object(row: dict) -> Iterator[dict]:
        yield row | {"content": None} | object_to_blob(row, writer)

    return map_objects(
        selected_df,
        fetch_object,
        f"{ORIGIN_FIELDS}, path STRING, {blobs.FIELDS}",
        writer,
    )


def list_folder_entries(store_df: DataFrame) -> DataFrame:
    """Derive each folder's files and subfolders from flat object names, with counts and sizes."""
    object_name = col("object_name")
    folders = col("folders")
    # Pair each ancestor folder with its direct child: the next subfolder, or the object itself.
    entries = array_append(F.slice(folders, 2, size(folders)), object_name)
    return (
        store_df.withColumn("folders", folder_prefixes(object_name))
        .select(
            "*", inline(arrays_zip(folders.alias("folder"), entries.alias("entry")))
        )
        .groupBy("container", "folder", "entry")
        .agg(
            col("entry").endswith("/").alias("is_folder"),
            count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )
