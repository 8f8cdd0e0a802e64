"""Stage delivered files in a folder for tools that require filesystem access."""

from __future__ import annotations

import hashlib
import shutil
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    when,
)

from topostack.frames import map_files
from topostack.functions import names
from topostack.limits import FILE_BYTES
from topostack.session import qualify_path, task_count
from topostack.sources import blobs
from topostack.storage import files

# Match a percent sign at either end of a path segment, and an empty, "." or ".." segment.
_BOUNDARY_PERCENT_PATTERN = r"(?<![^/])%|%(?![^/])"
_EMPTY_OR_DOT_SEGMENT_PATTERN = r"(?<![^/])\.{0,2}(?![^/])"


def _with_target_paths(files_df: DataFrame) -> DataFrame:
    """Add ``target``, each file's path relative to the staging folder.

    The target is ``dataset/path``, escaped because not every object name is a valid file path.
    A segment such as ``..`` becomes ``%.._``, and a file with the same name as a folder gets a ``%``
    suffix. Existing percent signs at segment boundaries become ``%25`` to prevent collisions.
    """
    escaped_path = regexp_replace(
        concat_ws("/", "dataset", "path"), _BOUNDARY_PERCENT_PATTERN, "%25"
    )
    targets_df = files_df.withColumn(
        "target", regexp_replace(escaped_path, _EMPTY_OR_DOT_SEGMENT_PATTERN, "%$0_")
    )
    folders_df = targets_df.select(
        explode(names.folder_prefixes(col("target"))).alias("folder")
    ).distinct()
    return (
        targets_df.join(folders_df, concat("target", lit("/")) == col("folder"), "left")
        .withColumn(
            "target", concat_ws("", "target", when(col("folder").isNotNull(), "%"))
        )
        .drop("folder")
    )


def stage_files(files_df: DataFrame, folder: str, n_bytes: int = 0) -> DataFrame:
    """Copy files totaling about ``n_bytes`` to ``folder/dataset/path``; the folder must be empty.

    Files are written lazily, when the result is evaluated. The result has the input columns, with
    the blob replaced by the size and ``md5`` read back from each staged file.
    """
    spark = files_df.sparkSession
    folder = qualify_path(spark, folder)
    if files.list_children(folder):
        raise FileExistsError(f"the staging folder {folder} is not empty")

    def copy_file(row: dict) -> Iterator[dict]:
        uri = files.join(folder, row["target"])
        with blobs.open_blob(row) as source, files.create(uri) as target:
            shutil.copyfileobj(source, target, files.BUFFER_BYTES)
        with files.open_file(uri) as staged_file:
            digest = hashlib.file_digest(staged_file, "md5").hexdigest()
            yield row | {"n_bytes": staged_file.tell(), "md5": digest}

    repartitioned_df = _with_target_paths(files_df).repartition(
        task_count(spark, n_bytes, FILE_BYTES.get(spark)), "target"
    )
    return map_files(
        repartitioned_df,
        copy_file,
        f"{files_df.drop('head', 'uri', 'offset').schema.toDDL()}, md5 STRING",
    )
