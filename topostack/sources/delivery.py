"""Deliveries: the store objects selected by a set of specs, fetched and extracted once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, struct

from topostack.frames import union_all
from topostack.functions import names
from topostack.limits import PACKED_BYTES
from topostack.operators.joins import skew_aware_join
from topostack.session import settings
from topostack.sources import archives, blobs, shapefiles, store
from topostack.sources.shapefiles import ReadOptions
from topostack.sources.specs import SourceSpec
from topostack.storage import files
from topostack.storage.scratch import ResumableRun, MaterializedFrame, materialize


def _fetch_members(
    objects: DataFrame,
    specs: Sequence[SourceSpec],
    run: ResumableRun,
    headers_only: bool = False,
    layer: str | None = None,
) -> DataFrame:
    """Fetch one blob per selected standalone file or archive member, including invalid ones.

    Every selected object produces at least one row. ``path`` is null for rows that are not files.
    With ``headers_only``, files are validated but only their headers are retained. With ``layer``,
    only that layer's files are retained, although all archive members are still validated.
    """
    content_writer = blobs.BlobWriter(
        PACKED_BYTES.get(run.spark), files.join(run.folder, "blobs")
    )
    member_writer = blobs.BlobWriter() if headers_only else content_writer
    archive_specs = [spec for spec in specs if spec.is_zips]
    file_specs = [spec for spec in specs if not spec.is_zips]

    member_dfs = []
    if archive_specs:
        member_dfs.append(
            archives.unpack_archives(
                store.select_objects(objects, archive_specs),
                content_writer,
                member_writer,
                layer,
            )
        )
    if file_specs or not archive_specs:
        if layer is not None:
            stem = names.strip_extension(names.base_name(col("object_name")))
            objects = objects.filter(stem == layer)
        fetched_df = store.fetch_objects(
            store.select_objects(objects, file_specs), member_writer
        )
        member_dfs.append(
            fetched_df.selectExpr("*", "0 AS member_no", "string(NULL) AS fault")
        )
    return union_all(member_dfs)


def _member_metrics() -> dict[str, Column]:
    """Return the metrics to collect for downstream steps while fetched members are written."""
    valid_bytes = expr("coalesce(sum(IF(fault IS NULL, n_bytes, 0)), 0)")
    return {"n_faults": count("fault"), "file_bytes": valid_bytes}


@dataclass(frozen=True)
class Delivery:
    """Fetched source data: ``members`` holds all rows, and ``files`` only the valid files.

    Invalid archives contribute no files. A path present in several archives appears in ``files``
    once per archive; :meth:`tree` and :meth:`shapefiles` deduplicate by file precedence.
    """

    members: MaterializedFrame
    specs: Sequence[SourceSpec]

    @classmethod
    def open(
        cls,
        objects: DataFrame,
        specs: Sequence[SourceSpec],
        run: ResumableRun | None = None,
        headers_only: bool = False,
        layer: str | None = None,
    ) -> Delivery:
        """Fetch and extract the selected objects; see :func:`_fetch_members` for the options."""
        run = run or ResumableRun(objects.sparkSession)
        fetch = partial(_fetch_members, objects, specs, run, headers_only, layer)
        with settings(objects.sparkSession, store.CONTENT_READ_CONFIG):
            return cls(run.table("fetch", fetch, **_member_metrics()), specs)

    @cached_property
    def files(self) -> DataFrame:
        members = self.members
        is_zipped = col("spec_name").isin(
            [spec.spec_name for spec in self.specs if spec.is_zips]
        )
        is_file = col("path").isNotNull() & ~(is_zipped & col("path").endswith("/"))
        files_df = members.rows.filter(is_file)
        if members.totals["n_faults"]:
            archive_keys = ["spec_name", "object_name"]
            invalid_archives = materialize(
                members.rows.filter(col("fault").isNotNull())
                .select(archive_keys)
                .distinct()
            )
            files_df = skew_aware_join(
                files_df,
                invalid_archives,
                archive_keys,
                "left_anti",
                spread_by=["path"],
            )
        return files_df.drop("fault")

    @property
    def n_bytes(self) -> int:
        """Total uncompressed size of all files."""
        return self.members.totals["file_bytes"]

    def tree(self) -> DataFrame:
        """Deduplicate to one blob per spec and path, with its source archive and archive count."""
        group_keys = ["spec_name", "dataset", "path"]
        file_struct = struct(col("object_name").alias("archive_name"), *blobs.COLUMNS)
        grouped = self.files.groupBy(group_keys)
        deduplicated_df = grouped.agg(
            max_by(file_struct, shapefiles.file_precedence()).alias("winner")
        )
        counts_df = grouped.agg(count_distinct("object_name").alias("n_archives"))
        return deduplicated_df.join(counts_df, group_keys).select(
            *group_keys, "n_archives", "winner.*"
        )

    def shapefiles(self, options: ReadOptions = ReadOptions()) -> DataFrame:
        """Return one row per shapefile, including invalid ones."""
        return shapefiles.assemble_shapefiles(
            shapefiles.select_shapefile_parts(self.files), options
        )

    def records(self, *columns: str) -> DataFrame:
        """Read the records of all valid shapefiles; see :func:`shapefiles.read_records`."""
        return shapefiles.read_records(self.shapefiles(), self.n_bytes, columns)
