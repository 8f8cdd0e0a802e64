"""Write multiple typed tables in a single pass over their source, optimized for lookups.

Rows of all tables are first staged as :class:`StagedData`, partitioned by table. Each table is
then cast, sorted and written from its own partition, which avoids scanning the source per table.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id

from topostack.frames import collect_bounded, union_all
from topostack.functions.grid import HILBERT_KEY, with_hilbert_key
from topostack.functions.names import quoted, unquote_identifier
from topostack.limits import FILE_BYTES, FILE_ROWS
from topostack.model import ENVELOPE, GEOMETRY, SOURCE_GEOMETRY, SRID, TABLE, Relation
from topostack.session import run_concurrently, new_scratch_folder, task_count
from topostack.storage import files
from topostack.storage.warehouse import HELPER_COLUMNS, Warehouse

PARTITION_COLUMN = "_part"
_MIN_GROUPS, _MIN_GROUP_ROWS = 256, 128

# Table columns that get no Bloom filter for equality lookups.
NON_LOOKUP_COLUMNS = ("id", GEOMETRY, SOURCE_GEOMETRY)

# Values in these columns are mostly unique, so dictionary encoding only adds overhead.
_HIGH_CARDINALITY_COLUMNS = (
    GEOMETRY,
    SOURCE_GEOMETRY,
    HILBERT_KEY,
    *(f"_bbox.{name}" for name in ENVELOPE),
)
_DISABLE_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": False for column in _HIGH_CARDINALITY_COLUMNS
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet row group and page sizes, which set the granularity of data skipping.

    Rows are sorted along a Hilbert curve, so the ``_bbox`` statistics cover a small area
    per row group and page. Tables also get a Bloom filter per row group and attribute.
    """

    rows_per_group: int = 50_000
    rows_per_page: int = 1_000

    def parquet_options(self, relation: Relation, n_rows: int) -> dict[str, object]:
        """Return Parquet writer options. Small relations get smaller row groups to allow skipping."""
        scaled_group_rows = max(
            n_rows // _MIN_GROUPS, 5 * math.isqrt(n_rows), _MIN_GROUP_ROWS
        )
        group_rows = min(scaled_group_rows, self.rows_per_group)
        options = {
            "parquet.block.row.count.limit": group_rows,
            "parquet.page.row.count.limit": self.rows_per_page,
        }
        for name in lookup_columns(relation):
            column = relation.field(name).stored_as
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = group_rows
        return _DISABLE_DICTIONARY_OPTIONS | options


def partition_name(index: int, name: str) -> str:
    """Return a readable, filesystem-safe partition name, made unique by ``index``."""
    return f"{re.sub('[^A-Za-z0-9_]', '_', name)[:80]}-{index}"


def with_helper_columns(df: DataFrame) -> DataFrame:
    """Convert geometry metadata, and ``shape_path`` and ``record_no`` if present, to helper columns."""
    source_exprs = {
        "_bbox": f"IF(xmin IS NULL, NULL, struct({', '.join(ENVELOPE)}))",
        "_n_vertices": "n_vertices",
        "_srid": SRID,
        "_shape_path": "shape_path" if "shape_path" in df.columns else "NULL",
        "_record_no": "record_no" if "record_no" in df.columns else "NULL",
    }
    helper_exprs = [
        f"CAST({source_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in HELPER_COLUMNS.items()
    ]
    columns_to_drop = (
        "wkb_type",
        "kind",
        "n_members",
        "n_vertices",
        *ENVELOPE,
        "shape_path",
        "record_no",
    )
    return with_hilbert_key(df).selectExpr("*", *helper_exprs).drop(*columns_to_drop)


def file_count(spark: SparkSession, n_rows: int, n_bytes: int) -> int:
    return math.ceil(
        max(n_rows / FILE_ROWS.get(spark), n_bytes / FILE_BYTES.get(spark))
    )


@dataclass(frozen=True)
class StagedData:
    """Staged rows, partitioned by :data:`PARTITION_COLUMN`, with the row count of each partition."""

    schema: str
    part_rows: dict[str, int]
    parts_in: dict[str, list[str]]

    @classmethod
    def write(cls, df: DataFrame, folder: str) -> StagedData:
        df.write.options(**_DISABLE_DICTIONARY_OPTIONS).partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)
        counts_df = (
            df.sparkSession.read.schema(df.schema)
            .parquet(folder)
            .groupBy(PARTITION_COLUMN)
            .count()
        )
        row_counts = dict(sorted(collect_bounded(counts_df, "staged tables")))
        return cls(df.schema.toDDL(), row_counts, {folder: list(row_counts)})

    def __add__(self, other: StagedData) -> StagedData:
        row_counts = dict(Counter(self.part_rows) + Counter(other.part_rows))
        return StagedData(self.schema, row_counts, self.parts_in | other.parts_in)

    def _folders(self, partitions: Sequence[str]) -> dict[str, list[str]]:
        return {
            base_path: [
                files.join(base_path, f"{PARTITION_COLUMN}={p}")
                for p in partitions
                if p in staged_partitions
            ]
            for base_path, staged_partitions in self.parts_in.items()
        }

    def read(self, spark: SparkSession, partitions: Sequence[str]) -> DataFrame:
        return union_all(
            spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in self._folders(partitions).items()
            if folders
        )

    def file_count(
        self, spark: SparkSession, partitions: Sequence[str], layout: StorageLayout
    ) -> int:
        """Return the file count needed to meet the per-file row and byte limits, raised towards the
        partitions' proportional share of tasks as long as each file still gets a full row group.
        """
        n_rows = sum(self.part_rows[p] for p in partitions)
        n_bytes = sum(
            map(files.folder_bytes, chain(*self._folders(partitions).values()))
        )
        task_share = math.ceil(
            task_count(spark) * n_rows / sum(self.part_rows.values())
        )
        return max(
            file_count(spark, n_rows, n_bytes),
            min(task_share, n_rows // layout.rows_per_group),
        )


@dataclass(frozen=True)
class WriteTarget:
    """A relation to write from a staged partition, with one SQL expression per field."""

    relation: Relation
    part: str
    expressions: tuple[str, ...]

    @property
    def select_list(self) -> tuple[str, ...]:
        pairs = zip(self.expressions, self.relation.fields, strict=True)
        return tuple(
            f"CAST({sql} AS {f.data_type}) AS {quoted(f.stored_as)}" for sql, f in pairs
        )


def lookup_columns(relation: Relation) -> tuple[str, ...]:
    """Return a table's attribute columns to index for equality lookups. Views have none."""
    fields = relation.fields if relation.kind == TABLE else ()
    return tuple(field.name for field in fields if field.name not in NON_LOOKUP_COLUMNS)


def write_sorted(
    df: DataFrame,
    n_files: int,
    options: dict[str, object],
    warehouse: Warehouse,
    dataset: str,
) -> str:
    """Write ``df`` partitioned and in Hilbert order; return the new warehouse-relative folder.

    Range partitioning on the Hilbert key balances the work even when one staged partition holds
    most of the rows. Single-file output needs no shuffle.
    """
    sort_columns = [PARTITION_COLUMN, asc_nulls_last(HILBERT_KEY)]
    if n_files > 1:
        # Add a row ID as a tiebreaker, so a range boundary can fall between rows with equal keys.
        indexed_df = df.withColumn("_row", monotonically_increasing_id())
        df = indexed_df.repartitionByRange(n_files, *sort_columns, "_row").drop("_row")
    else:
        df = df.coalesce(n_files)
    folder = files.join(dataset, files.unique_name("data"))
    writer = (
        df.sortWithinPartitions(*sort_columns)
        .drop(HILBERT_KEY)
        .write.options(**options)
    )
    writer.partitionBy(PARTITION_COLUMN).parquet(files.join(warehouse.root, folder))
    return folder


def with_location(relation: Relation, folder: str | None, partition: str) -> Relation:
    """Return the relation's catalog entry after its partition is written to ``folder``."""
    location = folder and files.join(folder, f"{PARTITION_COLUMN}={partition}")
    return replace(relation, folder=location, lookup_columns=lookup_columns(relation))


def batch_targets(
    staged: StagedData, targets: Sequence[WriteTarget]
) -> list[list[WriteTarget]]:
    """Group non-empty targets into write batches by dataset, kind and projection, largest first."""
    batches = defaultdict(list)
    for target in targets:
        if target.part in staged.part_rows:
            relation = target.relation
            batches[relation.dataset, relation.kind, target.select_list].append(target)
    return sorted(
        batches.values(),
        key=lambda batch: -sum(staged.part_rows[t.part] for t in batch),
    )


def write_batch(
    staged: StagedData,
    batch: Sequence[WriteTarget],
    warehouse: Warehouse,
    layout: StorageLayout,
) -> str:
    """Cast, sort and write one batch of targets, and return the output folder."""
    spark = warehouse.spark
    first_target = batch[0]
    partitions = [target.part for target in batch]
    df = staged.read(spark, partitions).selectExpr(
        *first_target.select_list, *HELPER_COLUMNS, PARTITION_COLUMN, HILBERT_KEY
    )
    options = layout.parquet_options(
        first_target.relation, max(staged.part_rows[p] for p in partitions)
    )
    n_files = staged.file_count(spark, partitions, layout)
    return write_sorted(df, n_files, options, warehouse, first_target.relation.dataset)


def resolve_target_relations(
    targets: Sequence[WriteTarget],
    batches: Sequence[Sequence[WriteTarget]],
    folders: Sequence[str],
) -> list[Relation]:
    """Return each target's relation with its location, given the output folder of each batch."""
    folder_by_partition = {
        t.part: folder
        for batch, folder in zip(batches, folders, strict=True)
        for t in batch
    }
    return [
        with_location(
            target.relation, folder_by_partition.get(target.part), target.part
        )
        for target in targets
    ]


def staging_folder(warehouse: Warehouse, layout: StorageLayout | None) -> str:
    """Return a staging folder for :func:`write_targets`. Without a layout it is permanent."""
    if layout is None:
        return files.join(warehouse.root, "_staged", files.unique_name("data"))
    return new_scratch_folder(warehouse.spark, "stage")


def _staged_relation(
    staged: StagedData, target: WriteTarget, warehouse: Warehouse
) -> Relation:
    if target.part not in staged.part_rows:
        return with_location(target.relation, None, target.part)
    (folder,) = (
        base_path.removeprefix(warehouse.root).lstrip("/")
        for base_path in staged.parts_in
    )
    pairs = zip(target.relation.fields, target.expressions, strict=True)
    return replace(
        target.relation,
        fields=tuple(
            replace(field, stored_as=unquote_identifier(sql)) for field, sql in pairs
        ),
        folder=files.join(folder, f"{PARTITION_COLUMN}={target.part}"),
    )


def write_targets(
    staged: StagedData,
    targets: Sequence[WriteTarget],
    warehouse: Warehouse,
    layout: StorageLayout | None,
) -> list[Relation]:
    """Write all targets to the warehouse. They are not visible to readers until published.

    Without a layout nothing is written: the relations read their staged columns, which must
    already have the correct types, until a layout-only run rewrites them.
    """
    if layout is None:
        return [_staged_relation(staged, target, warehouse) for target in targets]
    batches = batch_targets(staged, targets)
    folders = run_concurrently(
        warehouse.spark,
        lambda batch: write_batch(staged, batch, warehouse, layout),
        batches,
    )
    return resolve_target_relations(targets, batches, folders)
