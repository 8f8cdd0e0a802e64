"""The published map warehouse: typed Parquet tables and a versioned catalog for each dataset.

::

    root/bgt/_versions/0000000003.json          the catalog; the highest version is current
    root/bgt/data-<id>/_part=<name>/*.parquet   the data files of one table or view
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    sequence,
)

from topostack.frames import create_bounded_df
from topostack.functions.geometry import (
    ENVELOPE_FIELDS,
    envelope_intersects,
    envelope_union_aggs,
)
from topostack.functions.names import level_view_name, quoted, sql_string_literal
from topostack.functions.values import equality_predicate_sql
from topostack.model import REJECTS, SRID, TABLE, VIEW, Rectangle, Relation
from topostack.session import qualify_path, new_scratch_folder
from topostack.storage import files, versions

# Additional columns stored with every relation. The last two track the lineage of imported rows.
HELPER_COLUMNS = {
    "_bbox": f"STRUCT<{ENVELOPE_FIELDS}>",
    "_n_vertices": "INT",
    "_srid": "INT",
    "_shape_path": "STRING",
    "_record_no": "BIGINT",
}
RELATION_KEY = ("dataset", "kind", "name")
RELATION_FIELDS = "dataset STRING, kind STRING, name STRING"

_LEVELS_PER_ARRAY = 10_000


def stored_schema(relation: Relation) -> str:
    columns = {
        quoted(field.stored_as): field.data_type for field in relation.fields
    } | HELPER_COLUMNS
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def group_compatible_relations(relations: Iterable[Relation]) -> list[list[Relation]]:
    """Group relations that have stored data by dataset, kind, schema and parent data folder."""
    batches = defaultdict(list)
    for relation in relations:
        if relation.folder is not None:
            data_folder = posixpath.dirname(relation.folder)
            batches[
                relation.dataset, relation.kind, relation.fields, data_folder
            ].append(relation)
    return list(batches.values())


class Warehouse:
    """Reads and publishes datasets under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def datasets(self) -> list[str]:
        folders = sorted(
            entry.base_name
            for entry in files.list_children(self.root)
            if not entry.is_file
        )
        return [
            name for name in folders if versions.current(files.join(self.root, name))
        ]

    def relations(
        self, dataset: str | None = None, kinds: Sequence[str] = (TABLE, VIEW)
    ) -> list[Relation]:
        """Return the currently published relations of one dataset, or of all datasets."""
        catalogs = [
            versions.current(files.join(self.root, name), {"relations": []})
            for name in (self.datasets() if dataset is None else [dataset])
        ]
        published = [
            Relation.from_json(entry)
            for catalog in catalogs
            for entry in catalog["relations"]
        ]
        return [relation for relation in published if relation.kind in kinds]

    def publish(self, dataset: str, relations: Iterable[Relation]) -> None:
        """Atomically replace the dataset's published relations."""
        catalog = {
            "srid": SRID,
            "relations": [asdict(relation) for relation in relations],
        }
        versions.commit(files.join(self.root, dataset), catalog)

    def unused_folders(self, dataset: str) -> list[str]:
        """List data folders not referenced by the current catalog: old versions and failed writes.

        They can be expired once no build is running and no query is still reading an old version.
        """
        relations = self.relations(dataset, [TABLE, VIEW, REJECTS])
        referenced = {
            relation.folder.split("/")[-2] for relation in relations if relation.folder
        }
        folder = files.join(self.root, dataset)
        existing = {entry.base_name for entry in files.list_children(folder)}
        return [
            files.join(folder, name)
            for name in sorted(existing - referenced)
            if name.startswith("data-")
        ]

    def stored_rows(self, relation: Relation) -> DataFrame:
        """Read a relation with its physical column names, including the helper columns."""
        if relation.folder is None:
            return create_bounded_df(self.spark, [], stored_schema(relation))
        folder = files.join(self.root, relation.folder)
        return self.spark.read.schema(stored_schema(relation)).parquet(folder)

    def read(
        self,
        dataset: str,
        name: str,
        bbox: Rectangle | None = None,
        filters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a published table or view by its exact name; see :meth:`rows`."""
        relation = next(
            filter(None, (entry.named(name) for entry in self.relations(dataset))), None
        )
        if relation is None:
            raise KeyError(f"dataset {dataset} has no table or view {name}")
        return self.rows(relation, bbox, filters)

    def rows(
        self,
        relation: Relation,
        bbox: Rectangle | None = None,
        filters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a relation with its logical column names, excluding the helper columns.

        ``bbox=(xmin, ymin, xmax, ymax)`` keeps rows whose envelope intersects that bounding box.
        ``filters`` maps column names to the values they must equal. Predicate pushdown lets the
        Parquet reader skip data that cannot match.
        """
        df = self.stored_rows(relation)
        if bbox is not None:
            df = df.filter(envelope_intersects(bbox, "_bbox."))
        for name, value in (filters or {}).items():
            if (field := relation.field(name)) is None:
                raise KeyError(f"{relation.name} has no column {name}")
            df = df.filter(
                equality_predicate_sql(quoted(field.stored_as), field.data_type, value)
            )
        return df.selectExpr(
            *(
                f"{quoted(field.stored_as)} AS {quoted(field.name)}"
                for field in relation.fields
            )
        )

    def scan(
        self, relations: Sequence[Relation], columns: dict[str, str] = HELPER_COLUMNS
    ) -> DataFrame:
        """Read the relations' shared columns in one scan, adding ``dataset``, ``kind`` and ``name``."""
        stored_relations = [
            relation for relation in relations if relation.folder is not None
        ]
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        relation_lookup_df = create_bounded_df(
            self.spark,
            [
                (*r.folder.split("/")[-2:], r.dataset, r.kind, r.name)
                for r in stored_relations
            ],
            f"_data STRING, _part STRING, {RELATION_FIELDS}",
        )
        folders = [
            files.join(self.root, relation.folder) for relation in stored_relations
        ]
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .selectExpr(
                "*",
                "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) AS _data",
                "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS _part",
            )
            .join(broadcast(relation_lookup_df), ["_data", "_part"])
            .drop("_data", "_part")
        )

    def scan_alike(self, batch: Sequence[Relation]) -> DataFrame:
        """Read a batch from :func:`group_compatible_relations`, adding the ``_relation`` key."""
        first = batch[0]
        folders = [files.join(self.root, relation.folder) for relation in batch]
        reader = self.spark.read.schema(f"{stored_schema(first)}, _part STRING")
        df = reader.option("basePath", posixpath.dirname(folders[0])).parquet(*folders)
        when_clauses = (
            f"WHEN {sql_string_literal(r.folder.rpartition('=')[2])} THEN {sql_string_literal(r.name)}"
            for r in batch
        )
        key_sql = f"""struct({sql_string_literal(first.dataset)} AS dataset, {sql_string_literal(first.kind)} AS kind,
                         CASE _part {" ".join(when_clauses)} END AS name) AS _relation"""
        return df.selectExpr("* EXCEPT (_part)", key_sql)

    def listing(self, relations: Sequence[Relation]) -> DataFrame:
        """Return one row per relation, expanding catalog entries that cover a range of levels."""
        entries_df = create_bounded_df(
            self.spark,
            [
                (r.dataset, r.kind, r.name, r.family, r.lvl, r.last_lvl)
                + ([field.name for field in r.fields], list(r.lookup_columns))
                for r in relations
            ],
            """dataset STRING, kind STRING, name STRING, family STRING, lvl BIGINT, last_lvl BIGINT,
               columns ARRAY<STRING>, lookup_columns ARRAY<STRING>""",
        )
        last_level = coalesce("last_lvl", "lvl")
        chunk_size = lit(_LEVELS_PER_ARRAY)
        return (
            entries_df.withColumn(
                "lvl", explode_outer(sequence("lvl", last_level, chunk_size))
            )
            .withColumn(
                "lvl",
                explode_outer(
                    sequence("lvl", least(last_level, col("lvl") + chunk_size - 1))
                ),
            )
            .withColumn("lvl", col("lvl").cast("int"))
            .withColumn(
                "name", coalesce(level_view_name(col("family"), col("lvl")), "name")
            )
            .drop("last_lvl")
        )

    def summary(self, relations: Sequence[Relation] | None = None) -> DataFrame:
        """Scan for each relation's row count, vertex count and envelope, including empty relations."""
        relations = self.relations() if relations is None else relations
        stats_df = (
            self.scan(relations)
            .select(*RELATION_KEY, "_n_vertices", "_bbox.*")
            .groupBy(*RELATION_KEY)
            .agg(
                count("*").alias("n_rows"),
                F.sum("_n_vertices").alias("n_vertices"),
                *envelope_union_aggs(),
            )
        )
        summary_df = self.listing(relations).join(stats_df, list(RELATION_KEY), "left")
        return summary_df.fillna(0, ["n_rows", "n_vertices"])
