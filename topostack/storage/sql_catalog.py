"""Register a warehouse in the Spark SQL catalog: one database per dataset, one view per relation.

Each view exposes only the relation's own columns. A second database, ``<dataset>_spatial``, has
the same views plus the ``_bbox`` envelope column, which supports predicate pushdown::

    SELECT * EXCEPT (_bbox) FROM bgt_spatial.spoor_lijn0
    WHERE _bbox.xmin <= 118250 AND _bbox.xmax >= 118000
      AND _bbox.ymin <= 460200 AND _bbox.ymax >= 460000
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence

from topostack.functions.names import quoted, sql_string_literal
from topostack.model import Relation, to_stored_fields
from topostack.session import run_concurrently
from topostack.storage import files
from topostack.storage.warehouse import HELPER_COLUMNS, Warehouse

log = logging.getLogger(__name__)

SPATIAL_SUFFIX = "_spatial"

# Identifies views managed by topostack, so that cleanup does not drop anyone else's views.
_VIEW_COMMENT = "Published by topostack"
# Larger gaps only come from an outlier level; their empty views are not registered.
_MAX_EMPTY_LEVEL_VIEWS = 1_000


def to_sql_name(name: str) -> str:
    """Normalize a name for Spark's catalog: lowercase letters, digits and underscores only."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def _expand_entries(entries: Sequence[Relation]) -> Iterator[Relation]:
    for entry in entries:
        if len(entry.levels) > _MAX_EMPTY_LEVEL_VIEWS:
            log.warning(
                "%d empty views from %s on are not registered",
                len(entry.levels),
                entry.name,
            )
        else:
            yield from map(entry.at_level, entry.levels) if entry.levels else [entry]


def _index_by_sql_name(relations: Sequence[Relation]) -> dict[str, Relation]:
    by_sql_name = {}
    for relation in _expand_entries(relations):
        existing = by_sql_name.setdefault(to_sql_name(relation.name), relation)
        if existing is not relation:
            raise ValueError(
                f"{existing.name} and {relation.name} would have the same name in SQL"
            )
    return by_sql_name


def _build_select_sql(
    warehouse: Warehouse, relation: Relation, helper_columns: Sequence[str]
) -> str:
    view_fields = to_stored_fields(
        (field.name, field.data_type) for field in relation.fields
    )
    columns = [
        (src.stored_as, src.data_type, dst.stored_as)
        for src, dst in zip(relation.fields, view_fields)
    ]
    columns += [(name, HELPER_COLUMNS[name], name) for name in helper_columns]
    if relation.folder is None:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for _, data_type, name in columns
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    select_list = ", ".join(
        f"{quoted(physical_name)} AS {quoted(name)}"
        for physical_name, _, name in columns
    )
    return f"SELECT {select_list} FROM parquet.{quoted(files.join(warehouse.root, relation.folder))}"


def _replace_views(
    warehouse: Warehouse, dataset: str, database: str, queries: Mapping[str, str]
) -> None:
    spark = warehouse.spark
    location = sql_string_literal(
        files.join(warehouse.root, dataset, "_databases", database)
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")

    def create_view(name: str) -> None:
        view = f"{quoted(database)}.{quoted(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {sql_string_literal(_VIEW_COMMENT)} AS {queries[name]}"
        )

    run_concurrently(spark, create_view, queries)
    for table in spark.catalog.listTables(database):
        if table.description == _VIEW_COMMENT and table.name not in queries:
            spark.sql(f"DROP VIEW {quoted(database)}.{quoted(table.name)}")


def register(warehouse: Warehouse, prefix: str = "") -> None:
    """Register each published relation as ``<prefix><dataset>.<name>`` and drop stale views.

    Only views are created and dropped, so data is never modified. Call this again after each
    build, and in each new session unless there is a metastore.
    """
    for dataset in warehouse.datasets():
        relations = _index_by_sql_name(warehouse.relations(dataset))
        for suffix, helper_columns in (("", []), (SPATIAL_SUFFIX, ["_bbox"])):
            queries = {
                name: _build_select_sql(warehouse, relations[name], helper_columns)
                for name in relations
            }
            _replace_views(
                warehouse, dataset, to_sql_name(prefix + dataset + suffix), queries
            )
