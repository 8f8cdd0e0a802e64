"""Queries across multiple published tables and views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from topostack.frames import create_bounded_df, map_files, union_all
from topostack.functions.geometry import (
    ENVELOPE_FIELDS,
    envelope_intersects,
    envelope_union_aggs,
)
from topostack.functions.names import quoted, sql_string_literal
from topostack.functions.values import format_value_sql, equality_predicate_sql
from topostack.model import ENVELOPE, GEOMETRY, Rectangle, Relation
from topostack.session import shuffle_task_count
from topostack.storage import files
from topostack.storage.warehouse import (
    RELATION_FIELDS,
    RELATION_KEY,
    Warehouse,
    group_compatible_relations,
)

_RESULT_SCHEMA = (
    f"{RELATION_FIELDS}, attributes ARRAY<STRING>, {GEOMETRY} BINARY, {ENVELOPE_FIELDS}"
)


def _common_select_exprs(relation: Relation) -> list[str]:
    """Build the common SQL projection: ordered attributes as strings, geometry and envelope."""
    attribute_exprs = [
        format_value_sql(quoted(f.stored_as), f.data_type) for f in relation.attributes
    ]
    geometry = next(
        (quoted(f.stored_as) for f in relation.fields if f.data_type == "BINARY"),
        "NULL",
    )
    return [
        "_relation.*",
        f"CAST(array({', '.join(attribute_exprs)}) AS ARRAY<STRING>) AS attributes",
        f"binary({geometry}) AS {GEOMETRY}",
        "_bbox.*",
    ]


def query_by_bbox(
    warehouse: Warehouse, relations: Sequence[Relation], bbox: Rectangle
) -> DataFrame:
    """Return rows from all relations whose envelope intersects ``bbox``, using data skipping."""
    results = [create_bounded_df(warehouse.spark, [], _RESULT_SCHEMA)]
    for batch in group_compatible_relations(relations):
        matches = warehouse.scan_alike(batch).filter(
            envelope_intersects(bbox, "_bbox.")
        )
        results.append(matches.selectExpr(_common_select_exprs(batch[0])))
    return union_all(results)


def query_by_values(
    warehouse: Warehouse, relations: Sequence[Relation], values: Mapping[str, object]
) -> DataFrame:
    """Return the rows matching each ``column_name`` and value from relations with that column.

    One scan serves all lookups and skips row groups whose Bloom filters rule out every value.
    """
    results = [
        create_bounded_df(warehouse.spark, [], f"column_name STRING, {_RESULT_SCHEMA}")
    ]
    for batch in group_compatible_relations(relations):
        predicates = {
            field.name: equality_predicate_sql(
                quoted(field.stored_as), field.data_type, values[field.name]
            )
            for field in batch[0].fields
            if field.name in values
        }
        if predicates:
            names = ", ".join(
                f"IF({predicate}, {sql_string_literal(name)}, NULL)"
                for name, predicate in predicates.items()
            )
            column_name_expr = (
                f"explode_outer(array_compact(array({names}))) AS column_name"
            )
            matches = warehouse.scan_alike(batch).filter(
                " OR ".join(predicates.values())
            )
            results.append(
                matches.selectExpr(column_name_expr, *_common_select_exprs(batch[0]))
            )
    return union_all(results)


def read_row_group_stats(
    warehouse: Warehouse, relations: Sequence[Relation]
) -> DataFrame:
    """Read each row group's ``n_rows`` and envelope from the Parquet footers used for pruning."""

    def list_data_files(folder: dict) -> Iterator[dict]:
        names = (entry.base_name for entry in files.list_children(folder["uri"]))
        return (
            folder | {"uri": files.join(folder["uri"], n)}
            for n in names
            if n.endswith(".parquet")
        )

    def read_footer_stats(file: dict) -> Iterator[dict]:
        with files.open_file(file["uri"]) as source:
            footer = pq.read_metadata(source)
        column_paths = [footer.schema.column(i).path for i in range(footer.num_columns)]
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            stats = {
                name: row_group.column(column_paths.index(f"_bbox.{name}")).statistics
                for name in ENVELOPE
            }
            envelope = {name: getattr(stats[name], name[1:]) for name in ENVELOPE}
            yield file | envelope | {"n_rows": row_group.num_rows}

    locations = [
        (r.dataset, r.kind, r.name, files.join(warehouse.root, r.folder))
        for r in relations
        if r.folder
    ]
    location_schema = f"{RELATION_FIELDS}, uri STRING"
    data_files = map_files(
        create_bounded_df(warehouse.spark, locations, location_schema),
        list_data_files,
        location_schema,
    )
    partitioned = data_files.repartition(shuffle_task_count(warehouse.spark), "uri")
    return map_files(
        partitioned,
        read_footer_stats,
        f"{RELATION_FIELDS}, n_rows BIGINT, {ENVELOPE_FIELDS}",
    )


def bbox_scan_report(warehouse: Warehouse, bbox: Rectangle) -> DataFrame:
    """Report the rows matched and rows scanned by a bounding box query, per published relation."""
    relations = warehouse.relations()
    match_stats = (
        query_by_bbox(warehouse, relations, bbox)
        .groupBy(*RELATION_KEY)
        .agg(
            count("*").alias("n_found"),
            F.sum(length(GEOMETRY)).alias("n_bytes"),
            *envelope_union_aggs(),
        )
    )
    n_read = F.sum(when(envelope_intersects(bbox), col("n_rows"))).alias("n_read")
    scan_stats = (
        read_row_group_stats(warehouse, relations)
        .groupBy(*RELATION_KEY)
        .agg(F.sum("n_rows").alias("n_stored"), n_read)
    )
    return (
        warehouse.listing(relations)
        .join(match_stats, list(RELATION_KEY), "left")
        .join(scan_stats, list(RELATION_KEY), "left")
        .select(*RELATION_KEY, "n_stored", "n_found", "n_bytes", *ENVELOPE, "n_read")
        .fillna(0, ["n_stored", "n_found", "n_bytes", "n_read"])
    )
