"""Access to loaded layers, either stacked in a single table or published as separate tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from topostack.frames import collect_bounded, create_bounded_df, union_all
from topostack.functions.geometry import ENVELOPE_FIELDS, with_geometry_stats
from topostack.functions.names import quoted, sql_string_literal
from topostack.model import ENVELOPE, GEOMETRY, SOURCE_GEOMETRY, TABLE, Field, Relation
from topostack.sources.tables import read_table
from topostack.storage.warehouse import Warehouse


class Projection(NamedTuple):
    """A table with output expressions and a row filter, both in SQL over its stored columns."""

    table: Relation
    columns: Mapping[str, str]
    condition: str = "true"


class Layers(Protocol):
    """A set of layer tables that views can be built from."""

    spark: SparkSession
    tables: Sequence[Relation]

    def project(
        self, projections: Sequence[Projection], types: Mapping[str, str]
    ) -> DataFrame:
        """Union the projections, adding ``geometrie``, ``n_vertices`` and the envelope.

        ``types`` maps output columns to data types. Columns that a projection omits are null.
        """


def catalog_frame(layers: Layers) -> DataFrame:
    """Return one row per column of every table."""
    columns = [
        (t.dataset, t.name, f.name, f.data_type)
        for t in layers.tables
        for f in t.fields
    ]
    schema = "dataset STRING, layer STRING, column_name STRING, data_type STRING"
    return create_bounded_df(layers.spark, columns, schema)


def _empty_layer_frame(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    columns_ddl = "".join(f"{name} {data_type}, " for name, data_type in types.items())
    return create_bounded_df(
        spark, [], f"{columns_ddl}{GEOMETRY} BINARY, n_vertices INT, {ENVELOPE_FIELDS}"
    )


def table_filter_sql(tables: Iterable[Relation]) -> str:
    """Build a SQL filter for the tables' stacked rows that supports predicate pushdown."""
    layers_by_dataset = defaultdict(set)
    for table in tables:
        layers_by_dataset[table.dataset].add(sql_string_literal(table.name))
    predicates = [
        f"dataset = {sql_string_literal(dataset)} AND layer IN ({', '.join(sorted(layers))})"
        for dataset, layers in layers_by_dataset.items()
    ]
    return " OR ".join(predicates) or "false"


@dataclass(frozen=True)
class StackedLayers:
    """Layers stored in a single table, identified by the ``dataset`` and ``layer`` columns."""

    rows: DataFrame
    tables: Sequence[Relation]

    @classmethod
    def from_catalog(
        cls, features_df: DataFrame, catalog_df: DataFrame
    ) -> StackedLayers:
        fields = defaultdict(list)
        columns = collect_bounded(catalog_df, "loaded columns")
        for column in sorted(columns, key=lambda c: (c.ordinal, c.column_name)):
            stored_as = (
                GEOMETRY if column.stored_as == SOURCE_GEOMETRY else column.stored_as
            )
            field = Field(column.column_name, column.data_type, stored_as)
            fields[column.dataset, column.layer].append(field)
        return cls(
            features_df,
            [
                Relation(d, TABLE, name, tuple(fields[d, name]))
                for d, name in sorted(fields)
            ],
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def project(
        self, projections: Sequence[Projection], types: Mapping[str, str]
    ) -> DataFrame:
        """Evaluate all projections in one scan by exploding each row per matching projection."""
        if not projections:
            return _empty_layer_frame(self.spark, types)
        ids_by_table = defaultdict(list)
        tables_by_condition = defaultdict(list)
        ids_by_condition = defaultdict(list)
        ids_by_expr = {name: defaultdict(list) for name in types}
        for projection_id, (table, columns, condition) in enumerate(projections):
            tables_by_condition[condition].append(table)
            ids_by_condition[condition].append(str(projection_id))
            ids_by_table[table].append(str(projection_id))
            for name, expr in columns.items():
                ids_by_expr[name][expr].append(str(projection_id))

        def build_column_sql(name: str) -> str:
            cases = [
                f"WHEN _projection IN ({', '.join(ids)}) THEN CAST({expr} AS {types[name]})"
                for expr, ids in ids_by_expr[name].items()
            ]
            column_sql = (
                f"CASE {' '.join(cases)} END"
                if cases
                else f"CAST(NULL AS {types[name]})"
            )
            return f"{column_sql} AS {name}"

        projection_cases = [
            f"WHEN {table_filter_sql([t])} THEN array({', '.join(ids)})"
            for t, ids in ids_by_table.items()
        ]
        # Predicates are not pushed down past geometry decoding, so filter out unused rows first.
        scan_filters = (
            f"({predicate}) AND ({table_filter_sql(tables)})"
            for predicate, tables in tables_by_condition.items()
        )
        projection_filters = (
            f"({predicate}) AND _projection IN ({', '.join(ids)})"
            for predicate, ids in ids_by_condition.items()
        )
        return (
            with_geometry_stats(self.rows.filter(" OR ".join(scan_filters)))
            .selectExpr(
                "*",
                f"explode_outer(CASE {' '.join(projection_cases)} END) AS _projection",
            )
            .filter(" OR ".join(projection_filters))
            .selectExpr(
                *map(build_column_sql, types), GEOMETRY, "n_vertices", *ENVELOPE
            )
        )


@dataclass(frozen=True)
class StoredLayers:
    """Layer tables that have been written to a warehouse."""

    warehouse: Warehouse
    tables: Sequence[Relation]

    @classmethod
    def published(cls, warehouse: Warehouse) -> StoredLayers:
        return cls(warehouse, warehouse.relations(kinds=[TABLE]))

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def project(
        self, projections: Sequence[Projection], types: Mapping[str, str]
    ) -> DataFrame:
        """Union the projections, using the stored envelopes to avoid decoding geometries."""
        projected_dfs = []
        for table, columns, condition in projections:
            geometry_field = next(
                field for field in table.fields if field.data_type == "BINARY"
            )
            projected_dfs.append(
                self.warehouse.stored_rows(table)
                .filter(condition)
                .selectExpr(
                    *(
                        f"CAST({columns.get(name, 'NULL')} AS {types[name]}) AS {name}"
                        for name in types
                    ),
                    f"{quoted(geometry_field.stored_as)} AS {GEOMETRY}",
                    "_n_vertices AS n_vertices",
                    "_bbox.*",
                )
            )
        return (
            union_all(projected_dfs)
            if projected_dfs
            else _empty_layer_frame(self.spark, types)
        )


def build_stacked_layers(features_df: DataFrame, data_dir: str) -> StackedLayers:
    """Build layers from stacked features, using the ``layer_columns`` table as the catalog."""
    catalog_df = read_table(features_df.sparkSession, data_dir, "layer_columns")
    return StackedLayers.from_catalog(features_df, catalog_df)
