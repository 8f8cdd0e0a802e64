"""Level views: the union of a family's layers, split by relative height level."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from topostack.frames import create_bounded_df
from topostack.functions.geometry import fingerprint
from topostack.functions.names import level_view_name, quoted, sql_string_literal
from topostack.functions.values import format_value_sql
from topostack.model import GEOMETRY, LEVEL, Field, Relation
from topostack.operators.definitions import is_branch
from topostack.sources.layers import Layers, Projection, StackedLayers


@dataclass(frozen=True)
class UnionBranch:
    """One source table of a family. An attribute is ``None`` where the branch selects NULL."""

    row_no: int
    table: Relation
    attributes: tuple[Field | None, ...]
    level: Field | None


@dataclass(frozen=True)
class ViewFamily:
    """A group of branches unioned by column position. ``fields`` ends with the geometry."""

    dataset: str
    name: str
    fields: tuple[Field, ...]
    branches: tuple[UnionBranch, ...]

    @property
    def merges_repeats(self) -> bool:
        """Whether rows are deduplicated: as in SQL, true for a UNION but not a single SELECT."""
        return len(self.branches) > 1

    @cached_property
    def slots(self) -> dict[str, str]:
        """The names and types of the attribute columns in the schema shared by all families.

        The n-th attribute of a type maps to the same column in every family, so all families
        fit one narrow schema and can be deduplicated in a single shuffle.
        """
        type_counts, slots = Counter(), {}
        for field in self.fields[:-1]:
            type_counts[field.data_type] += 1
            slots[f"_{field.data_type.lower()}{type_counts[field.data_type]}"] = (
                field.data_type
            )
        return slots


def _get_slot_types(families: Sequence[ViewFamily]) -> dict[str, str]:
    return {
        slot: data_type
        for family in families
        for slot, data_type in family.slots.items()
    }


def build_branch_rows(
    layers: Layers, families: Sequence[ViewFamily], levels: Collection[int] = ()
) -> DataFrame:
    """Return all branch rows with a non-null level, filtered to ``levels`` if given. Columns are
    ``dataset``, ``family``, ``row_no``, ``lvl``, the slots, and the geometry with its outline.
    """
    level_filter = (
        f"IN ({', '.join(map(str, sorted(levels)))})" if levels else "IS NOT NULL"
    )
    projections = []
    for family in families:
        for branch in family.branches:
            fields = dict(
                zip(family.slots, branch.attributes, strict=True), lvl=branch.level
            )
            columns = {
                name: quoted(field.stored_as) for name, field in fields.items() if field
            }
            columns["lvl"] = f"try_cast({columns.get('lvl', 'NULL')} AS INT)"
            literals = {
                "dataset": sql_string_literal(family.dataset),
                "family": sql_string_literal(family.name),
            }
            columns |= literals | {"row_no": str(branch.row_no)}
            projections.append(
                Projection(branch.table, columns, f"{columns['lvl']} {level_filter}")
            )
    types = {"dataset": "STRING", "family": "STRING", "row_no": "INT", "lvl": "INT"}
    return layers.project(projections, types | _get_slot_types(families))


def build_view_rows(
    layers: Layers, families: Sequence[ViewFamily], levels: Collection[int] = ()
) -> DataFrame:
    """Return all level view rows: :func:`build_branch_rows` minus ``row_no``, plus ``view_name``."""
    union_families = [family for family in families if family.merges_repeats]
    single_branch_families = [
        family for family in families if not family.merges_repeats
    ]
    deduplicated = (
        build_branch_rows(layers, union_families, levels).drop("row_no").distinct()
    )
    single_branch_rows = build_branch_rows(layers, single_branch_families, levels).drop(
        "row_no"
    )
    rows = deduplicated.unionByName(single_branch_rows, allowMissingColumns=True)
    return rows.withColumn("view_name", level_view_name(col("family"), col("lvl")))


def alias_attributes(family: ViewFamily) -> list[Column]:
    """Alias a family's slot columns to its view column names."""
    return [
        col(slot).alias(field.name) for slot, field in zip(family.slots, family.fields)
    ]


def attributes_as_strings(families: Sequence[ViewFamily]) -> Column:
    """Format a row's attributes, for any family, as an array of ``(name, value)`` string structs."""
    cases = []
    for family in families:
        structs = [
            f"named_struct('name', {sql_string_literal(f.name)}, 'value', {format_value_sql(slot, f.data_type)})"
            for slot, f in zip(family.slots, family.fields)
        ]
        condition = f"dataset = {sql_string_literal(family.dataset)} AND family = {sql_string_literal(family.name)}"
        cases.append(f"WHEN {condition} THEN array({', '.join(structs)})")
    case_sql = f"CASE {' '.join(cases)} END" if cases else "NULL"
    return expr(f"CAST({case_sql} AS ARRAY<STRUCT<name STRING, value STRING>>)")


def _count_rows_per_level(features: DataFrame) -> DataFrame:
    return features.groupBy("dataset", "layer", col(LEVEL).alias("lvl")).count()


def compute_level_ranges(resolved: DataFrame, features: DataFrame) -> DataFrame:
    """Summarize the level range of each family's tables and the views that it produces."""
    branches = resolved.withColumn("layer", when(is_branch(), col("layer")))
    min_level, max_level = F.min("lvl"), F.max("lvl")
    n_views = coalesce(max_level.cast("long") - min_level + 1, lit(0))
    return (
        branches.join(_count_rows_per_level(features), ["dataset", "layer"], "left")
        .groupBy("dataset", "family")
        .agg(
            count_distinct(when(is_branch(), col("row_no")))
            .cast("int")
            .alias("n_branches"),
            min_level.alias("min_level"),
            max_level.alias("max_level"),
            n_views.alias("n_views"),
            (n_views - count_distinct("lvl")).alias("n_empty_views"),
            level_view_name(col("family"), min_level).alias("first_view"),
            level_view_name(col("family"), max_level).alias("last_view"),
        )
    )


def build_level_spine(resolved: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per level view with its source row count, including empty levels."""
    family_key = ["dataset", "family"]
    source_counts = (
        resolved.filter(is_branch())
        .join(_count_rows_per_level(features), ["dataset", "layer"])
        .groupBy(*family_key, "lvl")
        .agg(F.sum("count").alias("n_source_rows"))
    )
    ranges = source_counts.groupBy(family_key).agg(
        sequence(F.min("lvl"), F.max("lvl")).alias("levels")
    )
    return (
        ranges.select(*family_key, explode("levels").alias("lvl"))
        .withColumn("view_name", level_view_name(col("family"), col("lvl")))
        .join(source_counts, [*family_key, "lvl"], "left")
        .fillna(0, ["n_source_rows"])
    )


def reconcile_row_counts(
    layers: StackedLayers, families: Sequence[ViewFamily]
) -> DataFrame:
    """Count each branch's source rows that have no level, are deduplicated, or appear in a view.

    A row that occurs in several branches is attributed to the first of them.
    """
    branches = create_bounded_df(
        layers.spark,
        [
            (
                branch.row_no,
                family.name,
                family.dataset,
                branch.table.name,
                family.merges_repeats,
            )
            for family in families
            for branch in family.branches
        ],
        "row_no INT, family STRING, dataset STRING, layer STRING, merges_repeats BOOLEAN",
    )
    source_counts = layers.rows.groupBy("dataset", "layer").agg(
        count("*").alias("n_source"), count(LEVEL).alias("n_with_level")
    )
    union_families = [family for family in families if family.merges_repeats]
    deduplicated_counts = (
        build_branch_rows(layers, union_families)
        .groupBy(
            "dataset",
            "family",
            "lvl",
            fingerprint(GEOMETRY),
            *_get_slot_types(union_families),
        )
        .agg(F.min("row_no").alias("row_no"))
        .groupBy("row_no")
        .agg(count("*").alias("n_first"))
    )
    contributed_sql = "IF(merges_repeats, n_first, n_with_level)"
    return (
        branches.join(source_counts, ["dataset", "layer"], "left")
        .join(deduplicated_counts, "row_no", "left")
        .fillna(0)
        .selectExpr(
            "row_no",
            "family",
            "layer",
            "n_source",
            "n_source - n_with_level AS n_without_level",
            f"n_with_level - {contributed_sql} AS n_merged",
            f"{contributed_sql} AS n_contributed",
        )
    )
