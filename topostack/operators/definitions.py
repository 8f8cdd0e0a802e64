"""Parse view definitions from the sheet, resolve them against a catalog, and validate them.

A definition maps one table to one view family. It is a branch of that family if the table exists.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    first,
    format_string,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    min_by,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    split,
    struct,
    transform,
    translate,
    when,
)

from topostack.functions.names import apply_renames
from topostack.functions.values import common_type
from topostack.model import GEOMETRY, LEVEL

# The placeholder attribute for a null value, and the limit on missing tables per workbook.
PLACEHOLDER = "null"
MAX_MISSING_TABLES = 8

TYPE_CONFLICT = "CONFLICT"
FAMILY_KEY = ("workbook", "dataset", "family")

_DEFINITION_COLUMNS = ["schema_name", "table_name", "category", "geotype", "attrs"]


def sheet_dataset() -> Column:
    """Return the dataset name for a sheet row: its ``schema_name`` in lower case.

    ``lower`` takes seconds to load the Unicode case tables on first use, so ASCII names skip it.
    """
    name = col("schema_name")
    ascii_lowered = translate(name, ascii_uppercase, ascii_lowercase)
    return when(length(name) == octet_length(name), ascii_lowered).otherwise(
        lower(name)
    )


def parse_definitions(sheet: DataFrame) -> DataFrame:
    """Parse the complete rows below the header, splitting their attributes into an array."""
    attributes = transform(
        split("attrs", ","),
        lambda attribute: regexp_replace(attribute, r"(?U)^\s+|\s+\z", ""),
    )
    return (
        sheet.filter(col("row_no") > 1)
        .dropna(subset=_DEFINITION_COLUMNS)
        .select(
            "workbook",
            "row_no",
            sheet_dataset().alias("dataset"),
            col("table_name").alias("layer"),
            concat_ws("_", "category", "geotype").alias("family"),
            attributes.alias("attributes"),
        )
    )


def expand_short_names(definitions: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Replace short attribute names with their full names. Renames are not chained."""
    full_names = transform("attributes", lambda name: apply_renames(name, renames))
    return definitions.withColumn("attributes", full_names)


def resolve_definitions(
    definitions: DataFrame,
    catalog: DataFrame,
    geometry_col: str = GEOMETRY,
    level_col: str = LEVEL,
) -> DataFrame:
    """Join each definition to its table's schema from the catalog.

    ``column_types`` maps the table's columns to their types and is null if the table is missing.
    ``projected`` lists the attributes that precede the geometry in a view, and ``lacking`` lists
    the required columns that are missing from the table.
    """
    column_entry = struct("column_name", "data_type")
    table_schemas = catalog.groupBy("dataset", "layer").agg(
        map_from_entries(collect_set(column_entry)).alias("column_types")
    )
    required_columns = array_union(
        array_remove("attributes", PLACEHOLDER), lit([geometry_col, level_col])
    )
    return definitions.join(table_schemas, ["dataset", "layer"], "left").withColumns(
        {
            "projected": array_remove("attributes", geometry_col),
            "lacking": array_except(required_columns, map_keys("column_types")),
        }
    )


def is_branch() -> Column:
    return col("column_types").isNotNull()


def number_branches(resolved: DataFrame) -> DataFrame:
    """Add ``branch_no`` (null if the table is missing) and the family's ``n_branches``."""
    family_window = Window.partitionBy(*FAMILY_KEY)
    branch_count = count_if(is_branch())
    return resolved.withColumns(
        {
            "branch_no": when(
                is_branch(), branch_count.over(family_window.orderBy("row_no"))
            ).cast("int"),
            "n_branches": branch_count.over(family_window).cast("int"),
        }
    )


def find_missing_tables(
    resolved: DataFrame, max_missing: int = MAX_MISSING_TABLES
) -> DataFrame:
    """Find definitions whose table is missing, flagging workbooks that exceed ``max_missing``."""
    workbook_window = Window.partitionBy("workbook")
    return resolved.filter(~is_branch()).select(
        "workbook",
        "row_no",
        "dataset",
        "layer",
        "family",
        row_number().over(workbook_window.orderBy("row_no")).alias("missing_no"),
        (count("*").over(workbook_window) > max_missing).alias("workbook_refused"),
    )


def find_missing_columns(resolved: DataFrame) -> DataFrame:
    """Return one row per branch and missing column, with its position in the attribute list."""
    position = nullif(array_position("attributes", col("column_name")), lit(0)).cast(
        "int"
    )
    return resolved.withColumn("column_name", explode("lacking")).select(
        "workbook",
        "row_no",
        "column_name",
        "dataset",
        "layer",
        position.alias("attribute_no"),
    )


def find_arity_mismatches(resolved: DataFrame) -> DataFrame:
    """Find branches whose attribute count differs from the first branch of their table or family.

    Only a mismatch within a family breaks a view; a mismatch on a table often indicates a typo.
    """
    comparisons = expr("""
        stack(2, 'table', layer, size(attributes), 'family', family, size(projected))
        AS (scope, peers, n_found)""")
    peer_window = Window.partitionBy("workbook", "dataset", "scope", "peers").orderBy(
        "row_no"
    )
    return (
        resolved.filter(is_branch())
        .select("*", comparisons)
        .select(
            "workbook",
            "row_no",
            "scope",
            "family",
            "layer",
            "n_found",
            first("n_found").over(peer_window).alias("n_expected"),
            first("row_no").over(peer_window).alias("first_row_no"),
        )
        .filter(col("n_found") != col("n_expected"))
    )


def resolve_view_columns(resolved: DataFrame) -> DataFrame:
    """Resolve each family's column names and types, matching branch columns by position."""
    attribute = col("attribute")
    is_source_column = attribute != PLACEHOLDER
    first_source_column = min_by(attribute, when(is_source_column, col("row_no")))
    types = collect_set(when(is_source_column, col("column_types")[attribute]))
    return (
        resolved.filter(is_branch())
        .select("*", posexplode("projected").alias("position", "attribute"))
        .withColumn("column_no", col("position") + 1)
        .groupBy(*FAMILY_KEY, "column_no")
        .agg(
            coalesce(first_source_column, format_string("col_%d", "column_no")).alias(
                "column_name"
            ),
            common_type(types, on_conflict=TYPE_CONFLICT).alias("data_type"),
            count_if(~is_source_column).cast("int").alias("n_placeholders"),
        )
    )
