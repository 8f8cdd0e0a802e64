"""Reports for maintainers of the view definition sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from topostack.model import DETAIL_DATASET
from topostack.operators import definitions, level_views
from topostack.sources.sheet import DEFAULT_WORKBOOK
from topostack.sources.tables import detail_features, read_table


def _load_resolved_definitions(
    spark: SparkSession, data_dir: str, workbook: str | None = None
) -> DataFrame:
    """Load the definitions of one or all workbooks and resolve them against the loaded tables."""
    sheet_df = read_table(spark, data_dir, "view_sheet")
    if workbook is not None:
        sheet_df = sheet_df.filter(col("workbook") == workbook)
    catalog_df = read_table(spark, data_dir, "layer_columns")
    return definitions.resolve_definitions(
        definitions.parse_definitions(sheet_df), catalog_df
    )


def view_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every definition with its view family and its branch number within that family."""
    return definitions.number_branches(
        _load_resolved_definitions(spark, data_dir)
    ).select(
        "workbook",
        "row_no",
        "dataset",
        "layer",
        "family",
        array_join("attributes", ",").alias("attributes"),
        size("attributes").alias("n_attributes"),
        "branch_no",
        "n_branches",
    )


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find definitions whose table was not loaded. A workbook with more than eight is rejected."""
    return definitions.find_missing_tables(_load_resolved_definitions(spark, data_dir))


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are required by a definition but missing from its table."""
    return definitions.find_missing_columns(_load_resolved_definitions(spark, data_dir))


def check_view_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find definitions whose attribute count differs from that of the first in their group."""
    return definitions.find_arity_mismatches(
        _load_resolved_definitions(spark, data_dir)
    )


def view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the name and type of each view column and report type conflicts."""
    return definitions.resolve_view_columns(_load_resolved_definitions(spark, data_dir))


def level_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each large-scale family's min and max level. A family without levels gets no views."""
    definitions_df = _load_resolved_definitions(spark, data_dir, DEFAULT_WORKBOOK)
    detail_definitions_df = definitions_df.filter(col("dataset") == DETAIL_DATASET)
    return level_views.compute_level_ranges(
        detail_definitions_df, detail_features(spark, data_dir)
    ).drop("dataset")


def level_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every view that a build would create, with its source row count, as a dry run."""
    definitions_df = _load_resolved_definitions(spark, data_dir, DEFAULT_WORKBOOK)
    return level_views.build_level_spine(
        definitions_df, detail_features(spark, data_dir)
    )
