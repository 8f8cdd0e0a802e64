"""Readers for the spreadsheet that defines the level views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from topostack.sources.tables import read_table

DEFAULT_WORKBOOK = "current"

# The ten sheet columns, from left to right.
CELL_COLUMNS = (
    "schema_name",
    "table_name",
    "category",
    "geotype",
    "view_label",
    "attrs",
    "map_layer",
    "map_group",
    "min_level",
    "max_level",
)


def read_workbook(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_WORKBOOK
) -> DataFrame:
    """Read one workbook from the ``view_sheet`` table."""
    return read_table(spark, data_dir, "view_sheet").filter(col("workbook") == name)


def read_workbook_csv(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read a sheet from a single CSV file. Columns map by position, and row 1 is the header."""
    sheet_df = spark.read.csv(
        path,
        schema=", ".join(f"{column} STRING" for column in CELL_COLUMNS),
        sep=separator,
        escape='"',
        multiLine=True,
    )
    if len(sheet_df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be a single file, because the order of its rows matters"
        )
    # A multi-line CSV file is not splittable, so these IDs are consecutive and in row order.
    row_no = (monotonically_increasing_id() + 1).cast("int")
    return sheet_df.select(
        lit(path).alias("workbook"), row_no.alias("row_no"), *CELL_COLUMNS
    )
