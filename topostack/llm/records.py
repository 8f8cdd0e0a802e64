"""Pass input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from topostack.functions.names import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quoted(name))


def wrap_record(
    rows: DataFrame, *excluded_cols: str, **helper_cols: Column
) -> DataFrame:
    """Pack each row into a ``record`` struct so helper columns cannot collide with its fields."""
    record = struct(*map(column, rows.drop(*excluded_cols).columns)).alias("record")
    return rows.select(
        record, *(value.alias(name) for name, value in helper_cols.items())
    )


def unwrap_record(rows: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Unpack ``record`` and append the output columns, replacing any with the same name."""
    names = rows.schema["record"].dataType.names
    columns = {name.lower(): col("record")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in outputs.items()}
    return rows.select(*columns.values())


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("text_hash")
    )
