"""Parse and format typed values, independently of the session time zone.

The functions that take and return ``str`` build SQL, because they are applied to hundreds of
columns at a time and one ``selectExpr`` is much cheaper to plan than as many Column calls.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    col,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    regexp_replace,
    size,
    trim,
    try_element_at,
    unix_seconds,
    when,
)

from topostack.frames import arrow_udf
from topostack.functions.names import sql_string_literal

# Ordered from narrowest to widest.
NUMERIC_TYPES = ("INT", "BIGINT", "DOUBLE")
FIELD_TYPES = ("STRING", "DATE", "BOOLEAN", *NUMERIC_TYPES)

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?\z"
_SECONDS_PER_DAY = 86_400


def finite_or_null_sql(number: str) -> str:
    """Build SQL that replaces a NaN or infinite double with null."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def parse_dbf_value_sql(text: str, data_type: str) -> str:
    """Build SQL that parses a trimmed dBASE value; blank and unparsable values become null."""
    match data_type:
        case "STRING":
            return f"nullif({text}, '')"
        case "BOOLEAN":
            return (
                f"CASE WHEN {text} IN ('T', 't', 'Y', 'y') THEN true"
                f" WHEN {text} IN ('F', 'f', 'N', 'n') THEN false END"
            )
        case "DATE":
            iso_date = f"overlay(overlay({text}, '-', 7, 0), '-', 5, 0)"
            return f"IF({text} RLIKE r'{_COMPACT_DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"
        case "DOUBLE":
            return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null_sql(f'try_cast({text} AS DOUBLE)')}, NULL)"
        case _:
            return f"try_cast({text} AS {data_type})"


def format_value_sql(value: str, data_type: str) -> str:
    """Build SQL that formats a value as text: doubles to three decimals, dates as yyyy-MM-dd."""
    if data_type == "DOUBLE":
        return f"IF({value} IS NULL, NULL, format_string('%.3f', {value}))"
    return f"CAST({value} AS STRING)"


def equality_predicate_sql(column: str, data_type: str, value: object) -> str:
    """Build an equality predicate that can be pushed down, casting the value to the column's type.

    ``None`` and values that cannot be cast match no rows.
    """
    if value is None:
        return "false"
    literal = f"try_cast({sql_string_literal(str(value))} AS {data_type})"
    if data_type != "DOUBLE":
        return f"{column} = {literal}"
    # Bloom filters distinguish 0.0 from -0.0 although they are equal, so match zero with a range.
    return f"IF({literal} = 0, {column} > -4.9E-324 AND {column} < 4.9E-324, {column} = {literal})"


def common_type(types: Column, on_conflict: str) -> Column:
    """Resolve distinct types to a common type: numerics widen, and an empty array gives STRING."""
    numeric_types = array_intersect(lit(list(NUMERIC_TYPES)), types)
    return (
        when(size(types) == 0, "STRING")
        .when(size(types) == 1, get(types, 0))
        .when(
            size(types) == size(numeric_types), try_element_at(numeric_types, lit(-1))
        )
        .otherwise(on_conflict)
    )


def parse_timestamp(column: str) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss[.SSS] as a UTC timestamp; anything else becomes null."""
    text = col(column)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def to_utc_date(column: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


@arrow_udf("STRING")
def _lowercase_nfc(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFC", text.lower())
        for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def normalize_search_text(text: Column | str) -> Column:
    """Lowercase the text, normalize it to Unicode NFC, and collapse and trim whitespace."""
    return trim(regexp_replace(_lowercase_nfc(text), r"\p{IsWhite_Space}+", " "))
