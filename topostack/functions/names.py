"""Helpers for object paths, level view names and SQL quoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the file extension, preserving case, or null if the base name has no dot."""
    return when(base_name(path).contains("."), substring_index(path, ".", -1))


def strip_extension(path: Column) -> Column:
    """Return the path without its last file extension."""
    return regexp_replace(path, r"\.[^./]*\z", "")


def folder_prefixes(path: Column) -> Column:
    """Return the empty string and every path prefix that ends in a slash, shortest first."""
    depths = sequence(lit(0), regexp_count(path, lit("/")))
    return transform(
        depths,
        lambda depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", path, lit("/"), depth), lit("/"))
        ),
    )


def level_view_name(family: Column, level: Column) -> Column:
    """Return the Column equivalent of :func:`topostack.model.view_name`."""
    return translate(concat(family, level.cast("string")), "-", "_")


def apply_renames(name: Column, renames: Mapping[str, str]) -> Column:
    """Map a short name to its full name (exact match, no chaining); leave others unchanged."""
    pairs = ", ".join(
        sql_string_literal(text) for pair in renames.items() for text in pair
    )
    return coalesce(expr(f"CAST(map({pairs}) AS MAP<STRING, STRING>)")[name], name)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark reads it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def unquote_identifier(identifier: str) -> str:
    """Remove the quoting added by :func:`quoted`."""
    return identifier[1:-1].replace("``", "`")


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
