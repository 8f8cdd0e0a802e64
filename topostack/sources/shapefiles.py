"""Assemble shapefiles from their component files and read their records.

Headers are parsed with Spark expressions. Records are decoded in splits, so a large shapefile
is read in parallel. The format follows the ESRI Shapefile Technical Description (1998).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    contains,
    explode,
    get,
    least,
    lit,
    make_valid_utf8,
    max_by,
    nullif,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from topostack.functions import names
from topostack.limits import SPLIT_BYTES
from topostack.session import ship_package, task_count
from topostack.sources import blobs, code_pages, shape_records

REQUIRED_PARTS = ("dbf", "shp", "shx")
OPTIONAL_PARTS = ("cpg", "prj")
SOUND = "ok"
MISSING_FILE = "missing_file"
BAD_HEADER = "bad_header"
UNKNOWN_CODE_PAGE = "unknown_code_page"

_MAX_RECORDS_PER_SPLIT = 20_000
_SPLITS_PER_TASK = 16

# Bytes that decode differently in Windows-1252 and Latin-1; Spark supports only the latter.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading more than 2D shapes with UTF-8 or Windows-1252 text.

    With ``code_pages``, text is decoded using each file's declared code page, and a file that
    declares an unknown one is invalid. With ``z_and_m``, shapes with Z or M coordinates are valid
    records, and those coordinates are preserved as ISO WKB.
    """

    code_pages: bool = False
    z_and_m: bool = False


def _unsigned_int_sql(column: str, offset: int, width: int) -> str:
    """Build SQL to read a little-endian unsigned integer from a binary column; null if absent."""
    big_endian_sql = " || ".join(
        f"substr({column}, {offset + n}, 1)" for n in range(width, 0, -1)
    )
    return f"CAST(conv(hex({big_endian_sql}), 16, 10) AS BIGINT)"


def _has_shape_header(part: str) -> str:
    """Build SQL to check that a .shp or .shx has a 100-byte header with file code 9994."""
    return f"({part}.n_bytes >= 100 AND substr({part}.head, 1, 4) = X'0000270A')"


def _parse_dbf_fields() -> Column:
    """Parse each field's name, type and width from the 32-byte descriptors in the .dbf header."""
    raw_name = "split_part(decode(substr(d, 1, 11), 'ISO-8859-1'), char(0), 1)"
    latin1_chars, cp1252_chars = (
        names.sql_string_literal(_CP1252_SPECIFIC_BYTES.decode(codec, "replace"))
        for codec in ("latin-1", "cp1252")
    )
    type_code = "string(substr(d, 12, 1))"
    width = _unsigned_int_sql("d", 16, 1)
    decimals = _unsigned_int_sql("d", 17, 1)
    return F.expr(f"""
        transform(
          slice(descriptors, 1, n_fields),
          d -> named_struct(
            'field_name', IF(encoding = 'cp1252',
                             translate({raw_name}, {latin1_chars}, {cp1252_chars}),
                             make_valid_utf8(string(encode({raw_name}, 'ISO-8859-1')))),
            'data_type', CASE WHEN {type_code} = 'D' THEN 'DATE'
                              WHEN {type_code} = 'L' THEN 'BOOLEAN'
                              WHEN {type_code} NOT IN ('N', 'F') THEN 'STRING'
                              WHEN {decimals} > 0 THEN 'DOUBLE'
                              WHEN {width} <= 9 THEN 'INT'
                              ELSE 'BIGINT' END,
            'width', int({width})))""")


def _parse_headers(shapefiles_df: DataFrame) -> DataFrame:
    header_bytes = _unsigned_int_sql("dbf.head", 8, 2)
    is_valid = F.expr(f"""
        {_has_shape_header("shp")} AND {_has_shape_header("shx")}
        AND {header_bytes} BETWEEN 32 AND dbf.n_bytes""")
    missing_parts = concat_ws(
        ",", *(when(col(part).isNull(), part) for part in REQUIRED_PARTS)
    )
    status = (
        when(missing_parts != "", MISSING_FILE)
        .when(is_valid, SOUND)
        .otherwise(BAD_HEADER)
    )
    declared_crs = regexp_extract(
        make_valid_utf8(col("prj").cast("string")), '"([^"]*)"', 1
    )
    is_cp1252 = contains(col("cpg"), lit(b"1252"))
    header_exprs = {
        "shape_type": f"int(({_unsigned_int_sql('shp.head', 32, 4)} << 32) >> 32)",
        "n_records": _unsigned_int_sql("dbf.head", 4, 4),
        "header_bytes": header_bytes,
        "row_bytes": _unsigned_int_sql("dbf.head", 10, 2),
        "descriptors": f"""transform(array_repeat(0, int({header_bytes} DIV 32 - 1)),
                                     (unused, n) -> substr(dbf.head, 33 + 32 * n, 32))""",
    }
    # A carriage return terminates the descriptors; some writers add trailing bytes after it.
    first_bytes = "transform(descriptors, d -> substr(d, 1, 1))"
    n_fields = F.expr(f"int(array_position({first_bytes} || array(X'0D'), X'0D')) - 1")
    return (
        shapefiles_df.select(
            "*",
            status.alias("status"),
            nullif(missing_parts, lit("")).alias("missing"),
            when(is_cp1252, "cp1252").otherwise("utf-8").alias("encoding"),
            coalesce(declared_crs, lit("")).alias("declared_crs"),
            *(
                when(is_valid, F.expr(expr)).alias(name)
                for name, expr in header_exprs.items()
            ),
        )
        .withColumn("n_fields", n_fields)
        .withColumn("fields", _parse_dbf_fields())
        .drop("descriptors", "n_fields")
    )


def _apply_declared_code_page(shapefiles_df: DataFrame) -> DataFrame:
    def rename_field(field: Column, index: Column) -> Column:
        return field.withField("field_name", get("text.field_names", index))

    has_unknown_encoding = is_valid_shapefile() & col("text.encoding").isNull()
    updated_columns = {
        "status": when(has_unknown_encoding, UNKNOWN_CODE_PAGE).otherwise(
            col("status")
        ),
        "encoding": col("text.encoding"),
        "fields": transform("fields", rename_field),
    }
    text = code_pages.declared_text("cpg", "dbf.head")
    return (
        shapefiles_df.withColumn("text", text).withColumns(updated_columns).drop("text")
    )


def select_shapefile_parts(files_df: DataFrame) -> DataFrame:
    """Filter to shapefile component files, adding the ``shape_path`` and ``part`` columns."""
    path = col("path")
    parts_df = files_df.withColumns(
        {"shape_path": names.strip_extension(path), "part": names.extension(path)}
    )
    return parts_df.filter(col("part").isin(*REQUIRED_PARTS, *OPTIONAL_PARTS))


def file_precedence() -> Column:
    """Return the sort key for deduplicating a path: greatest archive name, then last member."""
    return struct("object_name", "member_no")


def assemble_shapefiles(
    parts_df: DataFrame, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return one row per shapefile with its required files as blobs, ``status`` and headers."""

    def pick_by_precedence(part: str, value: Column) -> Column:
        return max_by(value, when(col("part") == part, file_precedence())).alias(part)

    file_struct = struct(*blobs.COLUMNS, "object_name", "last_modified")
    assembled_df = (
        parts_df.groupBy("spec_name", "dataset", "shape_path")
        .agg(
            *(pick_by_precedence(part, file_struct) for part in REQUIRED_PARTS),
            *(pick_by_precedence(part, col("head")) for part in OPTIONAL_PARTS),
        )
        .filter(col("shp").isNotNull() | col("dbf").isNotNull())
        .withColumn("layer", names.base_name(col("shape_path")))
    )
    parsed_df = _parse_headers(assembled_df).withColumn("z_and_m", lit(options.z_and_m))
    if options.code_pages:
        parsed_df = _apply_declared_code_page(parsed_df)
    return parsed_df.drop(*OPTIONAL_PARTS)


def is_valid_shapefile() -> Column:
    return col("status") == SOUND


def is_valid_record() -> Column:
    """Check that a row from :func:`read_records` is neither deleted nor malformed."""
    return col("reason").isNull()


def read_records(
    shapefiles_df: DataFrame,
    n_bytes: int,
    columns: Sequence[str],
    *,
    partition_by: Sequence[Column] = (),
) -> DataFrame:
    """Read one row per record from valid shapefiles; ``n_bytes`` estimates their total size.

    Every row has ``record_no`` and ``reason``, which is null unless the record is deleted or
    malformed. ``columns`` can include any column of ``shapefiles_df`` and any of the following:

    - ``geometrie``: the multi-geometry as little-endian WKB;
    - ``outline``: the geometry's type, counts and envelope;
    - ``cells``: the attribute values as strings; see :mod:`topostack.sources.cells`.

    Splits with the same ``partition_by`` values are decoded by the same task.
    """
    spark = shapefiles_df.sparkSession
    split_bytes = SPLIT_BYTES.get(spark)
    n_splits = ceil((col("shp.n_bytes") + col("dbf.n_bytes")) / split_bytes)
    records_per_split = least(
        ceil(col("n_records") / n_splits), lit(_MAX_RECORDS_PER_SPLIT)
    )
    decoded_columns = [
        name for name in shape_records.OPTIONAL_FIELDS if name in columns
    ]
    passthrough_columns = [name for name in columns if name not in decoded_columns]
    splits_df = (
        shapefiles_df.filter(is_valid_shapefile() & (col("n_records") > 0))
        .withColumn(
            "start", explode(sequence(lit(0), col("n_records") - 1, records_per_split))
        )
        .withColumn("stop", least(col("start") + records_per_split, "n_records"))
        .repartition(
            task_count(spark, n_bytes, split_bytes * _SPLITS_PER_TASK),
            *(partition_by or ("spec_name", "shape_path", "start")),
        )
        .select(
            *passthrough_columns, struct(*shape_records.SPLIT_COLUMNS).alias("split")
        )
    )
    schema = StructType(
        splits_df.schema.fields[:-1] + shape_records.schema(decoded_columns).fields
    )
    ship_package(spark)
    return splits_df.mapInArrow(
        partial(shape_records.decode_splits, wanted=decoded_columns), schema
    )
