"""Deduplicate lines across documents, such as menus, notices and copied paragraphs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from topostack.llm.records import column, document_key, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize, write_scratch_table

WHITE_SPACE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(document, position, line_hash)`` for each trimmed line of at least ``min_length``.

    A 128-bit hash avoids collisions even across trillions of distinct lines.
    """
    lines = docs.select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line_hash")
    return lines.filter(length(stripped) >= min_length).select(
        "document", "position", line_hash
    )


def _find_duplicate_positions(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return ``(document, dropped)`` with the line positions to remove per affected document."""
    # Deduplicate per document first, so frequent lines are partially aggregated in every task.
    hash_doc_pairs = lines.select("line_hash", "document.id").distinct()
    duplicate_hashes = (
        hash_doc_pairs.groupBy("line_hash")
        .agg(count("*").alias("n_documents"), F.min("id").alias("first_id"))
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    duplicates = skew_aware_join(
        lines, materialize(duplicate_hashes), ["line_hash"], spread_by=["document"]
    )
    if keep_first:
        duplicates = duplicates.filter(~col("document.id").eqNullSafe(col("first_id")))
    return duplicates.groupBy("document").agg(collect_set("position").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove cross-document duplicate lines; add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line of at
    least ``min_length`` code points that occurs in ``min_documents`` or more documents is removed
    from all of them; ``keep_first`` retains it in the document with the smallest id. Other lines
    keep their order and original text, even if they repeat within their document.

    All rows are preserved, even if no lines remain. A null or empty text counts as one empty line
    and is left unchanged. Rows with the same id count as one document; null is treated as an id
    that sorts last. Other columns pass through unless an output overwrites them. Empty input gives
    empty output.
    """
    keyed = wrap_record(
        docs, document=document_key(id_col, text_col), text=column(text_col)
    )
    lines = write_scratch_table(_hash_lines(keyed, min_length), "lines").rows
    duplicates = materialize(
        _find_duplicate_positions(lines, min_documents, keep_first)
    )

    joined = skew_aware_join(
        keyed.drop("text"), duplicates, ["document"], "left", spread_by=["document"]
    )
    text = col("record")[text_col]
    with_lines = joined.withColumn("lines", split(coalesce(text, lit("")), "\n"))
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
    )
    outputs = {
        text_col: when(col("dropped").isNull(), text).otherwise(reassembled),
        "n_lines": size("lines").cast("long"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return unwrap_record(with_lines, outputs)
