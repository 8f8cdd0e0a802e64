"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from topostack.llm import jobs, packing
from topostack.llm.language_id import LanguageModel, filter_by_language_score
from topostack.llm.line_dedup import drop_repeated_lines
from topostack.llm.records import unwrap_record, wrap_record
from topostack.llm.simhash import drop_near_duplicates
from topostack.llm.surrogates import replace_personal_data
from topostack.storage.scratch import write_scratch_table


def _apply_text_transform(docs: DataFrame, transform, *args) -> DataFrame:
    """Apply a text transform and recompute ``n_chars``, preserving the input columns."""
    wrapped_df = wrap_record(docs, "text", doc_id=col("doc_id"), text=col("text"))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return unwrap_record(transform(wrapped_df, *args), updated_columns).to(
        docs.schema.toNullable()
    )


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in the labelled training set."""
    return filter_by_language_score(
        docs, LanguageModel.fit(docs.filter(~jobs.is_held_out()))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    return _apply_text_transform(docs, drop_repeated_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def replace_entities(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return _apply_text_transform(
        docs, replace_personal_data, jobs.get_surrogate_key(spark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, sequence and position in it."""
    return packing.pack(jobs.build_token_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("pii_surrogates", replace_entities),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    df = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        df = write_scratch_table(stage(spark, df, sf_dir), name).rows
    return df
