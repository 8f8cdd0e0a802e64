"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Large outputs are reported as digests so that runs can be compared cheaply. The underlying
operators return the full texts and token IDs.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
)

from topostack.llm import bpe, packing, sharding, simhash
from topostack.llm.chunks import tokenizer_path
from topostack.llm.embedding_dedup import find_near_duplicate_vectors
from topostack.llm.host_reputation import (
    ALLOW,
    BLOCK,
    ReputationModel,
    UrlRule,
    classify_urls,
    label_pages,
)
from topostack.llm.kneser_ney import KneserNeyModel
from topostack.llm.language_id import LanguageModel, identify_languages
from topostack.llm.line_dedup import drop_repeated_lines
from topostack.llm.quality import evaluate_quality
from topostack.llm.surrogates import replace_personal_data
from topostack.storage import files

log = logging.getLogger(__name__)

SURROGATE_SECRET = "spark.topostack.surrogateSecret"

N_SHARDS = 24

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Reference implementation of deduplicate_lines in DuckDB SQL.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines),
judged AS (
  SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
  FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by ID, and report its shard after scaling to 25."""
    docs = read_corpus_table(spark, data_dir)
    sharded = sharding.assign_shards(docs, sharding.equal_weights(N_SHARDS))
    text = coalesce("text", lit(""))
    scaled_out_shard = sharding.rendezvous_shard(
        col("doc_id"), sharding.equal_weights(N_SHARDS + 1)
    )
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a token ID checksum."""
    path = tokenizer_path(PACKING_VOCABULARY)
    pieces = packing.tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into training sequences of at most 1,024 tokens."""
    pieces = build_token_pieces(read_corpus_table(spark, data_dir))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    binary_labels = labels.selectExpr(
        "doc_id", "greatest(quality = 0, toxic = 1) AS is_bad"
    )
    reputation = ReputationModel.fit(label_pages(pages, docs, binary_labels))
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )


def filter_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents by length, repetition and perplexity under a model of the full corpus."""
    docs = read_corpus_table(spark, data_dir)
    return evaluate_quality(docs, KneserNeyModel.fit(docs))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language identification training."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag held-out documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose SimHash fingerprints are within Hamming distance 2."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, min_cosine=0.98, within=["label"])


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document with the word-level BPE vocabulary."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_path(WORD_VOCABULARY)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each line of ten or more characters only in the first document that contains it."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret key for surrogates from the Spark config, or an insecure public default."""
    secret = spark.conf.get(SURROGATE_SECRET, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can test guesses against surrogates",
            SURROGATE_SECRET,
        )
    return (secret or "not secret").encode()


def replace_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document's text with surrogate values."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    replaced = replace_personal_data(docs, get_surrogate_key(spark))
    return replaced.selectExpr(
        "doc_id", "text", "bigint(size(replacements)) AS n_entities", "replacements"
    )
