"""Builders for small test corpora and reference implementations of shared operator logic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.support.tables import build_arrow_table
from topostack.frames import create_bounded_df

# Synthetic texts that cover the operators' edge cases.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ONE  Two",
    "12 345 -- #*$%&|<>",
    "a b c d e a b c d e a b c d e",
    "A shared line of text\n\t a SHARED line of text \r\nshort\nshort\nÉÉÉÉÉÉÉÉÉÉ",
    "a shared line of text\nshort\néééééééééé\na shared line of text\n",
    "it's  we'll\u00a0 \u2028 x\u3000\n\x1c \x85 y <|endoftext|> z<|startoftext|>, e.g. a.,b",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301 ﬁ 漢字かな 😀👍🏽 \x00 \ufffd",
    "x" * 30_000,
    " ".join(f"w{n * n % 1009}" + "\n" * (n % 3 == 0) for n in range(60_000)),
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "record",
    "document",
    "position",
    "Row",
    "node",
    "key",
    "lines",
    "kind",
    "_origin",
    "a.b`c",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, n_words, syllables="th an er on re in ed nd ha at"):
    """Generate ``n_words`` synthetic words by randomly combining syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def write_corpus(output_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def create_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    return create_bounded_df(spark, rows, schema)


def add_conflicting_columns(df, *output_columns):
    """Add columns, each set to its own name, that an operator must neither read nor drop."""
    extra_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("settings"))


def preserves_conflicting_columns(rows):
    return all(
        row[name] == name and row.settings == {1: 2}
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def compute_component_ids(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
