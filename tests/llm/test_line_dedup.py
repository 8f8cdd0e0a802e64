"""Tests for cross-document line deduplication."""

from __future__ import annotations

import duckdb
import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_df,
    preserves_conflicting_columns,
    sha256,
    add_conflicting_columns,
)
from topostack.llm import jobs
from topostack.llm.line_dedup import drop_repeated_lines


def test_keeps_duplicate_lines_only_in_first_document(spark, corpus, texts):
    first_doc_by_key, expected = {}, []
    for doc_id, text in sorted(texts.items()):
        keyed_lines = [
            (ascii_lower(line.strip(" \t\n\v\f\r")), line) for line in text.split("\n")
        ]
        retained_lines = [
            line
            for key, line in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
                sha256("\n".join(retained_lines)),
            )
        )
    assert sorted(jobs.deduplicate_lines(spark, corpus).collect()) == expected

    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    assert sorted(conn.execute(jobs.DEDUPLICATED_LINES_SQL).fetchall()) == expected


@pytest.mark.parametrize(
    ("options", "n_dropped"),
    [
        ({}, [0, 2] + [1] * 98),
        ({"min_documents": 3, "keep_first": False}, [1] * 100),
        ({"min_length": 0, "min_documents": 100}, [0] + [2] * 99),
    ],
)
def test_thresholds_with_line_shared_by_all_documents(
    spark, tiny_limits, options, n_dropped
):
    rows = [
        (n, "accept all cookies\n\n" + ("only two have this" if n < 2 else str(n)))
        for n in range(100)
    ]
    result = (
        drop_repeated_lines(create_df(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_dropped for row in result] == n_dropped


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    shared_line = "a line that is shared"
    single_id_line = "a line of one id only"
    rows = [
        (1, shared_line),
        (1, shared_line),
        (2, f"{shared_line}\n{single_id_line}"),
        (2, f"{single_id_line}\n{shared_line}\n"),
        (None, shared_line),
        (3, None),
    ]
    result = drop_repeated_lines(
        add_conflicting_columns(create_df(spark, rows), "n_lines", "dropped")
    ).collect()
    assert sorted(
        ((row.doc_id, row.text, row.n_lines) for row in result), key=str
    ) == sorted(
        [
            (1, shared_line, 1),
            (1, shared_line, 1),
            (2, single_id_line, 2),
            (2, f"{single_id_line}\n", 3),
            (None, "", 1),
            (3, None, 1),
        ],
        key=str,
    )
    assert preserves_conflicting_columns(result)


def test_very_long_document_and_empty_input(spark):
    lines = [f"line number {n}" for n in range(100_000)]
    docs = create_df(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    assert drop_repeated_lines(docs).filter("doc_id = 2").select(
        "text"
    ).first().text == "\n".join(lines[1::2])
    assert drop_repeated_lines(docs.limit(0)).collect() == []
