"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.tables import group_by_key
from topostack.llm import jobs
from topostack.llm.chunks import tokenizer_path
from topostack.storage.scratch import write_scratch_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_transforms_previous_stage_output(spark):
    boilerplate = generate_text("notice", 12)
    long_text = generate_text("long", 20_000)
    # The email address is fictitious.
    texts = {n: f"{boilerplate}\n{generate_text(n, 80)}" for n in range(20)} | {
        20: None,
        21: "",
        22: "404 - 500",
        23: long_text,
        24: f"{long_text} than",
        25: f"{generate_text(25, 80)} someone@example.com",
    }
    rows = [
        (n, text, "en" if n % 5 else None, None, text and len(text) or None)
        for n, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text("unnamed", 80), "en", "web", None)]
    docs = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "n_lines",
        "replacements",
        "length",
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = write_scratch_table(stage(spark, docs, "unused"), name).rows
        results.append(docs.collect())
        assert name == "best_fit_packing" or (
            docs.dtypes == input_dtypes and preserves_conflicting_columns(results[-1])
        )
    lang_filtered, line_deduped, doc_deduped, anonymized, packed = results

    assert {row.doc_id for row in lang_filtered} == {*range(20), 23, 24, 25, None}
    assert len(line_deduped) == len(lang_filtered) == 25
    assert [row.doc_id for row in line_deduped if boilerplate in row.text] == [0]
    assert {row.doc_id for row in doc_deduped} == {*range(20), 23, 25, None} and len(
        doc_deduped
    ) == 23
    before, after = (
        {row.doc_id: row.text for row in stage_rows}
        for stage_rows in (doc_deduped, anonymized)
    )
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [25]
    assert all(row.n_chars == len(row.text) for row in line_deduped + anonymized)

    decode = Tokenizer.from_file(tokenizer_path(jobs.PACKING_VOCABULARY)).decode
    pieces_by_doc = group_by_key(
        sorted(packed, key=lambda row: row.piece), lambda row: row.doc_id
    )
    token_ids_by_doc = {
        doc_id: np.frombuffer(b"".join(row.ids for row in pieces), "<u4")
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert {
        doc_id: decode(token_ids[:-1].tolist())
        for doc_id, token_ids in token_ids_by_doc.items()
    } == after


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents=[])).collect() == []
    )
