"""Tests for hierarchical language identification."""

from __future__ import annotations

import zlib

import numpy as np

from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from topostack.llm import jobs
from topostack.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages: three that differ by one syllable each, and two unrelated ones.
SYLLABLES = {
    "da": "sk en er ig de ho væ",
    "no": "sk en er ig de ho kj",
    "sv": "sk en er ig de ho öv",
    "ru": "ов на ст ра ко",
    "xx": "漢 字 語 文",
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus, documents, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in jobs.predict_languages(spark, corpus).collect()
    }
    for doc in documents:
        row, has_letter = rows_by_id[doc["doc_id"]], any(
            map(str.isalpha, doc["text"] or "")
        )
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.lang_pred in (("de", "en", "es", "fr") if has_letter else ("und",))
    held_out_docs = [
        doc for doc in documents if is_held_out(doc["doc_id"]) and doc.get("source")
    ]
    assert (
        np.mean(
            [
                rows_by_id[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in held_out_docs
            ]
        )
        >= 0.97
    )

    relabelled = [
        doc | {"lang": "zz"} if is_held_out(doc["doc_id"]) else doc for doc in documents
    ]
    rerun_df = jobs.predict_languages(
        spark, write_corpus(tmp_path, documents=relabelled[::-1])
    )
    assert {row.doc_id: row for row in rerun_df.collect()} == rows_by_id


def test_pairwise_classifiers_distinguish_related_languages(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(90)
    ]
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    model = LanguageModel.fit(docs.filter("doc_id < 60"), documents_per_side=30)
    assert (
        model.families == [["da", "no", "sv"], ["ru"], ["xx"]]
        and len(model.weights) == 3 + 3
    )
    predictions = identify_languages(docs.filter("doc_id >= 60"), model).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)
    assert np.median([row.score for row in predictions]) > 0.99

    mixed_text = (
        generate_text(1, 300, SYLLABLES["ru"])
        + " "
        + generate_text(1, 300_000, SYLLABLES["sv"])
    )
    edge_case_rows = [
        (None, None),
        (1, ""),
        (2, "12 \u0301 !"),
        (3, mixed_text),
        (3, mixed_text),
    ]
    edge_case_docs = add_conflicting_columns(
        create_df(spark, edge_case_rows), "score", "predicted"
    )
    result = identify_languages(edge_case_docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score > 0) for row in result] == [
        ("und", False)
    ] * 3 + [("sv", True)] * 2
    filtered = filter_by_language_score(edge_case_docs, model).collect()
    assert [(row.doc_id, row.score) for row in filtered] == [
        (3, "score")
    ] * 2 and preserves_conflicting_columns(result)


def test_single_language_and_empty_training_sets(spark):
    docs = create_df(
        spark,
        [(1, "some words", "en"), (2, "other words", None), (3, None, "fr")],
        LABELLED_SCHEMA,
    )
    for train_df, expected in (
        (docs, ["en", "en", "und"]),
        (docs.limit(0), ["und"] * 3),
    ):
        model = LanguageModel.fit(train_df)
        assert [
            row.lang_pred for row in identify_languages(docs, model).collect()
        ] == expected
        assert identify_languages(docs.limit(0), model).collect() == []
