"""Test byte-pair encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    sha256,
    add_conflicting_columns,
)
from topostack.llm import bpe, chunks, jobs
from topostack.llm.chunks import tokenizer_path

VOCABULARIES = (jobs.WORD_VOCABULARY, jobs.PACKING_VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'a1\u00a0\u2003\u3000\x85\x1c\u0301Σİ",
    "'s",
    "the",
    "<|endoftext|>",
    "aaaa",
]


@cache
def both(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_merges_lowest_rank_first_and_skips_stale_entries():
    ranks = [{0: 1, 1: 2}, {2: 0}, {}, {}, {}, {}, {}]
    merged_ids = [3, 4, 5]
    assert bpe.merge_symbols([0, 1, 2], ranks, merged_ids) == [0, 3]
    assert bpe.merge_symbols([0, 0, 0, 1], ranks, merged_ids) == [4, 5]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    vocab, reference = both(name)
    ids = vocab.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocab.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in ids.to_pylist()
    ]


def test_chunk_cache_eviction_does_not_change_encoding(monkeypatch):
    vocab, reference = both(jobs.PACKING_VOCABULARY)
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 500)
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert vocab.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_document_digests_match_reference_tokenizer(spark, corpus, texts):
    reference = both(jobs.WORD_VOCABULARY)[1]
    ids_by_doc = {
        doc_id: reference.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert sorted(jobs.tokenize_documents(spark, corpus).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for doc_id, ids in sorted(ids_by_doc.items())
    ]


def test_byte_level_vocabulary_round_trips_text(spark):
    path = tokenizer_path(jobs.PACKING_VOCABULARY)
    docs_df = add_conflicting_columns(
        create_df(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 600_000)]],
        ),
        "ids",
    )
    rows = bpe.decode(bpe.encode(docs_df, path), path).drop("ids").collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and preserves_conflicting_columns(rows)
    assert bpe.round_trip(docs_df.limit(0), path).collect() == []


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(name):
    vocab, reference = both(name)
    ids = pa.array([None, [], [70, None, -5, 10**6, 127], [71]], pa.list_(pa.int32()))
    assert vocab.decode(ids).to_pylist() == [
        "",
        "",
        reference.decode([70, 127]),
        reference.decode([71]),
    ]


def test_rejects_tokenizer_that_does_not_split_on_whitespace(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(jobs.PACKING_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not split"):
        bpe.encode(create_df(spark, []), str(tmp_path / "other.json"))
