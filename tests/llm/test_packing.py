"""Tests for sequence packing using large-item matching and best-fit decreasing."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support.tables import group_by_key
from topostack.llm import jobs, packing
from topostack.llm.bin_plan import iter_placements, plan_bins
from topostack.llm.chunks import tokenizer_path

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length INT"


def reference_bin_loads(lengths, capacity):
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidates := [n for n in large_items if loads[-1] + n <= capacity]:
            large_items.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [load for load in loads if load + n <= capacity]:
            loads[loads.index(max(candidates))] += n
        else:
            loads.append(n)
    return sorted(loads)


def get_sequence_lengths(rows):
    """Return sorted sequence lengths, asserting that sequence IDs and pieces are contiguous."""
    sequences = group_by_key(
        sorted(rows, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        assert [row.offset for row in pieces] == [
            0,
            *accumulate(row.length for row in pieces),
        ][:-1]
    return sorted(sum(row.length for row in pieces) for pieces in sequences.values())


@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=90))
    )
)
def test_histogram_packing_matches_per_item_reference(case):
    capacity, lengths = case
    patterns = plan_bins(Counter(lengths), capacity)
    loads = [
        capacity - pattern.gap for pattern in patterns for _ in range(pattern.n_bins)
    ]
    assert sorted(loads) == reference_bin_loads(lengths, capacity)
    assert {
        placement.length: placement.stop for placement in iter_placements(patterns)
    } == Counter(lengths)


def test_plan_size_is_bounded_for_large_corpus():
    patterns = plan_bins({n: 10**12 // n + n for n in range(1, 1025)}, 1024)
    assert len(patterns) <= 3 * 1024 and len(list(iter_placements(patterns))) < 10_000


def test_packed_pieces_match_tokenizer_output_and_reference_packing(
    spark, corpus, texts
):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_VOCABULARY))
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            piece_tokens = token_ids[max(stop - 1024, 0) : stop]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc_id, piece, stop - len(piece_tokens), len(piece_tokens), checksum)
            )
    rows = jobs.pack_documents(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert get_sequence_lengths(rows) == reference_bin_loads(
        [row.length for row in rows], 1024
    )


def test_assembles_sequences_from_null_and_duplicate_rows(spark, tiny_limits):
    docs = create_df(
        spark, [(None, None), (1, "a b c"), (1, "a b c"), (2, ""), (3, "a b c d e")]
    )
    path = tokenizer_path(jobs.PACKING_VOCABULARY)
    pieces = packing.tokenize_into_pieces(
        add_conflicting_columns(docs, "ids", "piece"), path, 4, end_id=2
    )
    sequences = packing.assemble_sequences(packing.pack(pieces, 4)).collect()
    decode = Tokenizer.from_file(path).decode
    assert sorted(decode(struct.unpack("<4I", row.ids)) for row in sequences) == [
        " c d e#",
        "a b c#",
        "a b c#",
        "a b##",
    ]
    assert sorted(row.offsets for row in sequences) == [[0], [0], [0], [0, 2, 3]]


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = add_conflicting_columns(
        create_df(spark, [(n, 0, 3 + n % 2) for n in range(200)], PIECES_SCHEMA),
        "offset",
    )
    baseline, repartitioned = (
        packing.pack(df, 10).collect() for df in (pieces, pieces.repartition(3))
    )
    assert sorted(baseline, key=lambda row: row.doc_id) == sorted(
        repartitioned, key=lambda row: row.doc_id
    )
    assert max(get_sequence_lengths(baseline)) <= 10 and preserves_conflicting_columns(
        baseline
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        packing.pack(jobs.build_token_pieces(create_df(spark, [])), 1024).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_df(spark, [(1, 0, n) for n in (None, 0, 5, 11)], PIECES_SCHEMA), 10
        )
