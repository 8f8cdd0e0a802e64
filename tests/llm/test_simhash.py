"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ascii_lower,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    compute_component_ids,
    add_conflicting_columns,
    split_words,
)
from topostack.llm import golay, jobs, simhash
from topostack.session import settings


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_each_word_has_one_or_six_fuzzy_indices():
    indices = golay.fuzzy_indices(np.arange(2_048))
    assert np.bincount((indices != golay.NO_INDEX).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_max_distance_share_a_key(fingerprint, flipped_bits):
    pair = to_signed_int64(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)]
    )
    left_keys, right_keys = simhash.compute_golay_keys(
        pa.array(pair), len(flipped_bits)
    ).to_pylist()
    assert set(left_keys) & set(right_keys)


@pytest.mark.parametrize(("max_distance", "partners"), [(2, 1_000), (2, 3), (3, 3)])
def test_connected_components_match_brute_force_despite_hot_keys(
    spark, max_distance, partners
):
    rng, nodes = random.Random(max_distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        cluster = [centre]
        for _ in range(150):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        nodes |= set(to_signed_int64(cluster).tolist())
    with settings(spark, {simhash.MAX_CANDIDATES_PER_KEY.key: partners}):
        links = simhash.find_near_duplicate_links(
            create_df(spark, zip(nodes), "node BIGINT"), max_distance
        ).collect()
    expected_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*link) <= max_distance for link in links)
    assert compute_component_ids(nodes, links) == compute_component_ids(
        nodes, expected_pairs
    )


def test_fingerprints_and_groups_match_reference(spark, corpus, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = compute_component_ids(fingerprints, expected_pairs)
    assert sorted(jobs.group_near_copies(spark, corpus).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, tiny_limits):
    long_text = generate_text(1, 20_000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (4, short_text),
        (4, short_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (8, None), (9, " ")] + [
        (n, "copy") for n in range(20, 90)
    ]
    deduped = simhash.drop_near_duplicates(
        add_conflicting_columns(create_df(spark, rows), "n")
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in deduped), key=str) == sorted(
        [
            (4, long_text + " more"),
            (4, short_text),
            (None, null_id_text),
            (8, None),
            (20, "copy"),
        ],
        key=str,
    )
    assert preserves_conflicting_columns(deduped)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(create_df(spark, [])).collect() == []
