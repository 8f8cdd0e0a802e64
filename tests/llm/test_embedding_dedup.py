"""Tests for iterative quantisation (ITQ) and embedding near-duplicate detection."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    compute_component_ids,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.tables import get_test_data_dir, read_rows
from topostack.llm import jobs
from topostack.llm.embedding_dedup import find_near_duplicate_vectors
from topostack.llm.itq import Quantiser, learn_rotation, normalize_rows
from topostack.llm.vector_index import VECTORS_PER_BLOCK, assign_block_pairs, with_cores
from topostack.session import settings
from topostack.storage.scratch import materialize


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    errors = [
        np.square(np.sign(vectors) - vectors).sum()
        for vectors in (points, points @ rotation)
    ]
    assert (
        rotation @ rotation.T == pytest.approx(np.eye(16))
        and errors[1] < 0.7 * errors[0]
    )
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(("width", "shift"), [(3, 0), (64, 0), (200, 1)])
def test_pairs_at_similarity_threshold_share_a_hash_bucket(width, shift):
    rng = np.random.default_rng(width)
    sample, queries = (
        normalize_rows(rng.normal(size=(1_000, width)) + shift) for _ in range(2)
    )
    substrings = Quantiser.fit(sample, 0.98, 0.99).substrings
    assert (
        substrings(queries) == substrings(make_vectors_at_cosine(queries, 0.98, rng))
    ).any(axis=1).mean() > 0.96


@pytest.mark.parametrize("width", [384, 768])
def test_high_dimensional_pairs_differing_along_principal_axes_share_a_hash_bucket(
    width,
):
    rng = np.random.default_rng(width)
    scales = np.arange(1, width + 1) ** -0.5
    sample, queries, noise = (
        normalize_rows(rng.normal(size=(4_000, width)) * scales) for _ in "abc"
    )
    orthogonal = normalize_rows(
        noise - queries * (noise * queries).sum(axis=1, keepdims=True)
    )
    neighbours = 0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal
    substrings = Quantiser.fit(sample, 0.98, 0.999).substrings
    assert (substrings(queries) == substrings(neighbours)).any(axis=1).mean() > 0.995


@pytest.mark.parametrize("block_vectors", [512, 16])
def test_links_and_groups_match_brute_force(spark, tmp_path, block_vectors):
    rng = np.random.default_rng(1)
    source_rows = read_rows(get_test_data_dir("sf0.001"), "embeddings")
    base, labels = np.array([row["embedding"] for row in source_rows]), [
        row["label"] for row in source_rows
    ]
    near_threshold = [
        make_vectors_at_cosine(base[:100], cosine, rng) for cosine in (0.985, 0.9799)
    ]
    cluster = np.vstack(
        [
            make_vectors_at_cosine(base[[0] * 60], cosine, rng)
            for cosine in (0.998, 0.99)
        ]
    )
    vectors = np.vstack(
        [base, *near_threshold, cluster, cluster[:30], 7 * base[:20], base[:20]]
    ).astype(np.float32)
    labels = np.array(
        labels + labels[:100] * 2 + labels[:1] * 150 + labels[:20] + [99] * 20
    )
    rows = [
        {"vec_id": n, "embedding": v, "label": int(labels[n])}
        for n, v in enumerate(vectors)
    ]

    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = compute_component_ids(range(len(rows)), np.argwhere(adjacency).tolist())
    with settings(spark, {VECTORS_PER_BLOCK.key: block_vectors}):
        result = jobs.group_similar_vectors(
            spark, write_corpus(tmp_path, embeddings=rows)
        ).collect()
    assert sorted(result) == [
        (n, adjacency[n].sum() - 1, groups[n], groups[n] == n) for n in groups
    ]


def test_dense_cluster_is_compared_only_with_outliers_in_its_bucket(spark):
    cluster = make_vectors_at_cosine(
        normalize_rows(np.ones((20_000, 8))), 0.999, np.random.default_rng(0)
    )
    rows = [(n, 0, [7], vector) for n, vector in enumerate([*cluster, np.arange(8.0)])]
    nodes = create_df(
        spark, rows, "node BIGINT, scope BIGINT, code ARRAY<INT>, vector ARRAY<DOUBLE>"
    )
    assert assign_block_pairs(
        with_cores(materialize(nodes), 0.98).rows
    ).count() < 1.01 * len(rows)


def test_invalid_vectors_have_no_matches(spark, tiny_limits):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [3e200, 4e200], 1),
        (2, [3e-200, 4e-200], 1),
        (2, [3e-200, 4e-200], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(5, [3.0, 4.0, 0.0], 1), (6, [3.0, 4.0], None), (7, [3.0, 4.0], None)]
    vectors = create_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    result = find_near_duplicate_vectors(
        add_conflicting_columns(vectors, "vector", "kept"), within=["label"]
    )
    matched = [(None, 3, 1, False), (1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)]
    unmatched = [(n, 0, n, True) for n in (5, 6, 7, *range(100, 112))]
    assert result.orderBy("vec_id").collect() == matched + unmatched
    assert find_near_duplicate_vectors(vectors.limit(0)).collect() == []
