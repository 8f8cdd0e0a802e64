"""Group near-duplicate embeddings by cosine similarity.

Each vector is hashed to a binary code by iterative quantisation (ITQ). Each substring of the code
is the key of a separate hash table, and vectors that share a bucket are reranked by exact cosine
similarity. Candidate pairs are never shuffled: each task returns only a count per vector and the
minimum links needed to preserve its connected components.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from topostack.frames import arrow_udf
from topostack.kernels.graphs import label_connected_components
from topostack.llm.groups import with_component_id
from topostack.llm.itq import Quantiser, normalize_rows
from topostack.llm.records import column
from topostack.llm.vector_index import assign_block_pairs, with_cores
from topostack.operators.joins import skew_aware_join
from topostack.session import ship_package, shuffle_task_count
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

_ROWS_PER_MATMUL = 1_000
_BLOCK_PAIR_KEY = ("bucket", "low", "high")
_LINKS_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT"


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack the vectors as rows of a float64 matrix, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _fit_hash_substrings(
    sample: DataFrame, dim: int, min_cosine: float, recall: float
) -> Column:
    """Fit a quantiser to the sample in one task and return the hash substrings of ``vector``."""

    def fit_quantiser(table: pa.Table) -> pa.Table:
        unit_vectors = normalize_rows(
            _to_padded_matrix(table.sort_by("draw")["vector"].combine_chunks(), dim)
        )
        model = Quantiser.fit(unit_vectors, min_cosine, recall)
        return pa.table(
            {"centre": [model.centre.tobytes()], "planes": [model.planes.tobytes()]}
        )

    model_row = (
        sample.groupBy()
        .applyInArrow(fit_quantiser, "centre BINARY, planes BINARY")
        .first()
    )
    if model_row is None:
        return array().cast("ARRAY<INT>")
    centre, planes = map(np.frombuffer, model_row)
    quantiser = Quantiser(centre, planes.reshape(dim, -1))
    quantiser_bc = sample.sparkSession.sparkContext.broadcast(quantiser)

    @arrow_udf("ARRAY<INT>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start:][:_ROWS_PER_MATMUL]
            for start in range(0, len(vectors), _ROWS_PER_MATMUL)
        )
        codes = np.vstack(
            [
                quantiser_bc.value.substrings(normalize_rows(_to_padded_matrix(b, dim)))
                for b in batches
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, codes.shape[1]), codes.ravel()
        )

    return hash_vectors("vector")


def _rerank(candidates: pa.Table, min_cosine: float) -> pa.Table:
    """Compare two blocks and return each node's count of links to other cores and its local root."""
    node, core, n_copies, block = (
        candidates[name].to_numpy() for name in ("node", "core", "n_copies", "block")
    )
    key = candidates.select(["bucket", "low", "high"]).slice(0, 1).to_pylist()[0]
    vectors, codes = (
        pc.list_flatten(candidates[name]).to_numpy().reshape(len(node), -1)
        for name in ("vector", "code")
    )
    unit_vectors = normalize_rows(vectors.astype(float))
    left = np.flatnonzero(block == key["low"])
    right = np.flatnonzero(block == key["high"])
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        core[left, None] != core[right]
    )
    a, b = np.nonzero(np.triu(is_match, 1) if key["low"] == key["high"] else is_match)
    a, b = left[a], right[b]
    # Count each pair only in the first hash table where it collides.
    for earlier_codes in codes.T[: key["bucket"]["table_no"]]:
        is_new = earlier_codes[a] != earlier_codes[b]
        a, b = a[is_new], b[is_new]
    n_links = np.bincount(np.append(a, b), n_copies[np.append(b, a)], len(node)).astype(
        np.int64
    )
    root = node[label_connected_components(a, b, len(node))]
    return pa.table({"node": node, "n_links": n_links, "root": root}).filter(
        n_links > 0
    )


def _find_links(nodes: MaterializedFrame, min_cosine: float) -> DataFrame:
    """Return ``(node, n_links, root)`` rows whose counts sum to each node's links to other nodes."""
    payload = nodes.narrowed(
        lambda df: df.select("node", "core", "n_copies", "vector", "code")
    )
    candidates = skew_aware_join(
        assign_block_pairs(nodes.rows), payload, ["node"], spread_by=["low", "high"]
    )
    reranked = (
        candidates.repartition(
            shuffle_task_count(candidates.sparkSession), *_BLOCK_PAIR_KEY
        )
        .groupBy(*_BLOCK_PAIR_KEY)
        .applyInArrow(lambda block_pair: _rerank(block_pair, min_cosine), _LINKS_SCHEMA)
    )
    core_sizes = nodes.rows.groupBy("core").agg(
        F.sum("n_copies").alias("in_core"), F.max("node").alias("last")
    )
    core_members = skew_aware_join(
        nodes.rows,
        materialize(core_sizes.filter("last > core")),
        ["core"],
        spread_by=["node"],
    )
    return reranked.union(core_members.selectExpr("node", "in_core - n_copies", "core"))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    *,
    within: Sequence[str] = (),
    recall: float = 0.999,
    sample_rows: int = 8_192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicates and return ``(vec_id, n_links, component_id, kept)`` for every row.

    Two vectors are linked if they have the same dimension, match on the ``within`` columns, share a
    hash bucket, and have a double-precision cosine similarity of at least ``min_cosine``.
    ``n_links`` counts a vector's direct neighbours. ``component_id`` is the smallest id in its
    connected component, and the row with that id is kept. The quantiser is fitted to at most
    ``sample_rows`` distinct vectors to achieve ``recall`` for pairs exactly at the threshold; all
    rows are indexed and bucket sizes are not capped.

    Exact duplicates are collapsed into one node, and tight clusters are linked without pairwise
    comparisons. Counting is quadratic only for clusters whose diameter is close to the threshold,
    and that work is distributed across many tasks.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null in ``within``. A row with a null id can be linked, but never supplies the component id and
    is not kept. Duplicate rows link to each other, other columns are dropped, and empty input
    returns an empty DataFrame.
    """
    if not (0 < min_cosine < 1 and 0 < recall <= 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    spark = vectors.sparkSession
    vector = column(vector_col)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    for name in within:
        is_valid &= column(name).isNotNull()
    scope_hash = xxhash64(size(vector), *map(column, within))
    content_hash = struct(
        *(xxhash64(lit(salt), scope_hash, vector).alias(salt) for salt in "ab")
    )
    hashed = vectors.select(
        column(id_col).alias("vec_id"),
        vector.alias("vector"),
        scope_hash.alias("scope"),
        when(is_valid, content_hash).alias("content"),
    )
    distinct = materialize(
        hashed.dropna(subset="content")
        .groupBy("content", "scope", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies")),
        width=F.max(size("vector")),
    )
    ship_package(spark)
    sample = (
        distinct.rows.selectExpr("content.a AS draw", "vector")
        .orderBy("draw")
        .limit(sample_rows)
    )
    code = _fit_hash_substrings(sample, distinct.totals["width"], min_cosine, recall)
    encoded = distinct.rows.withColumns(
        {"node": monotonically_increasing_id(), "code": code}
    )
    nodes = with_cores(write_scratch_table(encoded, "codes"), min_cosine)
    matches = materialize(_find_links(nodes, min_cosine)).rows

    links = matches.selectExpr("root AS a", "node AS b").filter("a != b").distinct()
    components = with_component_id(
        nodes.rows.select("node", "content", "first_id", "n_copies"), links
    )
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = components.join(link_counts, "node", "left").selectExpr(
        "content", "coalesce(n_links, 0) + n_copies - 1 AS n", "component_id"
    )
    component_expr = "coalesce(component_id, vec_id)"
    labelled = skew_aware_join(
        hashed.select("vec_id", "content"),
        materialize(node_results),
        ["content"],
        "left",
        spread_by=["vec_id"],
    )
    return labelled.selectExpr(
        "vec_id",
        "coalesce(n, 0) AS n_links",
        f"{component_expr} AS component_id",
        f"coalesce(vec_id = {component_expr}, false) AS kept",
    )
