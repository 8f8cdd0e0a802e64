"""Multi-index Hamming tables (Norouzi, Punjani and Fleet, 2012), split into bounded-size blocks.

The functions take materialized rows of distinct vectors, each with a ``node`` id, a ``scope`` within
which it may be linked, and a ``code`` that has one substring per table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    max_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from topostack.limits import Limit
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

# Larger buckets are split into blocks of about this many vectors, compared two blocks at a time.
VECTORS_PER_BLOCK = Limit("spark.topostack.blockVectors", 512)

_ROUNDING_TOLERANCE = 1e-9


def _explode_buckets(nodes: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = nodes.select(
        *keep_cols, "scope", posexplode("code").alias("table_no", "substring")
    )
    return exploded.select(
        *keep_cols, struct("table_no", "scope", "substring").alias("bucket")
    )


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, p) -> total + p)"


def _normalize_sql(vector: str) -> str:
    """Build SQL that L2-normalizes a vector without overflow."""
    max_abs = f"aggregate({vector}, 0D, (m, x) -> greatest(m, abs(x))"
    scaled = f"{max_abs}, m -> transform({vector}, x -> try_divide(x, m)))"
    normalized = (
        "aggregate(v, 0D, (s, x) -> s + x * x, s -> transform(v, x -> x / sqrt(s)))"
    )
    return f"transform(array({scaled}), v -> {normalized})[0]"


def with_cores(nodes: MaterializedFrame, min_cosine: float) -> MaterializedFrame:
    """Add a ``core`` id, shared only by vectors guaranteed to meet ``min_cosine`` pairwise.

    Each vector in an oversized bucket is assigned to the largest bucket that contains it. Vectors
    within half the threshold angle of that group's centroid form a core, identified by its smallest
    node id, so a tight cluster of any size needs no pairwise comparisons. Every other vector is a
    singleton core.
    """
    entries = _explode_buckets(nodes.rows, "node")
    block_size = VECTORS_PER_BLOCK.get(nodes.rows.sparkSession)
    oversized = materialize(
        entries.groupBy("bucket").count().filter(col("count") > block_size)
    )
    if not oversized.n_rows:
        return nodes.narrowed(lambda rows: rows.withColumn("core", col("node")))
    assignments = (
        skew_aware_join(entries, oversized, ["bucket"], spread_by=["node"])
        .groupBy("node")
        .agg(F.max(struct("count", "bucket")).alias("home"))
    )
    unit_vectors = materialize(
        nodes.rows.join(assignments, "node").selectExpr(
            "node", "home", f"{_normalize_sql('vector')} AS unit"
        )
    )
    centroids = (
        unit_vectors.rows.select("home", posexplode("unit").alias("axis", "x"))
        .groupBy("home", "axis")
        .agg(F.round(avg("x"), 6).alias("x"))
        .groupBy("home")
        .agg(sort_array(collect_list(struct("axis", "x")))["x"].alias("mean"))
        .selectExpr("home", f"{_normalize_sql('mean')} AS centre")
    )
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE
    joined = skew_aware_join(
        unit_vectors.rows, materialize(centroids), ["home"], spread_by=["node"]
    )
    members = joined.filter(
        f"{_dot_product_sql('unit', 'centre')} >= {min_core_cosine}"
    ).select("home", "node")
    core_ids = materialize(members.groupBy("home").agg(F.min("node").alias("core")))
    cores = materialize(
        skew_aware_join(members, core_ids, ["home"], spread_by=["node"]).drop("home")
    )
    labelled = skew_aware_join(nodes.rows, cores, ["node"], "left", spread_by=["node"])
    return write_scratch_table(
        labelled.withColumn("core", coalesce("core", "node")), "cores"
    )


def assign_block_pairs(nodes: DataFrame) -> DataFrame:
    """Return ``(node, block)`` for each block pair ``(bucket, low, high)`` that contains the node.

    The largest core of a bucket gets dedicated blocks, which are not paired with each other.
    """
    entries = _explode_buckets(nodes, "node", "core")
    block_size = VECTORS_PER_BLOCK.get(nodes.sparkSession)
    # Similar vectors collide in many tables, so deduplicate buckets that have the same members.
    buckets = (
        entries.groupBy("bucket")
        .agg(F.min("core"), F.max("core"), bit_xor(xxhash64("node")))
        .toDF("bucket", "first", "last", "members")
        .filter("first < last")
        .groupBy("first", "last", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    candidates = materialize(
        skew_aware_join(entries, materialize(buckets), ["bucket"], spread_by=["node"])
    ).rows
    block_counts = (
        candidates.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("core", "count").alias("largest"),
            expr(f"ceil(max(count) / {block_size}) AS n_inner"),
            expr(f"ceil((sum(count) - max(count)) / {block_size}) AS n_outer"),
            expr(f"sum(count) <= {block_size} AS is_small"),
        )
    )
    block = """CASE WHEN is_small THEN 0
                    WHEN core = largest THEN n_outer + pmod(xxhash64(node), n_inner)
                    ELSE pmod(xxhash64(node), n_outer) END"""
    last_block = "n_outer - 1 + if(is_small OR core = largest, 0, n_inner)"
    return (
        skew_aware_join(
            candidates, materialize(block_counts), ["bucket"], spread_by=["node"]
        )
        .selectExpr(
            "node",
            "bucket",
            f"{block} AS block",
            f"explode(sequence(0, {last_block})) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("other")
    )
