"""Weighted rendezvous hashing for stable shard assignment as shards are added or removed.

Each shard is scored by hashing the record's key with the shard id, and the record is assigned to
the best-scoring shard (Thaler and Ravishankar, 1998; weights after Schindelhauer and Schomaker,
2005). Scores are independent of the other shards, so adding a shard only moves records into it,
and removing a shard only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from topostack.llm.numbering import with_position
from topostack.llm.records import column, unwrap_record, wrap_record

_FRACTION_BITS = 52


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for a key. A shard's expected key count is proportional to its weight.

    Keys are hashed as strings, so widening an id column's type does not change assignments. Null
    is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("give at least one shard, each with a positive, finite weight")
    shards_sql = ", ".join(
        f"named_struct('id', {int(shard)}, 'weight', {float(weight)!r}D)"
        for shard, weight in weights.items()
    )

    def score_shard(shard: Column) -> Column:
        bits = xxhash64(key.cast("string"), shard["id"])
        uniform = (
            shiftrightunsigned(bits, 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return struct(
            (-log(uniform) / shard["weight"]).alias("wait"), shard["id"].alias("id")
        )

    return array_min(transform(expr(f"array({shards_sql})"), score_shard))["id"]


def assign_shards(
    rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive zero-based position in that shard.

    Slots are ordered by key hash, so each shard is in a deterministic pseudorandom order. Rows with
    the same key, including null keys and duplicate rows, get adjacent slots in one shard, ordered
    by a hash of their string, binary and numeric columns. Existing ``shard`` and ``slot`` columns
    are replaced, other columns pass through unchanged, and empty input yields empty output.
    """
    hashable = (StringType, BinaryType, NumericType)
    content = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, hashable)
    ]
    sharded = wrap_record(
        rows,
        shard=rendezvous_shard(column(key), weights),
        key_hash=xxhash64(column(key).cast("string")),
        content_hash=xxhash64(lit(0), *content),
    )
    numbered = with_position(sharded, "shard", ["key_hash", "content_hash"])
    return unwrap_record(numbered, {"shard": col("shard"), "slot": col("position")})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet dataset partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
