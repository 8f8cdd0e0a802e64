"""Skew-aware joins that use broadcasting or key salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from topostack.functions.names import quoted
from topostack.limits import BROADCAST_BYTES, BROADCAST_ROWS, HOT_KEY_ROWS
from topostack.session import shuffle_task_count
from topostack.storage.scratch import MaterializedFrame, materialize

_SAMPLES_PER_SALT = 50
_SALTS_PER_TASK = 4


def fits_broadcast(table: MaterializedFrame) -> bool:
    spark = table.rows.sparkSession
    return table.n_rows <= BROADCAST_ROWS.get(
        spark
    ) and table.n_bytes <= BROADCAST_BYTES.get(spark)


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the number of salts per join key from a sample; return ``None`` if no key is hot.

    Only the N hottest keys are salted, where N is the maximum salt count. Any other key then holds
    less than a quarter of an average task's rows, regardless of how many keys are hot.
    """
    spark = df.sparkSession
    hot_key_rows = HOT_KEY_ROWS.get(spark)
    max_salts = _SALTS_PER_TASK * shuffle_task_count(spark)
    samples_per_salt = min(_SAMPLES_PER_SALT, hot_key_rows)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(samples_per_salt / hot_key_rows, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .take(max_salts)
    )
    if not hot_keys:
        return None
    # Round salt counts up to powers of two, so the lookup uses a few hash sets, not one long list.
    keys_by_salt_count = defaultdict(list)
    for key, n_samples in hot_keys:
        n_salts = 1 << (math.ceil(n_samples / samples_per_salt) - 1).bit_length()
        keys_by_salt_count[min(n_salts, max_salts)].append(f"{key}L")
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    cases = (
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in keys_by_salt_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1L END")


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    salt_col: str,
    n_salts: Column,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    # Include the source partition id in the hash so that exact duplicates are distributed too.
    return (
        skewed.withColumn(
            salt_col, pmod(xxhash64(*spread_by, spark_partition_id()), n_salts)
        ),
        replicated.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1))),
    )


def skew_aware_join(
    df: DataFrame,
    table: MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    spread_table_by: Sequence[str] = (),
    costly: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a materialized table with the same join key types.

    The table is broadcast if its measured size allows. Otherwise hot keys are detected by
    sampling; their rows are salted by the ``spread_by`` columns, and only the matching rows on
    the other side are replicated. Sampling affects partitioning, never the join result.

    ``spread_table_by`` also salts the table's hot keys (inner joins only). Set ``costly`` to
    materialize ``df`` instead of recomputing it for the sample.
    """
    if how not in (
        ("inner",) if spread_table_by else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join would return the copies made for salting")
    if fits_broadcast(table):
        return df.join(broadcast(table.rows), list(keys), how)

    left = materialize(df).rows if costly else df
    right = table.rows
    salt_cols = []
    left_salt_counts = estimate_salt_counts(left, keys)
    right_salt_counts = estimate_salt_counts(right, keys) if spread_table_by else None
    if left_salt_counts is not None:
        left, right = _add_salt(left, right, "_left_salt", left_salt_counts, spread_by)
        salt_cols.append("_left_salt")
    if right_salt_counts is not None:
        right, left = _add_salt(
            right, left, "_right_salt", right_salt_counts, spread_table_by
        )
        salt_cols.append("_right_salt")
    # Force a sort-merge join: Spark's size estimate ignores replication, so it must not broadcast.
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)
