"""Tests for sharding with rendezvous hashing."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support.tables import group_by_key
from topostack.llm import jobs
from topostack.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)


def reference_shard(key, n_shards):
    def score_shard(shard):
        hash_value = xxh64_intdigest(
            shard.to_bytes(4, "little"), xxh64_intdigest(str(key), 42)
        )
        return -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return min(range(n_shards), key=score_shard)


def has_contiguous_slots(rows):
    shards = group_by_key(rows, lambda row: row.shard).values()
    return all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )


def test_shard_assignments_match_reference(spark, corpus, texts):
    result = jobs.shard_documents(spark, corpus)
    rows = result.collect()
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in rows
    ) == [
        (
            i,
            len(t.encode()) + 8,
            zlib.crc32(t.encode()),
            "key",
            reference_shard(i, 24),
            reference_shard(i, 25),
        )
        for i, t in sorted(texts.items())
    ]
    assert has_contiguous_slots(rows)
    assert not uses_python_udf(result)


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 1: 2, 2: 5}
    layouts = (weights, weights | {7: 2}, {0: 1, 2: 5})
    rows = (
        spark.range(40_000)
        .select(*(rendezvous_shard(col("id"), w) for w in layouts))
        .collect()
    )
    assert Counter(before for before, _, _ in rows) == pytest.approx(
        {0: 5_000, 1: 10_000, 2: 25_000}, rel=0.04
    )
    assert Counter(
        after_add for before, after_add, _ in rows if after_add != before
    ) == pytest.approx({7: 8_000}, rel=0.04)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_slots_are_independent_of_partitioning_and_hot_key_spans_tasks(
    spark, tiny_limits
):
    docs = spark.range(0, 3_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 1, id) AS doc_id", "'same' AS text"
    )
    baseline, repartitioned = (
        assign_shards(df, equal_weights(3)) for df in (docs, docs.repartition(5))
    )
    assert sorted(baseline.collect()) == sorted(repartitioned.collect())
    assert has_contiguous_slots(baseline.collect())
    assert (
        max(spark.read.parquet(path).count() for path in baseline.inputFiles()) < 1_000
    )


def test_null_and_duplicate_keys_and_conflicting_columns(spark, tmp_path):
    docs = create_df(spark, [(None, None), (None, "b"), (1, ""), (1, ""), (2, "c")])
    sharded = assign_shards(
        add_conflicting_columns(docs, "SHARD", "slot"), equal_weights(4)
    )
    write_shards(sharded, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(rows) == 5 and len({(row.doc_id, row.shard) for row in rows}) == 3
    assert has_contiguous_slots(rows) and preserves_conflicting_columns(rows)


def test_accepts_empty_input_and_rejects_zero_weights(spark):
    assert assign_shards(create_df(spark, []), equal_weights(2)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_df(spark, []), {0: 0})
