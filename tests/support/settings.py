"""Spark session settings for tests."""

from __future__ import annotations

from topostack import limits
from topostack.session import settings

# Low enough that the test tables exercise code paths normally reached only by very large datasets.
TINY_LIMITS = {
    limits.BROADCAST_ROWS: 0,
    limits.HOT_KEY_ROWS: 20,
    limits.PACKED_BYTES: 1_000,
    limits.SPLIT_BYTES: 8_000,
    limits.STEP_BYTES: 100_000,
    limits.FILE_BYTES: 20_000,
    limits.LINKS_PER_TASK: 40,
    limits.MAX_EDGES_PER_CELL: 30,
    limits.FEATURES_PER_TILE_PART: 25,
}


def use_tiny_limits(spark):
    overrides = {limit.key: value for limit, value in TINY_LIMITS.items()}
    return settings(
        spark, overrides | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
