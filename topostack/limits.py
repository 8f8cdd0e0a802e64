"""Size limits that control how work is partitioned. They do not affect results.

Each can be overridden in the Spark configuration, for example with
``--conf spark.topostack.splitBytes=67108864``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A materialized table is broadcast only if both its row count and uncompressed size are within these.
BROADCAST_ROWS = Limit("spark.topostack.broadcastRows", 1_000_000)
BROADCAST_BYTES = Limit("spark.topostack.broadcastBytes", 96 * MIB)

# A join or window key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.topostack.hotKeyRows", 20_000)

# Fetched files up to this size are packed together; larger files are stored individually.
PACKED_BYTES = Limit("spark.topostack.packedBytes", MIB)

# Target input split size for archives and shapefiles.
SPLIT_BYTES = Limit("spark.topostack.splitBytes", 8 * MIB)

# An import decodes its shapefiles in steps of about this size and can resume after any step.
STEP_BYTES = Limit("spark.topostack.stepBytes", 1 << 40)

# Target size of a published Parquet file in bytes or rows, whichever is reached first.
FILE_BYTES = Limit("spark.topostack.fileBytes", 128 * MIB)
FILE_ROWS = Limit("spark.topostack.fileRows", 1_000_000)

# Number of links each task merges in memory when computing connected components.
LINKS_PER_TASK = Limit("spark.topostack.linksPerTask", 500_000)

# Maximum edges compared pairwise during a dissolve; cells with more edges are split.
MAX_EDGES_PER_CELL = Limit("spark.topostack.cellEdges", 1_000)

# Number of features one task encodes per map tile; larger tiles are encoded in multiple parts.
FEATURES_PER_TILE_PART = Limit("spark.topostack.tilePartFeatures", 50_000)
