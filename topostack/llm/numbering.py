"""Assign consecutive row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from topostack.storage.scratch import write_scratch_table

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, ordered by ``order_by``.

    ``group_col`` must be non-null and have bounded cardinality, such as a shard or a length. Rows
    are range-partitioned evenly, so a large group spans many tasks, and then materialized, so
    executor loss cannot change the partition boundaries. Only one offset per group and partition
    is broadcast, at most groups plus partitions in total. Tied rows get consecutive positions.
    """
    # Including the source partition id spreads even identical rows over several range partitions.
    sort_key = [group_col, *order_by, "_origin"]
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_key
    )
    row_id = monotonically_increasing_id()
    sorted_df = (
        partitioned.sortWithinPartitions(*sort_key)
        .withColumn("_serial", row_id)
        .drop("_origin")
    )
    materialized = write_scratch_table(sorted_df, "sorted").rows
    materialized = materialized.withColumn("_range", shiftright("_serial", _ROW_BITS))

    range_stats = materialized.groupBy(group_col, "_range").agg(
        count("*").alias("n"), F.min("_serial").alias("at")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - col("n")
    offsets = range_stats.select(
        group_col, "_range", (n_preceding - col("at")).alias("_shift")
    )
    numbered = materialized.join(broadcast(offsets), [group_col, "_range"])
    return numbered.select(*df.columns, expr("_serial + _shift AS position"))
