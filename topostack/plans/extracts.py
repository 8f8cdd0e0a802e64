"""Downloadable extracts, partitioned by map sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topostack.functions.geometry import centre, with_geometry_stats
from topostack.functions.grid import (
    explode_tiles,
    tile_index_columns,
    tile_range_columns,
)
from topostack.session import qualify_path, shuffle_task_count
from topostack.storage import files, versions
from topostack.storage.scratch import materialize

SHEET_SIDE = 1_000


def export_sheets(features: DataFrame, folder: str, side: int = SHEET_SIDE) -> None:
    """Write each feature unclipped to every sheet its envelope spans, replacing earlier extracts.

    ``is_home`` marks the copy in the sheet that contains the feature's centre, so that consumers
    can deduplicate across sheets.
    """
    with_ranges = (
        with_geometry_stats(features)
        .dropna(subset=["kind"])
        .withColumns(centre() | tile_range_columns(side))
    )
    # Materialize first, or sampling for range partitioning would decode every geometry again.
    exploded = explode_tiles(materialize(with_ranges).rows)
    centre_tile = tile_index_columns("x", "y", side)
    is_home = (exploded.tile_x == centre_tile["tile_x"]) & (
        exploded.tile_y == centre_tile["tile_y"]
    )
    sheets = exploded.select(*features.columns, is_home.alias("is_home"), *centre_tile)

    folder = qualify_path(features.sparkSession, folder)
    version = files.unique_name("sheets")
    # Range partitioning keeps each sheet in one file but splits oversized sheets across several.
    n_partitions = shuffle_task_count(features.sparkSession)
    partitioned = sheets.repartitionByRange(n_partitions, *centre_tile, "feature_id")
    partitioned.write.partitionBy(*centre_tile).parquet(files.join(folder, version))
    versions.commit(folder, {"edition": version, "schema": sheets.schema.toDDL()})


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current extracts. Filter on ``tile_x`` and ``tile_y`` to prune partitions."""
    current = versions.current(qualify_path(spark, folder))
    return spark.read.schema(current["schema"]).parquet(
        files.join(folder, current["edition"])
    )
