"""Jobs that compute statistics and connected components for the loaded features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topostack.jobs.layer_names import (
    BUILDINGS_LAYER,
    RAIL_PREFIX,
    in_layer,
    has_layer_prefix,
)
from topostack.operators import networks, statistics
from topostack.sources.tables import read_all_features, detail_features, read_table


def layer_level_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the large-scale map's area and length by layer and height level, with subtotals."""
    return statistics.rollup_level_measures(detail_features(spark, data_dir))


def land_cover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area that each layer covers in every cell of a 250-metre grid."""
    return statistics.compute_land_cover(detail_features(spark, data_dir))


def source_holder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, data gaps and publication delay for each source organisation."""
    return statistics.summarize_source_holders(detail_features(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and approximate distinct counts per column to assess lookup selectivity."""
    catalog_df = read_table(spark, data_dir, "layer_columns")
    return statistics.profile_columns(read_all_features(spark, data_dir), catalog_df)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature size and complexity quantiles per layer to help choose tile sizes."""
    return statistics.estimate_size_percentiles(read_all_features(spark, data_dir))


def rail_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rail segment to a connected component to find breaks and isolated track."""
    return networks.find_line_networks(
        detail_features(spark, data_dir).filter(has_layer_prefix(RAIL_PREFIX))
    )


def building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent buildings into blocks."""
    return networks.find_polygon_blocks(
        detail_features(spark, data_dir).filter(in_layer(BUILDINGS_LAYER))
    )
