"""Data quality jobs for the loaded features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topostack.jobs import layer_names
from topostack.jobs.layer_names import in_layer, has_layer_prefix
from topostack.model import GEOMETRY, OBJECT_KEY
from topostack.operators import quality, topology
from topostack.operators.definitions import parse_definitions
from topostack.operators.repair import repair
from topostack.sources.sheet import read_workbook
from topostack.sources.tables import (
    read_all_features,
    detail_features,
    overview_features,
    read_table,
)
from topostack.storage.scratch import materialize, write_scratch_table


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every loaded table and how many of them appear in no level view."""
    catalog_df = read_table(spark, data_dir, "layer_columns")
    definitions_df = parse_definitions(read_workbook(spark, data_dir))
    return quality.count_table_rows(
        read_all_features(spark, data_dir), catalog_df, definitions_df
    )


def deduplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the large-scale features without the duplicates caused by overlapping map sheets."""
    deduplicated_df = quality.without_copies(
        read_table(spark, data_dir, "detail_features")
    )
    return write_scratch_table(deduplicated_df, "deduplicated").rows.select(
        "feature_id", *OBJECT_KEY, "n_copies"
    )


def check_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose geometry is missing, out of bounds or malformed."""
    return quality.find_geometry_problems(read_all_features(spark, data_dir))


def repair_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features with repaired geometries and quarantine those that cannot be repaired."""
    checked_df = materialize(repair(read_all_features(spark, data_dir))).rows
    repaired_df = write_scratch_table(
        checked_df.filter("reason IS NULL").drop("reason"), "repaired"
    ).rows
    rejected_df = write_scratch_table(
        checked_df.filter("reason IS NOT NULL"), "beyond-repair"
    ).rows
    report_columns = ["dataset", "feature_id", "status"]
    report_df = repaired_df.select(*report_columns, F.hex(GEOMETRY).alias("wkb_hex"))
    return report_df.unionByName(
        rejected_df.select(report_columns), allowMissingColumns=True
    )


def check_stated_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small-scale polygons whose stated area is missing or off by more than 1%."""
    return quality.find_area_mismatches(overview_features(spark, data_dir))


def check_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each house number references a known building and lies on its footprint."""
    features_df = detail_features(spark, data_dir)
    labels_df = features_df.filter(in_layer(layer_names.HOUSE_NUMBERS_LAYER))
    return topology.validate_house_numbers(
        labels_df, features_df.filter(in_layer(layer_names.BUILDINGS_LAYER))
    )


def same_level_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polygons that overlap at the same height level, indicating a wrong level or position."""
    return topology.find_same_level_overlaps(detail_features(spark, data_dir))


def rail_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where rail lines cross roads or water, and report which feature is on top."""
    features_df = detail_features(spark, data_dir)
    surfaces_df = features_df.filter(
        has_layer_prefix(layer_names.ROAD_PREFIX)
        | has_layer_prefix(layer_names.WATER_PREFIX)
    )
    return topology.crossings(
        features_df.filter(has_layer_prefix(layer_names.RAIL_PREFIX)), surfaces_df
    )


def buildings_missing_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate large-scale buildings that lie outside every built-up block of the small-scale map."""
    buildings_df = detail_features(spark, data_dir).filter(
        in_layer(layer_names.BUILDINGS_LAYER)
    )
    is_block = (col("dataset") == layer_names.BLOCKS_DATASET) & in_layer(
        layer_names.BLOCKS
    )
    return topology.find_uncovered_buildings(
        buildings_df, overview_features(spark, data_dir).filter(is_block)
    )
