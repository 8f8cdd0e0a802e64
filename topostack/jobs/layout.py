"""Jobs that prepare the loaded features for storage, download and display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length, size

from topostack.functions.crs import with_wgs84
from topostack.functions.geometry import centre, with_geometry_stats
from topostack.jobs.inputs import publish_test_warehouse
from topostack.model import ENVELOPE, GEOMETRY
from topostack.operators import tiles
from topostack.plans import extracts, layout
from topostack.session import new_scratch_folder
from topostack.sources.tables import read_all_features, detail_features, read_table


def optimize_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize every loaded table and level view for lookups, then read back a summary of each."""
    warehouse = publish_test_warehouse(spark, data_dir)
    layout.lay_out(warehouse, warehouse.datasets())
    n_lookup_columns = size("lookup_columns").alias("n_lookup_columns")
    return warehouse.summary().select(
        "dataset", "kind", "name", n_lookup_columns, "n_rows", *ENVELOPE
    )


def cluster_spatially(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each large-scale layer spatially clustered and return the features' storage order."""
    features_df = read_table(spark, data_dir, "detail_features")
    clustered_df = layout.write_clustered(
        features_df, new_scratch_folder(spark, "clustered")
    )
    return clustered_df.select("feature_id", "layer", "stored_no")


def export_sheet_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extract per square kilometre and summarize each by layer."""
    output_dir = new_scratch_folder(spark, "extracts")
    extracts.export_sheets(read_table(spark, data_dir, "detail_features"), output_dir)
    return (
        extracts.read_sheets(spark, output_dir)
        .groupBy("tile_x", "tile_y", "layer")
        .agg(
            count("*").alias("n_features"),
            count_if("is_home").alias("n_home"),
            F.sum(length(GEOMETRY)).alias("n_bytes"),
            F.min("feature_id").alias("first_feature_id"),
        )
    )


def tile_pyramid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rendering load of each map tile, per dataset and zoom level."""
    return tiles.compute_pyramid_counts(read_all_features(spark, data_dir))


def adaptive_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quadtree storage cells of at most 200 features, so dense areas get smaller cells."""
    return tiles.build_quadtree_cells(detail_features(spark, data_dir))


def reproject_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longitude and latitude of each large-scale feature's centre, for web maps."""
    features_df = with_geometry_stats(detail_features(spark, data_dir))
    return with_wgs84(features_df, **centre()).select("feature_id", "lon", "lat")
