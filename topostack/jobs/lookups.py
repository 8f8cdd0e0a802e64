"""Jobs that run the spatial and attribute lookups of a map service."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from topostack.functions.geometry import with_geometry_stats, envelope_intersects
from topostack.jobs.inputs import load_current_families, publish_test_warehouse
from topostack.jobs.layer_names import HOUSE_NUMBERS_LAYER, STREET_NAMES_LAYER, in_layer
from topostack.model import DETAIL_DATASET, ENVELOPE, GEOMETRY, Rectangle
from topostack.operators import level_views, lookups, statistics
from topostack.plans import published
from topostack.plans.layout import lay_out
from topostack.sources.tables import (
    read_all_features,
    detail_features,
    overview_features,
    read_table,
)

TOWN_CENTRE_BBOX = (118_100.0, 460_000.0, 120_100.0, 461_500.0)
CITY_BLOCK_BBOX = (118_000.0, 460_000.0, 118_250.0, 460_200.0)
LOOKUP_VALUES = {
    "ogc_fid": 7,
    "identificatieBAGPND": "0000770000000007",
    "bronhouder": "G000001",
    "objectbegintijd": "2016-02-29",
    "hoek": 13.5,
}


def filter_bbox(
    spark: SparkSession, data_dir: str, bbox: Rectangle = TOWN_CENTRE_BBOX
) -> DataFrame:
    """Return the features of all datasets whose envelope intersects a bounding box.

    The stacked tables store no envelopes, so this decodes the geometries. For repeated lookups,
    publish the layers and use ``Warehouse.read(..., meeting=bbox)``, which skips most of the data.
    """
    matches_df = with_geometry_stats(read_all_features(spark, data_dir)).filter(
        envelope_intersects(bbox)
    )
    return matches_df.select("dataset", "feature_id", "layer", *ENVELOPE)


def lookup_published_bbox(
    spark: SparkSession, data_dir: str, bbox: Rectangle = CITY_BLOCK_BBOX
) -> DataFrame:
    """Query every optimized table and level view by bounding box and report scan statistics."""
    warehouse = publish_test_warehouse(spark, data_dir)
    lay_out(warehouse, warehouse.datasets())
    return published.bbox_scan_report(warehouse, bbox)


def lookup_published_attribute(
    spark: SparkSession, data_dir: str, values: Mapping[str, object] = LOOKUP_VALUES
) -> DataFrame:
    """Look up complete rows in the optimized tables by attribute value, without a full scan."""
    warehouse = publish_test_warehouse(spark, data_dir, with_views=False)
    lay_out(warehouse, warehouse.datasets())
    return published.query_by_values(warehouse, warehouse.relations(), values).select(
        "column_name",
        "dataset",
        col("name").alias("layer"),
        array_join("attributes", "|", "").alias("attribute_values"),
        F.hex(GEOMETRY).alias("wkb_hex"),
    )


def viewport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the features that each logged viewport request matches in its level view."""
    layers, families = load_current_families(spark, data_dir)
    detail_families = [
        family for family in families if family.dataset == DETAIL_DATASET
    ]
    requests_df = read_table(spark, data_dir, "map_requests")
    return lookups.compute_viewport_totals(
        requests_df, level_views.build_view_rows(layers, detail_families)
    )


def attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged search against the string columns of the large-scale layers."""
    requests_df = read_table(spark, data_dir, "map_requests")
    return lookups.find_attribute_matches(
        requests_df, read_table(spark, data_dir, "detail_features")
    )


def feature_info_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the polygons that contain each logged click and identify the topmost one."""
    requests_df = read_table(spark, data_dir, "map_requests")
    return lookups.find_clicked_polygons(requests_df, detail_features(spark, data_dir))


def nearest_house_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the house number nearest to each logged click."""
    labels_df = detail_features(spark, data_dir).filter(in_layer(HOUSE_NUMBERS_LAYER))
    return lookups.find_nearest_labels(
        read_table(spark, data_dir, "map_requests"), labels_df
    )


def approx_hot_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested tiles of each level view, as candidates for pre-rendering."""
    hot_tiles_df = lookups.find_hot_tiles(read_table(spark, data_dir, "map_requests"))
    return hot_tiles_df.withColumnRenamed("n_requests", "approx_requests")


def label_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a searchable gazetteer of the street and area names on all maps."""
    streets_df = detail_features(spark, data_dir).filter(in_layer(STREET_NAMES_LAYER))
    areas_df = overview_features(spark, data_dir)
    labels_df = streets_df.select("dataset", col("label_tekst").alias("text"), GEOMETRY)
    return statistics.build_gazetteer(
        labels_df.union(areas_df.select("dataset", "naam", GEOMETRY))
    )
