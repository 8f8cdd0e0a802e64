"""Jobs that prepare features for rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length

from topostack.functions.geometry import (
    with_geometry_stats,
    measures,
    filter_by_geometry_kind,
    outline,
    simplify_geometry,
    geometry_type_name,
)
from topostack.jobs.inputs import load_current_families
from topostack.jobs.layer_names import BLOCKS_DATASET
from topostack.model import ENVELOPE, GEOMETRY, LINE
from topostack.operators import generalize, level_views
from topostack.operators.dissolve import dissolve
from topostack.operators.vector_tiles import build_tiles
from topostack.sources.tables import detail_features, overview_features
from topostack.storage.scratch import write_scratch_table

# Columns that classify a polygon, as opposed to identifiers and timestamps.
CLASS_COLUMNS = (
    "bgt_status",
    "plus_status",
    "bgt_type",
    "plus_type",
    "bgt_functie",
    "plus_functie",
    "bgt_fysiekvoorkomen",
    "plus_fysiekvoorkomen",
    "openbareruimtetype",
    "hoortbijtypeoverbrugging",
)
LINE_TOLERANCE = 5.0

# Holes have negative area, so a feature's ring areas sum to its total area.
_SIGNED_AREA_SQL = "IF(is_hole, -area_m2, area_m2) AS area_m2"


def simplify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the small-scale lines with a five-metre tolerance."""
    lines_df = filter_by_geometry_kind(overview_features(spark, data_dir), LINE)
    return lines_df.withColumn(
        "thinned", simplify_geometry(GEOMETRY, LINE_TOLERANCE)
    ).select(
        "feature_id",
        col("n_vertices").alias("n_before"),
        outline("thinned").n_vertices.alias("n_after"),
        F.hex("thinned").alias("wkb_hex"),
    )


def build_vector_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the level views and the small-scale layers as vector tiles for every zoom level."""
    layers, families = load_current_families(spark, data_dir)
    views_df = level_views.build_view_rows(layers, families).withColumns(
        {
            "layer": col("view_name"),
            "attributes": level_views.attributes_as_strings(families),
        }
    )
    attributes_sql = "array(('source_id' AS name, string(source_id) AS value), ('naam' AS name, naam AS value))"
    small_scale_df = with_geometry_stats(overview_features(spark, data_dir)).withColumn(
        "attributes", expr(attributes_sql)
    )
    features_df = views_df.unionByName(small_scale_df, allowMissingColumns=True)
    tiles_df = write_scratch_table(build_tiles(features_df), "tiles").rows
    return tiles_df.withColumns(
        {"n_bytes": length("tile"), "tile_hex": F.hex("tile")}
    ).drop("tile")


def dissolve_level_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve adjacent polygons of the same class into regions within each level view.

    Each region has one row per outer ring or hole, all with the same ``region_id``.
    """
    layers, families = load_current_families(spark, data_dir)
    attributes = level_views.attributes_as_strings(families)
    classes = F.filter(
        attributes, lambda attribute: attribute["name"].isin(*CLASS_COLUMNS)
    )
    views_df = level_views.build_view_rows(layers, families).withColumn(
        "classes", classes.value
    )
    return with_geometry_stats(
        dissolve(views_df, ["view_name", "lvl", "classes"]), measures
    ).select(
        "view_name",
        "lvl",
        array_join("classes", "|", "").alias("class_values"),
        "region_id",
        "n_areas",
        "region_m2",
        "is_hole",
        "n_vertices",
        expr(_SIGNED_AREA_SQL),
        *ENVELOPE,
        F.hex(GEOMETRY).alias("wkb_hex"),
    )


def derive_small_scale_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a 1:10,000 map from the large-scale layers and compare it with the loaded one."""
    derived_df = generalize.generalize(detail_features(spark, data_dir))
    reference_df = overview_features(spark, data_dir).filter(
        col("dataset") == BLOCKS_DATASET
    )
    return generalize.with_counterpart_counts(derived_df, reference_df).select(
        "layer",
        "derived_id",
        geometry_type_name("wkb_type").alias("geometry_type"),
        "n_sources",
        "n_counterparts",
        "n_vertices",
        "is_hole",
        expr(_SIGNED_AREA_SQL),
        "length_m",
        "displaced_m",
        F.hex(GEOMETRY).alias("wkb_hex"),
    )
