"""Connected components of touching features: rail networks and building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, flatten, inline, struct

from topostack.functions.geometry import (
    header_matches_kind,
    envelope_union_aggs,
    measures,
    paths,
)
from topostack.model import ENVELOPE, GEOMETRY, LEVEL, LINE, POLYGON
from topostack.operators.components import with_component
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize


def _decode_features(features: DataFrame, kind: int) -> DataFrame:
    """Return ``feature_id``, ``lvl``, measures and ``paths`` for features of one geometry kind."""
    return (
        features.filter(header_matches_kind(kind))
        .select(
            "feature_id",
            col(LEVEL).alias("lvl"),
            measures(GEOMETRY).alias("measures"),
            paths(GEOMETRY).xy.alias("paths"),
        )
        .filter(col("measures").isNotNull())
        .select("feature_id", "lvl", "measures.*", "paths")
    )


def find_line_networks(features: DataFrame) -> DataFrame:
    """Assign each line to a network: a component of lines connected by identical endpoints."""
    endpoints_sql = "array_compact(flatten(transform(paths, p -> array(get(p, 0), get(p, size(p) - 1)))))"
    decoded = _decode_features(features, LINE)
    lines = materialize(
        decoded.selectExpr("feature_id", "lvl", "length_m", f"{endpoints_sql} AS ends")
    ).rows
    endpoints = lines.select("feature_id", inline("ends"))
    members = with_component(lines.drop("ends"), endpoints, ["x", "y"])
    networks = members.groupBy("component").agg(
        F.min("feature_id").alias("network_id"),
        count("*").alias("n_tracks"),
        count_distinct("lvl").alias("n_levels"),
        F.sum("length_m").alias("length_m"),
    )
    assignments = members.select("feature_id", "component")
    return skew_aware_join(
        assignments, materialize(networks), ["component"], spread_by=["feature_id"]
    ).drop("component")


def find_polygon_blocks(features: DataFrame) -> DataFrame:
    """Return one row per block: a component of same-level polygons connected by shared vertices."""
    vertices = flatten("paths").alias("vertices")
    decoded = _decode_features(features, POLYGON)
    polygons = materialize(
        decoded.select("feature_id", "lvl", "area_m2", *ENVELOPE, vertices)
    ).rows
    # Wrap the level in a struct for null-safe equality.
    vertex_rows = polygons.select(
        "feature_id", struct("lvl").alias("level"), inline("vertices")
    )
    return (
        with_component(polygons.drop("vertices"), vertex_rows, ["level", "x", "y"])
        .groupBy("component", "lvl")
        .agg(
            F.min("feature_id").alias("block_id"),
            count("*").alias("n_buildings"),
            F.sum("area_m2").alias("area_m2"),
            *envelope_union_aggs(),
        )
        .select("block_id", "lvl", "n_buildings", "area_m2", *ENVELOPE)
    )
