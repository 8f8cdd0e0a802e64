"""Topology checks on the spatial relationships between features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    when,
    xxhash64,
)

from topostack.functions.geometry import (
    centre,
    header_matches_kind,
    fingerprint,
    measures,
    filter_by_geometry_kind,
    outline,
    paths,
    path_segments,
)
from topostack.functions.grid import tile_index_columns
from topostack.model import GEOMETRY, LEVEL, LINE, OBJECT_ID, POINT, POLYGON
from topostack.operators.joins import skew_aware_join
from topostack.operators.spatial import (
    join_covering_polygons,
    compute_overlap_areas,
    point_as_segment,
)
from topostack.storage.scratch import MaterializedFrame, materialize

# Overlaps of up to this many square metres are treated as digitizing noise.
SLIVER_AREA = 0.1
BUILDING_ID = "identificatiebagpnd"


def _map_shapes_to_features(features: DataFrame) -> MaterializedFrame:
    return materialize(
        features.select("shape", "feature_id", "layer", col(LEVEL).alias("lvl"))
    )


def _expand_to_feature_pairs(
    shape_pairs: DataFrame, lookup_a: MaterializedFrame, lookup_b: MaterializedFrame
) -> DataFrame:
    """Expand pairs of ``shape_a`` and ``shape_b`` to the features that have those shapes."""

    def join_features(
        pairs: DataFrame, lookup: MaterializedFrame, suffix: str
    ) -> DataFrame:
        suffixed = lookup.narrowed(
            lambda df: df.toDF(*(name + suffix for name in df.columns))
        )
        return skew_aware_join(
            pairs,
            suffixed,
            ["shape" + suffix],
            spread_by=pairs.columns,
            spread_table_by=["feature_id" + suffix],
            costly=True,
        )

    return join_features(join_features(shape_pairs, lookup_a, "_a"), lookup_b, "_b")


def find_same_level_overlaps(features: DataFrame) -> DataFrame:
    """Find pairs of current polygons that overlap on the same level, except same-object pairs."""
    is_current = col("eindregistratie").isNull() & col("objecteindtijd").isNull()
    polygons = features.filter(
        is_current & col(LEVEL).isNotNull() & header_matches_kind(POLYGON)
    )
    polygons = polygons.withColumn("shape", fingerprint(GEOMETRY, LEVEL, OBJECT_ID))
    shapes = polygons.selectExpr(
        "shape", f"{LEVEL} AS zone", f"{OBJECT_ID} AS owner", GEOMETRY
    )
    overlaps = compute_overlap_areas(shapes.distinct()).filter(
        col("overlap_area") > SLIVER_AREA
    )

    feature_lookup = _map_shapes_to_features(polygons)
    a, b = (
        expr(f"struct(feature_id_{side} AS id, layer_{side} AS layer)") for side in "ab"
    )
    first, second = least(a, b), greatest(a, b)
    return (
        _expand_to_feature_pairs(overlaps, feature_lookup, feature_lookup)
        .filter("shape_a != shape_b OR feature_id_a < feature_id_b")
        .select(
            first.id.alias("feature_a"),
            second.id.alias("feature_b"),
            first.layer.alias("layer_a"),
            second.layer.alias("layer_b"),
            col("lvl_a").alias("lvl"),
            "overlap_area",
        )
    )


def crossings(tracks: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Find tracks that intersect surfaces and classify each crossing as over, under or at grade."""
    tracks = tracks.filter(header_matches_kind(LINE)).withColumn(
        "shape", fingerprint(GEOMETRY)
    )
    surfaces = surfaces.filter(header_matches_kind(POLYGON)).withColumn(
        "shape", fingerprint(GEOMETRY)
    )
    segments = (
        tracks.select(col("shape").alias("shape_a"), paths(GEOMETRY).alias("paths"))
        .select("shape_a", explode("paths.xy").alias("xy"))
        .select("shape_a", explode(path_segments(col("xy"))).alias("segment"))
    )
    shapes = surfaces.select(col("shape").alias("shape_b"), GEOMETRY)
    intersections = (
        join_covering_polygons(segments.distinct(), shapes.distinct())
        .drop("segment")
        .distinct()
    )
    relation = """CASE sign(bigint(lvl_a) - lvl_b)
        WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'at_grade' ELSE 'unknown' END"""
    pairs = _expand_to_feature_pairs(
        intersections,
        _map_shapes_to_features(tracks),
        _map_shapes_to_features(surfaces),
    )
    return pairs.selectExpr(
        "feature_id_a AS track_id",
        "feature_id_b AS surface_id",
        "layer_b AS surface_layer",
        f"{relation} AS relation",
    )


def validate_house_numbers(labels: DataFrame, buildings: DataFrame) -> DataFrame:
    """Check whether each house-number label references a known building and lies within it."""
    buildings = buildings.dropna(subset=[BUILDING_ID])
    kinds = buildings.select(BUILDING_ID, outline(GEOMETRY).kind.alias("kind"))
    building_counts = kinds.groupBy(BUILDING_ID).agg(
        count("*").alias("n_buildings"),
        count_if(col("kind") == POLYGON).alias("n_polygons"),
    )
    first_point = when(header_matches_kind(POINT), get(flatten(paths(GEOMETRY).xy), 0))
    label_points = labels.select("feature_id", BUILDING_ID, first_point.alias("point"))
    label_points = materialize(
        label_points.select("feature_id", BUILDING_ID, "point.*")
    ).rows

    # Building IDs can be heavily skewed in both labels and buildings, so join on location too.
    building_id_hash = xxhash64(BUILDING_ID)
    point_key = [BUILDING_ID, "x", "y"]
    points = label_points.select(point_key).dropna().distinct()
    shapes = (
        buildings.filter(header_matches_kind(POLYGON))
        .groupBy(
            col(BUILDING_ID).alias("owner"),
            building_id_hash.alias("probe_zone"),
            GEOMETRY,
        )
        .agg(F.min("feature_id").alias("building_feature_id"))
    )
    covered = (
        join_covering_polygons(
            points.select("*", building_id_hash.alias("zone"), point_as_segment()),
            shapes,
        )
        .filter(col("owner") == col(BUILDING_ID))
        .groupBy(point_key)
        .agg(F.min("building_feature_id").alias("building_feature_id"))
    )

    status = (
        when(col(BUILDING_ID).isNull(), "no_reference")
        .when(col("n_buildings").isNull(), "unknown_building")
        .when(col("x").isNull() | (col("n_polygons") == 0), "no_geometry")
        .when(col("building_feature_id").isNotNull(), "inside")
        .otherwise("outside")
    )
    labels_with_counts = skew_aware_join(
        label_points,
        materialize(building_counts),
        [BUILDING_ID],
        "left",
        spread_by=["feature_id"],
    )
    return (
        skew_aware_join(
            labels_with_counts,
            materialize(covered),
            point_key,
            "left",
            spread_by=["feature_id"],
            costly=True,
        )
        .select(
            "feature_id", status.alias("status"), "n_buildings", "building_feature_id"
        )
        .fillna(0, ["n_buildings"])
    )


def find_uncovered_buildings(
    buildings: DataFrame, blocks: DataFrame, side: int = 250
) -> DataFrame:
    """Return tiles with buildings whose centre no block covers, with their count and total area."""
    footprints = filter_by_geometry_kind(buildings, POLYGON, measures).withColumns(
        centre()
    )
    building_points = materialize(
        footprints.select("feature_id", "area_m2", "x", "y")
    ).rows
    polygons = blocks.filter(header_matches_kind(POLYGON))
    shapes = polygons.select(fingerprint(GEOMETRY).alias("shape"), GEOMETRY).distinct()
    centres = (
        building_points.select("x", "y").distinct().select("*", point_as_segment())
    )
    covered = materialize(
        join_covering_polygons(centres, shapes).groupBy("x", "y").count()
    )

    is_uncovered = col("count").isNull()
    return (
        skew_aware_join(
            building_points, covered, ["x", "y"], "left", spread_by=["feature_id"]
        )
        .withColumns(tile_index_columns("x", "y", side))
        .groupBy("tile_x", "tile_y")
        .agg(
            count("*").alias("n_buildings"),
            count_if(is_uncovered).alias("n_missing"),
            F.sum(when(is_uncovered, col("area_m2"))).alias("missing_area"),
            F.min(when(is_uncovered, col("feature_id"))).alias("first_feature_id"),
        )
        .filter(col("n_missing") > 0)
    )
