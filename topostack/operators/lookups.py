"""Batch evaluation of logged map requests.

Each distinct query is evaluated once and its result is joined back to the requests, so a frequent
query costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from topostack.functions.geometry import centre, header_matches_kind, paths
from topostack.functions.grid import tile_index_columns
from topostack.functions.names import level_view_name
from topostack.model import ENVELOPE, GEOMETRY, LEVEL, POINT, POLYGON
from topostack.operators.envelope_tree import WINDOW_COLUMNS, EnvelopeTree
from topostack.operators.joins import skew_aware_join
from topostack.operators.spatial import join_covering_polygons, point_as_segment
from topostack.storage.scratch import materialize


def is_valid_rectangle() -> Column:
    return expr("(xmin <= xmax AND ymin <= ymax) IS TRUE")


def filter_map_requests(log: DataFrame) -> DataFrame:
    """Return the map requests that have a view name and a valid bounding box."""
    is_view_request = (col("request_type") == "map") & col("view_name").isNotNull()
    return log.filter(is_view_request & is_valid_rectangle())


def _select_requests(log: DataFrame, request_type: str, *columns: str) -> DataFrame:
    requests = log.filter(col("request_type") == request_type)
    return requests.select("request_id", *columns).distinct()


def _join_results(
    requests: DataFrame, results: DataFrame, join_keys: list[str]
) -> DataFrame:
    return skew_aware_join(
        requests, materialize(results), join_keys, "left", spread_by=["request_id"]
    )


def compute_viewport_totals(log: DataFrame, view_rows: DataFrame) -> DataFrame:
    """Return the count and byte size of the view rows intersecting each map request's viewport."""
    size_aggs = count("*").alias("n_rows"), F.sum(length(GEOMETRY)).alias("n_bytes")
    envelopes = materialize(
        view_rows.groupBy("family", "lvl", *ENVELOPE).agg(*size_aggs)
    ).rows
    views = materialize(
        envelopes.groupBy("family")
        .agg(explode(sequence(F.min("lvl"), F.max("lvl"))).alias("lvl"))
        .withColumn("view_name", level_view_name(col("family"), col("lvl")))
        .withColumn("zone", monotonically_increasing_id())
    )
    with_zones = skew_aware_join(
        envelopes.dropna(), views, ["family", "lvl"], spread_by=ENVELOPE
    )
    tree = EnvelopeTree.build(
        with_zones.drop("family", "lvl", "view_name"), sums=["n_rows", "n_bytes"]
    )

    status = (
        when(~is_valid_rectangle(), "bad_rectangle")
        .when(col("probe_zone").isNull(), "unknown_view")
        .otherwise("ok")
    )
    zones = views.narrowed(lambda df: df.selectExpr("view_name", "zone AS probe_zone"))
    map_requests = _select_requests(log, "map", "view_name", *ENVELOPE)
    requests = (
        skew_aware_join(
            map_requests, zones, ["view_name"], "left", spread_by=["request_id"]
        )
        .withColumn("status", status)
        .withColumnsRenamed(dict(zip(ENVELOPE, WINDOW_COLUMNS, strict=True)))
    )
    join_keys = ["probe_zone", *WINDOW_COLUMNS]
    is_ok = col("status") == "ok"
    results = tree.totals(requests.filter(is_ok).select(join_keys))
    totals = [when(is_ok, coalesce(name, lit(0))).alias(name) for name in tree.sums]
    return _join_results(requests, results, join_keys).select(
        "request_id", "status", *totals
    )


def find_attribute_matches(log: DataFrame, features: DataFrame) -> DataFrame:
    """For each search request, summarize the exact matches in the requested string column."""
    join_keys = ["search_column", "search_value"]
    string_columns = [
        name for name, data_type in features.dtypes if data_type == "string"
    ]
    is_known_column = coalesce(col("search_column").isin(string_columns), lit(False))
    requests = _select_requests(log, "search", *join_keys)
    terms = materialize(
        log.filter((col("request_type") == "search") & is_known_column)
        .select(join_keys)
        .distinct(),
        columns=array_join(collect_set("search_column"), ","),
    )
    # Prune the scan to the columns that appear in a search request.
    searched_columns = [
        name for name in string_columns if name in terms.totals["columns"].split(",")
    ]
    unpivoted = features.withColumn("_layer", col("layer")).unpivot(
        ["feature_id", "_layer"], searched_columns or ["layer"], *join_keys
    )
    results = (
        skew_aware_join(
            unpivoted.dropna(), terms, join_keys, "left_semi", spread_by=["feature_id"]
        )
        .groupBy(join_keys)
        .agg(
            count("*").alias("n_features"),
            count_distinct("_layer").alias("n_layers"),
            F.min("feature_id").alias("first_feature_id"),
        )
    )
    return (
        _join_results(requests, results, join_keys)
        .fillna(0, ["n_features", "n_layers"])
        .withColumn("known_column", is_known_column)
        .select(
            "request_id", "known_column", "n_features", "n_layers", "first_feature_id"
        )
    )


def find_clicked_polygons(log: DataFrame, features: DataFrame) -> DataFrame:
    """Count the polygons covering each click and pick the topmost: highest level, then lowest id."""
    # The maximum struct identifies the topmost polygon; null levels sort lowest.
    z_order = struct(
        col(LEVEL).alias("lvl"), bitwise_not("feature_id"), "feature_id", "layer"
    )
    polygons = (
        features.filter(header_matches_kind(POLYGON))
        .groupBy(GEOMETRY)
        .agg(count("*").alias("n_copies"), F.max(z_order).alias("top"))
    )
    clicks = _select_requests(log, "info", "x", "y")
    points = clicks.select("x", "y").dropna().distinct().select("*", point_as_segment())
    results = (
        join_covering_polygons(points, polygons)
        .groupBy("x", "y")
        .agg(F.sum("n_copies").alias("n_hits"), F.max("top").alias("top"))
    )
    return (
        _join_results(clicks, results, ["x", "y"])
        .fillna(0, ["n_hits"])
        .select("request_id", "n_hits", "top.feature_id", "top.layer", "top.lvl")
    )


def find_nearest_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the nearest label at any distance per click with coordinates; break ties by lowest id."""
    positions = (
        labels.filter(header_matches_kind(POINT))
        .select(
            struct("feature_id", "label_tekst").alias("label"),
            paths(GEOMETRY).alias("paths"),
        )
        .select("label", inline(flatten("paths.xy")))
        .groupBy("x", "y")
        .agg(F.min("label").alias("label"))
        .selectExpr("label", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax")
    )
    clicks = _select_requests(log, "info", "x", "y").dropna()
    distance = expr("hypot(xmin - x, ymin - y) AS distance_m")
    results = (
        EnvelopeTree.build(positions)
        .nearest(clicks.select("x", "y"))
        .groupBy("x", "y")
        .agg(F.min(struct("label.*", distance)).alias("nearest"))
    )
    return _join_results(clicks, results, ["x", "y"]).select("request_id", "nearest.*")


def find_hot_tiles(
    log: DataFrame, tile_size: int = 500, one_in: int = 1_000
) -> DataFrame:
    """Return the tiles of each view that receive at least ``1 / one_in`` of all valid map requests.

    The counts are exact. There are far fewer tiles than requests and partial aggregation runs
    before the shuffle, so an approximate sketch would save little.
    """
    tiled = (
        filter_map_requests(log)
        .withColumns(centre())
        .withColumns(tile_index_columns("x", "y", tile_size))
    )
    counts = tiled.groupBy("view_name", "tile_x", "tile_y").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") * one_in >= total).withColumnRenamed(
        "count", "n_requests"
    )
