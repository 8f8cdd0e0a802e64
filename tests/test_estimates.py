"""Tests for jobs whose results are checked against error bounds rather than exact values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import median, quantiles

import pytest

from tests.expected.deliveries import in_range
from tests.expected.features import filter_by_geometry_kind, get_valid_bbox
from tests.support.geometry import LINE, distance_to_segment, from_wkb, get_tile_index
from tests.support.tables import (
    get_test_data_dir,
    group_by_key,
    load_tables,
    collect_rows,
)
from topostack.jobs import analysis, cartography, layout, lookups


def test_column_profile_has_exact_null_and_approx_distinct_counts(spark, tables):
    profile = {
        row[:3]: row[3:]
        for row in collect_rows(analysis.approx_column_profile(spark, tables.folder))
    }
    features_by_layer = group_by_key(tables.features, lambda f: (f.dataset, f.layer))
    columns = [
        column for column in tables.layer_columns if column.data_type != "BINARY"
    ]
    assert len(profile) == len(columns)
    for c in columns:
        values = [vars(f)[c.stored_as] for f in features_by_layer[c.dataset, c.layer]]
        n_distinct = len(set(values) - {None})
        expected_distinct = (
            pytest.approx(n_distinct, rel=0.05, abs=2) if n_distinct else 0
        )
        assert profile[c.dataset, c.layer, c.column_name] == (
            len(values),
            values.count(None),
            expected_distinct,
        )


def test_size_quantiles_are_within_rank_error(spark, tables):
    features_by_layer = group_by_key(
        [f for f in tables.features if f.shape], lambda f: (f.dataset, f.layer)
    )
    result = collect_rows(analysis.approx_size_quantiles(spark, tables.folder))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, p) for key in features_by_layer for p in (50, 90, 99)
    )
    for dataset, layer, pct, n, *estimates in result:
        shapes = [f.shape for f in features_by_layer[dataset, layer]]
        extents = [
            max(s.envelope[2] - s.envelope[0], s.envelope[3] - s.envelope[1])
            for s in shapes
        ]
        assert n == len(shapes)
        for estimate, values in zip(
            estimates, (sorted(len(s.vertices) for s in shapes), sorted(extents))
        ):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - pct * n / 100) <= 0.005 * n + 1 for rank in ranks)


def test_hot_tiles_meet_request_share_threshold(spark, tables):
    counts = Counter(
        (
            r.view_name,
            *get_tile_index(((r.xmin + r.xmax) / 2, (r.ymin + r.ymax) / 2), 500),
        )
        for r in tables.map_requests
        if r.request_type == "map" and r.view_name is not None and get_valid_bbox(r)
    )
    expected = [
        (*key, count) for key, count in counts.items() if count * 1000 >= counts.total()
    ]
    assert sorted(
        collect_rows(lookups.approx_hot_tiles(spark, tables.folder))
    ) == sorted(expected)


def get_shapes_in_stored_order(spark, tables):
    """Yield each layer's shapes in stored order, asserting that the row numbers are consecutive."""
    shapes = {(f.feature_id, f.layer): f.shape for f in tables.detail_features}
    result = sorted(
        collect_rows(layout.cluster_spatially(spark, tables.folder)),
        key=lambda row: row[2],
    )
    assert sorted(row[:2] for row in result) == sorted(shapes)
    for layer_rows in group_by_key(result, lambda row: row[1]).values():
        assert [row[2] for row in layer_rows] == list(range(1, len(layer_rows) + 1))
        yield [shapes[row[:2]] for row in layer_rows]


def test_clustering_numbers_every_feature_with_null_geometries_last(
    spark, tables, tiny_limits
):
    for shapes in get_shapes_in_stored_order(spark, tables):
        null_flags = [shape is None for shape in shapes]
        assert null_flags == sorted(null_flags)


def test_clustering_preserves_spatial_locality(spark):
    layers = [
        [s.centre for s in shapes if s]
        for shapes in get_shapes_in_stored_order(
            spark, load_tables(get_test_data_dir("sf0.1"))
        )
    ]
    large_layers = [centres for centres in layers if len(centres) >= 1000]
    assert large_layers
    for centres in large_layers:
        chunks = [
            centres[start : start + 100] for start in range(0, len(centres) - 99, 100)
        ]
        chunk_extent = median(
            sum(max(axis) - min(axis) for axis in zip(*chunk)) for chunk in chunks
        )
        layer_extent = sum(
            cut_points[-1] - cut_points[0]
            for cut_points in (quantiles(axis, n=20) for axis in zip(*centres))
        )
        assert chunk_extent <= 2.2 * math.sqrt(100 / len(centres)) * layer_extent


def douglas_peucker(path, tolerance):
    distances = [
        distance_to_segment(path[0], path[-1], vertex) for vertex in path[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return path[:1] + path[1:][-1:]
    pivot = distances.index(max(distances)) + 1
    return douglas_peucker(path[: pivot + 1], tolerance)[:-1] + douglas_peucker(
        path[pivot:], tolerance
    )


def is_within_tolerance(simplified_path, path, tolerance):
    """Return whether simplified_path is a subsequence of path with all dropped vertices within tolerance."""
    matched_indices = {0} if path[:1] == simplified_path[:1] else set()
    for vertex in simplified_path[1:]:
        matched_indices = {
            stop
            for start in matched_indices
            for stop in range(start + 1, len(path))
            if path[stop] == vertex
            and all(
                distance_to_segment(path[start], vertex, p) <= tolerance
                for p in path[start:stop]
            )
        }
    return max(len(path) - 1, 0) in matched_indices


def test_simplified_lines_meet_tolerance_and_vertex_limit(spark, tables):
    originals = {
        f.feature_id: f.shape
        for f in filter_by_geometry_kind(tables.overview_features, LINE)
    }
    result = collect_rows(cartography.simplify_lines(spark, tables.folder))
    assert sorted(row[0] for row in result) == sorted(originals)
    for feature_id, n_before, n_after, wkb_hex in result:
        original = originals[feature_id]
        simplified = from_wkb(bytes.fromhex(wkb_hex))
        assert (n_before, n_after) == (len(original.vertices), len(simplified.vertices))
        for simplified_path, path in zip(simplified.paths, original.paths, strict=True):
            assert is_within_tolerance(simplified_path, path, 5 + 1e-9)
    reference_vertex_count = sum(
        len(douglas_peucker(path, 5))
        for shape in originals.values()
        for path in shape.paths
    )
    assert sum(row[2] for row in result) <= 1.01 * reference_vertex_count


def to_geocentric(lon, lat, height, semi_major_axis, flattening):
    e2 = flattening * (2 - flattening)
    radius = semi_major_axis / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    axial_distance = (radius + height) * math.cos(lat)
    return (
        axial_distance * math.cos(lon),
        axial_distance * math.sin(lon),
        (radius * (1 - e2) + height) * math.sin(lat),
    )


def to_national_grid(lon, lat):
    """Project WGS 84 coordinates to the Dutch national grid using the published forward formulas.

    The national datum lies about 43 m above WGS 84.
    """
    semi_major_axis = 6377397.155
    flattening = 1 / 299.1528128
    e = math.sqrt(flattening * (2 - flattening))
    wgs84_xyz = to_geocentric(
        math.radians(lon), math.radians(lat), 43, 6378137, 1 / 298.257223563
    )
    x, y, z = (
        (coordinate - shift) / (1 + 4.0725e-6)
        for coordinate, shift in zip(wgs84_xyz, (565.417, 50.3319, 465.552))
    )
    rx, ry, rz = (
        math.radians(arcseconds / 3600) for arcseconds in (-0.398957, 0.343988, -1.8774)
    )
    x, y, z = x + rz * y - ry * z, y - rz * x + rx * z, z + ry * x - rx * y
    lon, lat = math.atan2(y, x), math.atan2(z, math.hypot(x, y) * (1 - e * e))

    lat0 = math.radians(52.1561605556)
    lon0 = math.radians(5.3876388889)
    n = math.sqrt(1 + e * e * math.cos(lat0) ** 4 / (1 - e * e))
    radius = (
        0.9999079
        * semi_major_axis
        * math.sqrt(1 - e * e)
        / (1 - (e * math.sin(lat0)) ** 2)
    )

    def conformal_term(angle):
        s = math.sin(angle)
        return ((1 + s) / (1 - s) * ((1 - e * s) / (1 + e * s)) ** e) ** n

    c = (n + math.sin(lat0)) / (n - math.sin(lat0)) / conformal_term(lat0)
    chi, chi0 = (
        math.asin((c * conformal_term(a) - 1) / (c * conformal_term(a) + 1))
        for a in (lat, lat0)
    )
    delta_lon = n * (lon - lon0)
    b = (
        1
        + math.sin(chi) * math.sin(chi0)
        + math.cos(chi) * math.cos(chi0) * math.cos(delta_lon)
    )
    northing_term = math.sin(chi) * math.cos(chi0) - math.cos(chi) * math.sin(
        chi0
    ) * math.cos(delta_lon)
    return (
        155000 + 2 * radius * math.cos(chi) * math.sin(delta_lon) / b,
        463000 + 2 * radius * northing_term / b,
    )


def test_reprojected_centres_round_trip(spark, tables):
    result = {
        row[0]: row[1:]
        for row in collect_rows(layout.reproject_to_wgs84(spark, tables.folder))
    }
    assert len(result) == len(tables.detail_features)
    for f in tables.detail_features:
        if f.shape and in_range(f.shape.centre):
            assert (
                math.dist(to_national_grid(*result[f.feature_id]), f.shape.centre)
                < 0.02
            )
        else:
            assert result[f.feature_id] == (None, None)
