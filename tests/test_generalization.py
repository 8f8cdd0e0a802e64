"""Tests for dissolving polygons and deriving a small-scale map."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.expected.views import build_expected_views
from tests.support.awkward import X, Y, make_feature
from tests.support.geometry import (
    POINT,
    POLYGON,
    Shape,
    box_ring,
    from_wkb,
    lines,
    envelopes_intersect,
    points_wkb,
    polygon_wkb,
)
from tests.support.tables import group_by_key, collect_rows, write_tables
from topostack import limits
from topostack.frames import create_bounded_df
from topostack.functions.geometry import with_geometry_stats
from topostack.jobs import cartography
from topostack.kernels import borders, cell_borders
from topostack.operators.dissolve import analyze_cells, dissolve
from topostack.session import settings


def region(rings):
    """Build a shape from (is_hole, WKB) rings. All holes are assigned to the first outer ring."""
    shells, holes = (
        [from_wkb(wkb).paths[0] for is_hole, wkb in rings if is_hole == hole_flag]
        for hole_flag in (0, 1)
    )
    return Shape(POLYGON, [shells[:1] + holes, *([shell] for shell in shells[1:])])


def dissolve_to_rings(spark, polygons_by_class):
    rows = [
        (name, wkb) for name, polygons in polygons_by_class.items() for wkb in polygons
    ]
    return sorted(
        collect_rows(
            dissolve(
                create_bounded_df(spark, rows, "use STRING, geometrie BINARY"), ["use"]
            )
        )
    )


def group_rings_into_regions(rings):
    """Return each class's regions as (n_areas, shape) pairs, ordered by descending area."""
    result = {}
    for (name, _, n_areas, area), region_rings in group_by_key(
        sorted(rings, key=lambda r: -r[3]), lambda r: r[:4]
    ).items():
        shape = region([row[4:] for row in region_rings])
        assert shape.area == pytest.approx(area, abs=1e-6)
        result.setdefault(name, []).append((n_areas, shape))
    return result


def dissolve_to_regions(spark, polygons_by_class):
    return group_rings_into_regions(dissolve_to_rings(spark, polygons_by_class))


def derive_map_from_features(spark, folder, features, **extra_tables):
    features_with_ids = [
        row | {"feature_id": n, "ogc_fid": n} for n, row in enumerate(features)
    ]
    return cartography.derive_small_scale_map(
        spark, write_tables(folder, detail_features=features_with_ids, **extra_tables)
    )


def test_areas_merge_along_shared_borders_only(spark):
    slanted_ring = [(X, Y), (X + 30.003, Y + 90.009), (X + 50, Y), (X, Y)]
    adjacent_ring = [
        (X + 10.001, Y + 30.003),
        (X - 9, Y + 50),
        (X + 20.002, Y + 60.006),
        (X + 10.001, Y + 30.003),
    ]
    bowtie = polygon_wkb([(10, 0), (20, 10), (20, 0), (10, 10), (10, 0)])
    polygons_by_class = {
        "row": [
            polygon_wkb(box_ring(0, 0, 10)),
            polygon_wkb(box_ring(10, 0, 10)[::-1]),
            polygon_wkb(box_ring(10, 0, 10)),
        ],
        "shifted": [polygon_wkb(box_ring(0, 0, 10)), polygon_wkb(box_ring(3, 4, 10))],
        "crossed": [
            polygon_wkb(box_ring(*corner, *size))
            for n in (1, 3)
            for corner, size in (((n, 0), (1, 5)), ((0, n), (5, 1)))
        ],
        "swallowed": [
            polygon_wkb(box_ring(0, 0, 10)),
            polygon_wkb([(0, 5), (4, 4), (4, 6), (0, 5)]),
        ],
        "other class": [polygon_wkb(box_ring(20, 0, 10))],
        "annex": [
            polygon_wkb(box_ring(0, 0, 1000)),
            polygon_wkb(box_ring(1000, 700, 2)),
        ],
        "slanted annex": [polygon_wkb(slanted_ring), polygon_wkb(adjacent_ring)],
        "courtyard": [
            polygon_wkb(box_ring(x, y, 1))
            for x, y in product(range(3), repeat=2)
            if (x, y) != (1, 1)
        ],
        "filled": [
            polygon_wkb(box_ring(0, 0, 3), box_ring(1, 1, 1)),
            polygon_wkb(box_ring(1, 1, 1)),
        ],
        "corner": [polygon_wkb(box_ring(0, 0, 10)), polygon_wkb(box_ring(10, 10, 5))],
        "tangled": [
            polygon_wkb(box_ring(0, 0, 10)),
            bowtie,
            points_wkb((0, 0)),
            b"\x01\x06\x00\x00\x00",
            None,
        ],
    }
    result = dissolve_to_regions(spark, polygons_by_class)
    ring_sizes = {
        name: [(n, [len(ring) for ring in s.paths]) for n, s in regions]
        for name, regions in result.items()
    }
    assert ring_sizes == {
        "row": [(3, [5])],
        "shifted": [(2, [9])],
        "crossed": [(4, [29, 5])],
        "swallowed": [(2, [5])],
        "other class": [(1, [5])],
        "annex": [(2, [9])],
        "slanted annex": [(2, [7])],
        "courtyard": [(8, [5, 5])],
        "filled": [(2, [5])],
        "corner": [(1, [5]), (1, [5])],
        "tangled": [(1, [5]), (1, [5])],
    }
    assert [result[name][0][1].area for name in ("row", "courtyard", "filled")] == [
        200,
        8,
        9,
    ]


def test_dissolve_preserves_triangle_coverage_regardless_of_cell_size(spark):
    rng = random.Random(2)

    def make_random_triangle():
        corners = [(X + rng.randrange(9), Y + rng.randrange(9)) for _ in range(3)]
        return polygon_wkb([*corners, corners[0]])

    polygons_by_class = {
        str(class_no): [make_random_triangle() for _ in range(2 + class_no % 9)]
        for class_no in range(150)
    }
    rings = dissolve_to_rings(spark, polygons_by_class)
    with settings(spark, {limits.MAX_EDGES_PER_CELL.key: 20}):
        assert dissolve_to_rings(spark, polygons_by_class) == rings
    for name, regions in (
        dict.fromkeys(polygons_by_class, ()) | group_rings_into_regions(rings)
    ).items():
        for _ in range(60):
            point = (X + rng.uniform(0, 8), Y + rng.uniform(0, 8))
            is_covered = any(
                from_wkb(wkb).covers(point) for wkb in polygons_by_class[name]
            )
            assert sum(shape.covers(point) for _, shape in regions) == is_covered


def test_random_squares_dissolve_into_connected_components_under_tiny_limits(
    spark, tiny_limits
):
    grid = list(product(range(14), repeat=2))
    cells = set(random.Random(1).sample(grid, 140))
    (regions,) = dissolve_to_regions(
        spark, {"land": [polygon_wkb(box_ring(x, y, 1)) for x, y in cells]}
    ).values()
    unvisited, sizes = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            component += (
                neighbours := unvisited
                & {(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)}
            )
            unvisited -= neighbours
        sizes.append(len(component))
    assert sorted((n, shape.area) for n, shape in regions) == sorted(zip(sizes, sizes))
    for x, y in grid:
        assert sum(shape.covers((x + 0.5, y + 0.5)) for _, shape in regions) == (
            (x, y) in cells
        )


def test_link_count_scales_linearly_with_overlapping_polygons(spark):
    def count_links(n_polygons):
        rows = [
            (n, 0, polygon_wkb(box_ring(X + n / n_polygons, Y + n / n_polygons, 20)))
            for n in range(n_polygons)
        ]
        areas_df = create_bounded_df(
            spark, rows, "area_no BIGINT, class_no BIGINT, geometrie BINARY"
        )
        return (
            analyze_cells(with_geometry_stats(areas_df))
            .select("area_no", "linked_to")
            .dropna()
            .distinct()
            .count()
        )

    assert 999 <= count_links(1_000) < 2.5 * count_links(500) < 25 * 500


def test_only_borders_with_junctions_are_traversed_edge_by_edge(monkeypatch):
    traversed_edges = []
    original_walks = borders.walks
    monkeypatch.setattr(
        borders,
        "walks",
        lambda edges, *stops: traversed_edges.extend(edges)
        or original_walks(edges, *stops),
    )
    touching = [box_ring(1, 1, 1), box_ring(2, 2, 1)]
    isolated = box_ring(5, 5, 2)
    cross_cell = box_ring(8, 1, 3)
    shapes = cell_borders.normalize_polygon(
        pa.array([polygon_wkb(ring) for ring in (*touching, isolated, cross_cell)])
    )
    areas = [
        {"area_no": n, "geometrie": wkb} for n, wkb in enumerate(shapes.to_pylist())
    ]
    cells = [10 * cell_borders.UNITS_PER_METRE] * 2, [0, 1], [0, 0]
    result = cell_borders.findings(
        pa.array([areas, areas[3:]]), *map(pa.array, cells)
    ).flatten()
    rings, fragments = (
        result.field(name).drop_null().to_pylist() for name in ("rings", "steps")
    )
    rings += cell_borders.joined_rings(pa.array([fragments])).to_pylist()
    assert sorted(from_wkb(ring).area for ring in rings) == [1, 1, 4, 9]
    assert len(traversed_edges) == 4 * len(touching)


def test_roads_and_rails_are_filtered_after_merging_and_symbols_are_preserved(
    spark, tmp_path
):
    roads = [
        polygon_wkb(box_ring(X + n % 200 * 5, Y + n // 200 * 5, 5))
        for n in range(40_003)
    ]
    rails = [
        lines([(X + 8 * n, Y - 50), (X + 8 * n + 8, Y - 50)])
        for n in (*range(125), 200)
    ]
    features = [make_feature("BGT_WGL_rijbaan", wkb) for wkb in roads]
    features += [make_feature("BGT_SPR_trein", wkb) for wkb in rails]
    features += [
        make_feature("BGT_PND_pand", polygon_wkb(box_ring(X - 100, Y + 18, 4)))
    ]
    features += [
        make_feature("BGT_VGT_boom", points_wkb((X - 97, Y + 20 + n))) for n in range(2)
    ]
    by_layer = group_by_key(
        derive_map_from_features(spark, tmp_path, features).collect(),
        lambda row: row.layer,
    )
    (road,), (building,), (trees,) = (
        by_layer[name] for name in ("WGL_weg", "GBW_symbool", "VGT_boom")
    )
    assert (road.n_sources, road.area_m2) == (40_003, 1_000_075)
    assert (
        len({(row.derived_id, row.n_sources) for row in by_layer["KRT_topografie"]})
        == 1
    )
    assert sum(row.length_m for row in by_layer["KRT_topografie"]) == 1_000
    assert (building.n_sources, trees.n_sources) == (1, 2)
    assert (
        math.dist(
            *(from_wkb(bytes.fromhex(row.wkb_hex)).centre for row in (building, trees))
        )
        >= 10
    )


def test_dissolved_views_preserve_coverage_with_fewer_shapes(spark, tables):
    rings = cartography.dissolve_level_views(spark, tables.folder).collect()
    regions = [
        (
            *key,
            region(
                [(ring.is_hole, bytes.fromhex(ring.wkb_hex)) for ring in region_rings]
            ),
        )
        for key, region_rings in group_by_key(
            rings, lambda r: (r.view_name, r.region_id, r.class_values, r.n_areas)
        ).items()
    ]
    regions_by_view = group_by_key(regions, lambda row: row[0])
    source_polygons = {
        v.name: [r.shape for r in v.rows if r.shape and r.shape.kind == POLYGON]
        for v in build_expected_views(tables)
    }
    assert set(regions_by_view) == {
        name for name in source_polygons if source_polygons[name]
    }
    assert (
        len(regions_by_view["gebouw_vlak0"]) < len(source_polygons["gebouw_vlak0"]) / 2
    )
    for name, rows in regions_by_view.items():
        merged = [row[-1] for row in rows]
        assert not any(shape.tangled for shape, row in zip(merged, rows) if row[3] > 1)
        for (left, left_row), (right, right_row) in combinations(zip(merged, rows), 2):
            if left_row[2] == right_row[2] and envelopes_intersect(
                left.envelope, right.envelope
            ):
                assert left.tangled or right.tangled or left.shared_area(right) < 1e-4
        assert (
            sum(shape.area for shape in merged)
            <= sum(shape.area for shape in source_polygons[name]) + 0.01
        )
        for left, right in (
            (source_polygons[name], merged),
            (merged, source_polygons[name]),
        ):
            interior_points = [
                shape.centre for shape in left if shape.covers(shape.centre)
            ]
            assert all(
                any(shape.covers(point) for shape in right) for point in interior_points
            )


def test_small_scale_map_selects_merges_simplifies_and_displaces_features(
    spark, tmp_path
):
    building_layer = "BGT_PND_pand"
    features = [
        make_feature(building_layer, polygon_wkb(box_ring(X, Y, 10, 20))),
        make_feature("BGT_OBW_overkapping", polygon_wkb(box_ring(X + 10, Y, 10, 20.5))),
        make_feature(building_layer, polygon_wkb(box_ring(X + 100, Y + 18, 4))),
        make_feature(
            building_layer,
            polygon_wkb(box_ring(X + 200, Y, 30)),
            eindregistratie="2020-01-01T00:00:00",
        ),
        make_feature("BGT_WDL_waterloop", polygon_wkb(box_ring(X + 300, Y, 3))),
        make_feature(
            "BGT_SPR_trein", lines([(X + n, Y + 500 + n % 2) for n in range(101)])
        ),
        make_feature(
            "BGT_SPR_trein", lines([(X, Y + 600), (X + 100, Y + 600)]), lvl=-1
        ),
        *(
            make_feature("BGT_VGT_boom", points_wkb((X + dx, Y + 20)))
            for dx in (398, 399, 401)
        ),
    ]
    block = {
        "feature_id": 1,
        "dataset": "kbk10",
        "layer": "GBW_bouwblok",
        "geom": polygon_wkb(box_ring(X, Y, 25)),
    }
    result_df = derive_map_from_features(
        spark, tmp_path, features, overview_features=[block]
    )
    summary_df = result_df.select(
        "layer", "n_sources", "n_vertices", "n_counterparts", "displaced_m"
    )
    assert sorted(collect_rows(summary_df)) == [
        ("GBW_bouwblok", 2, 5, 1, 0),
        ("GBW_symbool", 1, 1, 0, 0),
        ("KRT_topografie", 1, 2, 0, 0),
        ("VGT_boom", 1, 1, 0, 9),
        ("VGT_boom", 2, 1, 0, 8.5),
    ]


def test_derived_map_separates_symbols_and_reduces_vertex_count(spark, tables):
    result = collect_rows(cartography.derive_small_scale_map(spark, tables.folder))
    shapes = [from_wkb(bytes.fromhex(row[-1])) for row in result]
    symbols = [shape.centre for shape in shapes if shape.kind == POINT]
    assert all(
        math.dist(left, right) >= 10 - 1e-9 for left, right in combinations(symbols, 2)
    )
    assert len(Counter(shape.kind for shape in shapes)) == 3
    n_source_vertices = sum(
        len(f.shape.vertices) for f in tables.detail_features if f.shape
    )
    assert sum(len(shape.vertices) for shape in shapes) < n_source_vertices / 2
