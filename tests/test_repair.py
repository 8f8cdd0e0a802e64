"""Tests for geometry repair."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests.support.awkward import X, Y
from tests.support.geometry import (
    LINE,
    POINT,
    POLYGON,
    Shape,
    box_ring,
    from_wkb,
    lines,
    polygon_wkb,
)
from tests.support.tables import collect_rows
from topostack.frames import create_bounded_df
from topostack.jobs.quality import repair_geometries
from topostack.operators.repair import repair


def is_within_map_bounds(vertices):
    return all(-7_000 <= x <= 300_000 and 289_000 <= y <= 629_000 for x, y in vertices)


def apply_basic_repairs(shape):
    """Fix swapped axes and drop consecutive duplicate vertices; return (expected status, shape)."""
    axis_step = shape and (1 if is_within_map_bounds(shape.vertices) else -1)
    if not shape or not is_within_map_bounds(
        vertex[::axis_step] for vertex in shape.vertices
    ):
        return "rejected", None
    members = [
        [[v[::axis_step] for v, _ in groupby(path)] for path in member]
        for member in shape.members
    ]
    repaired_shape = Shape(shape.kind, members)
    if (
        min(map(len, repaired_shape.paths))
        < {POINT: 1, LINE: 2, POLYGON: 4}[shape.kind]
    ):
        return "rejected", None
    repair_flags = {
        "swapped": axis_step < 0,
        "thinned": len(repaired_shape.vertices) < len(shape.vertices),
        "untangled": repaired_shape.tangled,
    }
    return (
        ",".join(filter(repair_flags.get, repair_flags)) or "unchanged",
        repaired_shape,
    )


def assert_self_intersections_repaired(before, after):
    assert not after.tangled
    assert after.area == pytest.approx(before.shared_area(before), abs=0.05)
    for shell, *holes in after.members:
        assert all(
            Shape(POLYGON, [[shell]]).covers(vertex)
            for hole in holes
            for vertex in hole
        )
    rng, (xmin, ymin, xmax, ymax) = random.Random(0), before.envelope
    sample_points = [
        (rng.uniform(xmin, xmax), rng.uniform(ymin, ymax)) for _ in range(40)
    ]
    assert list(map(after.covers, sample_points)) == list(
        map(before.covers, sample_points)
    )


def repaired(spark, geometries):
    df = create_bounded_df(
        spark, enumerate(geometries), "feature_id INT, geometrie BINARY"
    )
    return repair(df).orderBy("feature_id").collect()


def test_every_loaded_feature_is_repaired_or_rejected(spark, tables):
    result = {
        row[:2]: row[2:]
        for row in collect_rows(repair_geometries(spark, tables.folder))
    }
    assert len(result) == len(tables.features)
    for feature in tables.features:
        (status, wkb_hex), (expected_status, shape) = (
            result[feature.dataset, feature.feature_id],
            apply_basic_repairs(feature.shape),
        )
        assert status == expected_status
        if status.endswith("untangled"):
            assert_self_intersections_repaired(shape, from_wkb(bytes.fromhex(wkb_hex)))
        else:
            assert wkb_hex == (shape and shape.multi_wkb.hex().upper())


def test_self_intersection_repair_preserves_coverage_and_is_idempotent(spark):
    rng = random.Random(5)

    def make_random_ring(n_vertices, grid_size):
        ring = [
            (
                X + rng.randrange(grid_size) * 9 / grid_size,
                Y + rng.randrange(grid_size) * 9 / grid_size,
            )
            for _ in range(n_vertices)
        ]
        return [*ring, ring[0]]

    polygons = [
        polygon_wkb(
            *(make_random_ring(4 + n % 11, (6, 9_000)[n % 2]) for _ in range(1 + n % 3))
        )
        for n in range(200)
    ]
    self_intersecting = [
        wkb
        for wkb in polygons
        if apply_basic_repairs(from_wkb(wkb))[0].endswith("untangled")
    ]
    repaired_polygons = [row.geometrie for row in repaired(spark, self_intersecting)]
    for before, after in zip(self_intersecting, repaired_polygons, strict=True):
        assert_self_intersections_repaired(from_wkb(before), from_wkb(after))
    assert [
        (row.geometrie, row.status) for row in repaired(spark, repaired_polygons)
    ] == [(wkb, "unchanged") for wkb in repaired_polygons]


def test_rejected_feature_retains_geometry_and_has_rejection_reason(spark):
    expected_reasons = {
        b"\x01": "no_geometry",
        polygon_wkb(box_ring(0, 0, 5)): "out_of_range",
        lines([(X, Y), (X, Y)]): "too_few_vertices",
    }
    assert {
        row.geometrie: row.reason for row in repaired(spark, expected_reasons)
    } == expected_reasons
