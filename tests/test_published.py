"""Tests for Python and SQL lookups on the published map."""

from __future__ import annotations

import pytest

from tests.expected.views import build_expected_views, loaded
from tests.support.geometry import union_envelopes, envelopes_intersect, points_wkb
from tests.support.tables import assert_same_rows
from topostack.frames import create_bounded_df
from topostack.jobs.lookups import CITY_BLOCK_BBOX, lookup_published_bbox
from topostack.model import GEOMETRY, LEVEL, TABLE, VIEW, Relation, to_stored_fields
from topostack.operators.level_views import UnionBranch, ViewFamily, build_view_rows
from topostack.plans import published
from topostack.session import qualify_path, settings
from topostack.sources.layers import StackedLayers
from topostack.storage.scratch import write_scratch_table
from topostack.storage.warehouse import Warehouse

QUERY_BBOX = (120_500.0, 460_500.0, 120_600.0, 460_600.0)
OUTLIER_LEVEL = 999_999


@pytest.fixture(scope="module")
def trees(spark):
    """Build a 200 x 200 grid of tree features in shuffled order, plus two at other levels."""
    points = [
        (120_000 + n * 7919 % 200 * 10, 460_000 + n * 7919 // 200 % 200 * 10)
        for n in range(40_000)
    ]
    rows = [
        ("map", "trees", 0, n + 0.5, points_wkb(point))
        for n, point in enumerate(points)
    ]
    rows += [
        ("map", "trees", -2, -0.0, None),
        ("map", "trees", OUTLIER_LEVEL, 0.0, points_wkb((0, 0))),
    ]
    trees_df = create_bounded_df(
        spark,
        rows,
        f"dataset STRING, layer STRING, {LEVEL} INT, name DOUBLE, {GEOMETRY} BINARY",
    )
    level, name, geometry = fields = to_stored_fields(
        [(LEVEL, "INT"), ("name", "DOUBLE"), (GEOMETRY, "BINARY")]
    )
    table = Relation("map", TABLE, "trees", fields)
    family = ViewFamily(
        "map", "boom", (name, geometry), (UnionBranch(2, table, (name,), level),)
    )
    return StackedLayers(write_scratch_table(trees_df, "trees").rows, [table]), family


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_bbox_lookup_matches_full_scan_for_every_table_and_view(spark, tables):
    relations = [
        (dataset, TABLE, name, table.rows)
        for (dataset, name), table in loaded(tables).items()
    ]
    relations += [
        (view.dataset, VIEW, view.name, view.rows)
        for view in build_expected_views(tables) or []
    ]
    expected = []
    for *key, rows in relations:
        matches = [
            row
            for row in rows
            if row.shape and envelopes_intersect(row.shape.envelope, CITY_BLOCK_BBOX)
        ]
        sizes = len(rows), len(matches), sum(len(row.wkb) for row in matches)
        expected.append((*key, *sizes, *union_envelopes(row.shape for row in matches)))
    report = lookup_published_bbox(spark, tables.folder).collect()
    assert_same_rows([row[:-1] for row in report], expected)
    assert all(
        r.n_found <= r.n_read <= min(r.n_stored, r.n_found + 10_000) for r in report
    )


def test_level_filters_are_pushed_down_to_scan(trees, capsys):
    layers, family = trees
    assert f"IsNotNull({LEVEL})" in get_query_plan(
        build_view_rows(layers, [family]), capsys
    )
    assert f"In({LEVEL}, [-2,1])" in get_query_plan(
        build_view_rows(layers, [family], {1, -2}), capsys
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    assert qualify_path(spark, str(tmp_path / "a b")) == str(tmp_path / "a b")
    viewfs_conf = {
        "fs.defaultFS": "viewfs://store",
        "fs.viewfs.mounttable.store.link./maps": tmp_path.as_uri(),
    }
    with settings(spark, viewfs_conf):
        assert Warehouse(spark, "/maps").root == "viewfs://store/maps"
