"""Compare EnvelopeTree queries with brute force at the sizes where the tree structure changes."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from tests.support.geometry import envelopes_intersect
from topostack.frames import create_bounded_df
from topostack.functions.geometry import ENVELOPE_FIELDS
from topostack.operators.envelope_tree import WINDOW_COLUMNS, EnvelopeTree
from topostack.session import run_concurrently, settings

SIZES = (1, 32, 33, 100, 128, 129, 4_097)
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def assert_search_results(spark, size):
    rng = random.Random(size)
    grid_width = math.isqrt(size)
    corners = {
        n: (9 * (index % grid_width), 9 * (index // grid_width))
        for index, n in enumerate(rng.sample(range(size), size))
    }
    boxes = {n: (x, y, x + 10, y + 10) for n, (x, y) in corners.items()}
    query_points = [
        (rng.uniform(0, 9 * grid_width), rng.uniform(0, 9 * grid_width))
        for _ in range(12)
    ]
    windows = [
        (x, y, x + n * grid_width / 2, y + 25) for n, (x, y) in enumerate(query_points)
    ]
    boxes_df = create_bounded_df(
        spark,
        [(n, 0, 1, *boxes[n]) for n in boxes],
        f"id INT, kin INT, n INT, {ENVELOPE_FIELDS}",
    )
    windows_df = create_bounded_df(spark, windows, ENVELOPE_FIELDS).toDF(
        *WINDOW_COLUMNS
    )
    tree = EnvelopeTree.build(boxes_df, sums=["n"])

    expected_pairs = [
        (a, b)
        for (a, (ax, ay)), (b, (bx, by)) in combinations_with_replacement(
            sorted(corners.items()), 2
        )
        if abs(ax - bx) < 10 and abs(ay - by) < 10
    ]
    assert (
        sorted(tuple(sorted(pair)) for pair in tree.pairs("id").collect())
        == expected_pairs
    )
    expected_matches = sorted(
        (window[0], n)
        for window in windows
        for n in boxes
        if envelopes_intersect(window, boxes[n])
    )
    assert (
        sorted(tree.meeting(windows_df).select("west", "id").collect())
        == expected_matches
    )
    assert dict(tree.totals(windows_df).select("west", "n").collect()) == Counter(
        west for west, _ in expected_matches
    )

    point_tree = EnvelopeTree.build(
        boxes_df.selectExpr("id", "xmin", "ymin", "xmin AS xmax", "ymin AS ymax")
    )
    nearest_df = point_tree.nearest(
        create_bounded_df(spark, query_points, "x DOUBLE, y DOUBLE")
    ).select("x", "id")
    assert sorted(nearest_df.collect()) == sorted(
        (point[0], min(corners, key=lambda n: math.dist(point, corners[n])))
        for point in query_points
    )


@pytest.mark.parametrize("in_one_partition", [True, False])
def test_every_search_matches_brute_force(spark, in_one_partition):
    with settings(spark, {COALESCE_PARTITIONS_KEY: in_one_partition}):
        run_concurrently(spark, lambda size: assert_search_results(spark, size), SIZES)


def test_totals_join_each_level_once(spark):
    boxes = [(1, n, 0, n + 1, 1) for n in range(5_000)]
    tree = EnvelopeTree.build(
        create_bounded_df(spark, boxes, f"n INT, {ENVELOPE_FIELDS}"), sums=["n"]
    )
    windows = [(10.5, 0, 4_000.5, 1), (7.25, 0, 7.5, 1), (0, 5, 9, 6)]
    totals_df = tree.totals(
        create_bounded_df(spark, windows, ENVELOPE_FIELDS).toDF(*WINDOW_COLUMNS)
    )
    assert dict(totals_df.select("west", "n").collect()) == {10.5: 3_991, 7.25: 1}
    plan = totals_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == len(tree.nodes) + 1 > 2
