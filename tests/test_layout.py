"""Tests for the table layouts that enable data skipping in lookups."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support.geometry import lines, points_wkb
from tests.support.tables import collect_rows
from topostack.functions.grid import HILBERT_KEY, with_hilbert_key
from topostack.plans.extracts import export_sheets, read_sheets

QUERY_BBOX = (120_500.0, 460_500.0, 120_600.0, 460_600.0)


def test_consecutive_hilbert_keys_map_to_adjacent_cells(spark):
    cells_df = spark.range(4096).selectExpr(
        "131072.5 + id % 64 AS xmin", "458752.5 + id DIV 64 AS ymin"
    )
    keyed_df = with_hilbert_key(
        cells_df.selectExpr("*", "xmin AS xmax", "ymin AS ymax")
    )
    path = collect_rows(keyed_df.orderBy(HILBERT_KEY).select("xmin", "ymin"))
    assert {abs(x2 - x1) + abs(y2 - y1) for (x1, y1), (x2, y2) in pairwise(path)} == {1}


def test_export_sheets_overwrites_previous_extracts(spark, tmp_path):
    for geometry in (
        points_wkb((5_500.0, 500.0)),
        lines([(900.0, 10.0), (1_000.0, 10.0)]),
    ):
        features_df = spark.createDataFrame(
            [(1, geometry)], "feature_id BIGINT, geometrie BINARY"
        )
        export_sheets(features_df, str(tmp_path))
    sheets_df = read_sheets(spark, str(tmp_path))
    assert sorted(collect_rows(sheets_df)) == [
        (1, geometry, False, 1, 0),
        (1, geometry, True, 0, 0),
    ]
    assert len({Path(name).parent for name in sheets_df.inputFiles()}) == 2
