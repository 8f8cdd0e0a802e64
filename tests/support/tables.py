"""Helpers for loading input tables as Python rows and comparing actual and expected results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.geometry import from_wkb

TABLE_NAMES = (
    "store_objects",
    "source_specs",
    "field_renames",
    "view_sheet",
    "layer_columns",
    "detail_features",
    "overview_features",
    "feature_changes",
    "map_requests",
)


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def build_arrow_table(name, rows):
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{get_test_data_dir('sf0.001')}/{name}.parquet")
    )


def write_tables(folder, **tables):
    """Write all input tables to the folder and return its path. Omitted tables are written empty."""
    for name in TABLE_NAMES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def _normalize_row(row):
    """Replace non-finite floats and invalid geometries with None, and alias common columns."""
    row = {
        k: None if isinstance(v, float) and not math.isfinite(v) else v
        for k, v in row.items()
    }
    wkb = row.pop("geometrie", None) or row.pop("geom", None)
    shape = from_wkb(wkb)
    aliases = {
        "lvl": row.get("relatievehoogteligging"),
        "object_id": row.get("identificatie_lokaalid"),
    }
    return SimpleNamespace(
        **{"dataset": "bgt", **row, **aliases, "shape": shape, "wkb": shape and wkb}
    )


class InputTables:
    def __init__(self, folder):
        self.folder = folder
        for name in TABLE_NAMES:
            setattr(
                self, name, [_normalize_row(row) for row in read_rows(folder, name)]
            )

    @cached_property
    def features(self):
        return self.detail_features + self.overview_features

    @cached_property
    def renames(self):
        return {row.short_name: row.full_name for row in self.field_renames}


load_tables = cache(InputTables)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def to_hex(data):
    return data and data.hex().upper()


def collect_rows(df):
    """Collect rows as tuples via Arrow, so timestamps stay in UTC regardless of the local time zone."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)
