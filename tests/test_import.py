"""Tests for import output, input rejection and recovery after interruption."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.deliveries import (
    SHP_POINT,
    build_zip_archive,
    build_shapefile,
    build_store_rows,
)
from tests.support.geometry import points_wkb
from tests.support.tables import build_arrow_table, collect_rows
from topostack.plans.single_layer import load_layer
from topostack.sources.delivery import Delivery
from topostack.sources.specs import SourceSpec
from topostack.sources.store import read_folder_store
from topostack.storage.staging import stage_files
from topostack.storage.warehouse import Warehouse

RENAMES = {
    "geom": "geometrie",
    "bij_object": "hoortbij",
    "hoortbij": "hoortbijtypeoverbrugging",
    "eindtijd": "objecteindtijd",
    "einddtijd": "objecteindtijd",
}


def spec(folder, dataset="bgt", is_zips=False, run_order=1):
    return SourceSpec(
        folder, "test", dataset, run_order, "maps", folder, [""], "", is_zips
    )


def create_store_df(spark, **folders):
    rows = [
        row
        for folder, files in folders.items()
        for row in build_store_rows("maps", folder, files)
    ]
    return spark.createDataFrame(build_arrow_table("store_objects", rows))


def build_point_shapefile(
    path, fields=(("nr", "N", 9, 0),), rows=((1,), (2,)), **options
):
    return build_shapefile(
        path, SHP_POINT, [[[(n, n)]] for n in range(len(rows))], fields, rows, **options
    )


def get_published_row_counts(warehouse):
    return {
        (row.dataset, row.name): row.n_rows for row in warehouse.summary().collect()
    }


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def test_reads_hand_encoded_shapefile(spark):
    # One point at (1, 2) with one text field, hard-coded to be independent of our shapefile writer.
    header = bytes.fromhex(
        "0000270a" + "00" * 20 + "00000040 e8030000 01000000" + "00" * 64
    )
    files = {
        "a.shp": header
        + bytes.fromhex("00000001 0000000a 01000000 000000000000f03f 0000000000000040"),
        "a.shx": header + bytes.fromhex("00000032 0000000a"),
        "a.dbf": bytes.fromhex("037c0101 01000000 4100 0500" + "00" * 20)
        + b"NAAM\0\0\0\0\0\0\0C\0\0\0\0\x04".ljust(32, b"\0")
        + b"\r \xc3\xa9n \x1a",
    }
    records_df = Delivery.open(
        create_store_df(spark, new=files), [spec("new")]
    ).records("geometrie", "cells")
    wkb_hex = "01 04000000 01000000 01 01000000 000000000000f03f 0000000000000040"
    assert collect_rows(records_df) == [
        (1, None, bytes.fromhex(wkb_hex), [("STRING:NAAM", "én")])
    ]


def test_load_layer_applies_target_schema_and_skips_ambiguous_files(spark, warehouse):
    files = build_point_shapefile(
        "a/post", [("einddtijd", "C", 8, 0), ("extra", "C", 1, 0)], [["20240101", "x"]]
    )
    files |= build_point_shapefile(
        "b/post", [("eindtijd", "D", 8, 0), ("einddtijd", "D", 8, 0)], [["", ""]]
    )
    files |= build_point_shapefile("a/other") | {"c/post.shp": b""}
    columns = {"objecteindtijd": "DATE", "absent": "INT"}
    load_layer(
        create_store_df(spark, new=files),
        spec("new"),
        "post",
        columns,
        RENAMES,
        warehouse,
    )
    assert collect_rows(warehouse.read("bgt", "post")) == [
        (1, points_wkb((0, 0)), date(2024, 1, 1), None)
    ]


def test_staging_preserves_paths_and_prevents_path_traversal(spark, tmp_path):
    files = {"a/b.txt": b"1", "a": b"2", "../../out": b"3", "_empty": b""}
    file_tree = Delivery.open(
        create_store_df(spark, new=files), [replace(spec("new"), dataset="set")]
    ).tree()
    staging_dir = tmp_path / "staging"
    assert stage_files(file_tree, str(staging_dir)).count() == 4
    staged = {path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()}
    assert sorted(staged.values()) == sorted(files.values())
    assert all(path.is_relative_to(staging_dir / "set") for path in staged)
    assert staged[staging_dir / "set/a/b.txt"] == b"1"
    with pytest.raises(FileExistsError):
        stage_files(file_tree, str(staging_dir))
