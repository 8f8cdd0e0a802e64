"""Tests for plain folder imports, code pages, Z/M values and file content handling."""

from __future__ import annotations

import random
import struct
import zipfile

import pytest
from pyspark.sql.functions import col

from tests.support.deliveries import (
    SHP_POINT,
    build_zip_archive,
    encode_shape_record,
    build_shapefile,
    build_store_rows,
)
from tests.support.geometry import lines, points_wkb
from tests.support.tables import build_arrow_table, collect_rows
from topostack.model import REJECTS
from topostack.plans.single_layer import load_layer
from topostack.sources import archives, blobs
from topostack.sources.code_pages import codec_name
from topostack.sources.delivery import Delivery
from topostack.sources.specs import SourceSpec
from topostack.sources.store import ORIGIN_COLUMNS
from topostack.storage.warehouse import Warehouse


def write_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def build_encoded_shapefile(path, text, codec, cpg):
    fields = [("név".encode(codec), "C", 12, 0)]
    files = build_shapefile(
        path, SHP_POINT, [[[(1, 2)]]], fields, [[text.encode(codec)]]
    )
    return files | {f"{path}.cpg": cpg}


def encode_zm_record(shape_type, type_offset, parts, *sections):
    ranges = [] if shape_type == SHP_POINT else [0, 0]
    values = [value for section in sections for value in (*ranges, *section)]
    xy_bytes = encode_shape_record(shape_type, parts)[4:]
    return (
        struct.pack("<i", shape_type + type_offset)
        + xy_bytes
        + struct.pack(f"<{len(values)}d", *values)
    )


def create_store_df(spark, files):
    return spark.createDataFrame(
        build_arrow_table("store_objects", build_store_rows("maps", "in", files))
    )


@pytest.mark.parametrize(
    ("declared", "codec"),
    [
        ("88591", "iso8859-1"),
        ("ANSI 1251\r\n", "cp1251"),
        ("65001", "utf-8"),
        ("UTF-16", None),
        ("hex", None),
    ],
)
def test_codec_name_resolves_common_code_page_aliases(declared, codec):
    assert codec_name(declared) == codec


def test_member_rows_store_only_file_headers(spark):
    random_rows = [[random.Random(n).randbytes(100).hex()] for n in range(1_000)]
    layer = build_shapefile(
        "post",
        SHP_POINT,
        [[[(0, 0)]]] * len(random_rows),
        [("text", "C", 200, 0)],
        random_rows,
    )
    archive = build_zip_archive(
        {f"{sheet}/{name}": layer[name] for sheet in range(20) for name in layer}
    )
    spec = SourceSpec("spec", "test", "map", 1, "maps", "in", [""], "", True)
    delivery = Delivery.open(create_store_df(spark, {"all.zip": archive}), [spec])
    assert delivery.n_bytes > 4_000_000 and delivery.members.n_bytes < 30_000
    assert delivery.files.select("uri").distinct().count() == 1
    counts_df = delivery.records("cells").groupBy(col("cells")["STRING:text"]).count()
    assert dict(counts_df.collect()) == {text: 20 for (text,) in random_rows}


def test_archive_directory_is_read_once_for_all_splits(tmp_path, monkeypatch):
    members = {f"{n}.txt": random.Random(n).randbytes(500) for n in range(60)}
    archive_row = dict.fromkeys(ORIGIN_COLUMNS, "a.zip") | {
        "content": build_zip_archive(members)
    }
    writer = blobs.BlobWriter(1_000, str(tmp_path))
    directory_sizes = []

    class CountingArchive(zipfile.ZipFile):
        def __init__(self, source):
            super().__init__(source)
            directory_sizes.append(len(self.filelist))

    monkeypatch.setattr(zipfile, "ZipFile", CountingArchive)
    splits = list(archives._plan_splits(archive_row, writer, split_bytes=2_000))
    rows = [
        row for split in splits for row in archives._unpack_split(split, writer, None)
    ]
    writer.flush()
    assert {
        row["path"]: blobs.open_blob(row).read() for row in rows if "path" in row
    } == members
    assert len(splits) > 10 and sum(directory_sizes) == len(members)


def test_load_layer_writes_invalid_records_to_rejects(spark):
    store_df = create_store_df(
        spark, build_shapefile("post", SHP_POINT, [[[(0, 0)]], b"\x01\0\0\0"])
    )
    spec = SourceSpec("spec", "test", "map", 1, "maps", "in", [""], "", False)
    warehouse = Warehouse.in_scratch(spark)
    load_layer(store_df, spec, "post", {}, {}, warehouse)
    (rejects,) = warehouse.relations("map", [REJECTS])
    assert collect_rows(warehouse.rows(rejects)) == [("post", "post", 2, "bad_shape")]
