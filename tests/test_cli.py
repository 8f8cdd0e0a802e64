"""CLI tests using the example configuration and the smallest test object store."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.tables import get_test_data_dir
from topostack import cli
from topostack.model import TABLE, VIEW
from topostack.storage.warehouse import Warehouse

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
SHEET_ARGS = ("--sheet", str(EXAMPLES_DIR / "view_sheet.csv"))


@pytest.fixture
def build(spark, tmp_path):
    def run_cli(*arguments):
        inputs = {
            "--warehouse": tmp_path,
            "--store": f"{get_test_data_dir('sf0.001')}/store_objects.parquet",
            "--specs": EXAMPLES_DIR / "source_specs.json",
            "--renames": EXAMPLES_DIR / "field_renames.csv",
        }
        options = [f"{name}={value}" for name, value in inputs.items()]
        return cli.run(spark, cli.parse_arguments([*arguments, *options]))

    return run_cli


def test_listing_sources_writes_nothing(build, tmp_path, capsys):
    assert build("list", "--dataset", "bgt") == 0
    stdout = capsys.readouterr().out
    assert "Esri_Shape_totaal_00000-latest.zip" in stdout
    assert "kbk10" not in stdout
    assert list(tmp_path.iterdir()) == []


def test_builds_warehouse_in_stages(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert build("full", "--dataset", "kbk50", *SHEET_ARGS) == 0
    assert warehouse.datasets() == ["kbk50"]
    assert set(warehouse.read("kbk50", "KRT_A_wegnummer_bord").columns) == {
        "ogc_fid",
        "geom",
        "KRT_A_w_ID",
        "AREA",
    }

    assert build("full", "--dataset", "bgt") == 0
    tables = warehouse.relations()
    assert {relation.kind for relation in tables} == {TABLE}
    column_counts = {
        "BGT_BTRN_grasland_agrarisch": 17,
        "BGT_OWDL_transitie": 16,
        "BGT_WDL_transitie": 16,
    }
    assert {
        name: len(warehouse.read("bgt", name).columns) for name in column_counts
    } == column_counts

    assert build("views", *SHEET_ARGS) == 0
    views = {view.name for view in warehouse.relations(kinds=[VIEW])}
    assert {
        "spoor_lijn_2",
        "spoor_lijn_1",
        "spoor_lijn0",
        "spoor_lijn1",
        "spoor_lijn2",
    } <= views
    assert warehouse.relations(kinds=[TABLE]) == tables

    assert build("layout", "--dataset", "kbk50", "--register") == 0
    assert spark.table("kbk50.krt_a_wegnummer_bord").count() > 0


def test_rejected_workbook_returns_nonzero_exit_code(build, tmp_path_factory):
    sheet = tmp_path_factory.mktemp("sheet") / "absent.csv"
    sheet.write_text("BGT,absent,a,b,,c,,,,\n" * 10)
    assert build("views", "--sheet", str(sheet)) == 1


def test_unknown_dataset_raises_error(build):
    with pytest.raises(ValueError, match="no source spec for kbk11"):
        build("full", "--dataset", "kbk11")


def test_mode_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["views", "--warehouse", "somewhere"])
    assert "mode views needs --sheet" in capsys.readouterr().err
