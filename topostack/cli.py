"""Build the map from the command line: ``python -m topostack --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topostack.model import DETAIL_DATASET
from topostack.plans.build import Build, Mode
from topostack.session import build_session
from topostack.sources import sheet, specs, store
from topostack.sources.shapefiles import ReadOptions
from topostack.sources.tables import SCHEMAS
from topostack.storage import sql_catalog
from topostack.storage.scratch import ResumableRun
from topostack.storage.warehouse import Warehouse

_REQUIRED_ARGS = {
    Mode.LIST_SOURCES: ("store", "specs"),
    Mode.LAYOUT_ONLY: ("warehouse",),
    Mode.VIEWS_ONLY: ("warehouse", "sheet"),
    Mode.FULL: ("warehouse", "store", "specs"),
    Mode.FOLDER: ("warehouse", "folder", "dataset"),
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="topostack", description="Build the topographic map."
    )
    add = parser.add_argument
    add(
        "mode",
        type=Mode,
        choices=list(Mode),
        help="a dry run, one step alone, or a whole build",
    )
    add("--warehouse", help="folder of the published datasets")
    add(
        "--store",
        help="folder with a subfolder per container, or a .parquet table of objects",
    )
    add("--folder", help="plain folder of shapefiles to import as one dataset")
    add("--specs", help="source specs as .json lines or .parquet")
    add("--renames", help="full column names as .csv or .parquet")
    add(
        "--sheet",
        help="view definitions as .csv or .parquet; without them no views are built",
    )
    add(
        "--workbook",
        default=sheet.DEFAULT_WORKBOOK,
        help="which workbook of a .parquet sheet",
    )
    add("--environment", default=specs.DEFAULT_ENVIRONMENT, help="whose specs to use")
    add("--dataset", help="work on this dataset only")
    add(
        "--conform",
        action="store_true",
        help="accept short and unknown attributes in the sheet",
    )
    add(
        "--code-pages",
        action="store_true",
        help="follow any code page that the store declares",
    )
    add(
        "--z-and-m",
        action="store_true",
        help="accept the store's shapes with heights or measures",
    )
    add(
        "--progress",
        help="folder for progress; give the same one again to resume a build",
    )
    add(
        "--register",
        action="store_true",
        help="publish the result to the Spark SQL catalog too",
    )
    add(
        "--show",
        type=int,
        default=500,
        metavar="N",
        help="lines to print of each report",
    )
    args = parser.parse_args(argv)
    required = _REQUIRED_ARGS[args.mode]
    if args.mode in (Mode.FULL, Mode.FOLDER) and args.dataset in (None, DETAIL_DATASET):
        required += ("renames",)
    if missing := [f"--{name}" for name in required if not getattr(args, name)]:
        parser.error(f"mode {args.mode} needs {' and '.join(missing)}")
    return args


def _read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    file_format = next(
        (name for name in ("csv", "json") if path.endswith(f".{name}")), "parquet"
    )
    return spark.read.load(
        path, file_format, SCHEMAS[table], header=True, mode="FAILFAST"
    )


def _create_build(spark: SparkSession, args: argparse.Namespace) -> Build:
    read_options = ReadOptions(args.code_pages, args.z_and_m)
    inputs = {"conform": args.conform, "reading": read_options, "folder": args.folder}
    if args.store and args.store.rstrip("/").endswith(".parquet"):
        inputs["store"] = _read_input(spark, args.store, "store_objects")
    elif args.store:
        inputs["store"] = store.read_folder_store(spark, args.store)
    if args.specs:
        specs_df = _read_input(spark, args.specs, "source_specs")
        inputs["specs"] = specs.collect_specs(specs_df, environment=args.environment)
    if args.renames:
        inputs["renames"] = specs.collect_renames(
            _read_input(spark, args.renames, "field_renames")
        )
    if args.sheet and args.sheet.endswith(".csv"):
        inputs["sheet"] = sheet.read_workbook_csv(spark, args.sheet)
    elif args.sheet:
        workbooks_df = _read_input(spark, args.sheet, "view_sheet")
        inputs["sheet"] = workbooks_df.filter(workbooks_df.workbook == args.workbook)
    return Build(Warehouse(spark, args.warehouse) if args.warehouse else None, **inputs)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a build and print its reports. Return 1 if a delivery or the workbook was rejected."""
    build = _create_build(spark, args)
    resumable_run = ResumableRun(spark, args.progress) if args.progress else None
    result = build.run(args.mode, args.dataset, resumable_run)
    if args.register and build.warehouse:
        sql_catalog.register(build.warehouse)
    for report_df in (result.counts, result.report):
        if report_df is not None:
            display_df = report_df.drop("columns", "column_names", "lookup_columns")
            display_df.orderBy(display_df.columns).show(args.show, truncate=False)
    return 1 if result.problems else 0


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return run(build_session(), args)
