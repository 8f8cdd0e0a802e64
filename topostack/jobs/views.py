"""Jobs that build level views over the loaded layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from topostack.frames import create_bounded_df
from topostack.jobs.inputs import load_current_families
from topostack.model import (
    DETAIL_DATASET,
    GEOMETRY,
    LEVEL,
    OBJECT_ID,
    TABLE,
    VIEW,
    Field,
    Relation,
    to_stored_fields,
    view_name,
)
from topostack.operators import level_views
from topostack.operators.definitions import sheet_dataset
from topostack.operators.level_views import UnionBranch, ViewFamily
from topostack.plans import views
from topostack.plans.families import InvalidWorkbook, conformed_rows
from topostack.sources.layers import StackedLayers, build_stacked_layers
from topostack.sources.sheet import read_workbook
from topostack.sources.specs import read_renames
from topostack.sources.tables import detail_features
from topostack.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Two view families that always exist. Each maps a layer to the string columns it contributes.
RAIL_BRANCHES = {
    "BGT_SPR_trein": (OBJECT_ID, "bgt_functie"),
    "BGT_SPR_tram": (OBJECT_ID, "bgt_functie"),
    "BGT_SPR_sneltram": (OBJECT_ID, "bgt_functie"),
}
BUILDING_BRANCHES = {
    "BGT_PND_pand": (OBJECT_ID, None, "identificatiebagpnd"),
    "BGT_OBW_opslagtank": (OBJECT_ID, "bgt_type", None),
    "BGT_OBW_overkapping": (OBJECT_ID, "bgt_type", None),
}


def _build_static_family(
    features_df: DataFrame,
    name: str,
    columns_by_layer: Mapping[str, Sequence[str | None]],
) -> tuple[StackedLayers, ViewFamily]:
    level_field = Field(LEVEL, "INT", LEVEL)
    branches = []
    for row_no, (layer, columns) in enumerate(columns_by_layer.items()):
        attributes = tuple(Field(c, "STRING", c) if c else None for c in columns)
        table = Relation(
            DETAIL_DATASET, TABLE, layer, (level_field, *filter(None, attributes))
        )
        branches.append(UnionBranch(row_no, table, attributes, level_field))
    column_names = [
        next(filter(None, candidates))
        for candidates in zip(*columns_by_layer.values(), strict=True)
    ]
    fields = to_stored_fields(
        [*((column, "STRING") for column in column_names), (GEOMETRY, "BINARY")]
    )
    layers = StackedLayers(features_df, [branch.table for branch in branches])
    return layers, ViewFamily(DETAIL_DATASET, name, fields, tuple(branches))


def rail_level_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train, tram and light-rail layers into one rail view per height level."""
    layers, family = _build_static_family(
        detail_features(spark, data_dir), "spoor_lijn", RAIL_BRANCHES
    )
    return level_views.build_view_rows(layers, [family]).select(
        "view_name",
        "lvl",
        *level_views.alias_attributes(family),
        F.hex(GEOMETRY).alias("wkb_hex"),
    )


def ground_level_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the building views for all levels, then read back only the ground-level view."""
    layers, family = _build_static_family(
        detail_features(spark, data_dir), "gebouw_vlak", BUILDING_BRANCHES
    )
    warehouse = Warehouse.in_scratch(spark)
    written_views = views.write_views(layers, [family], warehouse)
    views.publish_views(warehouse, written_views)
    empty_view = Relation(
        DETAIL_DATASET, VIEW, view_name(family.name, 0), family.fields
    )
    ground_level_df = warehouse.rows(
        next((view for view in written_views if view.lvl == 0), empty_view)
    )
    return ground_level_df.withColumn("wkb_hex", F.hex(GEOMETRY)).drop(GEOMETRY)


def level_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all level views, with each row's attributes concatenated as a string."""
    layers, families = load_current_families(spark, data_dir)
    attribute_values = array_join(
        level_views.attributes_as_strings(families).value, "|", ""
    )
    return level_views.build_view_rows(layers, families).select(
        "view_name",
        "lvl",
        attribute_values.alias("attribute_values"),
        F.hex(GEOMETRY).alias("wkb_hex"),
    )


def build_level_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one view per family and height level, then read back a summary of each."""
    layers, families = load_current_families(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    views.publish_views(warehouse, views.write_views(layers, families, warehouse))
    branch_counts_df = create_bounded_df(
        spark,
        [(family.dataset, family.name, len(family.branches)) for family in families],
        "dataset STRING, family STRING, n_branches INT",
    )
    return (
        warehouse.summary()
        .join(branch_counts_df, ["dataset", "family"])
        .select(
            "dataset",
            col("name").alias("view_name"),
            "family",
            "lvl",
            "n_branches",
            "n_rows",
            "n_vertices",
            array_join("columns", ",").alias("column_names"),
        )
    )


def rebuild_level_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views of three workbook versions in sequence and count the published rows after
    each. A valid version replaces all views; an invalid one leaves them unchanged."""
    layers = build_stacked_layers(detail_features(spark, data_dir), data_dir)
    warehouse = Warehouse.in_scratch(spark)
    column_by_workbook = {
        "current": "rows_first",
        "revised": "rows_second",
        "draft": "rows_third",
    }
    snapshots = []
    for workbook, column in column_by_workbook.items():
        try:
            views.build_views(
                read_workbook(spark, data_dir, workbook), layers, warehouse
            )
        except InvalidWorkbook as error:
            log.warning("%s", error)
        snapshots.append(
            warehouse.summary().selectExpr(
                "dataset", "name AS view_name", f"n_rows AS {column}"
            )
        )
    return reduce(
        lambda acc, df: acc.join(df, ["dataset", "view_name"], "full"), snapshots
    )


def reconcile_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows included in and excluded from the views, per union branch."""
    return level_views.reconcile_row_counts(*load_current_families(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the layers using the invalid draft workbook, correcting its errors where possible."""
    layers = build_stacked_layers(detail_features(spark, data_dir), data_dir)
    sheet_df = read_workbook(spark, data_dir, "draft").filter(
        sheet_dataset() == DETAIL_DATASET
    )
    conformed_df = conformed_rows(sheet_df, layers, read_renames(spark, data_dir))
    return conformed_df.withColumn("wkb_hex", F.hex(GEOMETRY)).drop(GEOMETRY)
