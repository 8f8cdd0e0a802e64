"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topostack.model import DETAIL_DATASET, TABLE, VIEW, Relation
from topostack.operators.level_views import ViewFamily
from topostack.plans.families import valid_families
from topostack.plans.layout import adopt_layers
from topostack.plans.views import write_views
from topostack.session import run_concurrently
from topostack.sources.delivery import Delivery
from topostack.sources.layers import StackedLayers, build_stacked_layers
from topostack.sources.sheet import read_workbook
from topostack.sources.specs import DEFAULT_ENVIRONMENT, read_specs
from topostack.sources.tables import read_all_features, detail_features, read_table
from topostack.storage.warehouse import Warehouse

# Specs for the large-scale delivery pending import and for its previous version.
DEFAULT_DETAIL_SPEC = f"{DEFAULT_ENVIRONMENT}/{DETAIL_DATASET}"
PUBLISHED_DETAIL_SPEC = f"productie/{DETAIL_DATASET}"


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def open_delivery(
    spark: SparkSession, data_dir: str, headers_only: bool = False, **wanted: object
) -> Delivery:
    """Open the delivery for the specs whose fields match the ``wanted`` values."""
    specs = read_specs(spark, data_dir, **wanted)
    return Delivery.open(read_store(spark, data_dir), specs, headers_only=headers_only)


def load_current_families(
    spark: SparkSession, data_dir: str
) -> tuple[StackedLayers, list[ViewFamily]]:
    """Load the large-scale layers and the view families the current workbook defines on them."""
    layers = build_stacked_layers(detail_features(spark, data_dir), data_dir)
    return layers, valid_families(read_workbook(spark, data_dir), layers)


def publish_test_warehouse(
    spark: SparkSession, data_dir: str, with_views: bool = True
) -> Warehouse:
    """Publish all loaded tables, and optionally the current workbook's views, to a new warehouse.

    The relations are published as is, without layout optimization.
    """
    layers = build_stacked_layers(read_all_features(spark, data_dir), data_dir)
    warehouse = Warehouse.in_scratch(spark)

    def write_relations(kind: str) -> list[Relation]:
        if kind == TABLE:
            return adopt_layers(layers, warehouse, layout=None)
        families = (
            valid_families(read_workbook(spark, data_dir), layers) if with_views else []
        )
        return write_views(layers, families, warehouse, layout=None)

    tables, views = run_concurrently(spark, write_relations, [TABLE, VIEW])
    for dataset in {table.dataset for table in tables}:
        warehouse.publish(dataset, [r for r in tables + views if r.dataset == dataset])
    return warehouse
