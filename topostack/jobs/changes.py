"""Jobs that process the feature change feed and the registered version history."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from topostack.functions.geometry import (
    with_geometry_stats,
    outline,
    promoted,
    geometry_type_name,
)
from topostack.jobs.inputs import load_current_families
from topostack.model import DETAIL_DATASET, GEOMETRY, LEVEL, OBJECT_KEY, SRID
from topostack.operators import changes, registration
from topostack.plans import views
from topostack.sources.tables import read_table
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)
from topostack.storage.warehouse import Warehouse

START_OF_2020 = datetime(2020, 1, 1, tzinfo=UTC)


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_changes")


def _latest(spark: SparkSession, data_dir: str) -> MaterializedFrame:
    return materialize(
        changes.with_promoted_geometry(
            changes.latest_changes(_read_change_feed(spark, data_dir))
        )
    )


def promote_to_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each change's geometry to storage format: little-endian multi-type WKB with SRID."""
    geometries_df = (
        _read_change_feed(spark, data_dir).select("change_id", GEOMETRY).distinct()
    )
    promoted_df = geometries_df.select(
        "change_id",
        outline(GEOMETRY).wkb_type.alias("wkb_type"),
        promoted(GEOMETRY).alias("multi"),
    )
    return promoted_df.select(
        "change_id",
        geometry_type_name("wkb_type").alias("source_type"),
        F.hex("multi").alias("wkb_hex"),
        when(col("multi").isNotNull(), SRID).alias("srid"),
    )


def upsert_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the large-scale layers, write the result and quarantine invalid rows."""
    write_scratch_table(
        _read_change_feed(spark, data_dir).filter(~changes.is_valid()).distinct(),
        "invalid-changes",
    )
    features_df = read_table(spark, data_dir, "detail_features")
    merged = write_scratch_table(
        changes.apply_changes(features_df, _latest(spark, data_dir)), "merged"
    )
    return with_geometry_stats(merged.rows).select(
        "feature_id",
        *OBJECT_KEY,
        "bronhouder",
        col(LEVEL).alias("lvl"),
        "bgt_status",
        F.hex(GEOMETRY).alias("wkb_hex"),
        "change_id",
    )


def refresh_changed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the level views, apply the changes, and refresh only the affected views."""
    layers, families = load_current_families(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    views.publish_views(warehouse, views.write_views(layers, families, warehouse))
    before_df = warehouse.summary().selectExpr(
        "name AS view_name", "n_rows AS rows_before"
    )

    latest_changes = _latest(spark, data_dir)
    dataset = lit(DETAIL_DATASET)
    states_df = changes.get_before_and_after_states(layers.rows, latest_changes)
    affected_views = views.touched_views(
        states_df.withColumns({"dataset": dataset, "lvl": col(LEVEL)}), families
    )
    merged = write_scratch_table(
        changes.apply_changes(layers.rows, latest_changes), "merged"
    )
    updated_df = merged.rows.withColumn("dataset", dataset)
    views.refresh_views(
        replace(layers, rows=updated_df), families, affected_views, warehouse
    )
    after_df = warehouse.summary().selectExpr(
        "name AS view_name", "n_rows AS rows_after", "n_vertices AS vertices_after"
    )
    return before_df.join(after_df, "view_name", "full")


def stale_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the map tiles to re-render, at both the old and new locations of changed objects."""
    latest_changes = materialize(
        changes.latest_changes(_read_change_feed(spark, data_dir))
    )
    return changes.find_stale_tiles(
        read_table(spark, data_dir, "detail_features"), latest_changes
    )


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed as a history table and return each version's validity period."""
    return write_scratch_table(
        changes.history(_read_change_feed(spark, data_dir)), "history"
    ).rows.select(
        "change_id",
        *OBJECT_KEY,
        "version_no",
        "valid_from",
        "valid_to",
        col(LEVEL).alias("lvl"),
        "ended_by_delete",
    )


def map_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = START_OF_2020
) -> DataFrame:
    """Return a point-in-time snapshot of the large-scale map, one registered version per object."""
    required_columns = [
        "tijdstipregistratie",
        "eindregistratie",
        "objecteindtijd",
        LEVEL,
        GEOMETRY,
    ]
    features_df = read_table(spark, data_dir, "detail_features").select(
        "feature_id", *OBJECT_KEY, *required_columns
    )
    return with_geometry_stats(registration.as_of(features_df, timestamp)).select(
        "feature_id",
        *OBJECT_KEY,
        col(LEVEL).alias("lvl"),
        "registered_at",
        F.hex(GEOMETRY).alias("wkb_hex"),
    )


def check_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered versions that leave a gap, overlap the next version or were never closed."""
    return registration.find_version_chain_breaks(
        read_table(spark, data_dir, "detail_features")
    )
