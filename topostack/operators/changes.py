"""Change data capture: apply the change feed to features and derive stale tiles and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, max_by, struct, when

from topostack.functions.geometry import with_geometry_stats, promoted
from topostack.functions.grid import (
    TILE_RANGE_COLUMNS,
    explode_tiles,
    tile_range_columns,
)
from topostack.model import GEOMETRY, LEVEL, OBJECT_ID, OBJECT_KEY
from topostack.operators.joins import skew_aware_join
from topostack.operators.ordering import OrderedGroups
from topostack.storage.scratch import MaterializedFrame

DELETE = "delete"
CHANGE_TYPES = ("insert", "update", DELETE)

# The columns set by an upsert, and the sort key for an object's changes.
UPSERT_COLUMNS = ("bronhouder", LEVEL, "bgt_status", GEOMETRY)
CHANGE_ORDER = ("changed_at", "change_id")


def is_valid() -> Column:
    """Check that a change has a known type, a timestamp and a complete object key."""
    required_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in ("change_type", "changed_at", *OBJECT_KEY)
    )
    return expr(required_not_null) & col("change_type").isin(*CHANGE_TYPES)


def is_delete() -> Column:
    return col("change_type") == DELETE


def latest_changes(
    changes: DataFrame, values: tuple[str, ...] = UPSERT_COLUMNS
) -> DataFrame:
    """Return the latest valid change per object by event time, regardless of arrival order."""
    change = struct(*CHANGE_ORDER, "change_type", *values)
    return (
        changes.filter(is_valid())
        .groupBy(*OBJECT_KEY)
        .agg(max_by(change, struct(*CHANGE_ORDER)).alias("latest"))
        .select(*OBJECT_KEY, "latest.*")
    )


def with_promoted_geometry(changes: DataFrame) -> DataFrame:
    return changes.withColumn(GEOMETRY, promoted(GEOMETRY))


def get_changed_features(features: DataFrame, latest: MaterializedFrame) -> DataFrame:
    """Return the pre-change features of changed objects, with the change's ``changed_at``."""
    change_times = latest.narrowed(lambda df: df.select(*OBJECT_KEY, "changed_at"))
    return skew_aware_join(features, change_times, OBJECT_KEY, spread_by=["feature_id"])


def apply_changes(features: DataFrame, latest: MaterializedFrame) -> DataFrame:
    """Merge each object's latest change into the features and record its ``change_id``.

    A delete removes all of the object's rows. An insert or update is an upsert: it updates all
    matching rows or, if there are none, inserts one row with nulls in the remaining columns.
    """
    if "change_id" not in features.columns:
        features = features.withColumn("change_id", lit(None).cast("long"))
    update_columns = (*UPSERT_COLUMNS, "change_id")
    change = col("_change")
    change_struct = struct("change_type", *update_columns).alias("_change")
    keyed_changes = latest.narrowed(lambda df: df.select(*OBJECT_KEY, change_struct))
    update_exprs = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in update_columns
    }
    retained = (
        skew_aware_join(
            features, keyed_changes, OBJECT_KEY, "left", spread_by=["feature_id"]
        )
        .filter(~change.change_type.eqNullSafe(DELETE))
        .withColumns(update_exprs)
        .select(features.columns)
    )
    matched_keys = get_changed_features(features, latest).select(*OBJECT_KEY).distinct()
    inserts = latest.rows.filter(~is_delete()).join(
        matched_keys, list(OBJECT_KEY), "left_anti"
    )
    return retained.unionByName(
        inserts.select(*OBJECT_KEY, *update_columns), allowMissingColumns=True
    )


def get_before_and_after_states(
    features: DataFrame, latest: MaterializedFrame
) -> DataFrame:
    """Return the old and new level and geometry of changed objects, with ``changed_at``."""
    columns = [*OBJECT_KEY, "changed_at", LEVEL, GEOMETRY]
    upserts = latest.rows.filter(~is_delete())
    return (
        get_changed_features(features, latest)
        .select(columns)
        .union(upserts.select(columns))
    )


def find_stale_tiles(
    features: DataFrame, latest: MaterializedFrame, tile_size: int = 250
) -> DataFrame:
    """Find the tiles to re-render per layer, from the old and new extents of changed objects."""
    tile_ranges = (
        with_geometry_stats(get_before_and_after_states(features, latest))
        .dropna(subset=["kind"])
        .withColumns(tile_range_columns(tile_size))
        .select(*OBJECT_KEY, "changed_at", *TILE_RANGE_COLUMNS)
        .distinct()
    )
    return (
        explode_tiles(tile_ranges, spread_by=OBJECT_KEY)
        .groupBy("layer", "tile_x", "tile_y")
        .agg(
            count_distinct(OBJECT_ID).alias("n_objects"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )


def history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per object version, with its values and validity period.

    Versions superseded at their own start time have zero duration and are dropped.
    """
    valid_changes = changes.filter(is_valid()).select(
        *OBJECT_KEY, *CHANGE_ORDER, "change_type", *UPSERT_COLUMNS
    )
    versions = (
        OrderedGroups.of(valid_changes.distinct(), OBJECT_KEY, CHANGE_ORDER)
        .with_next("next", "changed_at", "change_type")
        .filter(~is_delete() & ~col("next.changed_at").eqNullSafe(col("changed_at")))
        .with_row_number("version_no")
    )
    return with_promoted_geometry(versions.rows).select(
        "change_id",
        *OBJECT_KEY,
        col("version_no").cast("int"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.change_type").eqNullSafe(DELETE).alias("ended_by_delete"),
        *UPSERT_COLUMNS,
    )
