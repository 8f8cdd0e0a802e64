"""Streaming jobs over the change feed that handle late and duplicate rows without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from topostack.model import GEOMETRY, LEVEL, OBJECT_ID, OBJECT_KEY
from topostack.operators import changes
from topostack.session import run_concurrently
from topostack.sources.tables import SCHEMAS
from topostack.storage.scratch import materialize
from topostack.streaming.inbox import StreamJob

_CHANGE_SCHEMA = f"layer STRING, {OBJECT_ID} STRING, changed_at TIMESTAMP, change_id BIGINT, change_type STRING"


class LatestState(StreamJob):
    """Maintain the latest state of each changed object.

    Deletes are retained as tombstones, so an older, late-arriving change cannot restore a
    deleted object.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{_CHANGE_SCHEMA}, bronhouder STRING, {LEVEL} INT, bgt_status STRING, {GEOMETRY} BINARY"
        self.latest = self.table("latest", schema, changes.latest_changes)
        self.invalid = self.table(
            "invalid", SCHEMAS["feature_changes"], lambda rows: rows.distinct()
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = {
            self.latest: changes.with_promoted_geometry(
                changes.latest_changes(batch_df)
            ),
            self.invalid: batch_df.filter(~changes.is_valid()).distinct(),
        }
        run_concurrently(
            batch_df.sparkSession,
            lambda table: table.merge(updates[table], batch_id),
            updates,
        )

    def objects(self) -> DataFrame:
        """Return the latest values of each object, excluding deleted objects."""
        return self.latest.read().filter(~changes.is_delete()).drop("change_type")


class LevelCounts(StreamJob):
    """Maintain object counts per layer and height level, initialized from the loaded features.

    Updates are incremental: for each changed object, a micro-batch retracts the contribution of
    its previous latest change and adds that of the new one.
    """

    _COUNTS = ("n_start", "n_entered", "n_left")

    def __init__(self, features_df: DataFrame, folder: str):
        super().__init__(features_df.sparkSession, folder)
        level_schema = "layer STRING, lvl INT"
        self.places = self.table(
            "places", f"{level_schema}, {OBJECT_ID} STRING", _identity, OBJECT_KEY
        )
        self.start_counts = self.table(
            "start", f"{level_schema}, n_start BIGINT", _identity
        )
        self.latest = self.table(
            "latest", f"{_CHANGE_SCHEMA}, {LEVEL} INT", _get_latest_levels, OBJECT_KEY
        )
        self.moves = self.table(
            "moves",
            f"{level_schema}, n_entered BIGINT, n_left BIGINT",
            _sum_level_deltas,
        )
        if not self.start_counts.has_merged(0):
            initial_levels_df = (
                features_df.select(*OBJECT_KEY, col(LEVEL).alias("lvl"))
                .dropna()
                .distinct()
            )
            self.places.merge(initial_levels_df, 0)
            initial_counts_df = (
                self.places.read()
                .groupBy("layer", "lvl")
                .agg(count("*").alias("n_start"))
            )
            self.start_counts.merge(initial_counts_df, 0)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(_get_latest_levels(batch_df))
        previous_df = self.latest.look_up(incoming)
        updated_df = _get_latest_levels(previous_df.unionByName(incoming.rows))
        signed_changes_df = previous_df.selectExpr("*", "-1 AS sign").union(
            updated_df.selectExpr("*", "1 AS sign")
        )
        # Merge the counts first, so a retry of this batch still reads the previous latest changes.
        self.moves.merge(
            _compute_level_deltas(signed_changes_df, self.places.look_up(incoming)),
            batch_id,
        )
        self.latest.merge(incoming.rows, batch_id)

    def counts(self) -> DataFrame:
        """Return start, end, entry and exit counts per initially or currently non-empty layer and level."""
        return (
            self.start_counts.read()
            .join(self.moves.read(), ["layer", "lvl"], "full")
            .fillna(0, list(self._COUNTS))
            .withColumn("n_end", expr("n_start + n_entered - n_left"))
            .filter("n_start > 0 OR n_end > 0")
            .select("layer", "lvl", "n_start", "n_end", "n_entered", "n_left")
        )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _get_latest_levels(feed: DataFrame) -> DataFrame:
    return changes.latest_changes(feed, values=(LEVEL,))


def _sum_level_deltas(moves: DataFrame) -> DataFrame:
    return moves.groupBy("layer", "lvl").agg(
        *(F.sum(name).alias(name) for name in ("n_entered", "n_left"))
    )


def _compute_level_deltas(
    signed_changes_df: DataFrame, initial_levels_df: DataFrame
) -> DataFrame:
    """Compute count deltas per layer and level, weighted by ``sign``. An object enters its new
    level unless it started there, and leaves every other level that it started at."""
    new_levels_df = signed_changes_df.withColumn(
        "new_lvl", when(~changes.is_delete(), col(LEVEL))
    )
    entries_df = new_levels_df.selectExpr(
        "layer", "new_lvl AS lvl", "sign AS n_entered", "0 AS n_left"
    )
    adjustments_df = new_levels_df.join(initial_levels_df, list(OBJECT_KEY)).selectExpr(
        "layer",
        "lvl",
        "IF(lvl = new_lvl, -sign, 0) AS n_entered",
        "IF(lvl = new_lvl, 0, sign) AS n_left",
    )
    return _sum_level_deltas(entries_df.dropna().unionByName(adjustments_df))
