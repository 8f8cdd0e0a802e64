"""Object version history: point-in-time snapshots and version chain validation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from topostack.functions.values import parse_timestamp
from topostack.model import OBJECT_ID, OBJECT_KEY
from topostack.operators.ordering import OrderedGroups


def as_of(features: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each object's latest registered version valid at ``timestamp``, with ``registered_at``.

    Rows without an object id cannot be versions of each other, so all valid ones are kept.
    """
    start = parse_timestamp("tijdstipregistratie")
    end = parse_timestamp("eindregistratie")
    is_expired = (end <= timestamp) | (
        col("objecteindtijd") <= timestamp.astimezone(UTC).date()
    )
    active = features.withColumn("registered_at", start).filter(
        (col("registered_at") <= timestamp) & ~is_expired.eqNullSafe(True)
    )
    fallback_key = when(col(OBJECT_ID).isNull(), col("feature_id"))
    latest_row = max_by(struct(*active.columns), struct("registered_at", "feature_id"))
    return (
        active.groupBy(*OBJECT_KEY, fallback_key)
        .agg(latest_row.alias("row"))
        .select("row.*")
    )


def find_version_chain_breaks(features: DataFrame) -> DataFrame:
    """Return the versions whose end time differs from the start of the object's next version."""
    start = parse_timestamp("tijdstipregistratie")
    end = parse_timestamp("eindregistratie")
    versions = (
        features.select(*OBJECT_KEY, start.alias("started_at"), end.alias("ended_at"))
        .dropna(subset=[OBJECT_ID, "started_at"])
        .distinct()
        .withColumn("is_open", col("ended_at").isNull())
    )
    ordered = (
        OrderedGroups.of(versions, OBJECT_KEY, ["started_at", "is_open", "ended_at"])
        .with_row_number("version_no")
        .with_next("next", "started_at")
    )
    problem_sql = """CASE WHEN is_open THEN 'not_closed'
                      WHEN ended_at < next.started_at THEN 'gap' ELSE 'overlap' END"""
    breaks = ordered.rows.filter(
        "next IS NOT NULL AND (is_open OR ended_at != next.started_at)"
    )
    return breaks.selectExpr(
        *OBJECT_KEY,
        "int(version_no) AS version_no",
        "started_at",
        "ended_at",
        "next.started_at AS next_started_at",
        f"{problem_sql} AS problem",
    )
