"""Exact counts per time window over the change feed and the request log.

Streaming aggregations do not support exact distinct counts. Each row is therefore unpivoted into
facts, such as one for the request and one for the client in that window, which are deduplicated
and then counted. State is keyed by fact, so a hot window is distributed across all tasks.
There is no watermark, because late rows must not be dropped. Deduplication state therefore never
expires, and is stored on disk in RocksDB rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from topostack.functions.values import to_utc_date
from topostack.model import OBJECT_ID
from topostack.operators.changes import CHANGE_TYPES, is_valid
from topostack.operators.lookups import filter_map_requests
from topostack.streaming.inbox import StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
DEMAND_WINDOW = "1 hour"
DEMAND_SLIDE = "15 minutes"

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _WindowAggregateSink(StreamJob):
    """Store the output of a streaming aggregation whose totals never decrease."""

    key: tuple[str, ...]
    schema: str
    settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = self.table("totals", self.schema, self._newest)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch_df, batch_id)

    def totals(self) -> DataFrame:
        return self._totals.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.max(name).alias(name) for name in df.drop(*self.key).columns)
        )


class DailyChanges(_WindowAggregateSink):
    """Count changes by type, distinct objects and late arrivals per UTC change date and layer."""

    key = ("change_date", "layer")
    schema = """change_date DATE, layer STRING, n_inserts BIGINT, n_updates BIGINT,
                n_deletes BIGINT, n_objects BIGINT, n_late BIGINT"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unpivot_expr = expr(
            f"""stack(2,
            change_id, change_type, received_at > changed_at + {LATE_ARRIVAL_THRESHOLD}, NULL,
            NULL, NULL, NULL, {OBJECT_ID}) AS (change_id, change_type, is_late, object_id)"""
        )
        counts_by_type = [
            count_if(col("change_type") == name).alias(f"n_{name}s")
            for name in CHANGE_TYPES
        ]
        return (
            stream_df.filter(is_valid())
            .select(
                to_utc_date("changed_at").alias("change_date"), "layer", unpivot_expr
            )
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(
                *counts_by_type,
                count("object_id").alias("n_objects"),
                count_if("is_late").alias("n_late"),
            )
        )


class ViewDemand(_WindowAggregateSink):
    """Track requests, distinct clients and maximum bounding box width per sliding window and view."""

    key = ("window_start", "view_name")
    schema = """window_start TIMESTAMP, view_name STRING, n_requests BIGINT, n_clients BIGINT,
                max_width_m DOUBLE"""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        unpivot_expr = expr("""stack(2,
            request_id, xmax - xmin, NULL,
            NULL, NULL, client_id) AS (request_id, width, client_id)""")
        return (
            filter_map_requests(stream_df)
            .withColumn("window", window("requested_at", DEMAND_WINDOW, DEMAND_SLIDE))
            .select(
                col("window.start").alias("window_start"), "view_name", unpivot_expr
            )
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(
                count("request_id").alias("n_requests"),
                count("client_id").alias("n_clients"),
                F.max("width").alias("max_width_m"),
            )
        )
