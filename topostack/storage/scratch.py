"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from topostack.functions.names import quoted
from topostack.session import qualify_path, new_scratch_folder, scratch_root
from topostack.storage import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its size and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]

    @property
    def n_rows(self) -> int:
        return self.totals["n_rows"]

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size, which the compressed size on disk would understate."""
        return self.totals["n_bytes"]

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> MaterializedFrame:
        """Apply a filter or projection, keeping the existing size metrics as upper bounds."""
        return replace(self, rows=transform(self.rows))

    def part(self, condition: Column, n_rows: int) -> MaterializedFrame:
        """Filter to the ``n_rows`` matching rows; the size estimate assumes uniform row width."""
        n_bytes = self.n_bytes * n_rows // max(self.n_rows, 1)
        return MaterializedFrame(
            self.rows.filter(condition), {"n_rows": n_rows, "n_bytes": n_bytes}
        )


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size within a row, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({expr}), 0)"
        case StructType(fields=fields):
            return " + ".join(
                _estimate_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                for f in fields
            )
        case ArrayType(elementType=element_type):
            return f"8L + greatest(size({expr}), 0) * ({_estimate_size_sql(f'get({expr}, 0)', element_type)})"
    return "8L"


def _observe_metrics(
    rows: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    row_size_sql = " + ".join(
        _estimate_size_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    totals = {
        "n_rows": F.expr("count(*)"),
        "n_bytes": F.expr(f"coalesce(sum({row_size_sql}), 0)"),
    } | totals
    observation = Observation()
    return (
        rows.observe(observation, *(totals[name].alias(name) for name in totals)),
        observation,
    )


def materialize(rows: DataFrame, **totals: Column) -> MaterializedFrame:
    """Write a DataFrame to a reliable checkpoint, collecting metrics in the same pass."""
    scratch_root(rows.sparkSession)
    observed_df, observation = _observe_metrics(rows, totals)
    return MaterializedFrame(observed_df.checkpoint(), observation.get)


def write_table(rows: DataFrame, folder: str, **totals: Column) -> dict:
    """Write rows as Parquet to a new folder and return JSON metadata for :func:`open_table`."""
    observed_df, observation = _observe_metrics(rows, totals)
    observed_df.write.parquet(folder, compression="zstd")
    return {"folder": folder, "schema": rows.schema.toDDL(), "totals": observation.get}


def open_table(spark: SparkSession, *tables: dict) -> MaterializedFrame:
    """Read one or more tables with the same schema as a single frame, summing their metrics."""
    df = spark.read.schema(tables[0]["schema"]).parquet(
        *(table["folder"] for table in tables)
    )
    totals = {
        name: sum(table["totals"][name] for table in tables)
        for name in tables[0]["totals"]
    }
    return MaterializedFrame(df, totals)


def write_scratch_table(rows: DataFrame, name: str) -> MaterializedFrame:
    """Write rows to a scratch Parquet table, log its location, and read it back."""
    metadata = write_table(rows, new_scratch_folder(rows.sparkSession, name))
    log.info("wrote %d rows to %s", metadata["totals"]["n_rows"], metadata["folder"])
    return open_table(rows.sparkSession, metadata)


class ResumableRun:
    """A sequence of named steps whose progress is persisted to a folder.

    Reusing an earlier run's folder skips its completed steps. Each attempt at a step writes to
    a separate folder, so partial output from a failed attempt is never read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            qualify_path(spark, folder) if folder else new_scratch_folder(spark, "run")
        )

    def _marker(self, name: str) -> str:
        return files.join(self.folder, "finished", f"{name}.json")

    def finished(self, name: str) -> bool:
        return files.exists(self._marker(name))

    def finish(self, name: str, result: Any = None) -> None:
        files.write_json(self._marker(name), result)

    def step(self, name: str, func: Callable[[str], Any]) -> Any:
        """Call ``func`` with a new folder unless the step is complete; return its JSON result."""
        if not self.finished(name):
            self.finish(name, func(files.join(self.folder, files.unique_name(name))))
        return files.read_json(self._marker(name))

    def table(
        self, name: str, build_df: Callable[[], DataFrame], **totals: Column
    ) -> MaterializedFrame:
        """Write a table as a resumable step and read it back."""
        metadata = self.step(
            name, lambda folder: write_table(build_df(), folder, **totals)
        )
        return open_table(self.spark, metadata)
