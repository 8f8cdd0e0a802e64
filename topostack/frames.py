"""DataFrame helpers for moving configuration in and out of Spark and running Python in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topostack.limits import MIB
from topostack.session import ship_package

MAX_CONTROL_ROWS = 200_000

# A task emits a record batch as soon as its buffer reaches either limit.
BATCH_ROWS = 10_000
BATCH_BYTES = 32 * MIB


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect configuration or schema rows, raising if they exceed :data:`MAX_CONTROL_ROWS`."""
    rows = df.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"more than {MAX_CONTROL_ROWS} {description}")
    return rows


def create_bounded_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a size-checked DataFrame of configuration or catalog rows, safe to broadcast."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if len(records) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"more than {MAX_CONTROL_ROWS} rows of {', '.join(struct.names)}"
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def arrow_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a function on Arrow arrays as a Spark UDF."""

    def decorator(kernel: Callable) -> Callable[..., Column]:
        @wraps(kernel)
        def wrapper(*columns: Column | str) -> Column:
            ship_package(SparkSession.active())
            # Mark as nondeterministic, or the optimizer copies the call into each filter on it.
            return F.arrow_udf(kernel, return_type).asNondeterministic()(*columns)

        return wrapper

    return decorator


def map_files(
    df: DataFrame,
    process_row: Callable[[dict], Iterable[dict]],
    schema: str,
    flush: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Run ``process_row`` on the executors for each row, which represents a file or folder.

    Results are emitted in batches of bounded size, however much one row yields. ``flush`` is
    called before each batch is emitted, to finish writing the files that its rows reference.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for result in (result for row in input_rows for result in process_row(row)):
            buffer.append(result)
            n_bytes += sum(
                len(value) for value in result.values() if isinstance(value, bytes)
            )
            if len(buffer) >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
                flush()
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            flush()
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, struct)
