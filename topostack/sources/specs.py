"""Import configuration: dataset source locations and column rename mappings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from topostack.frames import collect_bounded, create_bounded_df
from topostack.sources.tables import SCHEMAS, read_table

DEFAULT_ENVIRONMENT = "acceptatie"


@dataclass(frozen=True)
class SourceSpec:
    """Defines which store objects make up a dataset's delivery in one environment.

    An object is selected if it is in ``container`` and its name starts with ``source_path``,
    contains one of ``filters`` and ends with ``suffix``. With ``is_zips``, the selected objects
    are ZIP archives of shapefiles; otherwise they are standalone files.
    """

    spec_name: str
    environment: str
    dataset: str
    run_order: int
    container: str
    source_path: str
    filters: Sequence[str]
    suffix: str
    is_zips: bool


def collect_specs(rows: DataFrame, **wanted: object) -> list[SourceSpec]:
    """Collect the specs whose fields match the ``wanted`` values, sorted by run order."""
    specs = [
        SourceSpec(**row.asDict()) for row in collect_bounded(rows, "source specs")
    ]
    matching_specs = [
        spec for spec in specs if all(getattr(spec, k) == v for k, v in wanted.items())
    ]
    return sorted(matching_specs, key=lambda spec: (spec.run_order, spec.spec_name))


def specs_frame(spark: SparkSession, specs: Sequence[SourceSpec]) -> DataFrame:
    return create_bounded_df(spark, map(astuple, specs), SCHEMAS["source_specs"])


def collect_renames(rows: DataFrame) -> dict[str, str]:
    """Map column names truncated by the shapefile format to their full names."""
    return {
        row.short_name: row.full_name for row in collect_bounded(rows, "field renames")
    }


def read_specs(
    spark: SparkSession, data_dir: str, **wanted: object
) -> list[SourceSpec]:
    return collect_specs(read_table(spark, data_dir, "source_specs"), **wanted)


def read_renames(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return collect_renames(read_table(spark, data_dir, "field_renames"))
