"""Data quality checks for individual features and the completeness of loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    min_by,
    size,
    when,
)

from topostack.functions.crs import envelope_in_range
from topostack.functions.geometry import (
    with_geometry_stats,
    flaws,
    measures,
    filter_by_geometry_kind,
)
from topostack.model import FEATURE_KEY, GEOMETRY, LEVEL, POLYGON

# Maximum relative difference between the stated and the measured area.
AREA_TOLERANCE = 0.01


def find_geometry_problems(features: DataFrame) -> DataFrame:
    """Return one row per feature and failed geometry check."""
    checks = {
        "no_geometry": col("kind").isNull(),
        "out_of_range": ~envelope_in_range(),
        "repeated_vertex": col("repeats_vertex"),
        "tangled": col("tangled"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return with_geometry_stats(features, flaws).select(
        "dataset", "feature_id", explode(problems).alias("problem"), "layer"
    )


def find_area_mismatches(features: DataFrame) -> DataFrame:
    """Return the polygons whose ``area`` attribute is null or differs from the measured area."""
    stated, measured = col("area"), col("area_m2")
    problem = (
        when(stated.isNull(), "missing")
        .when(stated < measured, "too_small")
        .otherwise("too_large")
    )
    return (
        filter_by_geometry_kind(features, POLYGON, measures)
        .filter(
            stated.isNull()
            | (F.abs(stated - measured) > AREA_TOLERANCE * F.abs(measured))
        )
        .select(
            "feature_id",
            "dataset",
            "layer",
            stated.alias("stated_area"),
            measured.alias("measured_area"),
            problem.alias("problem"),
        )
    )


def without_copies(features: DataFrame) -> DataFrame:
    """Deduplicate rows differing only in their keys; keep the lowest id and add ``n_copies``."""
    content_cols = [
        name
        for name in features.columns
        if name not in ("feature_id", FEATURE_KEY, "n_copies")
    ]
    return (
        with_geometry_stats(features)
        .groupBy(content_cols)
        .agg(
            F.min("feature_id").alias("feature_id"),
            min_by(FEATURE_KEY, "feature_id").alias(FEATURE_KEY),
            count("*").alias("n_copies"),
        )
        .select(*features.drop("n_copies").columns, "n_copies")
    )


def count_table_rows(
    features: DataFrame, catalog: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Count each loaded table's total rows and the rows that no defined view renders."""
    table_key = ["dataset", "layer"]
    no_geometry = col("kind").isNull()
    counts = (
        with_geometry_stats(features.select(*table_key, LEVEL, GEOMETRY))
        .groupBy(table_key)
        .agg(
            count("*").alias("n_rows"),
            count_if(no_geometry).alias("n_without_geometry"),
            count_if(no_geometry | col(LEVEL).isNull()).alias("n_incomplete"),
        )
    )
    family_counts = definitions.groupBy(table_key).agg(
        size(collect_set("family")).cast("long").alias("n_families")
    )
    n_undrawn = expr("IF(n_families = 0, n_rows, n_incomplete) AS n_undrawn")
    return (
        catalog.select(table_key)
        .distinct()
        .join(counts, table_key, "left")
        .join(family_counts, table_key, "left")
        .fillna(0)
        .select(*table_key, "n_rows", "n_without_geometry", "n_families", n_undrawn)
    )
