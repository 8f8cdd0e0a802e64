"""Summary statistics for loaded features: sizes, source holders, column profiles and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    get,
    grouping_id,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    unix_millis,
)

from topostack.functions.geometry import (
    header_matches_kind,
    with_geometry_stats,
    envelope_union_aggs,
    measures,
)
from topostack.functions.values import parse_timestamp, normalize_search_text
from topostack.model import GEOMETRY, LEVEL, OBJECT_ID, OBJECT_KEY, POLYGON
from topostack.operators.joins import skew_aware_join
from topostack.operators.ordering import OrderedGroups
from topostack.operators.spatial import compute_areas_per_tile
from topostack.operators.topology import SLIVER_AREA
from topostack.storage.scratch import materialize

# 2**14 registers estimate distinct counts with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def rollup_level_measures(features: DataFrame) -> DataFrame:
    """Sum feature count, area and length by layer and level, with subtotals and a grand total."""
    scope = get(
        lit(["layer_level", "layer", "level", "all"]), grouping_id().cast("int")
    )
    metric_cols = ["n_features", "area_m2", "length_m"]
    # Pre-aggregate so that the cube expands a few groups instead of every row.
    groups = (
        with_geometry_stats(
            features.select("layer", col(LEVEL).alias("lvl"), GEOMETRY), measures
        )
        .withColumn("n_features", lit(1))
        .groupBy("layer", "lvl")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols]
    subtotals = (
        groups.cube("layer", "lvl")
        .agg(scope.alias("scope"), *sums)
        .filter("scope != 'all'")
    )
    # Unlike a cube, a global aggregate returns a grand total even for empty input.
    grand_total = groups.agg(lit("all").alias("scope"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "scope", "layer", "lvl", *metric_cols
    )


def compute_land_cover(features: DataFrame, side: int = 250) -> DataFrame:
    """Compute the count and covered area of ground-level polygons per tile and layer."""
    ground_polygons = features.filter((col(LEVEL) == 0) & header_matches_kind(POLYGON))
    return (
        compute_areas_per_tile(ground_polygons, ["feature_id", "layer"], side)
        .filter(col("area_m2") > SLIVER_AREA)
        .groupBy("tile_x", "tile_y", "layer")
        .agg(count("*").alias("n_features"), F.sum("area_m2").alias("area_m2"))
    )


def summarize_source_holders(features: DataFrame) -> DataFrame:
    """Report counts, completeness and exact publication delay percentiles per source holder."""
    published = parse_timestamp("lv_publicatiedatum")
    registered = parse_timestamp("tijdstipregistratie")
    delay = floor((unix_millis(published) - unix_millis(registered)) / 1_000)
    # Wrap the holder in a struct to make it a null-safe join key.
    rows = features.withColumns({"holder": struct("bronhouder"), "delay": delay})
    is_incomplete = col(OBJECT_ID).isNull() | col(LEVEL).isNull() | col("kind").isNull()
    holder_counts = materialize(
        with_geometry_stats(rows)
        .groupBy("holder")
        .agg(
            count("*").alias("n_features"),
            count_distinct(*OBJECT_KEY).alias("n_objects"),
            count_if("inonderzoek").alias("n_under_review"),
            count_if(is_incomplete).alias("n_incomplete"),
            count("delay").alias("n_delays"),
        )
    )

    histogram = rows.groupBy("holder", "delay").count().dropna()
    ranked = OrderedGroups.of(histogram, ["holder"], ["delay"]).with_running_total(
        "rank", col("count")
    )
    percentiles = (
        skew_aware_join(ranked.rows, holder_counts, ["holder"], spread_by=["delay"])
        .groupBy("holder")
        .agg(
            expr("min(delay) FILTER (WHERE 2 * rank >= n_delays) AS median_delay_s"),
            expr("min(delay) FILTER (WHERE 10 * rank >= 9 * n_delays) AS p90_delay_s"),
        )
    )
    report = holder_counts.rows.join(percentiles, "holder", "left")
    return report.select("holder.*", *report.drop("holder", "n_delays").columns)


def profile_columns(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute null counts and approximate distinct counts per column of each loaded table."""
    profile_exprs = []
    for name in features.drop(GEOMETRY).columns:
        # HLL sketches ignore nulls and support only a few types, so hash the non-null values.
        sketch = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_HLL_REGISTER_BITS})"
        profile_exprs.append(f"""named_struct(
            'stored_as', '{name}', 'n_rows', count(*), 'n_null', count(*) - count({name}),
            'approx_distinct', hll_sketch_estimate({sketch}))""")
    column_stats = features.groupBy("dataset", "layer").agg(
        expr(f"inline(array({', '.join(profile_exprs)}))")
    )
    return (
        catalog.filter(col("data_type") != "BINARY")
        .join(column_stats, ["dataset", "layer", "stored_as"], "left")
        .select(
            "dataset", "layer", "column_name", "n_rows", "n_null", "approx_distinct"
        )
        .fillna(0)
    )


def estimate_size_percentiles(
    features: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of vertex count and envelope size per layer."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sizes = {
        "n_vertices": col("n_vertices"),
        "extent_m": expr("greatest(xmax - xmin, ymax - ymin)"),
    }
    estimates = [
        percentile_approx(size, quantiles, _PERCENTILE_ACCURACY).alias(name)
        for name, size in sizes.items()
    ]
    return (
        with_geometry_stats(features)
        .dropna(subset=["kind"])
        .groupBy("dataset", "layer")
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("n_features"),
            *estimates,
        )
        .select("dataset", "layer", "n_features", inline(arrays_zip("pct", *sizes)))
        .select("dataset", "layer", "pct", "n_features", *sizes)
    )


def build_gazetteer(labels: DataFrame) -> DataFrame:
    """Return the most frequent spelling, label count and envelope per dataset and search name.

    Spellings are counted first, so each distinct ``text`` is normalized only once.
    """
    most_frequent_spelling = min_by("text", struct(-col("n_labels"), "text"))
    return (
        with_geometry_stats(labels.dropna(subset=["text"]))
        .dropna(subset=["kind"])
        .groupBy("dataset", "text")
        .agg(count("*").alias("n_labels"), *envelope_union_aggs())
        .withColumn("search_name", normalize_search_text("text"))
        .filter(col("search_name") != "")
        .groupBy("dataset", "search_name")
        .agg(
            most_frequent_spelling.alias("display_name"),
            F.sum("n_labels").alias("n_labels"),
            count("*").alias("n_spellings"),
            *envelope_union_aggs(),
        )
    )
