"""Generalize a large-scale map into a small-scale one: select, merge, simplify, displace."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from topostack.functions.geometry import (
    centre,
    header_matches_kind,
    with_geometry_stats,
    flaws,
    envelope_union_aggs,
    measures,
    filter_by_geometry_kind,
    paths,
    point,
    simplify_geometry,
)
from topostack.functions.grid import tile_index_columns
from topostack.model import ENVELOPE, GEOMETRY, LEVEL, LINE, POINT, POLYGON
from topostack.operators.components import with_component
from topostack.operators.dissolve import dissolve
from topostack.operators.envelope_tree import WINDOW_COLUMNS, EnvelopeTree
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize

# The number of symbol slots along each axis of a cell's interior.
_SLOTS_PER_SIDE = 3


@dataclass(frozen=True)
class Theme:
    """A small-scale layer and the name prefixes of its large-scale source layers.

    Polygons and lines too small to be legible are dropped, or shown in ``symbol_layer`` if set.
    """

    layer: str
    kind: int
    sources: tuple[str, ...]
    symbol_layer: str | None = None


THEMES = (
    Theme(
        "GBW_bouwblok", POLYGON, ("BGT_PND_", "BGT_OBW_"), symbol_layer="GBW_symbool"
    ),
    Theme("WDL_breed_water", POLYGON, ("BGT_WDL_", "BGT_OWDL_")),
    Theme("TRN_groen.v2", POLYGON, ("BGT_BTRN_",)),
    Theme("WGL_weg", POLYGON, ("BGT_WGL_",)),
    Theme("KRT_topografie", LINE, ("BGT_SPR_",)),
    Theme("VGT_boom", POINT, ("BGT_VGT_",), symbol_layer="VGT_boom"),
)


@dataclass(frozen=True)
class MapScale:
    """Legibility thresholds at scale 1:``denominator``, in millimetres on paper."""

    denominator: int = 10_000
    tolerance_mm: float = 0.2
    smallest_side_mm: float = 1.0
    symbol_gap_mm: float = 1.0

    def metres(self, millimetres: float) -> float:
        return millimetres * self.denominator / 1_000


def _select_theme_features(features: DataFrame, themes: Sequence[Theme]) -> DataFrame:
    """Select current features that are not underground and map them to their theme's layer."""
    layer_cases = [
        when(
            header_matches_kind(theme.kind) & col("layer").startswith(prefix),
            theme.layer,
        )
        for theme in themes
        for prefix in theme.sources
    ]
    is_visible = f"eindregistratie IS NULL AND objecteindtijd IS NULL AND coalesce({LEVEL}, 0) >= 0"
    return (
        features.filter(is_visible)
        .select(coalesce(*layer_cases).alias("layer"), GEOMETRY)
        .dropna()
    )


def place_symbols(candidates: DataFrame, gap: float) -> DataFrame:
    """Thin and displace points ``(layer, x, y, n_sources)`` until all are at least ``gap`` apart.

    Each grid cell of side ``4 * gap`` keeps one symbol per layer, at the mean position of that
    layer's points, so every source is counted. A symbol too close to one in another cell is moved
    at least ``gap`` from its cell's borders. If symbols within a cell then collide, all of that
    cell's symbols are laid out on a grid of slots, which fits nine layers.
    """
    cell_size = (_SLOTS_PER_SIDE + 1) * gap
    cell_key = ["tile_x", "tile_y"]
    symbols = (
        candidates.withColumns(tile_index_columns("x", "y", cell_size))
        .groupBy(*cell_key, "layer")
        .agg(
            F.sum("n_sources").alias("n_sources"),
            avg("x").alias("x"),
            avg("y").alias("y"),
        )
    )
    offsets = ", ".join(
        f"({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy
    )
    neighbours = symbols.selectExpr(
        "*", f"inline(array({offsets})) AS (dx, dy)"
    ).selectExpr(
        "tile_x + dx AS near_x", "tile_y + dy AS near_y", "x AS other_x", "y AS other_y"
    )
    is_too_close = expr(
        f"tile_x = near_x AND tile_y = near_y AND hypot(x - other_x, y - other_y) < {gap}"
    )
    flagged = (
        symbols.join(neighbours, is_too_close, "left")
        .groupBy(symbols.columns)
        .agg((count("other_x") > 0).alias("is_crowded"))
    )

    def displace_inward(axis: str) -> Column:
        cell_origin = col(f"tile_{axis}") * cell_size
        clamped = least(
            greatest(axis, cell_origin + gap), cell_origin + cell_size - gap
        )
        return when(col("is_crowded"), clamped).otherwise(col(axis)).alias(axis)

    cell_window = Window.partitionBy(cell_key)
    has_collision = f"exists(spots, a -> size(filter(spots, b -> hypot(a.x - b.x, a.y - b.y) < {gap})) > 1)"
    # The middle row is filled first.
    slot_indices = {"x": "slot_no", "y": f"(1 + slot_no DIV {_SLOTS_PER_SIDE})"}
    slot_coords = ", ".join(
        f"tile_{axis} * {cell_size}D + (1 + {index} % {_SLOTS_PER_SIDE}) * {gap}D AS {axis}"
        for axis, index in slot_indices.items()
    )
    return (
        flagged.withColumn("spot", struct(displace_inward("x"), displace_inward("y")))
        .withColumn("spots", collect_list("spot").over(cell_window))
        .withColumn("slot_no", row_number().over(cell_window.orderBy("x", "layer")) - 1)
        .withColumn("spot", expr(f"IF({has_collision}, struct({slot_coords}), spot)"))
        .select(
            "layer",
            xxhash64("layer", *cell_key).alias("derived_id"),
            "n_sources",
            lit(False).alias("is_hole"),
            expr("hypot(spot.x - x, spot.y - y) AS displaced_m"),
            point("spot.x", "spot.y").alias(GEOMETRY),
        )
    )


def _merge_connected_lines(features: DataFrame) -> DataFrame:
    """Return distinct lines with the ID, count and length of their endpoint-connected component."""
    measured = filter_by_geometry_kind(
        features.filter(header_matches_kind(LINE)).distinct(), LINE, measures
    )
    lines = materialize(
        measured.withColumn("line_no", monotonically_increasing_id())
    ).rows
    endpoints = (
        lines.select("layer", "line_no", paths(GEOMETRY).alias("paths"))
        .select("layer", "line_no", explode("paths.xy").alias("xy"))
        .selectExpr(
            "layer", "line_no", "inline(array(get(xy, 0), try_element_at(xy, -1)))"
        )
        .selectExpr("layer", "line_no", "round(x, 3) AS x", "round(y, 3) AS y")
    )
    labelled = with_component(
        lines, materialize(endpoints).rows, ["layer", "x", "y"], node="line_no"
    )
    totals = labelled.groupBy("component").agg(
        F.min(xxhash64("layer", GEOMETRY)).alias("derived_id"),
        count("*").alias("n_sources"),
        F.sum(col("length_m").cast("decimal(28, 8)")).alias("whole_m"),
    )
    return skew_aware_join(
        labelled, materialize(totals), ["component"], spread_by=["line_no"]
    )


def generalize(
    features: DataFrame, scale: MapScale = MapScale(), themes: Sequence[Theme] = THEMES
) -> DataFrame:
    """Derive the small-scale features: one row per polygon ring, line part or symbol.

    The rows of a feature share its ``layer``, ``derived_id`` and ``n_sources``, and each has its
    own ``is_hole``, ``displaced_m`` and ``geometrie``. The minimum legible size applies to the
    whole feature, after merging.
    """
    if len({theme.symbol_layer for theme in themes} - {None}) > _SLOTS_PER_SIDE**2:
        raise ValueError(
            f"at most {_SLOTS_PER_SIDE**2} symbol layers can be kept apart"
        )
    selected = _select_theme_features(features, themes)
    min_size_m = scale.metres(scale.smallest_side_mm)
    areas = dissolve(selected, ["layer"]).selectExpr(
        "layer",
        "region_id AS derived_id",
        "n_areas AS n_sources",
        "is_hole",
        f"region_m2 >= {min_size_m**2} AS is_legible",
        GEOMETRY,
    )
    lines = _merge_connected_lines(selected).selectExpr(
        "layer",
        "derived_id",
        "n_sources",
        "false",
        f"whole_m >= {min_size_m}",
        GEOMETRY,
    )
    points = (
        selected.filter(header_matches_kind(POINT))
        .distinct()
        .selectExpr(
            "layer", f"xxhash64(layer, {GEOMETRY})", "1", "false", "false", GEOMETRY
        )
    )
    merged = materialize(areas.union(lines).union(points)).rows

    # Simplification can make a narrow polygon self-intersect; keep the original geometry if so.
    output_geometry = when(flaws("thinned").tangled, col(GEOMETRY)).otherwise(
        col("thinned")
    )
    simplified = (
        merged.filter("is_legible")
        .withColumn(
            "thinned", simplify_geometry(GEOMETRY, scale.metres(scale.tolerance_mm))
        )
        .withColumns({"displaced_m": lit(0.0), GEOMETRY: output_geometry})
    )
    symbol_layer = coalesce(
        *(when(col("layer") == theme.layer, theme.symbol_layer) for theme in themes)
    )
    symbol_candidates = (
        with_geometry_stats(
            merged.filter("NOT is_legible").withColumn("layer", symbol_layer).dropna()
        )
        .dropna(subset=["kind"])
        .groupBy("layer", "derived_id", "n_sources")
        .agg(*envelope_union_aggs())
    )
    symbols = place_symbols(
        materialize(symbol_candidates.withColumns(centre())).rows,
        scale.metres(scale.symbol_gap_mm),
    )
    return symbols.union(simplified.select(symbols.columns))


def with_counterpart_counts(derived: DataFrame, existing: DataFrame) -> DataFrame:
    """Add geometry measures to derived features, and count the existing features in the same layer
    whose envelope intersects theirs. Features with no counterpart need manual review.
    """
    numbered = derived.withColumn("_feature_no", monotonically_increasing_id())
    measured = materialize(with_geometry_stats(numbered, measures)).rows
    existing_envelopes = (
        with_geometry_stats(existing)
        .dropna(subset=["kind"])
        .groupBy(xxhash64("layer").alias("zone"), *ENVELOPE)
        .agg(count("*").alias("n_counterparts"))
    )
    derived_envelopes = measured.select("_feature_no", xxhash64("layer"), *ENVELOPE)
    probes = derived_envelopes.toDF("_feature_no", "probe_zone", *WINDOW_COLUMNS)
    counts = EnvelopeTree.build(existing_envelopes, sums=["n_counterparts"]).totals(
        probes
    )
    joined = measured.join(
        counts.select("_feature_no", "n_counterparts"), "_feature_no", "left"
    )
    return joined.drop("_feature_no").fillna(0, ["n_counterparts"])
