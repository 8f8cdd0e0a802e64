"""Spatial joins whose cost is independent of feature density and size.

A fixed grid replicates large rectangles across many cells and compares all pairs within a dense
cell. Here one side is sorted along a Hilbert curve and packed into a tree with a fan-out of 32,
as in a packed R-tree (Kamel and Faloutsos, 1993). The probe side traverses it with one equi-join
per level. Each join key matches at most 32 rows regardless of spatial skew, and the small upper
levels are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from topostack.functions.grid import HILBERT_KEY, with_hilbert_key
from topostack.model import ENVELOPE
from topostack.operators.joins import skew_aware_join, fits_broadcast
from topostack.session import shuffle_task_count
from topostack.storage.scratch import MaterializedFrame, materialize

# A probe's query window, named to avoid collisions with the indexed rows' envelope columns.
WINDOW_COLUMNS = ("west", "south", "east", "north")

_FAN_OUT_BITS = 5
_ROOT_BITS = 2
_ROW_INDEX_MASK = (1 << 33) - 1

# Per-node aggregates: the zone range, and the union and intersection (core) of the row envelopes.
_NODE_BOUNDS = {
    "_zone_from": (F.min, "zone"),
    "_zone_to": (F.max, "zone"),
    "xmin": (F.min, "xmin"),
    "ymin": (F.min, "ymin"),
    "xmax": (F.max, "xmax"),
    "ymax": (F.max, "ymax"),
    "_core_xmin": (F.max, "xmin"),
    "_core_ymin": (F.max, "ymin"),
    "_core_xmax": (F.min, "xmax"),
    "_core_ymax": (F.min, "ymax"),
}
_KIN_BOUNDS = {"_kin_from": (F.min, "kin"), "_kin_to": (F.max, "kin")}


def window_intersects(prefix: str = "") -> Column:
    """Check whether the :data:`WINDOW_COLUMNS` window overlaps or touches the prefixed envelope."""
    xmin, ymin, xmax, ymax = (prefix + name for name in ENVELOPE)
    return expr(
        f"west <= {xmax} AND east >= {xmin} AND south <= {ymax} AND north >= {ymin}"
    )


@dataclass(frozen=True)
class EnvelopeTree:
    """A spatial index over rows with envelope columns, queried by many probes at once.

    Rows may have a ``zone`` and probes a ``probe_zone``: an extra integer join key, such as a
    height level. The tree is clustered by zone, so other zones do not add to a query's cost.
    """

    leaves: MaterializedFrame
    nodes: Sequence[MaterializedFrame]
    n_roots: int
    sums: Sequence[str]

    @classmethod
    def build(cls, df: DataFrame, sums: Sequence[str] = ()) -> EnvelopeTree:
        """Index ``df``, which should be distinct. ``sums`` lists the columns for :meth:`totals`."""
        zoned = df if "zone" in df.columns else df.withColumn("zone", lit(0))
        # Materialize first, or range-partition sampling would recompute the input.
        ordered = (
            materialize(with_hilbert_key(zoned))
            .rows.repartitionByRange("zone", HILBERT_KEY, xxhash64(*df.columns))
            .sortWithinPartitions("zone", HILBERT_KEY)
            .withColumn("_block", spark_partition_id())
            .withColumn(
                "_row", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            )
        )
        materialized = materialize(
            ordered.drop(HILBERT_KEY),
            last_block=F.max("_block"),
            last_row=F.max("_row"),
        )

        # A fixed stride per partition leaves index gaps, but avoids counting earlier partitions.
        last_block, last_row = (
            materialized.totals[name] or 0 for name in ("last_block", "last_row")
        )
        stride = 1 << last_row.bit_length()
        max_index = last_block * stride + last_row
        depth = max(1, math.ceil((max_index.bit_length() - _ROOT_BITS) / _FAN_OUT_BITS))
        parent_id = shiftright(
            col("_block").cast("long") * stride + col("_row"), _FAN_OUT_BITS
        )
        leaves = materialized.narrowed(
            lambda leaf_df: leaf_df.select(*zoned.columns, parent_id.alias("_node"))
        )
        n_roots = (max_index >> _FAN_OUT_BITS * depth) + 1
        return cls(
            leaves, _build_node_levels(leaves.rows, depth - 1, sums), n_roots, sums
        )

    def meeting(self, probes: DataFrame, luggage: Sequence[str] = ()) -> DataFrame:
        """Join each probe once to every row whose envelope intersects its :data:`WINDOW_COLUMNS`.

        ``luggage`` lists large payload columns of the probes. If the traversal needs shuffles,
        these columns are dropped first and joined back onto the matches afterwards.
        """
        if luggage and not fits_broadcast(self.leaves):
            keyed_probes = materialize(
                probes.withColumn("_probe", monotonically_increasing_id())
            )
            payload = keyed_probes.narrowed(lambda df: df.select("_probe", *luggage))
            matches = self.meeting(keyed_probes.rows.drop(*luggage))
            joined = skew_aware_join(
                matches, payload, ["_probe"], spread_by=ENVELOPE, costly=True
            )
            return joined.drop("_probe")
        frontier = self._at_roots(probes)
        for level in self.nodes:
            frontier = _descend_to_children(
                frontier, _join_children(frontier, level).filter(_may_contain_matches())
            )
        return self._matching_leaves(frontier)

    def pairs(self, key: str) -> DataFrame:
        """Self-join on overlapping envelopes, returning the keys as ``<key>_a`` and ``<key>_b``.

        ``key`` must be unique, and each pair appears once. Rows need a ``kin`` group ID. Rows in
        the same group are not paired, and nodes holding only that group are pruned. Group 0 is
        exempt: its rows match each other and themselves.
        """
        leaves = self.leaves.rows.select("_node", "kin", key, "zone", *ENVELOPE)
        frontier = self._at_roots(
            leaves.toDF("_home", "_kin", f"{key}_a", "probe_zone", *WINDOW_COLUMNS)
        )
        has_pairable_rows = expr("_kin = 0 OR _kin != _kin_from OR _kin != _kin_to")
        # Each row searches only from its own position onwards, which halves the work.
        for height, level in zip(reversed(range(len(self.nodes))), self.nodes):
            is_same_or_later = col("_id") >= shiftright("_home", _FAN_OUT_BITS * height)
            candidates = _join_children(frontier, level).filter(
                is_same_or_later & _may_contain_matches() & has_pairable_rows
            )
            frontier = _descend_to_children(frontier, candidates)
        return (
            _join_children(frontier, self.leaves)
            .filter("west < xmax AND east > xmin AND south < ymax AND north > ymin")
            .filter("probe_zone = zone AND (_kin = 0 OR _kin != kin)")
            .filter(f"_node > _home OR (_node = _home AND {key} >= {key}_a)")
            .selectExpr(f"{key}_a", f"{key} AS {key}_b")
        )

    def totals(self, probes: DataFrame) -> DataFrame:
        """Aggregate the ``sums`` columns over each distinct probe's matching rows.

        Probes without matches are omitted. A node whose rows all match contributes its precomputed
        sums, so the cost of a large window scales with its perimeter rather than its area.
        """
        all_match = expr("_zone_from = _zone_to") & window_intersects("_core_")
        sum_sources = {f"_settled_{name}": name for name in self.sums}
        frontier = self._at_roots(_repartition_probes(probes)).withColumns(
            dict.fromkeys(sum_sources, lit(None))
        )
        is_match = expr("probe_zone = zone") & window_intersects()
        levels = [(level, _may_contain_matches(), all_match) for level in self.nodes]
        # Full matches pass through with a null node, so each level is traversed only once.
        for level, is_candidate, is_full_match in (
            *levels,
            (self.leaves, is_match, lit(True)),
        ):
            candidates = _join_children(frontier, level, "left").filter(
                col("_node").isNull() | is_candidate
            )
            partial_sums = {
                sum_col: coalesce(
                    sum_col, when(is_full_match, col(sum_sources[sum_col]))
                )
                for sum_col in sum_sources
            }
            next_node = (
                {}
                if level is self.leaves
                else {"_node": when(~is_full_match, col("_id"))}
            )
            frontier = candidates.withColumns(partial_sums | next_node).select(
                frontier.columns
            )
        totals = (F.sum(sum_col).alias(name) for sum_col, name in sum_sources.items())
        return frontier.groupBy("_hash", *probes.columns).agg(*totals).drop("_hash")

    def nearest(self, points: DataFrame) -> DataFrame:
        """Join each distinct ``(x, y)`` to its nearest neighbour. Indexed rows must be points.

        All ties are returned. There is no search radius: each level prunes the nodes that lie
        beyond an upper bound on the nearest-neighbour distance (Roussopoulos et al., 1995).
        """
        min_dist = "greatest({0}min - {0}, {0} - {0}max, 0)"
        near_edge_dist = "least(abs({0}min - {0}), abs({0}max - {0}))"
        far_edge_dist = "greatest(abs({0}min - {0}), abs({0}max - {0}))"

        def squared_dist(x_template: str, y_template: str) -> Column:
            dx = x_template.format("x")
            dy = y_template.format("y")
            return expr(f"{dx} * {dx} + {dy} * {dy}")

        # MINMAXDIST: every envelope edge touches a point no farther away than the edge's far end.
        min_max_dist = least(
            squared_dist(near_edge_dist, far_edge_dist),
            squared_dist(far_edge_dist, near_edge_dist),
        )
        upper_bound = F.min(min_max_dist).over(Window.partitionBy("_hash", "x", "y"))
        is_within_bound = squared_dist(min_dist, min_dist) <= col("_bound")

        def find_candidates(frontier: DataFrame, level: MaterializedFrame) -> DataFrame:
            # The previous level's bound prunes most nodes before the window function runs.
            return (
                _join_children(frontier, level)
                .filter(is_within_bound)
                .withColumn("_bound", upper_bound)
                .filter(is_within_bound)
            )

        frontier = self._at_roots(
            _repartition_probes(points).withColumn("_bound", lit(math.inf))
        )
        for level in self.nodes:
            frontier = _descend_to_children(frontier, find_candidates(frontier, level))
        return find_candidates(frontier, self.leaves).drop(
            "_node", "_hash", "_bound", "probe_zone"
        )

    def _at_roots(self, probes: DataFrame) -> DataFrame:
        zoned = (
            probes
            if "probe_zone" in probes.columns
            else probes.withColumn("probe_zone", lit(0))
        )
        return zoned.withColumn(
            "_node", explode(expr(f"sequence(0L, {self.n_roots - 1}L)"))
        )

    def _matching_leaves(self, frontier: DataFrame) -> DataFrame:
        is_match = expr("probe_zone = zone") & window_intersects()
        return _join_children(frontier, self.leaves).filter(is_match).drop("_node")


def _build_node_levels(
    leaves: DataFrame, n_levels: int, sums: Sequence[str]
) -> list[MaterializedFrame]:
    """Build the internal levels, top first. ``_id`` identifies a node and ``_node`` its parent."""
    if not n_levels:
        return []
    agg_specs = _NODE_BOUNDS | {name: (F.sum, name) for name in sums}
    if "kin" in leaves.columns:
        agg_specs |= _KIN_BOUNDS
    heights = range(n_levels)
    nodes = (
        leaves.groupBy("_node")
        .agg(
            *(
                agg_fn(source).alias(name)
                for name, (agg_fn, source) in agg_specs.items()
            )
        )
        .withColumn("_height", explode(lit(list(heights))))
        .groupBy(
            "_height", expr(f"shiftright(_node, {_FAN_OUT_BITS} * _height) AS _id")
        )
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()))
        .withColumn("_node", shiftright("_id", _FAN_OUT_BITS))
    )
    level_filters = {
        f"n_at_{height}": col("_height") == height for height in reversed(heights)
    }
    materialized = materialize(
        nodes, **{name: count_if(is_level) for name, is_level in level_filters.items()}
    )
    return [
        materialized.part(is_level, materialized.totals[name])
        for name, is_level in level_filters.items()
    ]


def _repartition_probes(probes: DataFrame) -> DataFrame:
    """Deduplicate and repartition probes by ``_hash``; size-based planning gives too few tasks."""
    hashed = probes.distinct().withColumn("_hash", xxhash64(*probes.columns))
    return hashed.repartition(shuffle_task_count(probes.sparkSession), "_hash")


def _may_contain_matches() -> Column:
    return expr("probe_zone BETWEEN _zone_from AND _zone_to") & window_intersects()


def _join_children(
    frontier: DataFrame, level: MaterializedFrame, how: str = "inner"
) -> DataFrame:
    return skew_aware_join(
        frontier, level, ["_node"], how, spread_by=frontier.columns, costly=True
    )


def _descend_to_children(frontier: DataFrame, children: DataFrame) -> DataFrame:
    return children.withColumn("_node", col("_id")).select(frontier.columns)
