"""Connected components of features, for graphs of any diameter."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from topostack.kernels.graphs import label_connected_components
from topostack.limits import HOT_KEY_ROWS, LINKS_PER_TASK
from topostack.operators.joins import skew_aware_join
from topostack.session import ship_package, task_count
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node of its component within this partition."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints, ranks = (
        np.concatenate(
            [batch[name].to_numpy() for name in names for batch in edge_batches]
        )
        for names in (("a", "b"), ("rank_a", "rank_b"))
    )
    nodes, first_idx, node_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    root_idx = label_connected_components(
        *np.argsort(rank_order)[node_idx].reshape(2, -1), len(nodes)
    )
    yield pa.record_batch(
        {"node": nodes[rank_order], "label": nodes[rank_order][root_idx]}
    )


def _relabel(df: DataFrame, column: str, labels: MaterializedFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels; unlabelled nodes keep their ID."""
    label_lookup = labels.narrowed(lambda labels_df: labels_df.toDF(column, "_label"))
    joined = skew_aware_join(df, label_lookup, [column], "left", spread_by=df.columns)
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def compute_connected_components(
    edges: DataFrame, iteration: int = 0
) -> MaterializedFrame:
    """Return ``(node, label)`` for the nodes of edges ``(a, b)``; connected nodes share a label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each bounded-size task finds
    its local components, every node takes its lowest-ranked candidate label, and the edges
    between different labels are contracted recursively. New random ranks shrink the graph by a
    constant factor per iteration, regardless of topology or node IDs, until it fits in one task.
    """
    spark = edges.sparkSession
    # Unlike a checkpoint, writing a table also resets the size estimates that each join inflates.
    edge_table = write_scratch_table(edges, "links")
    fits_one_task = edge_table.n_rows <= HOT_KEY_ROWS.get(spark)
    n_tasks = task_count(spark, edge_table.n_rows, LINKS_PER_TASK.get(spark))
    # Range partitioning on both endpoints co-locates a node's edges but splits high-degree nodes.
    symmetric_edges = edge_table.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = (
        edge_table.rows.coalesce(1)
        if fits_one_task
        else symmetric_edges.repartitionByRange(n_tasks, "a", "b")
    )
    rank = partial(xxhash64, lit(iteration))
    ship_package(spark)
    ranked = partitioned.withColumns({"rank_a": rank("a"), "rank_b": rank("b")})
    local_labels = ranked.mapInArrow(_merge_links, "node BIGINT, label BIGINT")
    if fits_one_task:
        return materialize(local_labels)

    labels = materialize(
        local_labels.groupBy("node").agg(min_by("label", rank("label")).alias("label"))
    )
    cross_edges = _relabel(_relabel(edge_table.rows, "a", labels), "b", labels).filter(
        "a != b"
    )
    contracted = cross_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    return materialize(
        _relabel(
            labels.rows,
            "label",
            compute_connected_components(contracted, iteration + 1),
        )
    )


def with_component(
    features: DataFrame,
    contacts: DataFrame,
    keys: Sequence[str],
    node: str = "feature_id",
) -> DataFrame:
    """Add a ``component`` ID shared by features that are transitively connected by contacts.

    ``contacts`` maps each feature's ``node`` column to the ``keys`` of the locations it touches.
    Each feature gets an edge to the lowest node ID at that location, which connects them all
    without generating every pair.
    """
    shared_locations = (
        contacts.groupBy(*keys)
        .agg(F.min(node).alias("a"), F.max(node).alias("_last"))
        .filter("a < _last")
        .drop("_last")
    )
    shared_contacts = skew_aware_join(
        contacts, materialize(shared_locations), keys, spread_by=[node]
    )
    edges = shared_contacts.select("a", col(node).alias("b")).filter("a < b").distinct()
    labels = compute_connected_components(edges).narrowed(
        lambda df: df.toDF(node, "component")
    )
    labelled = skew_aware_join(features, labels, [node], "left", spread_by=[node])
    return labelled.withColumn("component", coalesce("component", node))
