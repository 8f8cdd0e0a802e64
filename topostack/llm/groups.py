"""Group records into connected components using the edges between their distinct contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from topostack.operators.components import compute_connected_components
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``edges`` has columns ``(a, b)``. ``nodes`` has one row per ``node`` and should be materialized
    because it is read more than once.
    """
    labelled = skew_aware_join(
        nodes, compute_connected_components(edges), ["node"], "left", spread_by=["node"]
    )
    component_ids = (
        labelled.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first_id").alias("component_id"))
    )
    with_default_label = labelled.withColumn("label", coalesce("label", "node"))
    joined = skew_aware_join(
        with_default_label,
        materialize(component_ids),
        ["label"],
        "left",
        spread_by=["node"],
    )
    return joined.select(
        *nodes.columns, expr("coalesce(component_id, first_id) AS component_id")
    )
