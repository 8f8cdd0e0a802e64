"""Imputation of missing classes and levels with models trained on the labelled features.

Every fifth labelled feature, by id, is held out and also predicted, so that the accuracy of each
run can be measured. Holdout labels are masked up front to prevent leakage into later steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    nanvl,
    pmod,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from topostack.frames import collect_bounded
from topostack.functions.geometry import (
    centre,
    with_geometry_stats,
    measures,
    filter_by_geometry_kind,
    paths,
)
from topostack.model import GEOMETRY, LEVEL, LINE, OBJECT_ID, POLYGON
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize

HOLDOUT_MODULUS = 5
SURFACE_COLUMN = "bgt_fysiekvoorkomen"

_CLASS_COLUMNS = (
    "layer",
    "bgt_functie",
    "plus_functie",
    "bgt_type",
    "hoortbijtypeoverbrugging",
)
_NEIGHBOUR_KINDS = ("same_object", "same_spot", "shared_end")
_MIN_TRAINING_TASKS = 8
_TRAINING_ROWS_PER_TASK = 1_000_000

# Replaces missing inputs. It is below every real value, so a single tree split can isolate it.
_MISSING_SENTINEL = -1e12


def is_held_out(label_col: str) -> Column:
    return col(label_col).isNotNull() & (col("feature_id") % HOLDOUT_MODULUS == 0)


def _split(features: DataFrame, label_col: str) -> DataFrame:
    """Add the ``held_out`` flag and ``known``, the training label (null for holdout rows)."""
    held_out = is_held_out(label_col)
    return features.withColumns(
        {"held_out": held_out, "known": when(~held_out, col(label_col))}
    )


def _build_shape_inputs() -> list[Column]:
    """Build translation-invariant model inputs from a shape's :func:`measures`."""
    width = expr("xmax - xmin")
    height = expr("ymax - ymin")
    area = col("area_m2")
    perimeter = col("perimeter_m")
    n_vertices = col("n_vertices")
    ratios = [
        (area, width * height),
        (area, perimeter),
        (area, perimeter**2),
        (perimeter, n_vertices),
        (width, height),
    ]
    sizes = [width, height, area, perimeter, n_vertices, col("n_members")]
    return [*sizes, *(try_divide(*ratio) for ratio in ratios)]


def _build_class_inputs() -> list[Column]:
    """Hash-encode the categorical columns; a decision tree only needs a consistent ordering."""
    return [F.hash(name) for name in _CLASS_COLUMNS]


def classify(
    df: DataFrame,
    inputs: Sequence[Column],
    max_depth: int,
    training_rows: int = 10_000_000,
) -> DataFrame:
    """Train a random forest on numeric inputs and predict the label where ``known`` is null.

    Returns ``feature_id``, ``layer``, ``held_out`` and ``predicted``, which is null only if there
    are no training labels. The result is independent of row order and partitioning. Training
    uses at most about ``training_rows`` labelled rows, sampled by a hash of their ids.
    """
    numeric_inputs = [
        nanvl(
            coalesce(value.cast("double"), lit(_MISSING_SENTINEL)),
            lit(_MISSING_SENTINEL),
        )
        for value in inputs
    ]
    materialized = materialize(
        df.select(
            "feature_id",
            "layer",
            "held_out",
            "known",
            array(numeric_inputs).alias("inputs"),
        ),
        n_known=count("known"),
    )
    examples = materialized.rows.withColumn("features", array_to_vector(col("inputs")))
    unlabelled = examples.filter(col("known").isNull())
    labels = sorted(
        row.known
        for row in collect_bounded(
            examples.select("known").dropna().distinct(), "labels"
        )
    )
    label_values = lit(labels).cast(
        f"array<{examples.schema['known'].dataType.simpleString()}>"
    )

    predicted_index = lit(0)
    if len(labels) > 1:
        n_known = materialized.totals["n_known"]
        is_sampled = pmod(xxhash64("feature_id"), lit(n_known)) < training_rows
        n_sampled = min(n_known, training_rows)
        n_tasks = max(
            _MIN_TRAINING_TASKS, math.ceil(n_sampled / _TRAINING_ROWS_PER_TASK)
        )
        label_index = (array_position(label_values, col("known")) - 1).cast("double")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
        # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
        training = (
            examples.dropna(subset=["known"])
            .filter(is_sampled)
            .repartition(n_tasks, "feature_id")
            .sortWithinPartitions("feature_id")
            .select("features", label_index.alias("label", metadata=label_metadata))
        )
        classifier = RandomForestClassifier(
            numTrees=12,
            maxDepth=max_depth,
            maxBins=64,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.6",
            seed=1,
        )
        unlabelled = classifier.fit(training).transform(unlabelled)
        predicted_index = col("prediction").cast("int")
    return unlabelled.select(
        "feature_id",
        "layer",
        "held_out",
        get(label_values, predicted_index).alias("predicted"),
    )


def _compute_neighbour_levels(features: DataFrame) -> DataFrame:
    """Compute the leave-one-out mean of known levels per feature and neighbour kind.

    To avoid a self-join, each key in ``places`` is aggregated once and each feature's own
    contribution is subtracted.
    """
    join_keys = ["relation", "place"]
    memberships = features.select("feature_id", "known", inline("places")).dropna(
        subset=["place"]
    )
    totals = (
        memberships.groupBy(join_keys)
        .agg(
            F.sum("known").alias("level_sum"),
            count("known").alias("n_known"),
            count("*").alias("n"),
        )
        .filter("n > 1 AND n_known > 0")
    )
    means = [
        expr(
            f"""try_divide(
            sum(level_sum - coalesce(known, 0)) FILTER (WHERE relation = {relation_id}),
            sum(n_known - int(known IS NOT NULL)) FILTER (WHERE relation = {relation_id})) AS {name}"""
        )
        for relation_id, name in enumerate(_NEIGHBOUR_KINDS)
    ]
    return (
        skew_aware_join(
            memberships, materialize(totals), join_keys, spread_by=["feature_id"]
        )
        .groupBy("feature_id")
        .agg(*means)
    )


def predict_levels(features: DataFrame) -> DataFrame:
    """Predict height levels from a feature's class, its shape and the levels of its neighbours:
    other rows of the same object, co-located features, and lines that share an endpoint.
    """

    def build_neighbour_key(
        relation: str, condition: Column, *key_cols: Column
    ) -> Column:
        relation_id = lit(_NEIGHBOUR_KINDS.index(relation)).alias("relation")
        return struct(relation_id, when(condition, xxhash64(*key_cols)).alias("place"))

    vertices = col("vertices")
    is_line = col("kind") == LINE
    neighbour_keys = array(
        build_neighbour_key(
            "same_object", col(OBJECT_ID).isNotNull(), col("layer"), col(OBJECT_ID)
        ),
        build_neighbour_key(
            "same_spot",
            col("kind").isNotNull(),
            col("kind"),
            *map(floor, centre().values()),
        ),
        *(
            build_neighbour_key(
                "shared_end", is_line, try_element_at(vertices, lit(index))
            )
            for index in (1, -1)
        ),
    )
    masked = (
        _split(features, LEVEL)
        .drop(LEVEL)
        .withColumn("vertices", flatten(paths(GEOMETRY).xy))
    )
    base_inputs = [
        col("area_m2"),
        col("length_m"),
        expr("xmax - xmin"),
        expr("ymax - ymin"),
        *_build_class_inputs(),
    ]
    input_cols = {f"input_{index}": value for index, value in enumerate(base_inputs)}
    with_inputs = with_geometry_stats(masked, measures).withColumns(
        input_cols | {"places": array_distinct(neighbour_keys)}
    )
    examples = materialize(
        with_inputs.select(
            "feature_id", "layer", "held_out", "known", "places", *input_cols
        )
    ).rows
    enriched = examples.join(_compute_neighbour_levels(examples), "feature_id", "left")
    predictions = classify(
        enriched, [col(name) for name in (*input_cols, *_NEIGHBOUR_KINDS)], max_depth=8
    )
    return predictions.fillna(0, ["predicted"])


def predict_surfaces(roads: DataFrame) -> DataFrame:
    """Predict road surfaces from road type, age and shape."""
    start_day = unix_date("objectbegintijd")
    with_stats = with_geometry_stats(
        _split(roads, SURFACE_COLUMN).drop(SURFACE_COLUMN), measures
    )
    width_proxy = try_divide("area_m2", "perimeter_m")
    return classify(
        with_stats,
        [
            start_day,
            col("area_m2"),
            width_proxy,
            F.hash("layer"),
            F.hash("bgt_functie"),
        ],
        max_depth=5,
    )


def predict_layers(features: DataFrame) -> DataFrame:
    """Predict the layer of each held-out polygon from its shape alone."""
    polygons = _split(filter_by_geometry_kind(features, POLYGON, measures), "layer")
    return classify(polygons, _build_shape_inputs(), max_depth=9)
