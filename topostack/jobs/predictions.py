"""Jobs that predict values for missing or suspect feature attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topostack.jobs.layer_names import ROAD_PREFIX, has_layer_prefix
from topostack.operators import prediction
from topostack.sources.tables import detail_features


def predict_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing height levels. Features without a level are excluded from all views."""
    predictions_df = prediction.predict_levels(detail_features(spark, data_dir))
    return predictions_df.withColumnRenamed("predicted", "predicted_level")


def predict_road_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing surface classes of road polygons. Road views are styled by this class."""
    roads_df = detail_features(spark, data_dir).filter(has_layer_prefix(ROAD_PREFIX))
    return prediction.predict_surfaces(roads_df).withColumnRenamed(
        "predicted", "predicted_surface"
    )


def suggest_layer_from_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each polygon's layer from its shape to flag features delivered in the wrong file."""
    return prediction.predict_layers(detail_features(spark, data_dir)).selectExpr(
        "feature_id",
        "layer",
        "predicted AS suggested_layer",
        "(predicted != layer) IS TRUE AS suspect",
    )
