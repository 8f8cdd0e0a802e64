"""Input table schemas and readers. Each table is a Parquet file or folder with the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from topostack.functions.values import finite_or_null_sql
from topostack.model import DETAIL_DATASET, GEOMETRY, SOURCE_GEOMETRY
from topostack.storage import files

SCHEMAS = {
    "store_objects": """
        object_name STRING, container STRING, content_type STRING, size_bytes BIGINT,
        last_modified TIMESTAMP, content BINARY""",
    "source_specs": """
        spec_name STRING, environment STRING, dataset STRING, run_order INT, container STRING,
        source_path STRING, filters ARRAY<STRING>, suffix STRING, is_zips BOOLEAN""",
    "field_renames": "short_name STRING, full_name STRING",
    "view_sheet": """
        workbook STRING, row_no INT, schema_name STRING, table_name STRING, category STRING,
        geotype STRING, view_label STRING, attrs STRING, map_layer STRING, map_group STRING,
        min_level STRING, max_level STRING""",
    "layer_columns": """
        dataset STRING, layer STRING, ordinal INT, column_name STRING, data_type STRING,
        stored_as STRING""",
    "detail_features": """
        feature_id BIGINT, layer STRING, ogc_fid BIGINT, identificatie_namespace STRING,
        identificatie_lokaalid STRING, objectbegintijd DATE, objecteindtijd DATE,
        tijdstipregistratie STRING, eindregistratie STRING, lv_publicatiedatum STRING,
        bronhouder STRING, inonderzoek BOOLEAN, relatievehoogteligging INT, bgt_status STRING,
        plus_status STRING, bgt_type STRING, plus_type STRING, bgt_functie STRING,
        plus_functie STRING, bgt_fysiekvoorkomen STRING, plus_fysiekvoorkomen STRING,
        identificatiebagpnd STRING, label_tekst STRING, openbareruimtetype STRING,
        hectometeraanduiding STRING, hoortbij STRING, hoortbijtypeoverbrugging STRING,
        optalud BOOLEAN, overbruggingisbeweegbaar BOOLEAN, hoek DOUBLE, geometrie BINARY""",
    "overview_features": """
        feature_id BIGINT, dataset STRING, layer STRING, ogc_fid BIGINT, source_id BIGINT,
        area DOUBLE, naam STRING, geom BINARY""",
    "feature_changes": """
        change_id BIGINT, received_at TIMESTAMP, changed_at TIMESTAMP, change_type STRING,
        layer STRING, identificatie_lokaalid STRING, bronhouder STRING,
        relatievehoogteligging INT, bgt_status STRING, geometrie BINARY""",
    "map_requests": """
        request_id BIGINT, requested_at TIMESTAMP, client_id BIGINT, request_type STRING,
        view_name STRING, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE, x DOUBLE, y DOUBLE,
        search_column STRING, search_value STRING""",
}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: expr(finite_or_null_sql(name)) for name in double_columns}
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = files.join(data_dir, f"{table_name}.parquet")
    return nullify_non_finite(spark.read.schema(SCHEMAS[table_name]).parquet(path))


def detail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all large-scale layers as one DataFrame and add the ``dataset`` column."""
    features_df = read_table(spark, data_dir, "detail_features")
    return features_df.withColumn("dataset", lit(DETAIL_DATASET))


def overview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all small-scale layers, renaming the geometry column to match the large-scale layers."""
    features_df = read_table(spark, data_dir, "overview_features")
    return features_df.withColumnRenamed(SOURCE_GEOMETRY, GEOMETRY)


def read_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the layers of all datasets, filling missing columns with null."""
    overview_df = overview_features(spark, data_dir)
    return detail_features(spark, data_dir).unionByName(
        overview_df, allowMissingColumns=True
    )
