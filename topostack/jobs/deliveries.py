"""Jobs that inspect the object store and its deliveries without loading any tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from topostack.functions import names
from topostack.jobs.inputs import DEFAULT_DETAIL_SPEC, open_delivery, read_store
from topostack.model import DETAIL_DATASET
from topostack.operators import layer_schemas
from topostack.session import new_scratch_folder
from topostack.sources import archives, blobs, store
from topostack.sources.specs import DEFAULT_ENVIRONMENT, read_renames, read_specs
from topostack.storage.scratch import write_scratch_table
from topostack.storage.staging import stage_files


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object under each spec's prefix, with the reason it is selected or skipped."""
    object_name = col("object_name")
    return store.list_objects(
        read_store(spark, data_dir), read_specs(spark, data_dir)
    ).select(
        "spec_name",
        "object_name",
        names.strip_extension(names.base_name(object_name)).alias("stem"),
        names.extension(object_name).alias("extension"),
        "size_bytes",
        "last_modified",
        "verdict",
    )


def plan_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects each spec would load. This dry run reads no content and writes nothing."""
    selected_df = store.select_objects(
        read_store(spark, data_dir), read_specs(spark, data_dir)
    )
    return selected_df.select(
        "spec_name", "dataset", "run_order", "object_name", "size_bytes"
    )


def count_selected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files each spec would load. A spec that selects none cannot be imported."""
    return store.count_selected(
        read_store(spark, data_dir), read_specs(spark, data_dir)
    )


def manifest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and subfolders of every folder in the object store, with their sizes."""
    return store.list_folder_entries(read_store(spark, data_dir))


def stage_loose_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the default environment's non-archive files to a new staging folder per dataset."""
    delivery = open_delivery(
        spark, data_dir, environment=DEFAULT_ENVIRONMENT, is_zips=False
    )
    files_df = delivery.files.select("dataset", "path", *blobs.COLUMNS)
    staged_df = stage_files(
        files_df, new_scratch_folder(spark, "staging"), delivery.n_bytes
    )
    return write_scratch_table(staged_df, "staged-files").rows


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the large-scale archives into one new folder.

    On a path conflict, the archive whose name sorts last takes precedence.
    """
    delivery = open_delivery(spark, data_dir, spec_name=DEFAULT_DETAIL_SPEC)
    staged_df = stage_files(
        delivery.tree(), new_scratch_folder(spark, "staging"), delivery.n_bytes
    )
    manifest_df = staged_df.select(
        "path", "archive_name", "n_archives", "n_bytes", "md5"
    )
    return write_scratch_table(manifest_df, "staged-files").rows


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of every member of every selected archive, in all environments."""
    delivery = open_delivery(spark, data_dir, headers_only=True, is_zips=True)
    return archives.archive_report(delivery.members.rows)


def check_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered shapefile's completeness, readability, shape type and record count."""
    shapefiles_df = open_delivery(spark, data_dir, headers_only=True).shapefiles()
    return shapefiles_df.select(
        "spec_name",
        "shape_path",
        "layer",
        "status",
        "missing",
        "shape_type",
        "n_records",
    )


def count_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the record counts declared in the headers of valid shapefiles, per spec and layer."""
    return layer_schemas.source_counts(
        open_delivery(spark, data_dir, headers_only=True).shapefiles()
    )


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each delivered layer and report schema consistency across its files."""
    delivery = open_delivery(
        spark, data_dir, headers_only=True, environment=DEFAULT_ENVIRONMENT
    )
    fields_df = layer_schemas.layer_fields(delivery.shapefiles())
    return fields_df.filter(col("field_name").isNotNull()).select(
        "dataset",
        "layer",
        "field_name",
        "data_type",
        size("file_types").alias("n_types"),
        "max_width",
        "n_files_with",
        "n_files_without",
    )


def restore_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every delivered large-scale column to its full name and flag name collisions."""
    delivery = open_delivery(spark, data_dir, headers_only=True, dataset=DETAIL_DATASET)
    columns_df = layer_schemas.layer_columns(
        delivery.shapefiles(), read_renames(spark, data_dir)
    )
    return columns_df.select(
        "spec_name", "layer", "source_name", "column_name", "clash"
    )
