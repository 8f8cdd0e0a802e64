"""Load a single layer into a table with a fixed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, lit, size, transform

from topostack.functions.names import apply_renames
from topostack.model import (
    DETAIL_DATASET,
    FEATURE_KEY,
    REJECTS,
    SOURCE_GEOMETRY,
    TABLE,
    VIEW,
    Relation,
    to_stored_fields,
)
from topostack.operators.layer_schemas import with_id_offsets
from topostack.plans.importing import ADDED_COLUMNS, rejects_target, stage_records
from topostack.session import new_scratch_folder
from topostack.sources import cells
from topostack.sources.delivery import Delivery
from topostack.sources.specs import SourceSpec
from topostack.storage import writer
from topostack.storage.scratch import materialize
from topostack.storage.warehouse import Warehouse
from topostack.storage.writer import StorageLayout, WriteTarget


def _build_target(
    dataset: str, layer: str, columns: Mapping[str, str], renames: Mapping[str, str]
) -> WriteTarget:
    added_columns = {FEATURE_KEY: "BIGINT", SOURCE_GEOMETRY: "BINARY"}
    types = {
        renames.get(name, name): data_type for name, data_type in added_columns.items()
    } | columns
    expressions = [ADDED_COLUMNS[name] for name in added_columns]
    for column, data_type in columns.items():
        sources = [
            name
            for name in sorted({column, *renames})
            if renames.get(name, name) == column
        ]
        expressions.append(cells.parsed_as(sources, data_type))
    table = Relation(dataset, TABLE, layer, to_stored_fields(types.items()))
    return WriteTarget(table, writer.partition_name(0, layer), tuple(expressions))


def load_layer(
    store: DataFrame,
    spec: SourceSpec,
    layer: str,
    columns: Mapping[str, str],
    renames: Mapping[str, str],
    warehouse: Warehouse,
    layout: StorageLayout = StorageLayout(),
) -> Relation:
    """Load a layer's valid files into one table and publish it with the dataset's other tables.

    The table has the key, the geometry and ``columns`` (name after renaming, mapped to type),
    which protects readers from schema drift when a supplier adds, drops or retypes a field. Files
    in which two fields are renamed to the same name are ambiguous and are skipped. Invalid records
    go to a rejects table named after the layer. Views are not rebuilt.
    """
    renames = renames if spec.dataset == DETAIL_DATASET else {}
    field_names = array_distinct("fields.field_name")
    renamed_fields = array_distinct(
        transform(field_names, lambda name: apply_renames(name, renames))
    )
    delivery = Delivery.open(store, [spec], layer=layer)
    unambiguous_files = delivery.shapefiles().filter(
        size(renamed_fields) == size(field_names)
    )

    target = _build_target(spec.dataset, layer, columns, renames)
    rejects = rejects_target(spec.dataset, 1, layer)
    partition_cols = {"layer_part": lit(target.part), "rejects_part": lit(rejects.part)}
    routed_files = with_id_offsets(materialize(unambiguous_files).rows).withColumns(
        partition_cols
    )
    stage = stage_records(
        routed_files, delivery.n_bytes, new_scratch_folder(warehouse.spark, "layer")
    )
    written = writer.write_targets(stage, [target, rejects], warehouse, layout)

    published = warehouse.relations(spec.dataset, [TABLE, VIEW, REJECTS])
    unchanged = [r for r in published if r.kind == VIEW or r.name != layer]
    warehouse.publish(spec.dataset, [*unchanged, *written])
    return written[0]
