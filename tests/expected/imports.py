"""Expected results for importing deliveries into tables."""

from __future__ import annotations

from types import SimpleNamespace

from tests.expected import deliveries, register_expected
from tests.expected.deliveries import (
    columns,
    good,
    group_files_by_layer,
    n_vertices,
    specs,
)
from tests.expected.views import (
    Table,
    resolve_definitions,
    build_expected_views,
    loaded,
)
from tests.support.geometry import union_envelopes

COUNT_REPORT_SCHEMA = """layer string, n_files bigint, n_shapes bigint, n_rows bigint, n_deleted bigint,
            n_bad bigint, n_vertices bigint, column_names string"""


def verdict(t, spec):
    column_maps = [
        columns(t, spec, files) for files in group_files_by_layer(t, spec).values()
    ]
    if not deliveries.get_selected_objects(t, spec):
        return "no_files"
    if any(
        row[0] == spec.spec_name and row[2] != "ok"
        for row in deliveries.check_archives(t)
    ):
        return "faulty_archive"
    if any(file.status != "ok" for file in deliveries.shapefiles(t, spec.spec_name)):
        return "unsound_shapefile"
    return (
        "name_clash"
        if any(len(set(mapping.values())) < len(mapping) for mapping in column_maps)
        else "imported"
    )


def fit(t, **wanted):
    return [spec for spec in specs(t, **wanted) if verdict(t, spec) == "imported"]


def imported(t, spec):
    tables = {}
    for layer, files in group_files_by_layer(t, spec).items():
        column_map = columns(t, spec, files)
        fields = [
            ("ogc_fid", "BIGINT"),
            ("geom", "BINARY"),
            *(f[:2] for file in files for f in file.fields),
        ]
        types = {
            column_map[n]: deliveries.resolve_common_type(
                {t for f, t in fields if f == n}, "STRING"
            )
            for n in column_map
        }
        rows = []
        for feature_id, record in deliveries.numbered(files):
            values = {column_map[name]: value for name, value in record.values.items()}
            rows.append(
                SimpleNamespace(
                    values=values | {"ogc_fid": feature_id},
                    shape=record.shape,
                    wkb=record.wkb,
                )
            )
        tables[spec.dataset, layer] = Table(types, rows)
    return tables


def build_count_report(t, spec):
    for layer, files in group_files_by_layer(t, spec).items():
        reasons = [record.reason for file in files for record in file.records]
        n_rows = reasons.count(None)
        n_deleted = reasons.count("deleted")
        counts = (
            len(files),
            len(reasons),
            n_rows,
            n_deleted,
            len(reasons) - n_rows - n_deleted,
        )
        yield layer, *counts, n_vertices(good(files)), ",".join(
            sorted(columns(t, spec, files).values())
        )


@register_expected(COUNT_REPORT_SCHEMA)
def import_zipped_dataset(t):
    return [
        row
        for spec in fit(t, spec_name="acceptatie/bgt")
        for row in build_count_report(t, spec)
    ]


@register_expected(f"dataset string, {COUNT_REPORT_SCHEMA}")
def import_loose_datasets(t):
    for spec in fit(t, environment="acceptatie", is_zips=False):
        yield from ((spec.dataset, *row) for row in build_count_report(t, spec))


@register_expected(
    """dataset string, kind string, name string, n_rows bigint, n_columns int, xmin double,
            ymin double, xmax double, ymax double"""
)
def build_all(t):
    tables, views = {}, []
    for spec in specs(t, environment="acceptatie"):
        if verdict(t, spec) != "imported":
            break
        tables |= imported(t, spec)
    else:
        views = build_expected_views(t, "current", tables) or []
    for (dataset, name), (types, rows) in tables.items():
        yield dataset, "table", name, len(rows), len(types), *union_envelopes(
            r.shape for r in rows
        )
    for v in views:
        yield v.dataset, "view", v.name, len(v.rows), len(v.columns), *union_envelopes(
            r.shape for r in v.rows
        )


@register_expected("kind string, name string, rows_before bigint, rows_after bigint")
def replace_dataset(t):
    def count_table_rows(spec):
        return {
            ("table", name): len(table.rows)
            for (_, name), table in imported(t, spec).items()
        }

    before = {}
    for spec in fit(t, spec_name="productie/bgt"):
        views = build_expected_views(t, "current", imported(t, spec)) or []
        before = count_table_rows(spec) | {
            ("view", view.name): len(view.rows) for view in views
        }
    after = next(map(count_table_rows, fit(t, spec_name="acceptatie/bgt")), before)
    return [(*key, before.get(key), after.get(key)) for key in before | after]


@register_expected(
    "spec_name string, dataset string, verdict string, n_tables bigint, n_rows bigint"
)
def refuse_unfit_deliveries(t):
    published = {}
    for environment in ("productie", "ontwikkel", "test"):
        for spec in specs(t, environment=environment):
            if verdict(t, spec) == "imported":
                published[spec.dataset] = [
                    len(table.rows) for table in imported(t, spec).values()
                ]
            if environment != "productie":
                row_counts = published.get(spec.dataset, [])
                yield spec.spec_name, spec.dataset, verdict(t, spec), len(
                    row_counts
                ), sum(row_counts)


@register_expected(
    """dataset string, shape_path string, layer string, n_rows bigint, record_no_sum bigint,
            n_vertices bigint"""
)
def resume_import(t):
    for spec in fit(t, environment="acceptatie"):
        for f in deliveries.shapefiles(t, spec.spec_name):
            yield (
                spec.dataset,
                f.path,
                f.layer,
                len(f.good),
                sum(r.no for r in f.good),
                n_vertices(f.good),
            )


def build_layer_rows(t, spec_name, layer, wanted):
    (spec,) = specs(t, spec_name=spec_name)
    files = [
        file
        for file in group_files_by_layer(t, spec)[layer]
        if len(
            {
                deliveries.restore_column_name(t, spec, name)
                for name, _, _ in file.fields
            }
        )
        == len(file.fields)
    ]
    for feature_id, record in deliveries.numbered(files):
        raw_values = {
            deliveries.restore_column_name(t, spec, name): text
            for name, text in record.texts.items()
        }
        values = [
            deliveries.parse_dbf_value(raw_values.get(name, ""), data_type.upper())
            for name, data_type in wanted
        ]
        yield feature_id, deliveries.to_hex(record.wkb), *values


GRASSLAND_SCHEMA = """identificatie_namespace string, identificatie_lokaalid string, objectbegintijd date,
    objecteindtijd date, tijdstipregistratie string, eindregistratie string,
    lv_publicatiedatum string, bronhouder string, inonderzoek boolean, relatievehoogteligging int,
    bgt_status string, plus_status string, bgt_fysiekvoorkomen string, optalud boolean,
    plus_fysiekvoorkomen string"""


@register_expected(f"ogc_fid bigint, geometrie string, {GRASSLAND_SCHEMA}")
def load_grassland_layer(t):
    target_columns = [column.split() for column in GRASSLAND_SCHEMA.split(",")]
    return build_layer_rows(
        t, "acceptatie/bgt", "BGT_BTRN_grasland_agrarisch", target_columns
    )


@register_expected("ogc_fid bigint, geom string, wdl_bre_id bigint, area double")
def load_wide_water_layer(t):
    target_columns = [("WDL_bre_ID", "bigint"), ("AREA", "double")]
    return build_layer_rows(t, "acceptatie/kbk10", "WDL_breed_water", target_columns)


@register_expected(
    "dataset string, layer string, column_name string, difference string, n_definitions bigint"
)
def delivery_schema_drift(t):
    old_columns = {key: set(table.types) for key, table in loaded(t).items()}
    new_columns = {
        (spec.dataset, layer): set(columns(t, spec, files).values())
        for spec in specs(t, environment="acceptatie")
        for layer, files in group_files_by_layer(t, spec).items()
    }
    for key in old_columns | new_columns:
        layer_definitions = [
            d for d in resolve_definitions(t, "current") if (d.dataset, d.layer) == key
        ]
        for name in old_columns.get(key, set()) ^ new_columns.get(key, set()):
            scope = "column" if key in old_columns and key in new_columns else "layer"
            change = "added" if name in new_columns.get(key, ()) else "dropped"
            yield *key, name, f"{scope}_{change}", sum(
                name in d.attributes for d in layer_definitions
            )
