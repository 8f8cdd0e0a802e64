"""Expected results for the view sheet and the level views it defines."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import cache
from types import SimpleNamespace
from typing import NamedTuple

from tests.expected import register_expected
from tests.expected.deliveries import as_text, n_vertices, resolve_common_type
from tests.support.geometry import from_wkb, union_envelopes
from tests.support.tables import group_by_key, to_hex

LEVEL_COLUMN = "relatievehoogteligging"
LOOKUP_VALUES = {
    "ogc_fid": 7,
    "identificatieBAGPND": "0000770000000007",
    "bronhouder": "G000001",
    "objectbegintijd": date(2016, 2, 29),
    "hoek": 13.5,
}


class Table(NamedTuple):
    """In-memory table. Each row has ``values`` (keyed by exact column name), ``wkb`` and ``shape``."""

    types: dict
    rows: list


class ViewRow(NamedTuple):
    lvl: int
    values: tuple
    wkb: bytes

    @property
    def shape(self):
        return from_wkb(self.wkb)


def build_tables(t, features):
    features_by_layer = group_by_key(features, lambda f: (f.dataset, f.layer))
    tables = {}
    for key, columns in group_by_key(
        t.layer_columns, lambda c: (c.dataset, c.layer)
    ).items():
        rows = [
            SimpleNamespace(
                **vars(f),
                values={c.column_name: vars(f).get(c.stored_as) for c in columns},
            )
            for f in features_by_layer[key]
        ]
        tables[key] = Table({c.column_name: c.data_type for c in columns}, rows)
    return tables


@cache
def loaded(t):
    return build_tables(t, t.features)


def resolve_definitions(t, workbook=None, tables=None):
    definitions = []
    for row in sorted(t.view_sheet, key=lambda row: row.row_no):
        cells = (row.schema_name, row.table_name, row.category, row.geotype, row.attrs)
        if row.row_no > 1 and None not in cells and workbook in (None, row.workbook):
            d = SimpleNamespace(
                workbook=row.workbook, row_no=row.row_no, layer=row.table_name
            )
            d.dataset, d.family = (
                row.schema_name.lower(),
                f"{row.category}_{row.geotype}",
            )
            d.attributes = [name.strip() for name in row.attrs.split(",")]
            d.projected = [name for name in d.attributes if name != "geometrie"]
            d.table = (loaded(t) if tables is None else tables).get(
                (d.dataset, d.layer)
            )
            definitions.append(d)
    return definitions


def families(definitions):
    return group_by_key(
        [d for d in definitions if d.table], lambda d: (d.workbook, d.dataset, d.family)
    )


def lacking(branch):
    return {*branch.attributes, "geometrie", LEVEL_COLUMN} - {
        "null",
        *branch.table.types,
    }


def resolve_family_columns(branches):
    for n in range(max(len(branch.projected) for branch in branches)):
        projected = [
            (b.projected[n], b.table.types) for b in branches if n < len(b.projected)
        ]
        named = [(name, types) for name, types in projected if name != "null"]
        data_type = resolve_common_type(
            {types[name] for name, types in named if name in types}, "CONFLICT"
        )
        yield n + 1, named[0][0] if named else f"col_{n + 1}", data_type, len(
            projected
        ) - len(named)


def project_branch(branch, branches):
    double_flags = [
        data_type == "DOUBLE" for _, _, data_type, _ in resolve_family_columns(branches)
    ]
    for row in branch.table.rows:
        if row.values.get(LEVEL_COLUMN) is not None:
            values = [
                None if name == "null" else row.values.get(name)
                for name in branch.projected
            ]
            cast_values = (
                float(v) if is_double and v is not None else v
                for v, is_double in zip(values, double_flags)
            )
            yield ViewRow(row.values[LEVEL_COLUMN], tuple(cast_values), row.wkb)


def view_name(family, lvl):
    return f"{family}{lvl}".replace("-", "_")


def build_expected_views(t, workbook="current", tables=None):
    """Return the views defined by a workbook, or None if the workbook is invalid."""
    definitions = resolve_definitions(t, workbook, tables)
    views = []
    if sum(not d.table for d in definitions) > 8:
        return None
    for (_, dataset, family), branches in families(definitions).items():
        columns = list(resolve_family_columns(branches))
        has_arity_mismatch = len({len(branch.projected) for branch in branches}) > 1
        if (
            has_arity_mismatch
            or any(map(lacking, branches))
            or any(c[2] == "CONFLICT" for c in columns)
        ):
            return None
        rows = [row for branch in branches for row in project_branch(branch, branches)]
        by_level = group_by_key(
            set(rows) if len(branches) > 1 else rows, lambda row: row.lvl
        )
        for lvl in range(min(by_level, default=0), max(by_level, default=-1) + 1):
            view = SimpleNamespace(
                dataset=dataset, name=view_name(family, lvl), family=family, lvl=lvl
            )
            view.branches, view.rows = branches, by_level[lvl]
            view.columns = [*(column[1] for column in columns), "geometrie"]
            views.append(view)
    return (
        views
        if len({(view.dataset, view.name) for view in views}) == len(views)
        else None
    )


@register_expected(
    """workbook string, row_no int, dataset string, layer string, family string,
            attributes string, n_attributes int, branch_no int, n_branches int"""
)
def view_definitions(t):
    definitions = resolve_definitions(t)
    for d in definitions:
        row_numbers = [
            b.row_no for b in families(definitions)[d.workbook, d.dataset, d.family]
        ]
        attribute_summary = ",".join(d.attributes), len(d.attributes)
        branch_no = row_numbers.index(d.row_no) + 1 if d.table else None
        yield d.workbook, d.row_no, d.dataset, d.layer, d.family, *attribute_summary, branch_no, len(
            row_numbers
        )


@register_expected(
    """workbook string, row_no int, dataset string, layer string, family string,
            missing_no int, workbook_refused boolean"""
)
def missing_tables(t):
    for group in group_by_key(
        [d for d in resolve_definitions(t) if not d.table], lambda d: d.workbook
    ).values():
        for missing_no, d in enumerate(group, 1):
            yield d.workbook, d.row_no, d.dataset, d.layer, d.family, missing_no, len(
                group
            ) > 8


@register_expected(
    """workbook string, row_no int, column_name string, dataset string, layer string,
            attribute_no int"""
)
def missing_columns(t):
    for d in resolve_definitions(t):
        for name in lacking(d) if d.table else ():
            attribute_no = (
                d.attributes.index(name) + 1 if name in d.attributes else None
            )
            yield d.workbook, d.row_no, name, d.dataset, d.layer, attribute_no


@register_expected(
    """workbook string, row_no int, scope string, family string, layer string, n_found int,
            n_expected int, first_row_no int"""
)
def check_view_arity(t):
    branches = [d for d in resolve_definitions(t) if d.table]
    for scope, group_attr, columns_attr in (
        ("table", "layer", "attributes"),
        ("family", "family", "projected"),
    ):
        for first, *others in group_by_key(
            branches, lambda d: (d.workbook, d.dataset, vars(d)[group_attr])
        ).values():
            for d in others:
                n_found, n_expected = len(vars(d)[columns_attr]), len(
                    vars(first)[columns_attr]
                )
                if n_found != n_expected:
                    yield (
                        d.workbook,
                        d.row_no,
                        scope,
                        d.family,
                        d.layer,
                        n_found,
                        n_expected,
                        first.row_no,
                    )


@register_expected(
    """workbook string, dataset string, family string, column_no int, column_name string,
            data_type string, n_placeholders int"""
)
def view_columns(t):
    for key, branches in families(resolve_definitions(t)).items():
        yield from ((*key, *column) for column in resolve_family_columns(branches))


def count_rows_per_level(branches):
    levels = (
        row.values.get(LEVEL_COLUMN) for branch in branches for row in branch.table.rows
    )
    return Counter(lvl for lvl in levels if lvl is not None)


@register_expected(
    """family string, n_branches int, min_level int, max_level int, n_views bigint,
            n_empty_views bigint, first_view string, last_view string"""
)
def level_range(t):
    definitions = [d for d in resolve_definitions(t, "current") if d.dataset == "bgt"]
    for family, group in group_by_key(definitions, lambda d: d.family).items():
        branches = [d for d in group if d.table]
        if levels := count_rows_per_level(branches):
            bounds, n_views = (min(levels), max(levels)), max(levels) - min(levels) + 1
            names = [view_name(family, lvl) for lvl in bounds]
            yield family, len(branches), *bounds, n_views, n_views - len(levels), *names
        else:
            yield family, len(branches), None, None, 0, 0, None, None


@register_expected(
    "dataset string, family string, lvl int, view_name string, n_source_rows bigint"
)
def level_spine(t):
    for (_, dataset, family), branches in families(
        resolve_definitions(t, "current")
    ).items():
        levels = count_rows_per_level(branches)
        for lvl in range(min(levels, default=0), max(levels, default=-1) + 1):
            yield dataset, family, lvl, view_name(family, lvl), levels[lvl]


@register_expected(
    """view_name string, lvl int, identificatie_lokaalid string, bgt_functie string,
            wkb_hex string"""
)
def rail_level_views(t):
    return {
        (
            view_name("spoor_lijn", f.lvl),
            f.lvl,
            f.object_id,
            f.bgt_functie,
            to_hex(f.wkb),
        )
        for f in t.detail_features
        if f.layer in ("BGT_SPR_trein", "BGT_SPR_tram", "BGT_SPR_sneltram")
        and f.lvl is not None
    }


@register_expected(
    "identificatie_lokaalid string, bgt_type string, identificatiebagpnd string, wkb_hex string"
)
def ground_level_buildings(t):
    by_layer = group_by_key(
        [f for f in t.detail_features if f.lvl == 0], lambda f: f.layer
    )
    other_structures = by_layer["BGT_OBW_opslagtank"] + by_layer["BGT_OBW_overkapping"]
    return {
        *(
            (f.object_id, None, f.identificatiebagpnd, to_hex(f.wkb))
            for f in by_layer["BGT_PND_pand"]
        ),
        *((f.object_id, f.bgt_type, None, to_hex(f.wkb)) for f in other_structures),
    }


@register_expected("view_name string, lvl int, attribute_values string, wkb_hex string")
def level_view_rows(t):
    for view in build_expected_views(t) or []:
        for row in view.rows:
            yield view.name, view.lvl, "|".join(map(as_text, row.values)), to_hex(
                row.wkb
            )


@register_expected(
    """dataset string, view_name string, family string, lvl int, n_branches int, n_rows bigint,
            n_vertices bigint, column_names string"""
)
def build_level_views(t):
    for v in build_expected_views(t) or []:
        counts = len(v.branches), len(v.rows), n_vertices(v.rows)
        yield v.dataset, v.name, v.family, v.lvl, *counts, ",".join(v.columns)


@register_expected(
    "dataset string, view_name string, rows_first bigint, rows_second bigint, rows_third bigint"
)
def rebuild_level_views(t):
    states = [{}]
    for workbook in ("current", "revised", "draft"):
        views = build_expected_views(t, workbook)
        states.append(
            states[-1]
            if views is None
            else {(v.dataset, v.name): len(v.rows) for v in views}
        )
    for key in set().union(*states):
        yield *key, *(state.get(key) for state in states[1:])


@register_expected(
    """row_no int, family string, layer string, n_source bigint, n_without_level bigint,
            n_merged bigint, n_contributed bigint"""
)
def reconcile_view_rows(t):
    for branches in families(
        resolve_definitions(t, "current") if build_expected_views(t) is not None else []
    ).values():
        seen = set()
        for b in branches:
            rows = list(project_branch(b, branches))
            n_source = len(b.table.rows)
            n_contributed = len(set(rows) - seen) if len(branches) > 1 else len(rows)
            seen.update(rows)
            yield (
                b.row_no,
                b.family,
                b.layer,
                n_source,
                n_source - len(rows),
                len(rows) - n_contributed,
                n_contributed,
            )


@register_expected(
    """row_no int, feature_id bigint, column_names string, attribute_values string,
            n_absent int, wkb_hex string"""
)
def conform_columns(t):
    for d in resolve_definitions(t, "draft"):
        full_names = [t.renames.get(name, name) for name in d.attributes]
        names = [name for name in full_names if name != "geometrie"]
        for row in d.table.rows if d.table and d.dataset == "bgt" else []:
            values = "|".join(as_text(row.values.get(name)) for name in names)
            n_absent = sum(name not in d.table.types for name in names)
            yield d.row_no, row.feature_id, ",".join(names), values, n_absent, to_hex(
                row.wkb
            )


@register_expected(
    """dataset string, kind string, name string, n_lookup_columns int, n_rows bigint,
            xmin double, ymin double, xmax double, ymax double"""
)
def optimize_datasets(t):
    for (dataset, name), (types, rows) in loaded(t).items():
        n_lookup_columns = len(types.keys() - {"id", "geometrie", "geom"})
        yield dataset, "table", name, n_lookup_columns, len(rows), *union_envelopes(
            r.shape for r in rows
        )
    for v in build_expected_views(t) or []:
        yield v.dataset, "view", v.name, 0, len(v.rows), *union_envelopes(
            r.shape for r in v.rows
        )


@register_expected(
    """dataset string, layer string, n_rows bigint, n_without_geometry bigint,
            n_families bigint, n_undrawn bigint"""
)
def count_loaded_rows(t):
    for key, (_, rows) in loaded(t).items():
        layer_families = {
            d.family
            for d in resolve_definitions(t, "current")
            if (d.dataset, d.layer) == key
        }
        unrendered = [
            row
            for row in rows
            if not layer_families or not row.shape or row.lvl is None
        ]
        yield *key, len(rows), sum(not row.shape for row in rows), len(
            layer_families
        ), len(unrendered)


@register_expected(
    "column_name string, dataset string, layer string, attribute_values string, wkb_hex string"
)
def lookup_published_attribute(t):
    sorted_columns = sorted(
        t.layer_columns, key=lambda column: (column.ordinal, column.column_name)
    )
    for key, columns in group_by_key(
        sorted_columns, lambda column: (column.dataset, column.layer)
    ).items():
        names = [
            column.column_name for column in columns if column.data_type != "BINARY"
        ]
        for row in loaded(t)[key].rows:
            for name in LOOKUP_VALUES.keys() & names:
                if row.values[name] == LOOKUP_VALUES[name]:
                    yield (
                        name,
                        *key,
                        "|".join(as_text(row.values[n]) for n in names),
                        to_hex(row.wkb),
                    )
