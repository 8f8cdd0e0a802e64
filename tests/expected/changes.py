"""Reference implementations for the change feed and version history jobs."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace

from tests.expected import register_expected
from tests.expected.deliveries import n_vertices
from tests.expected.views import build_expected_views, build_tables
from tests.support.tables import group_by_key, to_hex


def object_of(row):
    return row.layer, row.object_id


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=UTC)
    except ValueError:
        return None


def deduplicate_changes(t):
    return {change.change_id: change for change in t.feature_changes}.values()


def get_valid_changes(t):
    valid_changes = [
        c
        for c in deduplicate_changes(t)
        if None not in (c.changed_at, *object_of(c))
        and c.change_type in ("insert", "update", "delete")
    ]
    return sorted(
        valid_changes, key=lambda change: (change.changed_at, change.change_id)
    )


def latest(t):
    return {object_of(change): change for change in get_valid_changes(t)}


def get_multi_wkb(change):
    return change.shape and change.shape.multi_wkb


def merged(t):
    changes = latest(t)
    existing_keys = {object_of(f) for f in t.detail_features}
    defaults = {"dataset": "bgt", "feature_id": None}
    new_rows = [
        defaults | {"layer": k[0], "object_id": k[1], "identificatie_lokaalid": k[1]}
        for k in changes.keys() - existing_keys
    ]
    for row in [*map(vars, t.detail_features), *new_rows]:
        change = changes.get((row["layer"], row["object_id"]))
        if change is None:
            yield SimpleNamespace(**row, change_id=None)
        elif change.change_type != "delete":
            update_columns = (
                "bronhouder",
                "lvl",
                "relatievehoogteligging",
                "bgt_status",
                "shape",
                "change_id",
            )
            yield SimpleNamespace(
                **row
                | {name: vars(change)[name] for name in update_columns}
                | {"wkb": get_multi_wkb(change)}
            )


@register_expected("change_id bigint, source_type string, wkb_hex string, srid int")
def promote_to_multi(t):
    for c in deduplicate_changes(t):
        source_type = (
            c.shape
            and "Multi" * c.shape.is_multi
            + ("Point", "LineString", "Polygon")[c.shape.kind - 1]
        )
        yield c.change_id, source_type, to_hex(get_multi_wkb(c)), c.shape and 28992


@register_expected(
    """feature_id bigint, layer string, identificatie_lokaalid string, bronhouder string,
            lvl int, bgt_status string, wkb_hex string, change_id bigint"""
)
def upsert_feature_changes(t):
    for f in merged(t):
        yield (
            f.feature_id,
            *object_of(f),
            f.bronhouder,
            f.lvl,
            f.bgt_status,
            to_hex(f.wkb),
            f.change_id,
        )


@register_expected(
    "view_name string, rows_before bigint, rows_after bigint, vertices_after bigint"
)
def refresh_changed_views(t):
    before = {view.name: len(view.rows) for view in build_expected_views(t) or []}
    rebuilt_views = build_expected_views(t, "current", build_tables(t, merged(t))) or []
    after = {
        view.name: (len(view.rows), n_vertices(view.rows)) for view in rebuilt_views
    }
    return [
        (name, before.get(name), *after.get(name, (None, None)))
        for name in before | after
    ]


@register_expected(
    "layer string, tile_x bigint, tile_y bigint, n_objects bigint, last_changed_at timestamp"
)
def stale_tiles(t):
    features_by_key = group_by_key(t.detail_features, object_of)
    tile_changes = []
    for key, change in latest(t).items():
        versions = features_by_key[key] + [change] * (change.change_type != "delete")
        tiles = {
            tile
            for version in versions
            if version.shape
            for tile in version.shape.tiles(250)
        }
        tile_changes += [((change.layer, *tile), change.changed_at) for tile in tiles]
    for key, entries in group_by_key(tile_changes, lambda entry: entry[0]).items():
        yield *key, len(entries), max(entries)[1]


@register_expected(
    """change_id bigint, layer string, identificatie_lokaalid string, version_no int,
            valid_from timestamp, valid_to timestamp, lvl int, ended_by_delete boolean"""
)
def feature_history(t):
    sentinel = SimpleNamespace(changed_at=None, change_type=None)
    for key, changes in group_by_key(get_valid_changes(t), object_of).items():
        versions = [
            (c, next_change)
            for c, next_change in pairwise([*changes, sentinel])
            if c.change_type != "delete" and c.changed_at != next_change.changed_at
        ]
        for version_no, (c, next_change) in enumerate(versions, 1):
            yield (
                c.change_id,
                *key,
                version_no,
                c.changed_at,
                next_change.changed_at,
                c.lvl,
                next_change.change_type == "delete",
            )


@register_expected(
    """feature_id bigint, layer string, identificatie_lokaalid string, lvl int,
            registered_at timestamp, wkb_hex string"""
)
def map_as_of(t):
    as_of = datetime(2020, 1, 1, tzinfo=UTC)
    latest_by_key = {}
    versions = [
        (parse_timestamp(f.tijdstipregistratie), f.feature_id, f)
        for f in t.detail_features
    ]
    for start, _, f in sorted(
        entry for entry in versions if entry[0] and entry[0] <= as_of
    ):
        end = parse_timestamp(f.eindregistratie)
        if (end is None or end > as_of) and (
            f.objecteindtijd or date.max
        ) > as_of.date():
            key = f.feature_id if f.object_id is None else object_of(f)
            latest_by_key[key] = (
                f.feature_id,
                *object_of(f),
                f.lvl,
                start,
                to_hex(f.wkb),
            )
    return latest_by_key.values()


@register_expected(
    """layer string, identificatie_lokaalid string, version_no int, started_at timestamp,
            ended_at timestamp, next_started_at timestamp, problem string"""
)
def check_version_chains(t):
    valid_features = [
        f
        for f in t.detail_features
        if f.object_id is not None and parse_timestamp(f.tijdstipregistratie)
    ]
    for key, features in group_by_key(valid_features, object_of).items():
        periods = {
            (parse_timestamp(f.tijdstipregistratie), parse_timestamp(f.eindregistratie))
            for f in features
        }
        versions = sorted(
            periods, key=lambda period: (period[0], period[1] is None, period[1])
        )
        for version_no, ((start, end), (next_start, _)) in enumerate(
            pairwise(versions), 1
        ):
            if end != next_start:
                problem = (
                    "not_closed"
                    if end is None
                    else "gap" if end < next_start else "overlap"
                )
                yield *key, version_no, start, end, next_start, problem


@register_expected(
    """layer string, identificatie_lokaalid string, change_id bigint, changed_at timestamp,
            bronhouder string, lvl int, bgt_status string, wkb_hex string"""
)
def stream_apply_changes(t):
    for key, c in latest(t).items():
        if c.change_type != "delete":
            yield (
                *key,
                c.change_id,
                c.changed_at,
                c.bronhouder,
                c.lvl,
                c.bgt_status,
                to_hex(get_multi_wkb(c)),
            )


@register_expected(
    "layer string, lvl int, n_start bigint, n_end bigint, n_entered bigint, n_left bigint"
)
def stream_level_counts(t):
    changes = latest(t)
    initial_levels = {
        (*object_of(f), f.lvl)
        for f in t.detail_features
        if None not in (f.object_id, f.lvl)
    }
    final_levels = {entry for entry in initial_levels if entry[:2] not in changes}
    final_levels |= {
        (*key, c.lvl)
        for key, c in changes.items()
        if c.change_type != "delete" and c.lvl is not None
    }
    for key, entries in group_by_key(
        initial_levels | final_levels, lambda entry: (entry[0], entry[2])
    ).items():
        before = initial_levels.intersection(entries)
        after = final_levels.intersection(entries)
        yield *key, len(before), len(after), len(after - before), len(before - after)


@register_expected(
    """change_date date, layer string, n_inserts bigint, n_updates bigint, n_deletes bigint,
            n_objects bigint, n_late bigint"""
)
def stream_change_windows(t):
    for key, changes in group_by_key(
        get_valid_changes(t), lambda c: (c.changed_at.date(), c.layer)
    ).items():
        type_counts = [
            sum(c.change_type == name for c in changes)
            for name in ("insert", "update", "delete")
        ]
        n_late = sum(c.received_at - c.changed_at > timedelta(hours=1) for c in changes)
        yield *key, *type_counts, len({c.object_id for c in changes}), n_late
