"""Expected results for lookups, data quality checks and metrics on the loaded features."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from datetime import timedelta
from itertools import islice, takewhile

from tests.expected import register_expected
from tests.expected.changes import parse_timestamp, object_of
from tests.expected.deliveries import in_range, n_vertices
from tests.expected.views import build_expected_views
from tests.support.geometry import (
    LINE,
    POINT,
    POLYGON,
    Shape,
    box_ring,
    union_envelopes,
    envelopes_intersect,
    get_tile_index,
)
from tests.support.tables import build_arrow_table, group_by_key


def filter_by_geometry_kind(features, kind, *layer_prefixes):
    matches = [f for f in features if f.shape and f.shape.kind == kind]
    return [f for f in matches if f.layer.startswith(layer_prefixes or "")]


def filter_by_layer(features, layer):
    return [f for f in features if f.layer == layer]


def get_distinct_requests(t, request_type):
    return {
        r.request_id: r for r in t.map_requests if r.request_type == request_type
    }.values()


def get_valid_bbox(r):
    bbox = r.xmin, r.ymin, r.xmax, r.ymax
    return bbox if None not in bbox and r.xmin <= r.xmax and r.ymin <= r.ymax else None


def first_id(features):
    return min((f.feature_id for f in features), default=None)


def find_connected_components(features, get_keys):
    """Yield connected components of features linked by a shared key, using breadth-first search."""
    by_key = group_by_key(
        [(key, f) for f in features for key in get_keys(f)], lambda pair: pair[0]
    )
    unvisited = {f.feature_id: f for f in features}
    while unvisited:
        component = [unvisited.popitem()[1]]
        for member in component:
            for key in get_keys(member):
                neighbor_ids = {f.feature_id for _, f in by_key.pop(key, [])}
                component += [
                    unvisited.pop(feature_id)
                    for feature_id in neighbor_ids & unvisited.keys()
                ]
        yield component


@register_expected(
    """dataset string, feature_id bigint, layer string, xmin double, ymin double, xmax double,
            ymax double"""
)
def filter_bbox(t):
    for f in t.features:
        if f.shape and envelopes_intersect(
            f.shape.envelope, (118100, 460000, 120100, 461500)
        ):
            yield f.dataset, f.feature_id, f.layer, *f.shape.envelope


@register_expected("request_id bigint, status string, n_rows bigint, n_bytes bigint")
def viewport_lookup(t):
    views = {
        v.name: [(r.shape.envelope, len(r.wkb)) for r in v.rows if r.wkb]
        for v in build_expected_views(t) or []
    }
    for r in get_distinct_requests(t, "map"):
        if not (bbox := get_valid_bbox(r)):
            yield r.request_id, "bad_rectangle", None, None
        elif r.view_name not in views:
            yield r.request_id, "unknown_view", None, None
        else:
            sizes = [
                size
                for envelope, size in views[r.view_name]
                if envelopes_intersect(envelope, bbox)
            ]
            yield r.request_id, "ok", len(sizes), sum(sizes)


@register_expected(
    """request_id bigint, known_column boolean, n_features bigint, n_layers bigint,
            first_feature_id bigint"""
)
def attribute_lookup(t):
    string_columns = [
        field.name
        for field in build_arrow_table("detail_features", []).schema
        if field.type == "string"
    ]
    by_value = {
        name: group_by_key(t.detail_features, lambda f: vars(f)[name])
        for name in string_columns
    }
    for r in get_distinct_requests(t, "search"):
        is_known_column = r.search_column in string_columns
        matches = (
            by_value[r.search_column][r.search_value]
            if is_known_column and r.search_value is not None
            else []
        )
        yield r.request_id, is_known_column, len(matches), len(
            {f.layer for f in matches}
        ), first_id(matches)


@register_expected(
    "request_id bigint, n_hits bigint, feature_id bigint, layer string, lvl int"
)
def feature_info_lookup(t):
    polygons = filter_by_geometry_kind(t.detail_features, POLYGON)
    for r in get_distinct_requests(t, "info"):
        hits = (
            [f for f in polygons if f.shape.covers((r.x, r.y))]
            if None not in (r.x, r.y)
            else []
        )
        top = max(
            hits,
            key=lambda f: (f.lvl is not None, f.lvl or 0, -f.feature_id),
            default=None,
        )
        yield (
            r.request_id,
            len(hits),
            *((top.feature_id, top.layer, top.lvl) if top else [None] * 3),
        )


@register_expected(
    "request_id bigint, feature_id bigint, label_tekst string, distance_m double"
)
def nearest_house_number(t):
    labels = filter_by_geometry_kind(
        filter_by_layer(t.detail_features, "BGT_LBL_huisnummer"), POINT
    )
    label_points = [
        (vertex, f.feature_id, f.label_tekst)
        for f in labels
        for vertex in set(f.shape.vertices)
    ]
    for r in get_distinct_requests(t, "info"):
        if None not in (r.x, r.y):
            candidates = (
                (math.dist(vertex, (r.x, r.y)), label_id, text)
                for vertex, label_id, text in label_points
            )
            distance, feature_id, text = min(candidates, default=[None] * 3)
            yield r.request_id, feature_id, text, distance


@register_expected(
    """window_start timestamp, view_name string, n_requests bigint, n_clients bigint,
            max_width_m double"""
)
def stream_view_demand(t):
    entries = []
    for r in get_distinct_requests(t, "map"):
        if get_valid_bbox(r) and r.view_name is not None:
            event_time = r.requested_at
            latest_start = event_time.replace(
                minute=event_time.minute // 15 * 15, second=0, microsecond=0
            )
            entries += [
                ((latest_start - timedelta(minutes=15 * n), r.view_name), r)
                for n in range(4)
            ]
    for key, group in group_by_key(entries, lambda entry: entry[0]).items():
        clients = {r.client_id for _, r in group} - {None}
        yield *key, len(group), len(clients), max(r.xmax - r.xmin for _, r in group)


@register_expected(
    """dataset string, side_m int, tile_x bigint, tile_y bigint, n_features bigint,
            n_layers bigint, n_vertices bigint"""
)
def tile_pyramid_counts(t):
    for tile_size in (125, 250, 500, 1000, 2000, 4000, 8000):
        tiled_features = [
            ((f.dataset, tile_size, *tile), f)
            for f in t.features
            if f.shape
            for tile in f.shape.tiles(tile_size)
        ]
        for key, group in group_by_key(tiled_features, lambda entry: entry[0]).items():
            yield *key, len(group), len({f.layer for _, f in group}), n_vertices(
                f for _, f in group
            )


@register_expected(
    """tile_x bigint, tile_y bigint, layer string, n_features bigint, n_home bigint,
            n_bytes bigint, first_feature_id bigint"""
)
def export_sheet_extracts(t):
    tiled_features = [
        ((*tile, f.layer), f)
        for f in t.detail_features
        if f.shape
        for tile in f.shape.tiles(1000)
    ]
    for key, entries in group_by_key(tiled_features, lambda entry: entry[0]).items():
        features = [f for _, f in entries]
        n_centred = sum(
            get_tile_index(f.shape.centre, 1000) == key[:2] for f in features
        )
        yield *key, len(features), n_centred, sum(
            len(f.wkb) for f in features
        ), first_id(features)


@register_expected(
    "side_m int, tile_x bigint, tile_y bigint, n_features bigint, n_bytes bigint"
)
def adaptive_tiles(t):
    def split_tiles(features, tile_size):
        for tile, group in group_by_key(
            features, lambda f: get_tile_index(f.shape.centre, tile_size)
        ).items():
            if len(group) > 200 and tile_size > 1:
                yield from split_tiles(group, tile_size // 2)
            else:
                yield tile_size, *tile, len(group), sum(len(f.wkb) for f in group)

    return split_tiles([f for f in t.detail_features if f.shape], 65536)


@register_expected(
    """dataset string, search_name string, display_name string, n_labels bigint,
            n_spellings bigint, xmin double, ymin double, xmax double, ymax double"""
)
def label_gazetteer(t):
    labels = [
        (f, f.label_tekst)
        for f in filter_by_layer(t.detail_features, "BGT_LBL_straatnaam")
    ]
    labels += [(f, f.naam) for f in t.overview_features]

    def get_search_key(label):
        return label[0].dataset, " ".join(
            unicodedata.normalize("NFC", label[1]).lower().split()
        )

    for (dataset, name), group in group_by_key(
        [(f, text) for f, text in labels if text and f.shape], get_search_key
    ).items():
        spellings = Counter(text for _, text in group)
        display_name = min(spellings, key=lambda text: (-spellings[text], text))
        if name:
            yield dataset, name, display_name, len(group), len(
                spellings
            ), *union_envelopes(f.shape for f, _ in group)


@register_expected(
    "feature_id bigint, layer string, identificatie_lokaalid string, n_copies bigint"
)
def deduplicate_features(t):
    def get_dedup_key(f):
        return tuple(
            v
            for name, v in vars(f).items()
            if name not in ("feature_id", "ogc_fid", "shape")
        )

    return [
        (first_id(group), *object_of(group[0]), len(group))
        for group in group_by_key(t.detail_features, get_dedup_key).values()
    ]


@register_expected("dataset string, feature_id bigint, problem string, layer string")
def check_geometries(t):
    for f in t.features:
        shape = f.shape
        problems = {
            "no_geometry": not shape,
            "out_of_range": shape and not all(map(in_range, shape.vertices)),
            "repeated_vertex": shape
            and any(a == b for path in shape.paths for a, b in zip(path, path[1:])),
            "tangled": shape and shape.tangled,
        }
        yield from (
            (f.dataset, f.feature_id, name, f.layer)
            for name in problems
            if problems[name]
        )


@register_expected(
    """feature_id bigint, dataset string, layer string, stated_area double,
            measured_area double, problem string"""
)
def check_stated_area(t):
    for f in filter_by_geometry_kind(t.overview_features, POLYGON):
        measured = f.shape.area
        if f.area is None or abs(f.area - measured) > 0.01 * abs(measured):
            problem = (
                "missing"
                if f.area is None
                else "too_small" if f.area < measured else "too_large"
            )
            yield f.feature_id, f.dataset, f.layer, f.area, measured, problem


@register_expected(
    "feature_id bigint, status string, n_buildings bigint, building_feature_id bigint"
)
def check_house_numbers(t):
    buildings = group_by_key(
        filter_by_layer(t.detail_features, "BGT_PND_pand"),
        lambda f: f.identificatiebagpnd,
    )
    for f in filter_by_layer(t.detail_features, "BGT_LBL_huisnummer"):
        matches = buildings[f.identificatiebagpnd]
        if f.identificatiebagpnd is None:
            yield f.feature_id, "no_reference", 0, None
        elif not matches:
            yield f.feature_id, "unknown_building", 0, None
        elif not filter_by_geometry_kind([f], POINT) or not filter_by_geometry_kind(
            matches, POLYGON
        ):
            yield f.feature_id, "no_geometry", len(matches), None
        else:
            covering = [
                b
                for b in filter_by_geometry_kind(matches, POLYGON)
                if b.shape.covers(f.shape.vertices[0])
            ]
            yield f.feature_id, "inside" if covering else "outside", len(
                matches
            ), first_id(covering)


@register_expected(
    """feature_a bigint, feature_b bigint, layer_a string, layer_b string, lvl int,
            overlap_area double"""
)
def same_level_overlaps(t):
    current = [
        f
        for f in t.detail_features
        if (f.eindregistratie, f.objecteindtijd) == (None, None)
    ]
    polygons = [
        f
        for f in filter_by_geometry_kind(current, POLYGON)
        if f.lvl is not None and not f.shape.tangled
    ]
    polygons.sort(key=lambda f: f.shape.envelope)
    for index, left in enumerate(polygons):
        candidates = islice(polygons, index + 1, None)
        for right in takewhile(
            lambda f: f.shape.envelope[0] < left.shape.envelope[2], candidates
        ):
            is_same_object = (
                left.object_id is not None and left.object_id == right.object_id
            )
            if (
                left.lvl == right.lvl
                and not is_same_object
                and envelopes_intersect(left.shape.envelope, right.shape.envelope)
            ):
                a, b = sorted([left, right], key=lambda f: f.feature_id)
                if (area := a.shape.shared_area(b.shape)) > 0.1:
                    yield a.feature_id, b.feature_id, a.layer, b.layer, a.lvl, area


@register_expected(
    "track_id bigint, surface_id bigint, surface_layer string, relation string"
)
def rail_crossings(t):
    surfaces = filter_by_geometry_kind(
        t.detail_features, POLYGON, "BGT_WGL_", "BGT_WDL_"
    )
    for track in filter_by_geometry_kind(t.detail_features, LINE, "BGT_SPR_"):
        for surface in surfaces:
            if surface.shape.covers_some_of(track.shape):
                level_diff_sign = (
                    None
                    if None in (track.lvl, surface.lvl)
                    else (track.lvl > surface.lvl) - (track.lvl < surface.lvl)
                )
                relation = {None: "unknown", 1: "over", -1: "under", 0: "at_grade"}[
                    level_diff_sign
                ]
                yield track.feature_id, surface.feature_id, surface.layer, relation


@register_expected(
    """tile_x bigint, tile_y bigint, n_buildings bigint, n_missing bigint, missing_area double,
            first_feature_id bigint"""
)
def buildings_missing_from_overview(t):
    blocks = [
        f
        for f in filter_by_geometry_kind(
            filter_by_layer(t.overview_features, "GBW_bouwblok"), POLYGON
        )
        if f.dataset == "kbk10"
    ]
    buildings = filter_by_geometry_kind(
        filter_by_layer(t.detail_features, "BGT_PND_pand"), POLYGON
    )
    for tile, group in group_by_key(
        buildings, lambda f: get_tile_index(f.shape.centre, 250)
    ).items():
        if missing := [
            f for f in group if not any(b.shape.covers(f.shape.centre) for b in blocks)
        ]:
            yield (
                *tile,
                len(group),
                len(missing),
                sum(f.shape.area for f in missing),
                first_id(missing),
            )


@register_expected(
    "scope string, layer string, lvl int, n_features bigint, area_m2 double, length_m double"
)
def layer_level_measures(t):
    groups = {("all", None, None): t.detail_features}
    groups |= group_by_key(t.detail_features, lambda f: ("layer_level", f.layer, f.lvl))
    groups |= group_by_key(t.detail_features, lambda f: ("layer", f.layer, None))
    groups |= group_by_key(t.detail_features, lambda f: ("level", None, f.lvl))
    for key, group in groups.items():
        shapes = [f.shape for f in group if f.shape]
        yield *key, len(group), math.fsum(s.area for s in shapes), math.fsum(
            s.length for s in shapes
        )


@register_expected(
    "tile_x bigint, tile_y bigint, layer string, n_features bigint, area_m2 double"
)
def land_cover_grid(t):
    clipped_areas = [
        (
            (x, y, f.layer),
            f.shape.shared_area(Shape(POLYGON, [[box_ring(250 * x, 250 * y, 250)]])),
        )
        for f in filter_by_geometry_kind(t.detail_features, POLYGON)
        if f.lvl == 0 and not f.shape.tangled
        for x, y in f.shape.tiles(250)
    ]
    for key, group in group_by_key(
        [entry for entry in clipped_areas if entry[1] > 0.1], lambda entry: entry[0]
    ).items():
        yield *key, len(group), sum(area for _, area in group)


@register_expected(
    """bronhouder string, n_features bigint, n_objects bigint, n_under_review bigint,
            n_incomplete bigint, median_delay_s bigint, p90_delay_s bigint"""
)
def source_holder_report(t):
    for holder, group in group_by_key(
        t.detail_features, lambda f: f.bronhouder
    ).items():
        timestamps = [
            (
                parse_timestamp(f.lv_publicatiedatum),
                parse_timestamp(f.tijdstipregistratie),
            )
            for f in group
        ]
        delays = sorted(
            (end - start) // timedelta(seconds=1)
            for end, start in timestamps
            if end and start
        )
        percentiles = [
            delays[math.ceil(len(delays) * n / 10) - 1] if delays else None
            for n in (5, 9)
        ]
        n_objects = len({object_of(f) for f in group if f.object_id is not None})
        n_incomplete = sum(None in (f.object_id, f.lvl, f.shape) for f in group)
        yield holder, len(group), n_objects, sum(
            f.inonderzoek is True for f in group
        ), n_incomplete, *percentiles


@register_expected(
    "feature_id bigint, network_id bigint, n_tracks bigint, n_levels bigint, length_m double"
)
def rail_networks(t):
    def get_endpoints(f):
        return [point for path in f.shape.paths for point in path[:1] + path[-1:]]

    for component in find_connected_components(
        filter_by_geometry_kind(t.detail_features, LINE, "BGT_SPR_"), get_endpoints
    ):
        network = (
            first_id(component),
            len(component),
            len({f.lvl for f in component} - {None}),
            sum(f.shape.length for f in component),
        )
        yield from ((f.feature_id, *network) for f in component)


@register_expected(
    """block_id bigint, lvl int, n_buildings bigint, area_m2 double, xmin double, ymin double,
            xmax double, ymax double"""
)
def building_blocks(t):
    buildings = filter_by_geometry_kind(
        filter_by_layer(t.detail_features, "BGT_PND_pand"), POLYGON
    )
    for component in find_connected_components(
        buildings, lambda f: [(f.lvl, vertex) for vertex in f.shape.vertices]
    ):
        shapes = [f.shape for f in component]
        yield (
            first_id(component),
            component[0].lvl,
            len(component),
            sum(s.area for s in shapes),
            *union_envelopes(shapes),
        )
