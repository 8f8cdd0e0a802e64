"""The smallest input tables, extended with rows for every edge case the jobs must handle.

All added data is synthetic, including the corrupt files and values.
"""

from __future__ import annotations

import math
import struct
import zipfile
from datetime import UTC, date, datetime, timedelta

from tests.support import deliveries
from tests.support.deliveries import (
    SHP_LINE,
    SHP_MULTIPOINT,
    SHP_POINT,
    SHP_POLYGON,
    build_shapefile,
)
from tests.support.geometry import (
    LINE,
    POINT,
    POLYGON,
    box_ring,
    lines,
    points_wkb,
    polygon_wkb,
    to_wkb,
)
from tests.support.tables import TABLE_NAMES, get_test_data_dir, read_rows, write_tables

# Origin of the synthetic features: an empty area of the map, on a tile boundary at every tile size.
X, Y = 128_000.0, 472_000.0
LEVEL = "relatievehoogteligging"
OBJECT_ID = "identificatie_lokaalid"
BASE_TIMESTAMP = datetime(2024, 3, 5, 12, tzinfo=UTC)

INVALID_GEOMETRIES = [
    b"",
    b"\x01",
    b"not a geometry at all",
    polygon_wkb(box_ring(X, Y, 5))[:-3],
    to_wkb(POLYGON, []),
    to_wkb(LINE, [[[]]]),
    points_wkb((math.nan, Y)),
    lines([(X, Y), (math.inf, Y)]),
    polygon_wkb([(X, Y), (X, math.nan), (X + 1, Y), (X, Y)]),
    struct.pack("<BII", 1, 6, 0xFFFFFFFF),
    struct.pack("<BII", 1, 7, 1) + to_wkb(POINT, [[[(X, Y)]]], multi=False),
    struct.pack("<BII", 1, 5, 1) + to_wkb(POINT, [[[(X, Y)]]], multi=False),
]


def at(*offsets):
    return [(X + dx, Y + dy) for dx, dy in offsets]


def make_star_ring(x, y, n_vertices, radius):
    """Return a closed star-shaped ring with vertices snapped to a 1/8 m grid."""
    radii = [radius * (0.6 + 0.4 * (n * 7 % 5) / 4) for n in range(n_vertices)]
    angles = [2 * math.pi * n / n_vertices for n in range(n_vertices)]
    ring = [
        (x + r * math.cos(a) // 0.125 / 8, y + r * math.sin(a) // 0.125 / 8)
        for r, a in zip(radii, angles)
    ]
    return [*ring, ring[0]]


def make_feature(layer, geometry, object_id=None, lvl=0, **columns):
    return {
        "layer": layer,
        "geometrie": geometry,
        OBJECT_ID: object_id,
        LEVEL: lvl,
        **columns,
    }


def _generate_polygon_features():
    road = "BGT_WGL_rijbaan"
    water = "BGT_WDL_watervlakte"
    building = "BGT_PND_pand"
    yield make_feature(
        water,
        polygon_wkb(box_ring(X, Y, 100), box_ring(X + 40, Y + 40, 20)[::-1]),
        "pond",
    )
    yield make_feature(road, polygon_wkb(box_ring(X + 40, Y + 40, 20)), "island")
    yield make_feature(road, polygon_wkb(box_ring(X + 5, Y + 5, 10)[::-1]), "inside")
    yield make_feature(road, polygon_wkb(box_ring(X + 5, Y + 5, 10)), "above", 2)
    yield make_feature(road, polygon_wkb(box_ring(X + 5, Y + 5, 10)), "nowhere", None)
    yield make_feature(
        road, polygon_wkb(at((200, 0), (220, 20), (220, 0), (200, 20), (200, 0))), "bow"
    )
    yield make_feature(
        road,
        polygon_wkb(at((240, 0), (250, 10), (260, 20), (260, 0), (240, 20), (240, 0))),
        "pinch",
    )
    yield make_feature(
        water, polygon_wkb(box_ring(X + 235, Y + 2, 30, 15)), "over the pinch"
    )
    yield make_feature(
        water,
        to_wkb(POLYGON, [[box_ring(X + 300, Y, 50)], [box_ring(X + 310, Y + 10, 10)]]),
        "nested",
    )
    yield make_feature(road, polygon_wkb(box_ring(X + 305, Y + 5, 10)), "on the nested")
    yield make_feature(
        water, polygon_wkb(make_star_ring(X + 1000, Y + 1000, 400, 600)), "lake"
    )
    yield make_feature(
        water, polygon_wkb(make_star_ring(X + 1300, Y + 1100, 150, 500)), "other lake"
    )
    yield make_feature(
        water, polygon_wkb(box_ring(X - 11_000, Y - 13_000, 9_000)), "flood", 1
    )
    yield make_feature(road, polygon_wkb(box_ring(-300.0, -260.0, 100)), "below zero")
    for _ in range(3):
        yield make_feature(
            building,
            polygon_wkb(box_ring(X + 400, Y, 10)),
            None,
            identificatiebagpnd="twice",
        )
    for _ in range(260):
        yield make_feature(
            building,
            polygon_wkb(box_ring(X + 405, Y + 5, 10)),
            "copied",
            identificatiebagpnd="copied",
        )
    for n in range(40):
        yield make_feature(
            building,
            polygon_wkb(box_ring(X + 500 + 8 * (n * 17 % 40), Y, 8, 10 + n % 3)),
            f"row {n}",
        )
    yield make_feature(
        building, polygon_wkb(box_ring(X + 500, Y + 50, 8)), "no level", None
    )
    yield make_feature(
        building, polygon_wkb(box_ring(X + 508, Y + 58, 8)), "no level either", None
    )
    yield make_feature(building, points_wkb((X, Y)), "a dot", identificatiebagpnd="dot")


def _generate_line_and_point_features():
    rail = "BGT_SPR_trein"
    house_number = "BGT_LBL_huisnummer"
    yield make_feature(rail, lines(at((-10, 50), (110, 52))), "through", 1)
    yield make_feature(rail, lines(at((-10, 10), (10, -10))), "past the corner", -1)
    yield make_feature(rail, lines(at((45, 45), (55, 55))), "in the hole", None)
    yield make_feature(
        rail, lines(at((-5, 95), (-5, 105), (5, 105))), "by the corner", 5
    )
    yield make_feature(
        rail, lines([], at((70, 70)), at((900, 1000), (905, 1000))), "odd members"
    )
    for n in range(60):
        start = 10 * (n * 23 % 60)
        yield make_feature(
            "BGT_SPR_tram",
            lines(at((start, -50), (start + 10, -50))),
            f"chain {n}",
            n % 2,
        )
    for building_id, offset in [
        ("copied", (405, 7)),
        ("copied", (404, 7)),
        ("twice", (410, 10)),
        ("dot", (0, 0)),
    ]:
        yield make_feature(
            house_number,
            points_wkb(*at(offset, (406, 6))),
            identificatiebagpnd=building_id,
            hoek=math.nan,
        )
    yield make_feature(
        house_number,
        lines(at((406, 6), (407, 7))),
        identificatiebagpnd="copied",
        hoek=math.inf,
    )
    for point in at((2000, -10), (2000, 10), (2010, 0)):
        yield make_feature(
            house_number, points_wkb(point), label_tekst="a|b", identificatiebagpnd=""
        )
    for text in (
        "Caf\u00e9  Plein",
        "cafe\u0301\u00a0plein",
        " CAF\u00c9\tPLEIN\u2003",
        "\u00a0",
        "",
    ):
        yield make_feature("BGT_LBL_straatnaam", points_wkb((X, Y)), label_tekst=text)
    yield make_feature(
        "not in the catalog", points_wkb((120_100.0, 461_500.0)), "stray"
    )
    for layer in (rail, house_number, "BGT_PND_pand", "BGT_WGL_voetpad"):
        for geometry in [None, *INVALID_GEOMETRIES]:
            yield make_feature(
                layer, geometry, "unusable", identificatiebagpnd="unusable"
            )


def _versions():
    periods = [
        ("2019-01-01T00:00:00", "2020-01-01T00:00:00"),
        ("2019-01-01T00:00:00.000", None),
        ("2020-01-01T00:00:00", "2020-01-01T00:00:00.001"),
        ("2020-01-01T00:00:00", "2021-02-29T00:00:00"),
        ("2020-01-01T00:00:00.001", None),
        ("2019-06-01 00:00:00", None),
        ("2019-06-01T24:00:00", None),
        ("2019-06-01T23:59:60", None),
        ("2019-06-01T00:00:00\n", None),
        ("1500-06-01T00:00:00", "0000-01-01T00:00:00"),
    ]
    for start, end in periods:
        timestamps = {
            "tijdstipregistratie": start,
            "eindregistratie": end,
            "lv_publicatiedatum": "2020-01-01T00:00:00",
        }
        yield make_feature(
            "BGT_VGT_boom", points_wkb((X, Y)), "old oak", bronhouder="", **timestamps
        )
        yield make_feature(
            "BGT_VGT_boom",
            points_wkb((X, Y)),
            None,
            objecteindtijd=date(2020, 1, 1 + bool(end)),
            **timestamps,
        )


def _generate_changes():
    def make_change(
        change_type,
        object_id,
        minutes,
        late_days=0,
        geometry=None,
        lvl=0,
        layer="BGT_PND_pand",
    ):
        changed_at = BASE_TIMESTAMP + timedelta(minutes=minutes)
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(late_days, hours=1),
        }
        return make_feature(
            layer, geometry, object_id, lvl, change_type=change_type, **timestamps
        )

    single_polygon = to_wkb(POLYGON, [[box_ring(X, Y, 250)]], ">", multi=False)
    mixed_endian = (
        struct.pack(">BII", 0, 4, 2)
        + points_wkb((X, Y))[9:]
        + to_wkb(POINT, [[at((1, 1))]], ">", False)
    )
    yield make_change("update", "copied", 0, geometry=single_polygon, lvl=3)
    yield make_change("delete", "row 1", 10)
    yield make_change("update", "row 1", 5, late_days=20, geometry=single_polygon)
    yield make_change("delete", "by the corner", 0, layer="BGT_SPR_trein")
    yield make_change(
        "insert",
        "new",
        0,
        geometry=mixed_endian,
        layer="BGT_PAL_hectometerpaal",
        lvl=-4,
    )
    yield make_change(
        "insert", "new", 0, geometry=mixed_endian, layer="an unknown layer"
    )
    yield make_change("delete", "never there", 0)
    yield make_change("UPDATE", "row 2", 0)
    yield make_change(None, "row 2", 0)
    yield make_change("update", None, 0)
    for index, geometry in enumerate(INVALID_GEOMETRIES):
        yield make_change("update", f"row {10 + index}", 0, geometry=geometry)
    for n in range(120):
        yield make_change(
            ("insert", "update", "delete")[n % 3],
            "busy",
            n * 37 % 50 * 90,
            n % 17,
            single_polygon,
            n % 2,
        )


def _generate_requests():
    def make_request(request_type, minutes=0, **columns):
        return {
            "request_type": request_type,
            "requested_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
            **columns,
        }

    bboxes = [
        (X + 100, Y + 100, X + 100, Y + 100),
        (X + 410, Y, X + 600, Y + 6),
        (-1e12, -1e12, 1e12, 1e12),
        (X, Y, X - 1, Y),
        (X, math.nan, X, Y),
        (-math.inf, Y, X, Y),
    ]
    for index, bbox in enumerate(bboxes):
        for view in ("water_vlak0", "gebouw_vlak0", "spoor_lijn4", "spoor_lijn6", None):
            bounds = dict(zip(("xmin", "ymin", "xmax", "ymax"), bbox))
            yield make_request(
                "map", 15 * index, view_name=view, client_id=index or None, **bounds
            )
    points = at(
        (0, 0),
        (0, 50),
        (40, 50),
        (50, 50),
        (10, 10),
        (210, 10),
        (210, 15),
        (205, 10),
        (250, 10),
    )
    points += at(
        (315, 15),
        (407, 7),
        (1000, 1000),
        (1400, 1100),
        (2000, 0),
        (100, 100),
        (100.125, 100),
    )
    for x, y in [
        *points,
        (1e9, -1e9),
        (math.nan, Y),
        (None, Y),
        (-0.0, 0.0),
        (0.0, 0.0),
    ]:
        yield make_request("info", x=x, y=y)
    searches = [
        ("layer", "BGT_PND_pand"),
        ("bronhouder", ""),
        ("hoek", "0"),
        ("LAYER", "x"),
        ("dataset", "bgt"),
    ]
    for column, value in [
        *searches,
        (OBJECT_ID, "copied"),
        (OBJECT_ID, None),
        (None, "copied"),
    ]:
        yield make_request("search", search_column=column, search_value=value)


def _generate_overview_features():
    def make_row(layer, geometry, **columns):
        return {"dataset": "kbk10", "layer": layer, "geom": geometry, **columns}

    yield make_row("GBW_bouwblok", polygon_wkb(box_ring(X + 410, Y, 10)), area=101.0)
    yield make_row("GBW_bouwblok", polygon_wkb(box_ring(X + 410, Y, 10)), area=0.0)
    yield make_row(
        "GBW_bouwblok",
        polygon_wkb(box_ring(X + 490, Y - 5, 200), box_ring(X + 520, Y, 50)),
        area=math.nan,
    )
    yield make_row(
        "KRT_topografie",
        lines(make_star_ring(X, Y, 200, 80), at((0, 0), (0, 0), (0, 0)), at((1, 1))),
    )
    yield make_row(
        "KRT_topografie", lines(at((0, 0), (100, 0), (10, 0), (20, 5), (30, 0)))
    )
    yield from (
        make_row("GBW_bouwblok", geometry, naam="x") for geometry in INVALID_GEOMETRIES
    )


def _build_edge_case_shapefiles():
    shell, hole, inner_shell, inner_hole = (
        box_ring(X + inset, Y + inset, 100 - 2 * inset) for inset in (0, 10, 20, 30)
    )
    nested_rings = [
        inner_hole[::-1],
        shell,
        box_ring(X + 500, Y, 5)[::-1],
        inner_shell,
        hole[::-1],
    ]
    touching_rings = [
        shell,
        at((0, 0), (20, 10), (10, 20), (0, 0)),
        at((90, 90), (110, 90), (90, 110), (90, 90)),
    ]
    truncated_record = deliveries.encode_shape_record(SHP_POLYGON, [shell])[:-16]
    line_record = deliveries.encode_shape_record(SHP_LINE, [shell])
    shapes = [
        nested_rings,
        touching_rings,
        None,
        truncated_record,
        line_record,
        [],
        [at((0, 0), (math.nan, 0))],
        [shell],
        [shell],
    ]
    fields = [
        ("WDL_bre_ID", "C", 20, 0),
        ("AREA", "N", 8, 0),
        ("area", "L", 1, 0),
        ("a.b `c'", "D", 8, 0),
    ]
    rows = [
        ["12", "1.5", "y", "20240229"],
        ["x", "-7", "?", "20230229"],
        [" 0 1", "****", "N", "00000101"],
    ]
    files = build_shapefile(
        "odd/WDL_breed_water",
        SHP_POLYGON,
        shapes,
        fields,
        rows * 3,
        deleted=[8],
        announced=11,
    )

    fields = [(b"caf\xe9 \x80", "C", 6, 0), ("_bbox", "F", 9, 2), ("id", "N", 20, 0)]
    rows = [[b"\x80 \xe9", "1e3", 2**63], [b"\x81", "nan", 1], [b"\tx", "1d", "+5"]]
    files |= build_shapefile(
        "odd/a b=%1", SHP_MULTIPOINT, [[at((0, 0), (1, 1))]] * 3, fields, rows
    )
    files |= build_shapefile(
        "odd/no fields", SHP_POINT, [[at((0, 0))], [[(0.0, 0.0)]]], [], [[], []]
    )
    files |= build_shapefile("odd/empty", SHP_LINE, [])
    files |= build_shapefile(
        "odd/long",
        SHP_LINE,
        [[at((n, 0), (n, 1)), at((n, 2), (n, 3))] for n in range(700)],
    )
    files["odd/long.dbf"] = files["odd/long.dbf"][:-4]
    files["odd/long.prj"] = b'PROJCS["caf\xe9", "second"]'
    files["odd/empty.prj"] = b'one " only'
    return files | {
        name: b"stray"
        for name in ("odd", "odd%", "../../../up", "a//b", "c/", "only.shx")
    }


def _generate_archives():
    def build_grassland_shapefile(folder, fields, rows):
        shapes = [[box_ring(X, Y, 10)]] * len(rows)
        return build_shapefile(
            f"{folder}/BGT_BTRN_grasland_agrarisch", SHP_POLYGON, shapes, fields, rows
        )

    fields = [("lokaalid", "C", 9, 0), ("hoogtelig", "N", 4, 0), ("GEOM", "C", 3, 0)]
    first = build_grassland_shapefile("extra", fields, [["a", 2, ""]] * 2)
    second = build_grassland_shapefile("extra", fields, [["b", "x", "z"]])
    valid_archives = {
        "y": deliveries.build_zip_archive(
            [*first.items(), ("twice.txt", b"1"), ("twice.txt", b"22"), ("extra/", b"")]
        ),
        "z": deliveries.build_zip_archive(
            {name: data for name, data in second.items() if name.endswith(".dbf")}
        ),
        "nothing": deliveries.build_zip_archive({}),
    }
    uncompressed_archive = deliveries.build_zip_archive(
        {"../up/": b"", "a.txt": b"checked", "/b": b""}, zipfile.ZIP_STORED
    )
    bzip2_archive = deliveries.build_zip_archive(
        {"a.txt": b"checked" * 50}, zipfile.ZIP_BZIP2
    )
    corrupt_archives = {
        "both": uncompressed_archive.replace(b"checked", b"changed"),
        "empty": b"",
        "bz": bzip2_archive.replace(b"BZh", b"BZx"),
    }
    for environment, archives in (
        ("acceptatie", valid_archives),
        ("ontwikkel", corrupt_archives),
    ):
        for day, (name, content) in zip((28, 1, 14), archives.items()):
            files = {f"Esri_Shape_totaal_{name}-latest.zip": content}
            yield from deliveries.build_store_rows(
                "BGT", f"Topokaart/{environment}", files, day
            )


def write_edge_case_tables(folder):
    tables = {
        name: read_rows(get_test_data_dir("sf0.001"), name) for name in TABLE_NAMES
    }

    def append_rows(table, rows, *id_columns):
        new_rows = [
            row | dict.fromkeys(id_columns, 1_000_000 + index)
            for index, row in enumerate(rows)
        ]
        tables[table] += new_rows
        return new_rows

    append_rows(
        "detail_features",
        [
            *_generate_polygon_features(),
            *_generate_line_and_point_features(),
            *_versions(),
        ],
        "feature_id",
        "ogc_fid",
    )
    append_rows(
        "overview_features", _generate_overview_features(), "feature_id", "ogc_fid"
    )
    tables["feature_changes"] += append_rows(
        "feature_changes", _generate_changes(), "change_id"
    )[::4]
    tables["map_requests"] += append_rows(
        "map_requests", _generate_requests(), "request_id"
    )[::4]

    shapefile_folder = "brt/kbka10/Esri_Shape"
    tables["store_objects"] += deliveries.build_store_rows(
        "acceptatie", shapefile_folder, _build_edge_case_shapefiles()
    )
    tables["store_objects"] += deliveries.build_store_rows(
        "acceptatie", shapefile_folder, {"odd/a b=%1.cpg": b"ANSI 1252"}, 30
    )
    tables["store_objects"] += _generate_archives()
    return write_tables(folder, **tables)


def write_invalid_tables(folder):
    """Write the smallest tables with a truncated BGT archive and an invalid row in the current workbook."""
    tables = {
        name: read_rows(get_test_data_dir("sf0.001"), name) for name in TABLE_NAMES
    }
    truncated_archive = {"Esri_Shape_totaal_torn-latest.zip": b"PK"}
    tables["store_objects"] += deliveries.build_store_rows(
        "BGT", "Topokaart/acceptatie", truncated_archive
    )
    cells = {
        "schema_name": "bgt",
        "table_name": "BGT_PND_pand",
        "category": "a",
        "geotype": "b",
    }
    tables["view_sheet"].append(
        {"workbook": "current", "row_no": 99, "attrs": "height", **cells}
    )
    return write_tables(folder, **tables)
