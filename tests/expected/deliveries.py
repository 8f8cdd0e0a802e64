"""Reference implementations for the object store, archive and shapefile ingestion jobs."""

from __future__ import annotations

import hashlib
import io
import math
import re
import struct
import zipfile
import zlib
from datetime import date
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

from tests.expected import register_expected
from tests.support import geometry
from tests.support.geometry import LINE, POINT, POLYGON, Shape
from tests.support.tables import group_by_key, to_hex

NUMERIC_TYPES = ["INT", "BIGINT", "DOUBLE"]


def specs(t, **wanted):
    matches = [
        s for s in t.source_specs if all(getattr(s, k) == v for k, v in wanted.items())
    ]
    return sorted(matches, key=lambda spec: spec.run_order)


def listing(t, spec):
    for obj in t.store_objects:
        name = obj.object_name
        if obj.container != spec.container or not name.startswith(spec.source_path):
            continue
        if obj.content_type == "application/directory":
            yield obj, "directory"
        elif not any(pattern in name for pattern in spec.filters):
            yield obj, "no_pattern"
        else:
            yield obj, "selected" if name.endswith(spec.suffix) else "wrong_suffix"


def get_selected_objects(t, spec):
    return [obj for obj, verdict in listing(t, spec) if verdict == "selected"]


@cache
def members(content):
    """Return (info, data, is_unsafe) for each ZIP member, or None if the archive is unreadable.

    ``data`` is None for a corrupt member.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    entries = []
    for info in archive.infolist():
        try:
            data = archive.read(info)
        except (zipfile.BadZipFile, zlib.error, OSError, EOFError):
            data = None
        entries.append(
            (info, data, bool(re.search(r"^/|(^|/)\.\.(/|$)", info.filename)))
        )
    return entries


def tree(t, spec):
    """Map each path to the (object, bytes) pairs of its copies; the last copy takes precedence."""
    copies = []
    for obj in sorted(get_selected_objects(t, spec), key=lambda obj: obj.object_name):
        if not spec.is_zips:
            if obj.object_name.startswith(spec.source_path + "/"):
                copies.append(
                    (obj.object_name[len(spec.source_path) + 1 :], obj, obj.content)
                )
        elif all(
            data is not None and not is_unsafe
            for _, data, is_unsafe in members(obj.content) or []
        ):
            entries = members(obj.content) or []
            copies += [
                (info.filename, obj, data)
                for info, data, _ in entries
                if not info.is_dir()
            ]
    return {
        path: [copy[1:] for copy in group]
        for path, group in group_by_key(copies, lambda c: c[0]).items()
    }


def parse_dbf_value(text, data_type):
    try:
        match data_type:
            case "STRING":
                return text or None
            case "BOOLEAN":
                return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
            case "DATE":
                return date.fromisoformat(text) if text.isdigit() else None
            case "DOUBLE":
                return float(text) if math.isfinite(float(text)) else None
        return int(text) if abs(int(text)) < 2**63 else None
    except ValueError:
        return None


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return (
        ""
        if value is None
        else f"{value:.3f}" if isinstance(value, float) else str(value)
    )


def resolve_common_type(types, fallback_type):
    if len(types) > 1:
        return (
            max(types, key=NUMERIC_TYPES.index)
            if types <= set(NUMERIC_TYPES)
            else fallback_type
        )
    return min(types, default="STRING")


def group_rings_into_polygons(rings):
    areas = [geometry.signed_area(ring) for ring in rings]
    shell_by_hole = {}
    for hole, ring in enumerate(rings):
        shells = [
            n
            for n, shell in enumerate(rings)
            if areas[n] < 0 < areas[hole]
            and all(map(Shape(POLYGON, [[shell]]).covers, ring))
        ]
        if shells:
            shell_by_hole[hole] = min(shells, key=lambda n: -areas[n])
    shell_indices = [n for n in range(len(rings)) if n not in shell_by_hole]
    return [
        [rings[n], *(rings[hole] for hole in shell_by_hole if shell_by_hole[hole] == n)]
        for n in shell_indices
    ]


def read_shape(content, file_type):
    """Parse a record's geometry, raising struct.error if the record is malformed."""
    (record_type,) = struct.unpack_from("<i", content)
    if record_type == 0:
        return None
    if record_type != file_type or record_type not in (1, 3, 5, 8):
        raise struct.error("wrong type")

    def read_vertices(offset, count):
        return [
            struct.unpack_from("<dd", content, offset + 16 * n) for n in range(count)
        ]

    if record_type in (1, 8):
        vertices = (
            read_vertices(4, 1)
            if record_type == 1
            else read_vertices(40, *struct.unpack_from("<I", content, 36))
        )
        return geometry.from_wkb(geometry.points_wkb(*vertices))
    n_parts, n_points = struct.unpack_from("<II", content, 36)
    part_starts, vertices = (
        struct.unpack_from(f"<{n_parts}I", content, 44),
        read_vertices(44 + 4 * n_parts, n_points),
    )
    parts = [vertices[start:stop] for start, stop in pairwise([*part_starts, n_points])]
    wkb = (
        geometry.lines(*parts)
        if record_type == 3
        else geometry.to_wkb(POLYGON, group_rings_into_polygons(parts))
    )
    return geometry.from_wkb(wkb)


def read_record(file, record_no):
    record = SimpleNamespace(
        file=file, no=record_no, reason=None, shape=None, texts={}, values={}
    )
    start = file.header_bytes + (record_no - 1) * file.row_bytes
    row = file.parts["dbf"][start : start + file.row_bytes]
    try:
        offset, length = struct.unpack_from(
            ">II", file.parts["shx"], 92 + 8 * record_no
        )
        record.shape = read_shape(
            file.parts["shp"][2 * offset + 8 :][: 2 * length], file.shape_type
        )
        field_offset = 1
        for name, data_type, width in file.fields:
            record.texts[name] = (
                row[field_offset : field_offset + width]
                .decode(file.encoding)
                .strip(" ")
            )
            record.values[name] = parse_dbf_value(record.texts[name], data_type)
            field_offset += width
        record.reason = "bad_attributes" if len(row) < file.row_bytes else None
    except struct.error:
        record.reason = "bad_shape"
    except UnicodeDecodeError:
        record.reason = "bad_attributes"
    record.reason = "deleted" if row[:1] == b"*" else record.reason
    record.wkb = record.shape and record.shape.multi_wkb
    return record


def read_shapefile(file):
    parts = file.parts
    file.missing = (
        ",".join(part for part in ("dbf", "shp", "shx") if part not in parts) or None
    )
    file.status, file.shape_type, file.count = "missing_file", None, None
    file.fields, file.records, file.good = [], [], []
    if file.missing:
        return file
    dbf = parts["dbf"]
    has_headers = all(
        len(parts[p]) >= 100 and parts[p][:4] == b"\0\0\x27\x0a" for p in ("shp", "shx")
    )
    if not has_headers or not 32 <= int.from_bytes(dbf[8:10], "little") <= len(dbf):
        file.status = "bad_header"
        return file
    file.status, (file.shape_type,) = "ok", struct.unpack_from("<i", parts["shp"], 32)
    file.count, file.header_bytes, file.row_bytes = struct.unpack_from("<IHH", dbf, 4)
    file.encoding = "cp1252" if b"1252" in parts.get("cpg", b"") else "utf-8"
    for offset in range(32, file.header_bytes - 31, 32):
        if dbf[offset] == 13:
            break
        name, type_code, width, decimals = struct.unpack_from("<11sc4xBB", dbf, offset)
        numeric_type = "DOUBLE" if decimals else "INT" if width <= 9 else "BIGINT"
        data_type = {
            b"D": "DATE",
            b"L": "BOOLEAN",
            b"N": numeric_type,
            b"F": numeric_type,
        }.get(type_code, "STRING")
        file.fields.append(
            (name.split(b"\0")[0].decode(file.encoding), data_type, width)
        )
    file.records = [read_record(file, index + 1) for index in range(file.count)]
    file.good = [record for record in file.records if not record.reason]
    return file


@cache
def shapefiles(t, spec_name):
    (spec,) = specs(t, spec_name=spec_name)
    files = {path: copies[-1] for path, copies in tree(t, spec).items()}
    parsed_files = []
    for stem in sorted(
        {path[:-4] for path in files if path.endswith((".shp", ".dbf"))}
    ):
        components = {
            p: files[f"{stem}.{p}"]
            for p in ("shp", "shx", "dbf", "prj", "cpg")
            if f"{stem}.{p}" in files
        }
        file = SimpleNamespace(spec=spec, path=stem, layer=stem.split("/")[-1])
        file.objects, file.parts = (
            {part: components[part][n] for part in components} for n in (0, 1)
        )
        parsed_files.append(read_shapefile(file))
    return parsed_files


def get_valid_files(t, **wanted):
    files = [
        file for spec in specs(t, **wanted) for file in shapefiles(t, spec.spec_name)
    ]
    return [file for file in files if file.status == "ok"]


def group_files_by_layer(t, spec):
    return group_by_key(
        get_valid_files(t, spec_name=spec.spec_name), lambda file: file.layer
    )


def restore_column_name(t, spec, name):
    return t.renames.get(name, name) if spec.dataset == "bgt" else name


def columns(t, spec, files):
    """Map each source column name in a layer to its restored name."""
    names = {"ogc_fid", "geom", *(name for file in files for name, _, _ in file.fields)}
    return {name: restore_column_name(t, spec, name) for name in names}


def good(files):
    return [record for file in files for record in file.good]


def n_vertices(rows):
    return sum(len(row.shape.vertices) for row in rows if row.shape)


def in_range(position):
    return -7000 <= position[0] <= 300000 and 289000 <= position[1] <= 629000


@register_expected(
    """spec_name string, object_name string, stem string, extension string,
            size_bytes bigint, last_modified timestamp, verdict string"""
)
def source_manifest(t):
    for spec in t.source_specs:
        for obj, verdict in listing(t, spec):
            stem, extension = (obj.object_name.split("/")[-1].rsplit(".", 1) + [None])[
                :2
            ]
            yield (
                spec.spec_name,
                obj.object_name,
                stem,
                extension,
                obj.size_bytes,
                obj.last_modified,
                verdict,
            )


@register_expected(
    "spec_name string, dataset string, run_order int, object_name string, size_bytes bigint"
)
def plan_import(t):
    for spec in t.source_specs:
        for obj in get_selected_objects(t, spec):
            yield spec.spec_name, spec.dataset, spec.run_order, obj.object_name, obj.size_bytes


@register_expected(
    "spec_name string, dataset string, n_objects bigint, total_bytes bigint"
)
def count_selected_files(t):
    for spec in t.source_specs:
        sizes = [obj.size_bytes for obj in get_selected_objects(t, spec)]
        yield spec.spec_name, spec.dataset, len(sizes), sum(sizes)


@register_expected(
    """container string, folder string, entry string, is_folder boolean, n_objects bigint,
            total_bytes bigint, last_modified timestamp"""
)
def manifest_children(t):
    entries = []
    for obj in t.store_objects:
        name = obj.object_name
        for start in [0, *(n + 1 for n, char in enumerate(name) if char == "/")]:
            end = name.find("/", start) + 1 or len(name)
            entries.append(((obj.container, name[:start], name[:end]), obj))
    for key, group in group_by_key(entries, lambda entry: entry[0]).items():
        sizes, modified_times = zip(
            *((obj.size_bytes, obj.last_modified) for _, obj in group)
        )
        yield *key, key[2].endswith("/"), len(group), sum(sizes), max(modified_times)


@register_expected("dataset string, path string, n_bytes bigint, md5 string")
def stage_loose_files(t):
    for spec in specs(t, environment="acceptatie", is_zips=False):
        for path, [(_, data)] in tree(t, spec).items():
            yield spec.dataset, path, len(data), hashlib.md5(data).hexdigest()


@register_expected(
    "path string, archive_name string, n_archives bigint, n_bytes bigint, md5 string"
)
def expand_archives(t):
    for path, copies in tree(t, *specs(t, spec_name="acceptatie/bgt")).items():
        archive_names = {obj.object_name for obj, _ in copies}
        data = copies[-1][1]
        yield path, max(archive_names), len(archive_names), len(data), hashlib.md5(
            data
        ).hexdigest()


@register_expected(
    """spec_name string, archive_name string, status string, n_files bigint,
            unpacked_bytes bigint, n_bad bigint, first_bad_member string"""
)
def check_archives(t):
    for spec in specs(t, is_zips=True):
        for obj in get_selected_objects(t, spec):
            entries = members(obj.content)
            if entries is None:
                yield spec.spec_name, obj.object_name, "unreadable", None, None, None, None
                continue
            bad_members = [
                info.filename
                for info, data, is_unsafe in entries
                if data is None or is_unsafe
            ]
            is_corrupt = any(data is None for _, data, _ in entries)
            status = (
                "corrupt_member"
                if is_corrupt
                else "unsafe_path" if bad_members else "ok"
            )
            sizes = [info.file_size for info, _, _ in entries if not info.is_dir()]
            first_bad_member = bad_members[0] if bad_members else None
            yield (
                spec.spec_name,
                obj.object_name,
                status,
                len(sizes),
                sum(sizes),
                len(bad_members),
                first_bad_member,
            )


@register_expected(
    """spec_name string, shape_path string, layer string, status string, missing string,
            shape_type int, n_records bigint"""
)
def check_shapefiles(t):
    for spec in t.source_specs:
        for f in shapefiles(t, spec.spec_name):
            yield spec.spec_name, f.path, f.layer, f.status, f.missing, f.shape_type, f.count


@register_expected(
    "spec_name string, dataset string, layer string, n_files bigint, n_shapes bigint"
)
def count_source_features(t):
    for spec in t.source_specs:
        for layer, files in group_files_by_layer(t, spec).items():
            yield spec.spec_name, spec.dataset, layer, len(files), sum(
                file.count for file in files
            )


@register_expected(
    """dataset string, layer string, declared_crs string, srid int, n_files bigint,
            n_features bigint, n_out_of_range bigint"""
)
def audit_declared_crs(t):
    def get_group_key(file):
        prj_tokens = file.parts.get("prj", b"").decode(errors="replace").split('"')
        return (
            file.spec.dataset,
            file.layer,
            prj_tokens[1] if len(prj_tokens) > 2 else "",
        )

    for key, files in group_by_key(
        get_valid_files(t, environment="acceptatie"), get_group_key
    ).items():
        out_of_range = [
            r
            for r in good(files)
            if r.shape and not all(map(in_range, r.shape.vertices))
        ]
        yield *key, 28992, len(files), len(good(files)), len(out_of_range)


@register_expected(
    """dataset string, layer string, field_name string, data_type string, n_types int,
            max_width int, n_files_with bigint, n_files_without bigint"""
)
def layer_catalog(t):
    for spec in specs(t, environment="acceptatie"):
        for layer, files in group_files_by_layer(t, spec).items():
            fields = [field for file in files for field in file.fields]
            for name, group in group_by_key(fields, lambda field: field[0]).items():
                types = {field[1] for field in group}
                max_width = max(field[2] for field in group)
                counts = len(group), len(files) - len(group)
                yield spec.dataset, layer, name, resolve_common_type(
                    types, "STRING"
                ), len(types), max_width, *counts


@register_expected(
    "spec_name string, layer string, source_name string, column_name string, clash boolean"
)
def restore_column_names(t):
    for spec in specs(t, dataset="bgt"):
        for layer, files in group_files_by_layer(t, spec).items():
            column_mapping = columns(t, spec, files)
            for source, name in column_mapping.items():
                yield spec.spec_name, layer, source, name, list(
                    column_mapping.values()
                ).count(name) > 1


@register_expected(
    """dataset string, shape_path string, record_no bigint, layer string, geometry_type string,
            n_members int, n_vertices int, xmin double, ymin double, xmax double, ymax double,
            wkb_hex string"""
)
def scan_shapefiles(t):
    type_names = {POINT: "MultiPoint", LINE: "MultiLineString", POLYGON: "MultiPolygon"}
    for r in good(get_valid_files(t, environment="acceptatie")):
        s = r.shape
        geometry_values = s and (
            type_names[s.kind],
            len(s.members),
            len(s.vertices),
            *s.envelope,
            to_hex(r.wkb),
        )
        yield r.file.spec.dataset, r.file.path, r.no, r.file.layer, *(
            geometry_values or [None] * 8
        )


@register_expected(
    """dataset string, shape_path string, record_no bigint, field_name string,
            data_type string, value string"""
)
def scan_attribute_values(t):
    for r in good(get_valid_files(t, environment="acceptatie")):
        for name, data_type, _ in r.file.fields:
            if r.values[name] is not None:
                yield (
                    r.file.spec.dataset,
                    r.file.path,
                    r.no,
                    name,
                    data_type,
                    as_text(r.values[name]),
                )


@register_expected(
    "spec_name string, shape_path string, record_no bigint, layer string, reason string"
)
def quarantine_bad_features(t):
    for file in get_valid_files(t):
        for record in file.records:
            if record.reason:
                yield file.spec.spec_name, file.path, record.no, file.layer, record.reason


def numbered(files):
    """Yield (feature_id, record) for each valid record in a layer's files."""
    offset = 0
    for file in files:
        yield from ((offset + record.no, record) for record in file.good)
        offset += file.count


@register_expected(
    "dataset string, layer string, ogc_fid bigint, shape_path string, record_no bigint"
)
def assign_feature_ids(t):
    for spec in specs(t, environment="acceptatie"):
        for layer, files in group_files_by_layer(t, spec).items():
            for feature_id, record in numbered(files):
                yield spec.dataset, layer, feature_id, record.file.path, record.no


@register_expected(
    "layer string, identificatie_lokaalid string, difference string, n_old bigint, n_new bigint"
)
def diff_deliveries(t):
    def group_rows_by_object(spec_name):
        rows = []
        for r in good(get_valid_files(t, spec_name=spec_name)):
            attributes = {
                t.renames.get(k, k): as_text(v)
                for k, v in r.values.items()
                if v is not None
            }
            rows.append(
                (
                    (r.file.layer, attributes.get("identificatie_lokaalid")),
                    r.wkb,
                    frozenset(attributes.items()),
                )
            )
        return group_by_key([row for row in rows if row[0][1]], lambda row: row[0])

    old = group_rows_by_object("productie/bgt")
    new = group_rows_by_object("acceptatie/bgt")
    for key in {*old, *new}:
        geom_changed, attrs_changed = (
            {r[n] for r in old[key]} != {r[n] for r in new[key]} for n in (1, 2)
        )
        change_type = (
            "both"
            if geom_changed and attrs_changed
            else "geometry" if geom_changed else "attributes"
        )
        if geom_changed or attrs_changed:
            difference = (
                "added" if not old[key] else "removed" if not new[key] else change_type
            )
            yield *key, difference, len(old[key]), len(new[key])


@register_expected(
    """spec_name string, shape_path string, layer string, status string, n_rows bigint,
            complete_at timestamp"""
)
def stream_shapefile_ingest(t):
    status_mapping = {"missing_file": "waiting", "ok": "loaded", "bad_header": "broken"}
    for spec in specs(t, is_zips=False):
        for f in shapefiles(t, spec.spec_name):
            modified_times = (
                []
                if f.missing
                else [f.objects[p].last_modified for p in ("shp", "shx", "dbf")]
            )
            yield (
                spec.spec_name,
                f.path,
                f.layer,
                status_mapping[f.status],
                len(f.good),
                max(modified_times, default=None),
            )


@register_expected(
    """spec_name string, layer string, n_files bigint, n_rows bigint, n_vertices bigint,
            last_archive string"""
)
def stream_archive_ingest(t):
    for spec in specs(t, is_zips=True):
        for layer, files in group_files_by_layer(t, spec).items():
            last_archive = max(file.objects["shp"].object_name for file in files)
            yield spec.spec_name, layer, len(files), len(good(files)), n_vertices(
                good(files)
            ), last_archive
