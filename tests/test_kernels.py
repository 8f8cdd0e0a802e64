"""Test the vectorized geometry kernels against pure Python references on generated shapes."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expected.deliveries import group_rings_into_polygons, read_shape
from tests.support.awkward import INVALID_GEOMETRIES, make_star_ring
from tests.support.deliveries import encode_shape_record
from tests.support.geometry import (
    LINE,
    POINT,
    POLYGON,
    box_ring,
    from_wkb,
    polygon_wkb,
    to_wkb,
)
from topostack.kernels import planar, rings, shapefile, wkb

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

# A coarse grid makes shared vertices, touching edges and repeated points common.
vertices = st.tuples(*[st.integers(0, 6).map(float)] * 2)
closed_rings = st.lists(vertices, min_size=3, max_size=6).map(
    lambda ring: [*ring, ring[0]]
)
squares = st.builds(
    lambda inset, direction: box_ring(inset, inset, 6.0 - 2 * inset)[::direction],
    st.sampled_from([0.0, 1.0, 2.0, 2.5]),
    st.sampled_from([1, -1]),
)
shape_types = st.sampled_from([0, 1, 3, 5, 8, 15])
members_by_kind = {
    POINT: vertices.map(lambda vertex: [[vertex]]),
    LINE: st.lists(vertices, max_size=5).map(lambda path: [path]),
    POLYGON: st.lists(closed_rings, max_size=2),
}


@st.composite
def geometries(draw):
    kind = draw(st.sampled_from(list(members_by_kind)))
    members = draw(st.lists(members_by_kind[kind], min_size=1, max_size=3))
    return to_wkb(kind, members, draw(st.sampled_from("<>")), draw(st.booleans()))


@st.composite
def damaged(draw):
    """Generate WKB with bytes inserted, replaced or removed to test the decoder."""
    data = draw(geometries())
    offset = draw(st.integers(0, len(data)))
    return (
        data[:offset]
        + draw(st.binary(max_size=2))
        + data[offset + draw(st.integers(0, 2)) :]
    )


def decode(values):
    return wkb.decode(
        pa.array([b"not part of the batch", *values], pa.binary()).slice(1)
    )


def compute_region_areas(shapes):
    edges = planar.extract_polygon_edges(shapes)
    lower, upper, left, right = planar.decompose_into_trapezoids(edges)
    mid_x = (left + right) / 2
    areas = (right - left) * (
        edges.take(upper).y_at(mid_x) - edges.take(lower).y_at(mid_x)
    )
    return np.bincount(edges.row[lower], areas, len(shapes))


@deterministic_settings
@given(
    st.lists(geometries() | damaged() | st.none() | st.sampled_from(INVALID_GEOMETRIES))
)
def test_promotion_to_multi_preserves_vertices_and_nulls_invalid_values(values):
    promoted = wkb.encode(decode(values)).to_pylist()
    assert promoted == [shape and shape.multi_wkb for shape in map(from_wkb, values)]
    assert wkb.encode(decode(promoted)).to_pylist() == promoted


@deterministic_settings
@given(st.lists(geometries().filter(from_wkb)))
def test_envelopes_areas_and_self_intersections_match_reference(values):
    shapes = decode(values)
    reference_shapes = [from_wkb(value) for value in values]
    assert list(map(tuple, planar.compute_envelopes(shapes).T)) == [
        shape.envelope for shape in reference_shapes
    ]
    assert planar.areas(shapes).tolist() == [shape.area for shape in reference_shapes]
    assert planar.tangled(shapes).tolist() == [
        shape.tangled for shape in reference_shapes
    ]


@deterministic_settings
@given(st.lists(st.lists(closed_rings, min_size=1, max_size=2), min_size=10))
def test_trapezoid_areas_sum_to_even_odd_area(polygons):
    values = [
        value
        for value in (polygon_wkb(*polygon) for polygon in polygons)
        if not from_wkb(value).tangled
    ]
    expected_areas = [shape.shared_area(shape) for shape in map(from_wkb, values)]
    assert compute_region_areas(decode(values)).tolist() == pytest.approx(
        expected_areas
    )


def test_complex_shape_is_processed_in_chunks(monkeypatch):
    monkeypatch.setattr(planar, "_PAIRS_AT_ONCE", 50)
    star_ring = make_star_ring(0, 0, 300, 100)
    shapes = decode(
        [
            polygon_wkb(star_ring),
            polygon_wkb([*star_ring[:250], (500.0, 500.0), *star_ring[250:]]),
        ]
    )
    assert planar.tangled(shapes).tolist() == [False, True]
    assert compute_region_areas(shapes)[0] == pytest.approx(
        from_wkb(polygon_wkb(star_ring)).area
    )


@deterministic_settings
@given(st.lists(st.lists(closed_rings | squares, min_size=1, max_size=6)))
def test_holes_are_assigned_to_smallest_enclosing_ring(records):
    ungrouped = decode(
        [to_wkb(POLYGON, [[ring] for ring in record_rings]) for record_rings in records]
    )
    expected = [
        to_wkb(POLYGON, group_rings_into_polygons(record_rings))
        for record_rings in records
    ]
    assert wkb.encode(rings.assign_holes(ungrouped)).to_pylist() == expected


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            shape_types,
            shape_types,
            st.lists(closed_rings, min_size=1),
            st.integers(0, 300),
        )
    )
)
def test_truncated_and_mistyped_records_are_flagged_without_affecting_others(cases):
    records = [
        encode_shape_record(record_type, parts)[:length]
        for _, record_type, parts, length in cases
    ]
    file_types = np.array([case[0] for case in cases], np.int64)
    shapes, invalid_mask = shapefile.read_shapes(
        pa.array(records, pa.binary()), file_types
    )
    for record, file_type, actual, is_invalid in zip(
        records, file_types, wkb.encode(shapes), invalid_mask
    ):
        if is_invalid:
            with pytest.raises(struct.error):
                read_shape(record, file_type)
        else:
            shape = read_shape(record, file_type)
            assert actual.as_py() == (shape and shape.multi_wkb)


def test_truncated_or_undecodable_dbf_rows_are_flagged():
    fields = [{"field_name": name, "data_type": "STRING", "width": 3} for name in "aba"]
    # Synthetic rows: the second is invalid UTF-8, and the fourth is truncated.
    dbf_bytes = b"  x \xc3\xa9 two." + b" \xe9        ." + b" " * 11 + b" cut"
    rows = shapefile.DbfRows(dbf_bytes, 5, 11, fields, "utf-8")
    cells, invalid_mask = shapefile.read_cells(
        [rows, rows._replace(row_bytes=9), rows._replace(row_bytes=0)]
    )
    assert invalid_mask.tolist() == [False, True, False, True, True] + [True] * 10
    assert cells.to_pylist()[:5:2] == [[("STRING:a", "x"), ("STRING:b", "é")], [], []]


def make_elongated_polygon(n_vertices, is_rotated):
    """Build a long, jagged ring with a hole nearly as long, oriented north (east if rotated)."""

    def make_side(offset, margin):
        return [
            (offset + n * 7 % 11 / 16, n)
            for n in range(margin, n_vertices // 4 - margin)
        ]

    polygon_rings = [
        make_side(0, 0) + make_side(9, 0)[::-1],
        make_side(6, 2) + make_side(3, 2)[::-1],
    ]
    polygon_rings = [
        [(y, -x) if is_rotated else (x, y) for x, y in [*ring, ring[0]]]
        for ring in polygon_rings
    ]
    return wkb.decode(pa.array([to_wkb(POLYGON, [[ring] for ring in polygon_rings])]))


@pytest.mark.parametrize("is_turned", [False, True])
def test_elongated_polygon_has_bounded_candidates_per_vertex_in_either_orientation(
    monkeypatch, is_turned
):
    candidate_counts = []

    def chunks_spy(sizes, limit):
        candidate_counts.append(sizes.sum())
        return wkb.chunks(sizes, limit)

    monkeypatch.setattr(planar, "chunks", chunks_spy)
    shapes = rings.assign_holes(make_elongated_polygon(40_000, is_turned))
    assert (
        shapes.path_is_hole.tolist() == [False, True]
        and not planar.tangled(shapes).any()
    )
    edges, _ = planar.split_into_bands(planar.extract_polygon_edges(shapes))
    lower, upper, left, right = planar.decompose_into_trapezoids(edges)
    heights = edges.take(upper).y_at((left + right) / 2) - edges.take(lower).y_at(
        (left + right) / 2
    )
    assert heights @ (right - left) == pytest.approx(planar.areas(shapes)[0])
    assert sum(candidate_counts) < 40 * 40_000
