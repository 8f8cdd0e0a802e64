"""Naive geometry on lists of tuples, used as a reference implementation for testing the library."""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, pairwise

POINT, LINE, POLYGON = 1, 2, 3


def to_wkb(kind, members, byte_order="<", multi=True):
    """Encode a geometry as WKB. Each member is a list of paths, and each path a list of (x, y)."""

    def pack_header(type_code):
        return struct.pack(f"{byte_order}BI", byte_order == "<", type_code)

    def pack_count(items):
        return struct.pack(f"{byte_order}I", len(items))

    def pack_path(vertices):
        coordinates = b"".join(
            struct.pack(f"{byte_order}dd", *vertex) for vertex in vertices
        )
        return coordinates if kind == POINT else pack_count(vertices) + coordinates

    encoded_members = [
        pack_header(kind)
        + (pack_count(member) if kind == POLYGON else b"")
        + b"".join(map(pack_path, member))
        for member in members
    ]
    return (
        pack_header(kind + 3) + pack_count(members) + b"".join(encoded_members)
        if multi
        else encoded_members[0]
    )


def points_wkb(*vertices):
    return to_wkb(POINT, [[[vertex]] for vertex in vertices])


def lines(*paths):
    return to_wkb(LINE, [[path] for path in paths])


def polygon_wkb(*rings):
    return to_wkb(POLYGON, [rings])


def box_ring(x, y, width, height=None):
    """Return a rectangle as a closed clockwise ring."""
    top = y + (width if height is None else height)
    return [(x, y), (x, top), (x + width, top), (x + width, y), (x, y)]


def compute_orientation(a, b, p):
    """Return 1 if p is left of the line from a to b, -1 if right, and 0 if exactly collinear."""
    cross_product = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    if abs(cross_product) < 1e-6:
        a, b, p = (
            [Fraction(coordinate) for coordinate in vertex] for vertex in (a, b, p)
        )
        cross_product = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (cross_product > 0) - (cross_product < 0)


def is_on_segment(a, b, p):
    in_bounds = all(
        min(a[axis], b[axis]) <= p[axis] <= max(a[axis], b[axis]) for axis in (0, 1)
    )
    return in_bounds and compute_orientation(a, b, p) == 0


def segments_cross(a, b, c, d):
    """Return whether two segments intersect at a single point that is interior to both."""
    if any(
        max(a[n], b[n]) < min(c[n], d[n]) or max(c[n], d[n]) < min(a[n], b[n])
        for n in (0, 1)
    ):
        return False
    return (
        compute_orientation(a, b, c) * compute_orientation(a, b, d) < 0
        and compute_orientation(c, d, a) * compute_orientation(c, d, b) < 0
    )


def signed_area(ring):
    offsets = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return math.fsum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise(offsets)) / 2


def distance_to_segment(a, b, p):
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = (
        ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    fraction = min(1, max(0, fraction))
    return math.hypot(p[0] - a[0] - fraction * dx, p[1] - a[1] - fraction * dy)


def envelopes_intersect(a, b):
    return a[0] <= b[2] and a[2] >= b[0] and a[1] <= b[3] and a[3] >= b[1]


def union_envelopes(shapes):
    envelopes = [shape.envelope for shape in shapes if shape]
    aggregators = (min, min, max, max)
    return tuple(
        agg((e[n] for e in envelopes), default=None)
        for n, agg in enumerate(aggregators)
    )


def get_tile_index(position, tile_size):
    return math.floor(position[0] / tile_size), math.floor(position[1] / tile_size)


@dataclass(eq=False)
class Shape:
    kind: int
    members: list
    is_multi: bool = True

    @cached_property
    def paths(self):
        return [path for member in self.members for path in member]

    @cached_property
    def vertices(self):
        return [vertex for path in self.paths for vertex in path]

    @cached_property
    def edges(self):
        closing_slice = slice(0, int(self.kind == POLYGON))
        return [
            edge for path in self.paths for edge in pairwise(path + path[closing_slice])
        ]

    @cached_property
    def envelope(self):
        xs, ys = zip(*self.vertices)
        return min(xs), min(ys), max(xs), max(ys)

    @cached_property
    def centre(self):
        xmin, ymin, xmax, ymax = self.envelope
        return (xmin + xmax) / 2, (ymin + ymax) / 2

    @cached_property
    def area(self):
        rings = [(n, ring) for member in self.members for n, ring in enumerate(member)]
        signed_areas = (abs(signed_area(ring)) * (-1 if n else 1) for n, ring in rings)
        return math.fsum(signed_areas) if self.kind == POLYGON else 0.0

    @cached_property
    def length(self):
        return (
            math.fsum(math.dist(*edge) for edge in self.edges)
            if self.kind == LINE
            else 0.0
        )

    @cached_property
    def tangled(self):
        edge_pairs = combinations(self.edges, 2)
        return self.kind == POLYGON and any(
            segments_cross(*a, *b) for a, b in edge_pairs
        )

    @cached_property
    def multi_wkb(self):
        return to_wkb(self.kind, self.members)

    def tiles(self, tile_size):
        (left, bottom), (right, top) = (
            get_tile_index(self.envelope[:2], tile_size),
            get_tile_index(self.envelope[2:], tile_size),
        )
        return [(x, y) for x in range(left, right + 1) for y in range(bottom, top + 1)]

    def covers(self, p):
        if not envelopes_intersect(self.envelope, p + p):
            return False
        upward_edges = [(a, b) if a[1] < b[1] else (b, a) for a, b in self.edges]
        crossings = sum(
            a[1] <= p[1] < b[1] and compute_orientation(a, b, p) > 0
            for a, b in upward_edges
        )
        return crossings % 2 == 1 or any(is_on_segment(a, b, p) for a, b in self.edges)

    def covers_some_of(self, line):
        return envelopes_intersect(self.envelope, line.envelope) and (
            any(self.covers(vertex) for vertex in line.vertices)
            or any(
                is_on_segment(*segment, vertex)
                for segment in line.edges
                for vertex in self.vertices
            )
            or any(
                segments_cross(*segment, *edge)
                for segment in line.edges
                for edge in self.edges
            )
        )

    def spans_at(self, x):
        """Return the y intervals where the vertical line at x lies inside the shape."""
        crossing_ys = sorted(
            a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
            for a, b in self.edges
            if (a[0] < x) != (b[0] < x)
        )
        return list(zip(crossing_ys[::2], crossing_ys[1::2]))

    def shared_area(self, other):
        """Return the area of the intersection with another shape.

        The overlap height is linear between vertices and crossings, so the midpoint rule is exact.
        """
        left = max(self.envelope[0], other.envelope[0])
        right = min(self.envelope[2], other.envelope[2])
        breakpoints = {x for x, _ in self.vertices + other.vertices}
        for a, b in self.edges:
            for c, d in other.edges:
                if segments_cross(a, b, c, d):
                    area_a = signed_area([c, d, a])
                    area_b = signed_area([c, d, b])
                    breakpoints.add(a[0] + (b[0] - a[0]) * area_a / (area_a - area_b))
        return math.fsum(
            (x2 - x1) * max(0, min(top, other_top) - max(bottom, other_bottom))
            for x1, x2 in pairwise(sorted(x for x in breakpoints if left <= x <= right))
            for bottom, top in self.spans_at((x1 + x2) / 2)
            for other_bottom, other_top in other.spans_at((x1 + x2) / 2)
        )


@cache
def from_wkb(data):
    """Parse WKB into a Shape, or return None if it is null, empty, malformed or non-finite."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_header():
        byte_order = "><"[unpack("B")[0]]
        return byte_order, unpack(f"{byte_order}I")[0]

    def read_member(byte_order, type_code, kind):
        if type_code != kind:
            raise IndexError(type_code)
        paths = []
        for _ in range(unpack(f"{byte_order}I")[0] if kind == POLYGON else 1):
            n_vertices = 1 if kind == POINT else unpack(f"{byte_order}I")[0]
            paths.append([unpack(f"{byte_order}dd") for _ in range(n_vertices)])
        return paths

    try:
        byte_order, type_code = read_header()
        kind = (None, POINT, LINE, POLYGON, POINT, LINE, POLYGON)[type_code]
        if type_code > POLYGON:
            members = [
                read_member(*read_header(), kind)
                for _ in range(unpack(f"{byte_order}I")[0])
            ]
        else:
            members = [read_member(byte_order, type_code, kind)]
    except (struct.error, IndexError, TypeError):
        return None
    shape = Shape(kind, members, type_code > POLYGON)
    is_finite = all(
        math.isfinite(coordinate) for vertex in shape.vertices for coordinate in vertex
    )
    return shape if shape.vertices and is_finite and offset == len(data) else None
