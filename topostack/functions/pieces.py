"""Exact spatial predicates and intersection areas for polygon edges and trapezoids.

These are plain arithmetic on a few doubles, so Spark compiles them into the upstream join.
Arguments are the names of struct columns; see :mod:`topostack.functions.geometry` for the fields.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build SQL that gives 1 if a point is left of an edge, -1 if right, and 0 if collinear."""
    dx, dy = (f"({edge}.{axis}2 - {edge}.{axis}1)" for axis in "xy")
    return f"sign({dx} * ({y} - {edge}.y1) - {dy} * ({x} - {edge}.x1))"


def _half_intersection_sql(first: str, second: str) -> str:
    """Build SQL for half of the segment intersection test; swap arguments for the other half."""
    orientations = [
        _orientation_sql(second, f"{first}.x{end}", f"{first}.y{end}") for end in (1, 2)
    ]
    range_checks = [
        f"least({first}.{a}1, {first}.{a}2) <= greatest({second}.{a}1, {second}.{a}2)"
        for a in "xy"
    ]
    return " AND ".join([*range_checks, f"{orientations[0]} * {orientations[1]} <= 0"])


def segment_intersects_edge(segment: str, edge: str) -> Column:
    """Check whether a segment, which may be a single point, intersects an edge."""
    return expr(
        f"{_half_intersection_sql(segment, edge)} AND {_half_intersection_sql(edge, segment)}"
    )


def ray_crosses_edge(segment: str, edge: str) -> Column:
    """Check whether a ray cast east from the start of the segment crosses the edge.

    Edges include only their lower endpoint, so a ray through a vertex is not counted twice.
    """
    x, y = f"{segment}.x1", f"{segment}.y1"
    straddles = f"({edge}.y1 > {y}) != ({edge}.y2 > {y})"
    return expr(
        f"{straddles} AND {_orientation_sql(edge, x, y)} = sign({edge}.y2 - {edge}.y1)"
    )


def trapezoid_ymin(trapezoid: str) -> Column:
    return least(f"{trapezoid}.lower_left", f"{trapezoid}.lower_right")


def top(trapezoid: str) -> Column:
    return greatest(f"{trapezoid}.upper_left", f"{trapezoid}.upper_right")


def tile_trapezoid(tile_size: float) -> Column:
    """Return the tile ``(tile_x, tile_y)`` as a trapezoid struct."""
    west, south, east, north = (
        f"double(tile_{a} + {n}) * {tile_size}" for n in (0, 1) for a in "xy"
    )
    return expr(f"""named_struct(
        'xmin', {west}, 'xmax', {east}, 'lower_left', {south}, 'lower_right', {south},
        'upper_left', {north}, 'upper_right', {north})""")


def with_intersection_area(pairs_df: DataFrame, first: str, second: str) -> DataFrame:
    """Keep trapezoid pairs whose envelopes overlap and add their intersection as ``shared_area``.

    Over their common x range, the intersection height is a signed sum of how far each edge of
    ``first`` lies above each edge of ``second``: opposite edges (upper and lower) are added and
    matching edges subtracted. Each term is the positive part of a linear function, whose mean
    has a closed form.
    """

    def interpolate_y_sql(trapezoid: str, edge: str, x: str) -> str:
        left = f"{trapezoid}.{edge}_left"
        right = f"{trapezoid}.{edge}_right"
        fraction = (
            f"try_divide({x} - {trapezoid}.xmin, {trapezoid}.xmax - {trapezoid}.xmin)"
        )
        return f"({left} + ({right} - {left}) * {fraction})"

    x_overlap = {
        "_left": greatest(f"{first}.xmin", f"{second}.xmin"),
        "_right": least(f"{first}.xmax", f"{second}.xmax"),
    }
    y_deltas, terms = {}, []
    for first_edge, second_edge in product(("lower", "upper"), repeat=2):
        left, right = names = [f"_{first_edge}_{second_edge}{x}" for x in x_overlap]
        for name, x in zip(names, x_overlap):
            y_deltas[name] = expr(
                f"{interpolate_y_sql(first, first_edge, x)} - {interpolate_y_sql(second, second_edge, x)}"
            )
        max_delta = f"greatest({left}, {right})"
        terms.append(f"""{"-" if first_edge == second_edge else "+"} CASE
            WHEN {max_delta} <= 0 THEN 0
            WHEN least({left}, {right}) >= 0 THEN {left} + {right}
            ELSE {max_delta} * {max_delta} / abs({left} - {right}) END""")
    return (
        pairs_df.withColumns(x_overlap)
        .filter(
            expr("_left < _right")
            & (trapezoid_ymin(first) < top(second))
            & (top(first) > trapezoid_ymin(second))
        )
        .withColumns(y_deltas)
        .withColumn("shared_area", expr(f"(_right - _left) * ({' '.join(terms)}) / 2"))
        .drop(*x_overlap, *y_deltas)
    )
