"""Square grid tiling and Hilbert curve sort keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, split

from topostack.functions.names import quoted
from topostack.model import ENVELOPE
from topostack.session import shuffle_task_count

# The inclusive range of tile indices that an envelope spans.
TILE_RANGE_COLUMNS = ("x_from", "y_from", "x_to", "y_to")

# The Hilbert curve covers about 2,000 km on either side of the origin in cells of 4 mm.
HILBERT_KEY = "_curve"
_HILBERT_BITS = 30
_CELLS_PER_METRE = 256
_BITS_PER_STEP = 3


def tile_index_columns(x: str, y: str, tile_size: float) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` columns for the tile that contains a point."""
    return {"tile_x": floor(col(x) / tile_size), "tile_y": floor(col(y) / tile_size)}


def tile_range_columns(
    tile_size: Column | float, margin: Column | float = 0.0
) -> dict[str, Column]:
    """Return the :data:`TILE_RANGE_COLUMNS` for the envelope expanded by ``margin``."""
    offsets = (-margin, -margin, margin, margin)
    return {
        name: floor((col(bound) + offset) / tile_size)
        for name, bound, offset in zip(
            TILE_RANGE_COLUMNS, ENVELOPE, offsets, strict=True
        )
    }


def explode_tiles(
    ranges_df: DataFrame, spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Explode the range in :data:`TILE_RANGE_COLUMNS` into one row per tile.

    With ``spread_by``, rows are repartitioned by those keys and ``tile_x`` before exploding
    ``tile_y``. A very large envelope is then expanded by many tasks, and grouping by those keys
    and the tile needs no additional shuffle.
    """
    strips_df = ranges_df.withColumn("tile_x", explode(sequence("x_from", "x_to")))
    if spread_by is not None:
        strips_df = strips_df.repartition(
            shuffle_task_count(ranges_df.sparkSession), *spread_by, "tile_x"
        )
    return strips_df.withColumn("tile_y", explode(sequence("y_from", "y_to"))).drop(
        *TILE_RANGE_COLUMNS
    )


@cache
def _build_hilbert_lookup() -> tuple[int, ...]:
    """Build a lookup table from (orientation, block) to (Hilbert index, next orientation)."""
    lookup = []
    cells = range(1 << _BITS_PER_STEP)
    for flipped, swapped, x, y in product((0, 1), (0, 1), cells, cells):
        index = 0
        for bit in reversed(range(_BITS_PER_STEP)):
            x_bit = (x >> bit & 1) ^ flipped
            y_bit = (y >> bit & 1) ^ flipped
            if swapped:
                x_bit, y_bit = y_bit, x_bit
            index = index * 4 + (3 * x_bit ^ y_bit)
            if not y_bit:
                flipped, swapped = flipped ^ x_bit, swapped ^ 1
        lookup.append(index * 4 + flipped * 2 + swapped)
    return tuple(lookup)


def with_hilbert_key(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add :data:`HILBERT_KEY`, the Hilbert index of the centre of the envelope columns with this
    prefix. Rows with similar keys are spatially close.

    Centres outside the curve's extent are clamped to it, and a null envelope gives null. The
    loop is unrolled because ``aggregate`` would be interpreted instead of using codegen.
    """
    exprs = []
    for axis in "xy":
        cell = f"({prefix}{axis}min + {prefix}{axis}max) * {_CELLS_PER_METRE // 2}"
        cell = f"greatest({cell} + {1 << _HILBERT_BITS - 1}, 0)"
        exprs.append(f"int(least({cell}, {(1 << _HILBERT_BITS) - 1})) AS _cell_{axis}")

    # The state packs the partial key, followed by two bits for the current block's orientation.
    state, bits = "0L", _BITS_PER_STEP
    for shift in range(_HILBERT_BITS - bits, -1, -bits):
        x, y = (f"((_cell_{axis} >> {shift}) & {(1 << bits) - 1})" for axis in "xy")
        lookup_index = f"(int({state} & 3) << {2 * bits}) | ({x} << {bits}) | {y}"
        exprs.append(
            f"(({state} & -4) << {2 * bits}) | get(_steps, {lookup_index}) AS _state{shift}"
        )
        state = f"_state{shift}"
    lookup_csv = lit(",".join(map(str, _build_hilbert_lookup())))
    return (
        df.withColumn("_steps", split(lookup_csv, ",").cast("array<int>"))
        .selectExpr("*", *exprs)
        .selectExpr(
            *map(quoted, df.columns),
            f"IF({prefix}xmin IS NULL, NULL, {state} >> 2) AS {HILBERT_KEY}",
        )
    )
