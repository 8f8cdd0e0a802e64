"""Encode layers as vector tiles.

Features are partitioned into blocks: the largest tiles of their layer within the load limit. One
task encodes a block's tile and all its descendants, so a feature is shuffled once rather than once
per zoom level. A tile over the limit is encoded separately, in parts if it has too many features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topostack.frames import arrow_udf, union_all
from topostack.functions.grid import explode_tiles, tile_range_columns
from topostack.kernels import vector_tile, wkb
from topostack.limits import FEATURES_PER_TILE_PART
from topostack.model import ENVELOPE, GEOMETRY
from topostack.operators.cells import clip_to_cells, bisect_to_cells
from topostack.operators.joins import skew_aware_join
from topostack.operators.tiles import ZOOM_SIDES
from topostack.session import shuffle_task_count
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

TILE_KEY = ["dataset", "layer", "side_m", "tile_x", "tile_y"]

_PART_KEY = [*TILE_KEY, "part_no"]
_PARENT_KEY = ["dataset", "layer", "parent_x", "parent_y"]
_KEY_SCHEMA = "dataset STRING, layer STRING, side_m INT, tile_x BIGINT, tile_y BIGINT"
_TILE_SCHEMA = f"{_KEY_SCHEMA}, n_features INT, tile BINARY"
_ENCODED_FEATURE_SCHEMA = f"{_KEY_SCHEMA}, kind INT, commands BINARY, attributes ARRAY<STRUCT<name STRING, value STRING>>"
_BUFFER_RATIO = vector_tile.BUFFER / vector_tile.EXTENT

# A feature's load is its tile count at the finest zoom level, times (1 + geometry bytes // this).
_BYTES_PER_WEIGHT_UNIT = 256
# Features above this load are clipped before partitioning, so no block gets the whole geometry.
_MAX_UNCLIPPED_WEIGHT = 256
_ROWS_PER_TASK = 200_000

_encode_layer_body = arrow_udf("BINARY")(vector_tile.layer_bodies)
_encode_tile_header = arrow_udf("BINARY")(vector_tile.tile_openings)


def _encode_geometries(
    batch: pa.RecordBatch, sides: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``kind`` and ``commands`` of each ``row`` in its block's tiles, per zoom level."""
    geometries = wkb.decode(batch[GEOMETRY])
    envelope, block_xy, (max_side, min_side, clip_side) = (
        np.array([batch[name].to_numpy() for name in names])
        for names in (
            ENVELOPE,
            ("tile_x", "tile_y"),
            ("side_m", "smallest_m", "cut_for"),
        )
    )
    for side in sides:
        rows = np.flatnonzero(
            (min_side <= side) & (side <= max_side) & np.isin(clip_side, (0, side))
        )
        if not len(rows):
            continue
        buffered = envelope[:, rows] + side * _BUFFER_RATIO * np.array(
            [[-1], [-1], [1], [1]]
        )
        ranges = np.floor(buffered / side).astype(np.int64)
        results = []
        sizes = np.full(len(rows), side), np.where(
            clip_side[rows], np.inf, side * _BUFFER_RATIO
        )
        for source_idx, tiles, parts in bisect_to_cells(
            geometries.take(rows), ranges, *sizes
        ):
            row = rows[source_idx]
            side_m = sizes[0][source_idx]
            commands = vector_tile.encode_geometry_commands(
                vector_tile.to_tile_coordinates(parts, *tiles, side_m)
            )
            columns = [
                row,
                side_m.astype(np.int32),
                *tiles,
                parts.kind.astype(np.int32),
                commands,
            ]
            encoded = pa.record_batch(
                columns, ["row", *TILE_KEY[2:], "kind", "commands"]
            )
            in_block = (tiles // (max_side[row] // side) == block_xy[:, row]).all(
                axis=0
            )
            results.append(encoded.filter(pc.and_(in_block, commands.is_valid())))
        if any(map(len, results)):
            yield pa.concat_batches(results)


def _encode_features(
    sides: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for encoded in _encode_geometries(batch, sides):
            *layer_keys, attributes = batch.select([*TILE_KEY[:2], "attributes"]).take(
                encoded["row"]
            )
            columns = [*layer_keys, *encoded.drop_columns("row").columns, attributes]
            yield pa.record_batch(
                columns, [*TILE_KEY, "kind", "commands", "attributes"]
            )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``block_no`` so that no block is split across batches."""
    pending = []
    for batch in batches:
        block_no = batch["block_no"].to_numpy()
        last_start = int(np.searchsorted(block_no, block_no[-1]))
        if pending and pending[-1]["block_no"][-1].as_py() != block_no[-1]:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _encode_blocks(
    sides: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_blocks(batches):
        tags = vector_tile.Tags.of(batch["attributes"])
        dataset, layer = (
            vector_tile.DictionaryEncodedStrings.of(batch[name]).rank
            for name in TILE_KEY[:2]
        )
        sort_keys = {"layer_no": dataset << 32 | layer, "tags_no": tags.order()}
        sort_cols = ["layer_no", "tile_x", "tile_y", "kind", "commands", "tags_no"]
        for encoded in _encode_geometries(batch, sides):
            for name, values in sort_keys.items():
                encoded = encoded.append_column(name, pc.take(values, encoded["row"]))
            encoded = encoded.sort_by([(name, "ascending") for name in sort_cols])
            row, kind, *group_keys = (
                encoded[name].to_numpy() for name in ("row", "kind", *sort_cols[:3])
            )
            tile_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            counts = np.diff(tile_starts, append=len(row))
            zero_offsets = np.zeros((2, len(tile_starts)), np.int64)
            body = vector_tile.encode_layer_bodies(
                counts, kind, encoded["commands"], tags.take(row), zero_offsets
            )
            layer_keys = batch.select(TILE_KEY[:2]).take(row[tile_starts])
            header = vector_tile.tile_openings(
                layer_keys["layer"], pc.binary_length(body)
            )
            key_cols = [
                *layer_keys.columns,
                *encoded.select(TILE_KEY[2:]).take(tile_starts).columns,
            ]
            value_cols = [
                counts.astype(np.int32),
                pc.binary_join_element_wise(header, body, b""),
            ]
            yield pa.record_batch(
                key_cols + value_cols, [*TILE_KEY, "n_features", "tile"]
            )


def _split_features(features: DataFrame, sides: Sequence[int]) -> tuple[DataFrame, int]:
    """Clip large features and return all rows with their ``load``, plus the clipped row count.

    A small feature stays one row for all zoom levels, with ``cut_for`` 0. A large one becomes one
    row per tile, with that tile's side length as ``cut_for`` and its centre as the envelope.
    """
    size_weight = 1 + floor(length(GEOMETRY) / _BYTES_PER_WEIGHT_UNIT)
    west, south, east, north = (
        c.cast("double") for c in tile_range_columns(min(sides)).values()
    )
    weighted = features.withColumn(
        "load", (east - west + 1) * (north - south + 1) * size_weight
    )
    side = col("side")
    large = (
        weighted.filter(col("load") > _MAX_UNCLIPPED_WEIGHT)
        .withColumn("side", explode(lit(list(sides))))
        .repartition(
            shuffle_task_count(features.sparkSession), *ENVELOPE, "attributes", "side"
        )
        .withColumns(
            tile_range_columns(side, side * _BUFFER_RATIO)
            | {"margin": side * _BUFFER_RATIO}
        )
    )
    centre = {name: (col(f"tile_{name[0]}") + 0.5) * side for name in ENVELOPE}
    clipped = clip_to_cells(large.drop(*ENVELOPE)).withColumns(
        centre | {"load": size_weight, "cut_for": side}
    )
    small = weighted.filter(col("load") <= _MAX_UNCLIPPED_WEIGHT).withColumn(
        "cut_for", lit(0)
    )
    materialized = write_scratch_table(clipped.select(small.columns), "pieces")
    return small.union(materialized.rows), materialized.n_rows


def _assign_to_blocks(
    fragments: DataFrame, sides: Sequence[int]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield block assignments and the ``is_crowded`` block count per block size, largest first.

    A block is a :data:`TILE_KEY` plus its descendant tiles down to side length ``smallest_m``.
    """
    limit = FEATURES_PER_TILE_PART.get(fragments.sparkSession)
    parents = None
    for level, side in enumerate(sides):
        ranges = tile_range_columns(side, side * _BUFFER_RATIO) | {"side_m": lit(side)}
        exploded = explode_tiles(
            fragments.filter(col("cut_for") <= side).withColumns(ranges)
        )
        if parents:
            ratio = sides[level - 1] // side
            parent_cols = {
                f"parent_{axis}": floor(col(f"tile_{axis}") / ratio) for axis in "xy"
            }
            exploded = skew_aware_join(
                exploded.withColumns(parent_cols),
                parents,
                _PARENT_KEY,
                "left_semi",
                spread_by=ENVELOPE,
            ).drop(*parent_cols)
        is_dense = count_if(col("cut_for").isin(0, side)) > limit
        split_tiles = materialize(
            exploded.groupBy(TILE_KEY)
            .agg(
                (F.sum("load") > limit).alias("is_split"), is_dense.alias("is_crowded")
            )
            .filter("is_split"),
            n_crowded=count_if("is_crowded"),
        )
        flagged = skew_aware_join(
            exploded, split_tiles, TILE_KEY, "left", spread_by=ENVELOPE
        )
        min_side = when(col("is_split"), side).otherwise(sides[-1])
        yield flagged.withColumn("smallest_m", min_side), split_tiles.totals[
            "n_crowded"
        ]
        if not split_tiles.n_rows:
            return
        parents = split_tiles.narrowed(
            lambda tiles: tiles.select("dataset", "layer", "tile_x", "tile_y").toDF(
                *_PARENT_KEY
            )
        )


def _collect_features(
    encoded: DataFrame, key_cols: Sequence[str], n_partitions: int
) -> DataFrame:
    features = collect_list(struct("kind", "commands", "attributes"))
    return (
        encoded.repartition(n_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(sort_array(features).alias("features"))
        .withColumn("n_features", size("features"))
    )


def _as_single_part(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr(
        *TILE_KEY, "0 AS part_no", "1 AS n_parts", "n_features", "tile"
    )


def _build_single_part_tiles(encoded: DataFrame, n_partitions: int) -> DataFrame:
    body = _encode_layer_body("features", lit(0), lit(0))
    tile = concat(_encode_tile_header("layer", length("body")), "body")
    bodies = _collect_features(encoded, TILE_KEY, n_partitions).withColumn("body", body)
    return _as_single_part(bodies.withColumn("tile", tile))


def _build_multipart_tiles(encoded: DataFrame, n_partitions: int) -> DataFrame:
    """Encode tiles in parts, with key and value indices continuing across parts. The first part's
    header holds the total length. Only these counts and lengths are shuffled to a single task.
    """
    part_no = pmod(xxhash64("row_no"), col("n_parts")).cast("int")
    parts = materialize(
        _collect_features(
            encoded.withColumn("part_no", part_no), _PART_KEY, n_partitions
        )
    ).rows
    part_window = Window.partitionBy(TILE_KEY).orderBy("part_no")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_offset(field: str) -> Column:
        n_distinct = size(array_distinct(flatten("features.attributes")[field]))
        return F.sum(n_distinct).over(preceding_window).alias(field)

    offsets = parts.select(
        *_PART_KEY, compute_offset("name"), compute_offset("value")
    ).fillna(0)
    body = _encode_layer_body("features", "name", "value").alias("body")
    bodies = materialize(
        parts.join(offsets, _PART_KEY).select(*_PART_KEY, "n_features", body)
    ).rows
    totals = bodies.select(
        *_PART_KEY,
        (row_number().over(part_window) - 1).alias("place"),
        count("*").over(Window.partitionBy(TILE_KEY)).cast("int").alias("n_parts"),
        F.sum(length("body")).over(Window.partitionBy(TILE_KEY)).alias("n_bytes"),
    )
    return (
        bodies.join(
            totals.withColumn("opening", _encode_tile_header("layer", "n_bytes")),
            _PART_KEY,
        )
        .withColumn("tile", expr("IF(place = 0, opening || body, body)"))
        .selectExpr(*TILE_KEY, "place AS part_no", "n_parts", "n_features", "tile")
    )


def _build_dense_tiles(fragments: DataFrame, sides: Sequence[int]) -> DataFrame:
    """Build tiles that may need multiple parts, encoding first so only visible features count."""
    spark = fragments.sparkSession
    features = fragments.mapInArrow(
        partial(_encode_features, sides), _ENCODED_FEATURE_SCHEMA
    )
    encoded = write_scratch_table(
        features.withColumn("row_no", monotonically_increasing_id()), "drawn"
    )
    n_parts = ceil(count("*") / FEATURES_PER_TILE_PART.get(spark)).alias("n_parts")
    part_counts = materialize(encoded.rows.groupBy(TILE_KEY).agg(n_parts))
    with_part_counts = skew_aware_join(
        encoded.rows, part_counts, TILE_KEY, spread_by=["row_no"]
    )
    n_partitions = shuffle_task_count(spark, encoded.n_rows, _ROWS_PER_TASK)
    single_part = with_part_counts.filter("n_parts = 1")
    multipart = with_part_counts.filter("n_parts > 1")
    return _build_single_part_tiles(single_part, n_partitions).union(
        _build_multipart_tiles(multipart, n_partitions)
    )


def _build_pyramid(features: MaterializedFrame, sides: Sequence[int]) -> DataFrame:
    """Build a tile pyramid from deduplicated features. Each side must divide the previous one."""
    fragments, n_clipped = _split_features(features.rows, sides)
    levels = list(_assign_to_blocks(fragments, sides))
    n_partitions = shuffle_task_count(
        fragments.sparkSession, features.n_rows + n_clipped, _ROWS_PER_TASK
    )
    tiles = _as_single_part(
        union_all(assigned.filter("is_crowded IS NOT TRUE") for assigned, _ in levels)
        .drop("load", "is_split", "is_crowded")
        .withColumn("block_no", xxhash64(*TILE_KEY))
        .repartition(n_partitions, "block_no")
        .sortWithinPartitions("block_no")
        .mapInArrow(partial(_encode_blocks, sides), _TILE_SCHEMA)
    )
    dense_dfs = [
        assigned.filter("is_crowded") for assigned, n_dense in levels if n_dense
    ]
    return (
        tiles.union(_build_dense_tiles(union_all(dense_dfs), sides))
        if dense_dfs
        else tiles
    )


def build_tiles(features: DataFrame, sides: Sequence[int] = ZOOM_SIDES) -> DataFrame:
    """Build an encoded vector ``tile`` for each layer, zoom level and tile position.

    ``features`` has ``dataset``, ``layer``, ``attributes`` as ``(name, value)`` string pairs, and
    the geometry with its envelope. Identical features are deduplicated.

    A tile holds a single named layer with all its features. A very dense tile is split across
    ``n_parts`` rows, to be concatenated in ``part_no`` order, so that no task has to hold the
    entire tile in memory.
    """
    non_null_attributes = F.filter(
        "attributes", lambda attribute: attribute.value.isNotNull()
    )
    deduplicated = write_scratch_table(
        features.dropna(subset=[GEOMETRY])
        .select(
            "dataset",
            "layer",
            non_null_attributes.alias("attributes"),
            GEOMETRY,
            *ENVELOPE,
        )
        .distinct(),
        "features",
    )
    pyramids = []
    for side in sorted(set(sides), reverse=True):
        if not pyramids or pyramids[-1][-1] % side:
            pyramids.append([])
        pyramids[-1].append(side)
    return union_all(
        _build_pyramid(deduplicated, pyramid_sides) for pyramid_sides in pyramids
    )
