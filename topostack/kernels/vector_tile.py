"""Mapbox Vector Tile (MVT) encoding, following version 2.1 of the specification."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topostack.kernels.planar import compute_ring_areas
from topostack.kernels.wkb import Shapes, binary_array, offsets, positions_within_runs
from topostack.model import LINE, POINT, POLYGON

# Tile width and clip buffer, in tile units. The buffer keeps strokes continuous across tiles.
EXTENT, BUFFER = 4096, 64

_VERSION = 2
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7


class DictionaryEncodedStrings(NamedTuple):
    """Strings stored as indices into a sorted dictionary, to avoid repeated string comparisons."""

    rank: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, strings: pa.Array) -> DictionaryEncodedStrings:
        distinct = strings.unique().sort()
        return cls(pc.index_in(strings, distinct).to_numpy().astype(np.int64), distinct)


class Tags(NamedTuple):
    """Attributes of a batch of features: per-feature counts, and flattened names and values."""

    sizes: np.ndarray
    names: DictionaryEncodedStrings
    values: DictionaryEncodedStrings

    @classmethod
    def of(cls, attributes: pa.Array) -> Tags:
        encoded_columns = map(
            DictionaryEncodedStrings.of, attributes.flatten().flatten()
        )
        return cls(attributes.value_lengths().to_numpy(), *encoded_columns)

    def take(self, rows: np.ndarray) -> Tags:
        sizes = self.sizes[rows]
        tag_idx = np.repeat(offsets(self.sizes)[rows], sizes) + positions_within_runs(
            sizes
        )
        return Tags(
            sizes,
            *(
                DictionaryEncodedStrings(rank[tag_idx], distinct)
                for rank, distinct in self[1:]
            ),
        )

    def order(self) -> np.ndarray:
        """Return each feature's rank when sorted by its attribute list."""
        packed = (self.names.rank << 32 | self.values.rank).astype(">u8").view(np.uint8)
        sort_keys = binary_array(
            packed, 8 * offsets(self.sizes), np.ones(len(self.sizes), bool)
        )
        return pc.rank(sort_keys).to_numpy()


def _clip_to_half_plane(shapes: Shapes, distance: np.ndarray) -> Shapes:
    """Clip to a half-plane (Sutherland-Hodgman), given signed vertex distances, positive inside.

    Rings are closed along the boundary, and a line that re-enters starts a new path.
    """
    successor = shapes.successor
    inside = distance >= 0
    has_edge = (successor > np.arange(len(distance))) | (
        shapes.kind[shapes.vertex_row] == POLYGON
    )
    crosses = has_edge & (inside != inside[successor])
    fraction = np.divide(
        distance,
        distance - distance[successor],
        out=np.zeros_like(distance),
        where=crosses,
    )
    output_mask = np.column_stack([inside, crosses])
    x, y = (
        np.column_stack([axis, axis + fraction * (axis[successor] - axis)])[output_mask]
        for axis in (shapes.x, shapes.y)
    )
    enters = crosses & ~inside & (shapes.kind[shapes.vertex_row] == LINE)
    n_paths = 1 + np.bincount(
        shapes.vertex_path[enters], minlength=len(shapes.path_size)
    )
    sizes = np.bincount(
        shapes.vertex_path + np.cumsum(enters), output_mask.sum(axis=1), n_paths.sum()
    )
    members = np.repeat(shapes.path_member, n_paths)
    return replace(
        shapes, path_member=members, path_size=sizes.astype(np.int64), x=x, y=y
    )


def _clip_to_tiles(
    shapes: Shapes, tile_x: np.ndarray, tile_y: np.ndarray, tile_size: np.ndarray
) -> Shapes:
    """Clip each row to its buffered tile bounds. Output rings may be unclosed."""
    margin = BUFFER / EXTENT
    for axis, tile in (("x", tile_x), ("y", tile_y)):
        for boundary, inward_sign in ((tile - margin, 1), (tile + 1 + margin, -1)):
            distance = inward_sign * (
                getattr(shapes, axis) - (boundary * tile_size)[shapes.vertex_row]
            )
            if (distance < 0).any():
                shapes = _clip_to_half_plane(shapes, distance)
    return shapes


def to_tile_coordinates(
    shapes: Shapes, tile_x: np.ndarray, tile_y: np.ndarray, tile_size: np.ndarray
) -> Shapes:
    """Clip and quantise each row to tile coordinates (y down), with open rings in MVT winding.

    A line or ring that lies outside the tile, or degenerates at its resolution, has no vertices.
    """
    shapes = _clip_to_tiles(shapes, tile_x, tile_y, tile_size)
    row = shapes.vertex_row
    x = shapes.x / tile_size[row] - tile_x[row]
    y = tile_y[row] + 1 - shapes.y / tile_size[row]
    shapes = replace(shapes, x=np.rint(x * EXTENT), y=np.rint(y * EXTENT))
    successor = shapes.successor
    kind = shapes.kind[shapes.path_row]
    is_line_end = (successor <= np.arange(len(successor))) & (
        kind[shapes.vertex_path] != POLYGON
    )
    differs_from_next = (shapes.x != shapes.x[successor]) | (
        shapes.y != shapes.y[successor]
    )
    shapes = shapes.keeping(differs_from_next | is_line_end)

    area = compute_ring_areas(shapes)
    is_hole = shapes.path_is_hole
    shell = np.flatnonzero(~is_hole)[np.cumsum(~is_hole) - 1]
    is_drawable = np.where(
        kind == POLYGON, (area != 0) & (area[shell] != 0), shapes.path_size >= kind
    )
    needs_reversal = (kind == POLYGON) & ((area > 0) == is_hole)
    return shapes.reversing(needs_reversal).keeping(is_drawable[shapes.vertex_path])


def encode_geometry_commands(shapes: Shapes) -> pa.Array:
    """Encode each row from :func:`to_tile_coordinates` as a packed geometry; null if empty."""
    row = shapes.vertex_row
    size = shapes.path_size[shapes.vertex_path]
    kind = shapes.kind[row]
    path_position = positions_within_runs(shapes.path_size)
    n_vertices = np.bincount(row, minlength=len(shapes))
    is_row_start = positions_within_runs(n_vertices) == 0

    def encode_zigzag_deltas(axis: np.ndarray) -> np.ndarray:
        delta = np.where(is_row_start, axis, np.diff(axis, prepend=0)).astype(np.int64)
        return (delta << 1) ^ (delta >> 63)

    # Each vertex emits a prefix command, x and y deltas, and a suffix command; -1 means no command.
    prefix_command = np.select(
        [
            (kind == POINT) & is_row_start,
            kind == POINT,
            path_position == 0,
            path_position == 1,
        ],
        [
            _MOVE_TO | n_vertices[row] << 3,
            -1,
            _MOVE_TO | 1 << 3,
            _LINE_TO | (size - 1) << 3,
        ],
        -1,
    )
    suffix_command = np.where(
        (kind == POLYGON) & (path_position == size - 1), _CLOSE_PATH | 1 << 3, -1
    )
    words = np.column_stack(
        [
            prefix_command,
            encode_zigzag_deltas(shapes.x),
            encode_zigzag_deltas(shapes.y),
            suffix_command,
        ]
    )
    n_words = np.bincount(
        row, 2 + (prefix_command >= 0) + (suffix_command >= 0), len(shapes)
    ).astype(np.int64)
    return pc.if_else(n_vertices > 0, _packed(words[words >= 0], n_words), None)


def _encode_varints(values: np.ndarray) -> pa.Array:
    shifts = range(7, int(values.max(initial=0)).bit_length(), 7)
    byte_offsets = offsets(
        sum((values >= 1 << n for n in shifts), np.ones(len(values), np.uint8))
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    write_offset = byte_offsets[:-1]
    remaining = values
    while len(remaining):
        has_continuation = remaining > 0x7F
        data[write_offset] = (
            remaining.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        pending_idx = np.flatnonzero(has_continuation)
        write_offset = write_offset[pending_idx] + 1
        remaining = remaining[pending_idx] >> 7
    return binary_array(data, byte_offsets, np.ones(len(values), bool))


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each consecutive run of values as packed varints."""
    _, byte_offsets, data = _encode_varints(values).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, len(values) + 1)[
        offsets(sizes)
    ]
    return binary_array(
        np.frombuffer(data or b"", np.uint8), byte_offsets, np.ones(len(sizes), bool)
    )


def _concat_runs(items: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive runs of items."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), items), b""
    )


def _encode_message(*fields: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*fields, b"")


def _encode_varint_field(field_number: int, values: np.ndarray) -> pa.Array:
    return _encode_message(bytes([field_number << 3]), _encode_varints(values))


def _encode_length_delimited_field(field_number: int, payloads: pa.Array) -> pa.Array:
    lengths = _encode_varints(pc.binary_length(payloads).to_numpy())
    return _encode_message(
        bytes([field_number << 3 | 2]), lengths, payloads.cast(pa.binary())
    )


def _build_tile_dictionaries(
    strings: DictionaryEncodedStrings, tile: np.ndarray, start_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each tile's distinct strings, their count per tile, and each string's index."""
    pair_keys, pair_idx = np.unique(tile << 32 | strings.rank, return_inverse=True)
    sizes = np.bincount(pair_keys >> 32, minlength=len(start_idx))
    entries = strings.distinct.take(pair_keys & 0xFFFFFFFF)
    return entries, sizes, pair_idx + (start_idx - offsets(sizes)[:-1])[tile]


def encode_layer_bodies(
    n_features: np.ndarray,
    kind: np.ndarray,
    commands: pa.Array,
    tags: Tags,
    start_indices: np.ndarray,
) -> pa.Array:
    """Encode each consecutive run of features as the repeated fields of a layer.

    ``start_indices`` holds each run's first key index in row 0 and first value index in row 1.
    """
    tag_tile = np.repeat(np.repeat(np.arange(len(n_features)), n_features), tags.sizes)
    keys, n_keys, key_idx = _build_tile_dictionaries(
        tags.names, tag_tile, start_indices[0]
    )
    values, n_values, value_idx = _build_tile_dictionaries(
        tags.values, tag_tile, start_indices[1]
    )
    packed_tags = _packed(np.column_stack([key_idx, value_idx]).ravel(), 2 * tags.sizes)
    feature = _encode_message(
        _encode_length_delimited_field(2, packed_tags),
        _encode_varint_field(3, kind),
        _encode_length_delimited_field(4, commands),
    )
    return _encode_message(
        _concat_runs(_encode_length_delimited_field(2, feature), n_features),
        _concat_runs(_encode_length_delimited_field(3, keys), n_keys),
        _concat_runs(
            _encode_length_delimited_field(
                4, _encode_length_delimited_field(1, values)
            ),
            n_values,
        ),
    )


def layer_bodies(
    features: pa.Array, first_key: pa.Array, first_value: pa.Array
) -> pa.Array:
    """Encode lists of ``(kind, commands, attributes)`` features as the repeated fields of a layer.

    Indices start at ``first_key`` and ``first_value``, so bodies can be concatenated in one layer.
    """
    kind, commands, attributes = features.flatten().flatten()
    n_features = features.value_lengths().to_numpy()
    start_indices = np.array([first_key, first_value])
    return encode_layer_bodies(
        n_features, kind.to_numpy(), commands, Tags.of(attributes), start_indices
    )


def tile_openings(layers: pa.Array, body_bytes: pa.Array) -> pa.Array:
    """Encode the header of a tile with one named layer.

    The header must be followed by ``body_bytes`` bytes of :func:`layer_bodies` output.
    """
    version, extent = (np.full(len(layers), value) for value in (_VERSION, EXTENT))
    header = _encode_message(
        _encode_varint_field(15, version),
        _encode_length_delimited_field(1, layers),
        _encode_varint_field(5, extent),
    )
    n_bytes = pc.binary_length(header).to_numpy() + body_bytes.to_numpy().astype(
        np.int64
    )
    return _encode_message(bytes([3 << 3 | 2]), _encode_varints(n_bytes), header)
