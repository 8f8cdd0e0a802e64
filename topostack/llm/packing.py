"""Pack documents into fixed-capacity training sequences without splitting those that fit."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from topostack.frames import collect_bounded, create_bounded_df
from topostack.llm.batches import (
    apply_sliced,
    from_flat_bytes,
    lengths_to_offsets,
    use_small_batches,
)
from topostack.llm.bin_plan import iter_placements, plan_bins
from topostack.llm.chunks import ChunkEncoder, in_worker, broadcast_tokenizer
from topostack.llm.numbering import with_position
from topostack.llm.records import column, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize, write_scratch_table

_PLACEMENT_SCHEMA = """length BIGINT, first BIGINT, stop BIGINT,
    per_bin BIGINT, first_bin BIGINT, first_offset BIGINT"""


class _LibraryEncoder(ChunkEncoder):
    def __init__(self, tokenizer_json: str):
        super().__init__()
        # A task has one core, but the library defaults to one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _split_token_ids(
    ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.ListArray:
    """Split each document's ids into pieces of ``capacity`` tokens; the first may be shorter."""
    n_pieces = -(-lengths // capacity)
    doc_offsets = lengths_to_offsets(n_pieces)
    piece_lengths = np.full(doc_offsets[-1], capacity)
    piece_lengths[doc_offsets[:-1]] = lengths - (n_pieces - 1) * capacity
    pieces = from_flat_bytes(ids.astype("<u4"), 4 * lengths_to_offsets(piece_lengths))
    return pa.ListArray.from_arrays(doc_offsets, pieces)


def tokenize_into_pieces(
    docs: DataFrame,
    path: str,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize with the vocabulary file at ``path``, append ``end_id`` and split long documents.

    Returns ``(doc_id, piece, start, length, ids)``, with the ids as little-endian unsigned 32-bit
    integers. A document longer than the capacity is split into a first piece with the remainder,
    followed by full pieces. A null or empty text yields only ``end_id``. Each row produces its own
    pieces, even if its id is null or duplicated. Other columns are dropped. Empty input gives
    empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least one token")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, path)

    def tokenize(texts: pa.Array) -> pa.ListArray:
        ids, offsets = in_worker(_LibraryEncoder, tokenizer_broadcast).flat_ids(texts)
        return _split_token_ids(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
        )

    pieces = apply_sliced(tokenize, "ARRAY<BINARY>", column(text_col)).alias("pieces")
    return (
        docs.select(column(id_col).alias("doc_id"), pieces)
        .withColumn("first_length", expr("octet_length(pieces[0]) DIV 4"))
        .select("doc_id", "first_length", posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"greatest(first_length + (piece - 1L) * {capacity}, 0) AS start",
            "octet_length(ids) DIV 4 AS length",
            "ids",
        )
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, consecutive from 0, and an ``offset`` in that sequence.

    Pieces longer than a third of the capacity are paired greedily, and the rest use best-fit bin
    packing; see :mod:`topostack.llm.bin_plan`. Only the length histogram is collected to the
    driver, so the corpus is packed globally and the broadcast plan does not grow with it.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity; any other
    length raises ``ValueError``. Length ties are broken by a hash of ``doc_id`` and ``piece``,
    regardless of partitioning, and duplicate rows are placed separately. Other columns pass
    through unless an output overwrites them. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    keyed = wrap_record(
        pieces,
        length=col("length").cast("long"),
        draw=xxhash64("doc_id", "piece"),
        row=monotonically_increasing_id(),
    )
    with use_small_batches(spark):
        materialized = write_scratch_table(keyed, "pieces").rows
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(
        collect_bounded(materialized.groupBy(valid_length).count(), "lengths")
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = create_bounded_df(
        spark, iter_placements(plan_bins(counts, capacity)), _PLACEMENT_SCHEMA
    )

    placements = (
        with_position(materialized.drop("record"), "length", ["draw", "row"])
        .join(broadcast(plan), "length")
        .filter("position >= first AND position < stop")
        .selectExpr(
            "row",
            "first_bin + (position - first) DIV per_bin AS sequence_id",
            "first_offset + (position - first) % per_bin * length AS offset",
        )
    )
    packed = skew_aware_join(
        materialized.select("record", "row"),
        materialize(placements),
        ["row"],
        spread_by=["row"],
    )
    return unwrap_record(
        packed, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and their ``offsets``.

    Each group collects no more tokens than the sequence capacity.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
