"""Deduplicate text chunks and cache their token ids to avoid tokenizing repeated text."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from topostack.limits import MIB
from topostack.llm.batches import to_flat_bytes, from_flat_bytes
from topostack.storage import files

# Per-worker memory budget for cached chunks and their token ids.
REMEMBERED_BYTES = 32 * MIB

_CHUNKS_PER_CALL = 2_000
_MAX_SEGMENTS = 256
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return files.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with each text's chunk offsets.

    Splits occur where whitespace begins, and between a letter and a comma or full stop. Tokenizers
    that pre-tokenize into words never produce a token spanning such a boundary. A split is skipped
    if the preceding character might also be whitespace; skipping is always safe.
    """
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] - np.uint8(9) < 5)) & (
        data[:-1] > 32
    )
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] > 127))
    is_boundary[
        2 + after_multibyte[np.isin(data[after_multibyte], _UNICODE_SPACE_BYTES)]
    ] = False
    punct_pos = 1 + np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[punct_pos[(data[punct_pos - 1] | 32) - np.uint8(ord("a")) < 26]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkEncoder(ABC):
    """Base class that encodes texts by concatenating the cached token ids of their chunks."""

    def __init__(self) -> None:
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each uncached chunk."""

    def flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        chunks, chunk_offsets = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        data, offsets = to_flat_bytes(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return data.view(np.int32), offsets[chunk_offsets] // 4

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(self.encode_chunks(texts), pa.list_(pa.int32()))
        return from_flat_bytes(
            ids.values.to_numpy(), 4 * ids.offsets.to_numpy().astype(np.int64)
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as bytes, encoding and caching any misses."""
        indices = pc.index_in(self._known["chunk"], chunks)
        hits = indices.drop_null().to_numpy()
        hit_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.flatnonzero(np.bincount(hits, minlength=len(chunks)) == 0)
        batches = np.split(
            misses, range(_CHUNKS_PER_CALL, len(misses), _CHUNKS_PER_CALL)
        )
        new_ids = pa.concat_arrays(
            [self._packed_ids(chunks.take(batch)) for batch in batches]
        )

        if self._known.nbytes > REMEMBERED_BYTES:
            # Frequent chunks tend to be cached early, so evict the newest entries.
            self._known = self._known[: len(self._known) * 3 // 4]
        new_entries = pa.table([chunks.take(misses), new_ids], self._known.schema.names)
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["ids"].num_chunks > _MAX_SEGMENTS:
            self._known = self._known.combine_chunks()
        return pa.concat_arrays([*hit_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizer.json`` with truncation and padding disabled.

    Raises ``ValueError`` if its tokens span chunk boundaries in a short sample text.
    """
    definition = json.dumps(
        files.read_json(path) | {"truncation": None, "padding": None}
    )
    tokenizer = Tokenizer.from_str(definition)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample = "  ".join(
        ["One of the rest, e.g. it's 12 3.\n\nYes!\r\n", *added_tokens, "end "]
    )
    texts = [
        sample,
        *(chunk.decode() for chunk in split_chunks(pa.array([sample]))[0].to_pylist()),
    ]
    expected_ids, *chunk_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if expected_ids != list(chain(*chunk_ids)):
        raise ValueError(
            f"{path} does not split text into words at white space and punctuation"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def in_worker[T](build: Callable[[str], T], definition: Broadcast[str]) -> T:
    """Build an object from a tokenizer once per Python worker and cache it across a job's tasks."""
    return build(definition.value)
