"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

The vocabulary is the ``tokenizer.json`` of a BPE model that pre-tokenizes on whitespace. Its
normalizer and pre-tokenizer run as defined in the file, so that their Unicode tables match;
merging and decoding are implemented here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from topostack.llm.batches import apply_sliced
from topostack.llm.chunks import ChunkEncoder, in_worker, broadcast_tokenizer
from topostack.llm.records import column, unwrap_record, wrap_record

_TOMBSTONE = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to a word in O(n log n), lowest rank first and leftmost on ties.

    ``ranks[a][b]`` is the rank of merging ids a and b, and ``merged_ids[rank]`` is the resulting
    id; the last entry of ``ranks`` must be empty. The symbols form a doubly linked list, and a heap
    holds the candidate pairs, each with its rank and position packed into one integer. An entry
    whose pair has changed since it was pushed is stale and is skipped when popped.
    """
    n = len(symbols)
    heap = [
        ranks[a][b] * n + pos
        for pos, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(heap)
    # Append a sentinel that never merges. As index -1, it also precedes the first symbol.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))
    while heap:
        rank, left = divmod(heappop(heap), n)
        right = next_pos[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbol = symbols[left] = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        successor = next_pos[left] = next_pos[right]
        prev_pos[successor] = left
        if (rank := ranks[symbols[prev_pos[left]]].get(symbol)) is not None:
            heappush(heap, rank * n + prev_pos[left])
        if (rank := ranks[symbol].get(symbols[successor])) is not None:
            heappush(heap, rank * n + left)
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class Vocabulary(ChunkEncoder):
    """An encoder and decoder backed by a BPE model's vocabulary and merge tables."""

    def __init__(self, definition: str):
        super().__init__()
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder} decoder is not supported")
        vocab = self._ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged = []
        for rank, (a, b) in enumerate(pairs):
            self._ranks[vocab[a]][vocab[b]] = rank
            self._merged.append(vocab[a + b])
        self._word_end = model["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        minimal_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        self._is_byte_level = decoder == "ByteLevel"
        byte_decoder = _build_byte_decoder()
        id_to_bytes = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if self._is_byte_level
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self._added.items()}
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            ids = []
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                for word, _ in self._split(self._normalize(part)):
                    symbols = list(
                        map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                    )
                    if None in symbols:
                        symbols = [symbol for symbol in symbols if symbol is not None]
                    ids += merge_symbols(symbols, self._ranks, self._merged)
            yield ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self.flat_ids(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().fill_null(-1).to_numpy()
        strings = self._strings.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._strings)))
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        if strings.null_count:
            offsets -= np.searchsorted(np.flatnonzero(strings.is_null()), offsets)
        tokens = pa.ListArray.from_arrays(offsets, strings.drop_null())
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _apply_vocabulary_method(
    df: DataFrame, path: str, method: Callable, return_type: str, input_col: Column
) -> Column:
    """Validate the vocabulary on the driver, then apply one of its methods to a column."""
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, path)
    Vocabulary(tokenizer_bc.value)
    return apply_sliced(
        lambda batch: method(in_worker(Vocabulary, tokenizer_bc), batch),
        return_type,
        input_col,
    )


def encode(docs: DataFrame, path: str, *, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the untruncated token ids of each text, using the vocabulary at ``path``.

    No special tokens are added, but any that appear literally in the text map to their ids. Null or
    empty text yields an empty array. Rows are encoded independently, so nulls, duplicates and names
    in other columns have no effect. An existing ``ids`` column is replaced, and empty input returns
    an empty DataFrame.
    """
    ids = _apply_vocabulary_method(
        docs, path, Vocabulary.encode, "ARRAY<INT>", column(text_col)
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, path: str, *, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's token ids.

    With a byte-level decoder, tokens are concatenated as bytes and invalid UTF-8 becomes U+FFFD.
    Without a decoder, they are joined with spaces. Special tokens are preserved, null and unknown
    ids are skipped, and a null or empty array yields an empty string.
    """
    decoded = _apply_vocabulary_method(
        df, path, Vocabulary.decode, "STRING", column(ids_col)
    )
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, path: str, *, text_col: str = "text") -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to get the text as a model will see it."""
    schema = "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
    result = _apply_vocabulary_method(
        docs, path, Vocabulary.round_trip, schema, column(text_col)
    )
    return unwrap_record(
        wrap_record(docs, trip=result),
        {"ids": col("trip.ids"), "decoded": col("trip.decoded")},
    )
