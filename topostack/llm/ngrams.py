"""Encode texts as symbol sequences, then extract and count their n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, make_valid_utf8
from xxhash import xxh64_intdigest

from topostack.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    iter_slices,
    split_words,
)
from topostack.session import ship_package

START, END = -1, -2

# Positions processed per window, and distinct n-grams that a task buffers before flushing.
_WINDOW_SIZE = 1_100_000
_MAX_BUFFERED_NGRAMS = 600_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


class NgramBatch(NamedTuple):
    """The text index and n-gram index of each position in a window, plus the distinct n-grams."""

    text_no: np.ndarray
    gram_no: np.ndarray
    langs: np.ndarray
    grams: list[np.ndarray]


@dataclass(frozen=True)
class NgramExtractor:
    """Extract word n-grams, or character n-grams from words joined by single spaces.

    Symbols are stored in reverse order, so an n-gram's lower-order forms are its prefixes. Each
    text is left-padded with ``START`` and terminated by a single ``END``.
    """

    order: int = 5
    unit: Literal["character", "word"] = "character"

    def __post_init__(self) -> None:
        if self.order < 1 or self.unit not in ("character", "word"):
            raise ValueError(
                "give an order of at least 1 and the unit character or word"
            )

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, n_words = split_words(texts)
        if self.unit == "character":
            normalized = pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(n_words), words), " "
            )
            code_points, lengths = to_code_points(normalized)
            return code_points.view(np.int32), lengths
        encoded = words.dictionary_encode()
        hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        return hashes.view(np.int64)[encoded.indices], n_words

    def stretches(self, texts: pa.Array, langs: pa.Array) -> Iterator[NgramBatch]:
        """Yield the n-grams at all positions in bounded batches, splitting long texts as needed."""
        symbols, lengths = self._symbols(texts)
        padding = np.tile([START] * (self.order - 1) + [END], len(texts))
        pad_positions = np.repeat(lengths_to_offsets(lengths), self.order)[
            1 : len(padding) + 1
        ]
        symbols = np.insert(symbols, pad_positions, padding)
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.int32), lengths + self.order
        )
        for start in range(self.order - 1, len(symbols), _WINDOW_SIZE):
            window = symbols[start - self.order + 1 : start + _WINDOW_SIZE]
            yield self._stretch(
                window, text_idx[start : start + _WINDOW_SIZE], langs.to_numpy()
            )

    def _stretch(
        self, window: np.ndarray, text_idx: np.ndarray, langs: np.ndarray
    ) -> NgramBatch:
        """Extract one window's n-grams; ``text_idx`` maps each n-gram's last symbol to its text."""
        columns = [
            window[shift : shift + len(text_idx)]
            for shift in reversed(range(self.order))
        ]
        hashes = langs[text_idx]
        for symbols in columns:
            hashes += symbols
            hashes *= _HASH_MULTIPLIER
        is_valid = columns[0] != START
        encoded = pc.dictionary_encode(hashes[is_valid])
        gram_idx = encoded.indices.to_numpy()
        gram_positions = np.empty(len(encoded.dictionary), np.int64)
        gram_positions[gram_idx] = np.flatnonzero(is_valid)
        grams = [symbols[gram_positions].astype(np.int64) for symbols in columns]
        return NgramBatch(
            text_idx[is_valid], gram_idx, langs[text_idx[gram_positions]], grams
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Count all n-grams in ``(lang, text)`` rows as ``(lang, gram, n)``; ``lang`` is a long.

        Each task pre-aggregates its counts, so frequent n-grams do not become hot keys.
        """
        symbol_cols = [f"back_{lag}" for lag in range(self.order)]
        names = ["lang", *symbol_cols, "n"]

        def merge_counts(tables: list[pa.Table]) -> pa.Table:
            groups = pa.concat_tables(tables).group_by(names[:-1], use_threads=False)
            return (
                groups.aggregate([("n", "sum")])
                .rename_columns({"n_sum": "n"})
                .select(names)
            )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            ):
                for ngrams in self.stretches(rows["text"], rows["lang"]):
                    buffer.append(
                        pa.table(
                            [ngrams.langs, *ngrams.grams, np.bincount(ngrams.gram_no)],
                            names,
                        )
                    )
                    if sum(map(len, buffer[1:])) > _MAX_BUFFERED_NGRAMS // 2:
                        buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_BUFFERED_NGRAMS:
                        yield from buffer.pop(0).to_batches(100_000)
            if buffer:
                yield from merge_counts(buffer).to_batches(100_000)
            buffer.clear()
            pa.default_memory_pool().release_unused()

        ship_package(docs.sparkSession)
        return (
            docs.select("lang", make_valid_utf8("text").alias("text"))
            .mapInArrow(count_partition, ", ".join(f"{name} BIGINT" for name in names))
            .groupBy("lang", *symbol_cols)
            .agg(F.sum("n").alias("n"))
            .select("lang", array(*symbol_cols).alias("gram"), "n")
        )
