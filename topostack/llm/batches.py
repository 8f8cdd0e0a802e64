"""Run Python text kernels on bounded-size slices, regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from topostack.frames import arrow_udf
from topostack.limits import MIB
from topostack.session import settings, ship_package

TARGET_SLICE_SIZE = 2 * MIB


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few slices, which also shrinks Spark's own buffers."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * TARGET_SLICE_SIZE}
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of whole strings (or lists) of about ``TARGET_SLICE_SIZE`` bytes (or items)."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    total = ends.max(initial=0) + 1
    starts = np.flatnonzero(
        np.diff(ends * round(total / TARGET_SLICE_SIZE) // total, prepend=-1)
    )
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def apply_sliced(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, input_col: Column
) -> Column:
    """Apply a kernel to a column slice by slice. The kernel must return one result per value.

    Results are streamed from the worker after each slice, so they may be much larger than the input.
    """

    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (kernel(batch[rows]) for rows in iter_slices(batch))
            pa.default_memory_pool().release_unused()

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on its result.
    return F.arrow_udf(kernel_udf, return_type).asNondeterministic()(input_col)


def apply_sliced_scalar(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
) -> Column:
    """Like :func:`apply_sliced`, but for small results; multiple such columns share one worker."""

    @arrow_udf(return_type)
    def kernel_udf(texts: pa.Array, *args: pa.Array) -> pa.Array:
        results = [
            kernel(texts[rows], *(arg[rows] for arg in args))
            for rows in iter_slices(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return kernel_udf(make_valid_utf8(text_col), *extra_cols)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    words = word_lists.flatten()
    lengths = pc.list_value_length(word_lists).to_numpy()
    # Splitting a blank text yields a single empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    n_words = lengths * is_word[lengths_to_offsets(lengths)[:-1]].astype(np.int64)
    return words if is_word.all() else words.filter(is_word), n_words


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the count per text."""
    code_points = np.frombuffer(
        str(to_flat_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(texts).fill_null(0).to_numpy()
