"""Filter out documents that are too short, repetitive, or perplexity outliers in their language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
    xxhash64,
)

from topostack.llm.batches import (
    factorize,
    to_flat_bytes,
    apply_sliced_scalar,
    segment_sums,
    split_words,
)
from topostack.llm.kneser_ney import KneserNeyModel
from topostack.llm.records import column
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_STATISTICS_STRUCT_FIELDS = (*STATISTIC_COLUMNS, "n_lexical_words")

# Log values are rounded to this step so that quantiles use a bounded histogram instead of a sort.
_LOG_STEP = 0.001


@dataclass(frozen=True)
class PerplexityBands:
    """Outlier thresholds for a document's log perplexity, relative to its language's quartiles.

    ``below`` and ``above`` are multiples of the interquartile range; 3 gives Tukey's outer fences.
    Unlike fixed percentiles, fences reject nothing from a clean corpus. ``least_factor`` is the
    minimum perplexity ratio between a fence and its quartile. For texts shorter than the median,
    the margin scales by ``sqrt(median length / length)``, like the standard error of a mean.
    """

    below: float = 3.0
    above: float = 3.0
    least_factor: float = 3.0


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct = (
        np.unique(text_idx << 32 | factorize(lines.flatten().filter(has_word))) >> 32
    )
    return np.bincount(text_idx, minlength=len(texts)) - np.bincount(
        distinct, minlength=len(texts)
    )


def _find_repeat_candidates(codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the indices of texts with a duplicate n-gram hash; only these can repeat an n-gram."""
    hashes = np.zeros(max(len(codes) - REPEAT_WORDS + 1, 0), np.int64)
    for offset in range(REPEAT_WORDS):
        hashes = (hashes + codes[offset : offset + len(hashes)]) * 0x2545F4914F6CDD1D
    sorted_keys = np.sort(text_idx[: len(hashes)] << 36 | hashes >> 28 & (1 << 36) - 1)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 36


def _count_repeated_words(codes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated in that text.

    N-grams get collision-free codes by pairing the codes of shorter n-grams. Word codes are unique
    to each text, so an n-gram that crosses a text boundary never matches another.
    """
    text_idx = np.repeat(np.arange(len(n_words)), n_words)
    is_candidate = np.isin(text_idx, _find_repeat_candidates(codes, text_idx))
    text_idx = text_idx[is_candidate]
    codes = factorize(text_idx << 32 | codes[is_candidate])
    width = 1
    while width < REPEAT_WORDS:
        step = min(width, REPEAT_WORDS - width)
        codes = factorize(codes[:-step] << 32 | codes[step:])
        width = width + step
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_covered = np.zeros(len(text_idx), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[starts + offset] = True
    return np.bincount(text_idx[is_covered], minlength=len(n_words))


def _is_lexical(words: pa.Array) -> np.ndarray:
    """Flag words containing a letter or digit. Most are fully alphanumeric and skip the regex."""
    is_lexical = np.array(pc.utf8_is_alnum(words))
    non_alnum_idx = np.flatnonzero(~is_lexical)
    is_lexical[non_alnum_idx] = pc.match_substring_regex(
        words.take(non_alnum_idx), r"[\pL\pN]"
    )
    return is_lexical


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words, n_words = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    data, offsets = to_flat_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    counts = [
        n_words,
        segment_sums(pc.utf8_length(words).to_numpy(), n_words),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(codes, n_words),
        segment_sums(_is_lexical(encoded.dictionary)[codes], n_words),
    ]
    return pa.StructArray.from_arrays(counts, _STATISTICS_STRUCT_FIELDS)


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTIC_COLUMNS`` and ``n_lexical_words``, all 0 for null text.

    Words are split on ASCII whitespace. A lexical word contains a letter or digit.
    """
    fields = ", ".join(f"{name}: BIGINT" for name in _STATISTICS_STRUCT_FIELDS)
    return apply_sliced_scalar(_compute_text_statistics, f"STRUCT<{fields}>", text)


def _compute_language_baselines(scored: DataFrame) -> DataFrame:
    """Compute entropy quartiles and median word count per language, over texts with lexical words.

    Texts are deduplicated first. The model memorizes heavily duplicated texts, so their copies
    would lower a quartile and widen the band enough to accept any noise.
    """

    def quantile(col_name: str, fraction: float) -> Column:
        return exp(percentile(F.round(log(col_name) / _LOG_STEP), fraction) * _LOG_STEP)

    return (
        scored.filter("n_lexical_words > 0")
        .groupBy("lang_key", "text_key")
        .agg(F.min("entropy").alias("entropy"), F.min("n_words").alias("n_words"))
        .groupBy("lang_key")
        .agg(
            quantile("entropy", 0.25).alias("q1"),
            quantile("entropy", 0.75).alias("q3"),
            quantile("n_words", 0.5).alias("usual_words"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    bands: PerplexityBands = PerplexityBands(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept``, perplexity and band.

    A document fails the base rules if it has fewer than 10 words (including null or empty text) or
    if over 20% of its words are in repeated 5-grams. Otherwise it is kept if its perplexity is
    within its language's band, inclusive: too low indicates boilerplate, too high indicates noise.
    Perplexity is normalized by the number of lexical words plus one for the end of the text,
    whichever unit the model predicts. Standalone separators are scored but not counted: they are
    so predictable that they would make a menu or keyword list look as likely as prose.

    Null is treated as a separate language. For languages the model has not seen, only the base
    rules apply. Rows with null ids and duplicate rows are preserved, other columns are dropped,
    and empty input yields empty output.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
        column(lang_col).alias("lang"),
    )
    extra_cols = {
        "statistics": text_statistics(col("text")),
        "text_key": xxhash64("text"),
    }
    scored = model.with_log_probability(texts, **extra_cols).selectExpr(
        "doc_id",
        "text_key",
        "statistics.*",
        "xxhash64(lang) AS lang_key",
        "-log_probability / (statistics.n_lexical_words + 1) AS entropy",
    )
    baselines = materialize(_compute_language_baselines(scored))
    scale = expr("sqrt(greatest(usual_words / greatest(n_words, 1), 1))")

    def fence_margin(n_iqrs: float) -> Column:
        return scale * greatest(
            n_iqrs * expr("q3 - q1"), lit(math.log(bands.least_factor))
        )

    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    in_band = "coalesce(entropy BETWEEN least AND most, true)"
    return (
        skew_aware_join(scored, baselines, ["lang_key"], "left", spread_by=["doc_id"])
        .withColumn("least", col("q1") - fence_margin(bands.below))
        .withColumn("most", col("q3") + fence_margin(bands.above))
        .selectExpr(
            "doc_id",
            *STATISTIC_COLUMNS,
            f"{base_failed} AS base_failed",
            f"NOT ({base_failed}) AND {in_band} AS kept",
            "exp(entropy) AS perplexity",
            "exp(least) AS least_perplexity",
            "exp(most) AS most_perplexity",
        )
    )
