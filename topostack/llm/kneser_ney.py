"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1999).

Spark counts every n-gram of every document and computes the continuation counts, the three
discounts of each order and the backoff weights. The model is a weight table keyed by 64-bit hash:

    p(symbol | context) = share(symbol, context) + backoff(context) * p(symbol | shorter context)

The table grows with the corpus. Its most frequent entries, up to a configurable limit, are
broadcast as arrays sorted by hash. N-grams that the broadcast entries cannot resolve are joined
to the full table, so the limit never changes a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnan,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from topostack.frames import union_all
from topostack.limits import Limit
from topostack.llm.batches import (
    apply_sliced_scalar,
    lengths_to_offsets,
    use_small_batches,
)
from topostack.llm.ngrams import START, NgramExtractor
from topostack.llm.records import column, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

# Maximum number of model entries (12 bytes each) held in memory by each worker.
MAX_IN_MEMORY_NGRAMS = Limit("spark.topostack.residentNgrams", 4_000_000)

_SHARE, _BACKOFF = 0, 1
_INDEX_BITS = 21
# The XXH64 primes and the seed used by Spark's xxhash64.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42


def _xxhash64_long(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each hash state with one long value, matching Spark's ``xxhash64``."""
    lane = values.view(np.uint64) * _P2
    state = (state + _P5 + 8) ^ (lane << 31 | lane >> 33) * _P1
    state = (state << 27 | state >> 37) * _P1 + _P4
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _iter_prefix_hashes(
    kind: int, langs: np.ndarray, symbols: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield ``xxhash64(kind, lang, prefix)`` for each symbol prefix, empty prefix first."""
    kind_state = _xxhash64_long(
        np.array([_SEED], np.uint64), np.array([kind], np.int64)
    )
    states = accumulate(
        symbols, _xxhash64_long, initial=_xxhash64_long(kind_state, langs)
    )
    return (state.view(np.int64) for state in states)


def _add_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams, with their continuation counts in ``adjusted``."""
    levels = [counts.withColumn("adjusted", col("n"))]
    for length in range(order - 1, 0, -1):
        by_prefix = levels[-1].groupBy("lang", F.slice("gram", 1, length).alias("gram"))
        prefix_counts = by_prefix.agg(
            F.sum("n").alias("n"), count("*").alias("adjusted")
        )
        # No symbol can precede the start of a text, so use the raw count there.
        adjusted = expr(f"if(element_at(gram, -1) = {START}, n, adjusted)")
        levels.append(prefix_counts.withColumn("adjusted", adjusted))
    return union_all(levels).withColumn("length", size("gram"))


def _estimate_discounts(grams: DataFrame) -> DataFrame:
    """Estimate discounts for counts 1, 2 and 3+; use half the count if an estimate is invalid."""
    count_of_counts = (
        count_if(col("adjusted") == k).alias(f"n{k}") for k in (1, 2, 3, 4)
    )

    def discount_sql(k: int) -> str:
        estimate = (
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        return f"if({estimate} > 0 AND {estimate} < {k}, {estimate}, {k / 2}D)"

    discounts = f"array({', '.join(map(discount_sql, (1, 2, 3)))}) AS discounts"
    return (
        grams.groupBy("lang", "length")
        .agg(*count_of_counts)
        .selectExpr("lang", "length", discounts)
    )


@dataclass(frozen=True)
class SortedWeights:
    """The most frequent model entries, stored as parallel arrays sorted by key."""

    ngrams: NgramExtractor
    keys: np.ndarray
    weights: np.ndarray
    is_whole: bool

    @cached_property
    def _starts(self) -> np.ndarray:
        """Bucket start offsets, indexed by a key's high bits; negative keys index from the end."""
        bucket_bounds = np.arange(1 << _INDEX_BITS) << 64 - _INDEX_BITS
        return np.searchsorted(self.keys[:-1], bucket_bounds).astype(np.int32)

    def _find(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up the weight of each key, returning ``default`` for missing keys.

        Hashes are uniformly distributed, so the linear scan from the bucket start is short.
        """
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = self._starts[keys >> 64 - _INDEX_BITS].astype(np.intp)
        targets = np.minimum(keys, self.keys[-1])
        pending = np.flatnonzero(self.keys[indices] < targets)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys[indices[pending]] < targets[pending]]
        return np.where(
            self.keys[indices] == keys, self.weights[indices].astype(float), default
        )

    def score(self, texts: pa.Array, langs: pa.Array) -> pa.StructArray:
        """Return each text's log probability over resolved n-grams, and its unresolved n-grams."""
        log_p = np.zeros(len(texts))
        n_unresolved = np.zeros(len(texts), np.int64)
        unresolved_grams = []
        for text_idx, gram_idx, gram_langs, grams in self.ngrams.stretches(
            texts, langs
        ):
            _, *share_keys = _iter_prefix_hashes(_SHARE, gram_langs, grams)
            p = 1.0
            for length, context_key in enumerate(
                _iter_prefix_hashes(_BACKOFF, gram_langs, grams[1:])
            ):
                share = self._find(share_keys[length], 0.0)
                p = share + self._find(context_key, 1.0 if length else np.nan) * p
            # If an n-gram is in memory, so are its sub-n-grams, which are at least as frequent.
            is_unresolved = (share == 0) & (not self.is_whole)
            log_p += np.bincount(
                text_idx, np.where(is_unresolved, 0, np.log(p))[gram_idx], len(texts)
            )
            unresolved_idx = np.flatnonzero(
                is_unresolved[gram_idx] if is_unresolved.any() else []
            )
            n_unresolved += np.bincount(text_idx[unresolved_idx], minlength=len(texts))
            unresolved_grams.append(
                np.column_stack(
                    [symbols[gram_idx[unresolved_idx]] for symbols in grams]
                ).ravel()
            )
        flat = np.concatenate(unresolved_grams)
        gram_lists = pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, self.ngrams.order), flat
        )
        unresolved = pa.ListArray.from_arrays(
            lengths_to_offsets(n_unresolved), gram_lists
        )
        return pa.StructArray.from_arrays([log_p, unresolved], ["log_p", "unsettled"])


@dataclass(frozen=True)
class KneserNeyModel:
    """A model materialized as a ``(key, weight, n)`` table, where ``n`` is the n-gram count."""

    ngrams: NgramExtractor
    table: MaterializedFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: NgramExtractor = NgramExtractor(),
        *,
        min_count: int = 2,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> KneserNeyModel:
        """Fit the model on the full text of every document.

        A null language is treated as a separate language, and a null text as empty.

        All n-grams contribute to the statistics, but those seen fewer than ``min_count`` times are
        pruned and their probability mass goes to the backoff weight. Otherwise noise would score
        as likely just because it occurs in the document being scored.
        """
        texts = docs.select(
            xxhash64(column(lang_col)).alias("lang"), column(text_col).alias("text")
        )
        with use_small_batches(docs.sparkSession):
            counts = write_scratch_table(ngrams.count(texts), "ngrams").rows
        grams = write_scratch_table(
            _add_lower_orders(counts, ngrams.order), "orders"
        ).rows
        discounted = skew_aware_join(
            grams,
            materialize(_estimate_discounts(grams)),
            ["lang", "length"],
            spread_by=["gram"],
        ).selectExpr(
            f"xxhash64({_SHARE}L, lang, gram) AS key",
            f"xxhash64({_BACKOFF}L, lang, slice(gram, 2, length)) AS context",
            "discounts[int(least(adjusted, 3)) - 1] AS discount",
            f"if(n < {int(min_count)}, 0, adjusted - discount) AS kept",
            *("adjusted", "n", "length"),
        )
        # The empty context backs off to a uniform distribution over known symbols plus one unknown.
        uniform_factor = "if(max(length) = 1, 1 / (count(*) + 1), 1)"
        contexts = write_scratch_table(
            discounted.groupBy("context").agg(
                F.sum("adjusted").alias("total"),
                expr(f"(1 - sum(kept) / sum(adjusted)) * {uniform_factor} AS backoff"),
                F.sum("n").alias("n_context"),
            ),
            "contexts",
        )
        shares = skew_aware_join(
            discounted.filter("kept > 0"), contexts, ["context"], spread_by=["key"]
        )
        entries = shares.selectExpr("key", "float(kept / total) AS weight", "n").union(
            contexts.rows.filter("backoff < 1").selectExpr(
                "context", "float(backoff)", "n_context"
            )
        )
        return cls(
            ngrams,
            write_scratch_table(entries.sortWithinPartitions("key"), "kneser-ney"),
        )

    def resident(self) -> SortedWeights:
        """Collect the most frequent entries that fit the limit, cut off by count bit length."""
        entries = self.table.rows.withColumn("bits", F.length(F.bin("n")))
        budget = MAX_IN_MEMORY_NGRAMS.get(entries.sparkSession)
        min_bits = 0
        if self.table.n_rows > budget:
            for bits, n_entries in sorted(
                entries.groupBy("bits").count().collect(), reverse=True
            ):
                if (budget := budget - n_entries) < 0:
                    min_bits = bits + 1
                    break
        selected = entries.filter(col("bits") >= min_bits).select("key", "weight")
        keys, weights = (
            values.to_numpy() for values in selected.toArrow().sort_by("key").columns
        )
        return SortedWeights(self.ngrams, keys, weights, is_whole=min_bits == 0)

    def _joined_log_p(self, grams: DataFrame) -> DataFrame:
        """Return ``(lang, gram, log_p)`` for distinct n-grams by joining to the full table."""
        steps = grams.selectExpr(
            "*", f"explode(sequence(1, {self.ngrams.order})) AS length"
        )
        for name, key_sql in {
            "share": f"xxhash64({_SHARE}L, lang, slice(gram, 1, length))",
            "backoff": f"xxhash64({_BACKOFF}L, lang, slice(gram, 2, length - 1))",
        }.items():
            weights = self.table.narrowed(
                lambda entries: entries.select("key", "weight")
            )
            keyed = steps.withColumn("key", expr(key_sql))
            steps = skew_aware_join(
                keyed, weights, ["key"], "left", spread_by=["gram"], costly=True
            )
            steps = steps.withColumnRenamed("weight", name).drop("key")
        backoff = (
            "coalesce(double(step.backoff), if(step.length = 1, double('NaN'), 1D))"
        )
        interpolated = f"""aggregate(sort_array(collect_list(struct(length, share, backoff))), 1D,
            (p, step) -> coalesce(double(step.share), 0D) + {backoff} * p)"""
        return steps.groupBy("lang", "gram").agg(expr(f"ln({interpolated}) AS log_p"))

    def with_log_probability(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        lang_col: str = "lang",
        **metrics: Column,
    ) -> DataFrame:
        """Replace the text column with ``log_probability``, the natural log of its probability.

        The end-of-text symbol is also scored, so null and empty texts get a value. The result is
        null for languages not seen in training. All rows are preserved, including duplicates.
        Other columns pass through unless an output overwrites them. Empty input gives empty output.

        ``metrics`` are additional columns computed from the text in the same pass and worker.
        """
        weights = self.resident()
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
        lang = xxhash64(column(lang_col))
        scores = apply_sliced_scalar(
            lambda texts, langs: broadcast_weights.value.score(texts, langs),
            "STRUCT<log_p: DOUBLE, unsettled: ARRAY<ARRAY<BIGINT>>>",
            column(text_col),
            lang,
        )
        metric_cols = {
            f"measure_{i}": metric for i, metric in enumerate(metrics.values())
        }
        row_id = monotonically_increasing_id()
        rows = wrap_record(
            docs, text_col, lang=lang, found=scores, row=row_id, **metric_cols
        )
        with use_small_batches(docs.sparkSession):
            rows = write_scratch_table(rows, "scores").rows
        log_p = col("found.log_p")
        if not weights.is_whole:
            unresolved = rows.select(
                "row", "lang", explode("found.unsettled").alias("gram")
            )
            gram_scores = materialize(
                self._joined_log_p(unresolved.drop("row").distinct())
            )
            resolved = skew_aware_join(
                unresolved, gram_scores, ["lang", "gram"], spread_by=["row"]
            )
            fallback_scores = materialize(
                resolved.groupBy("row").agg(F.sum("log_p").alias("rest"))
            )
            rows = skew_aware_join(
                rows, fallback_scores, ["row"], "left", spread_by=["row"]
            )
            log_p += coalesce("rest", lit(0))
        outputs = dict(zip(metrics, map(col, metric_cols)))
        return unwrap_record(
            rows, outputs | {"log_probability": when(~isnan(log_p), log_p)}
        )
