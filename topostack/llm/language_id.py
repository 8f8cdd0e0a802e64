"""Identify languages in two steps: first the family, then the language within it.

A one-vs-rest linear support vector machine (SVM) scores each family. Within the top family,
one-vs-one classifiers vote on the language, so related languages are separated by weights trained
only on their differences. All classifiers use hashed character n-grams of words as features.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from topostack.frames import collect_bounded, create_bounded_df
from topostack.llm.batches import (
    to_code_points,
    apply_sliced_scalar,
    segment_sums,
    split_words,
)
from topostack.llm.records import column, unwrap_record, wrap_record
from topostack.session import ship_package, task_count

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

N_FEATURES = 1 << 16
MAX_NGRAM_LENGTH = 4
# At 256 KiB per classifier, this caps the broadcast model at 128 MiB.
MAX_CLASSIFIERS = 512

# Each sampled document yields one training passage of each of these lengths, in characters.
_PASSAGE_LENGTHS = (10, 20, 40, 80, 160, 320)
_EPOCHS = 8
_SVM_COST = 1.0
_NO_FEATURE = N_FEATURES


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashed within-word n-grams and the feature count of each text."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(" ", letters, " ", "")
    )
    padded = np.pad(code_points, (0, MAX_NGRAM_LENGTH), constant_values=ord(" "))
    is_letter = padded != ord(" ")
    n = len(code_points)
    features = np.empty((n, MAX_NGRAM_LENGTH), np.int32)
    hashes = np.zeros(n, np.uint32)
    in_word = is_letter[:n]
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + padded[offset : offset + n]) * np.uint32(
            0x9E3779B1
        )
        features[:, offset] = np.where(in_word, hashes >> 16, _NO_FEATURE)
        # An n-gram may begin and end with a space, but cannot span words.
        in_word = (
            in_word | is_letter[1 : n + 1]
            if offset == 0
            else in_word & is_letter[offset:][:n]
        )
    is_feature = features != _NO_FEATURE
    return features[is_feature], segment_sums(
        is_feature.ravel(), MAX_NGRAM_LENGTH * lengths
    )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("sign", "ascending"), ("passage", "ascending")])
    features, counts = _extract_features(examples["passage"].combine_chunks())
    vectors = []
    for sign, feature_ids in zip(
        examples["sign"].to_pylist(), np.split(features, np.cumsum(counts))
    ):
        indices, freqs = np.unique(feature_ids, return_counts=True)
        vectors.append(
            (
                indices.astype(np.intp),
                sign * freqs / math.sqrt(max(len(feature_ids), 1)),
            )
        )

    weights = np.zeros(N_FEATURES)
    duals = [0.0] * len(vectors)
    ridge = 0.5 / _SVM_COST
    shuffle = np.random.default_rng(0).permutation
    for i in (i for _ in range(_EPOCHS) for i in shuffle(len(vectors))):
        indices, values = vectors[i]
        gradient = weights[indices] @ values - 1 + ridge * duals[i]
        if duals[i] or gradient < 0:
            step = max(-gradient / (values @ values + ridge), -duals[i])
            duals[i] += step
            weights[indices] += step * values
    weight_bytes = weights.astype("<f4").tobytes()
    return pa.table({"machine": examples["machine"][:1], "weights": [weight_bytes]})


def _iter_binary_problems(
    families: Sequence[Sequence[str]],
) -> Iterator[tuple[Sequence[str], Sequence[str]]]:
    """Yield (positive, negative) languages: one-vs-rest per family, then one-vs-one within each."""
    for family in families:
        yield family, [
            lang for other in families if other is not family for lang in other
        ]
    for family in families:
        yield from (([first], [second]) for first, second in combinations(family, 2))


def _sample_passages(
    labelled: DataFrame, counts: Mapping[str, int], docs_per_language: int
) -> DataFrame:
    """Sample ``(lang, rank, passage)`` from the ``docs_per_language`` lowest-hash documents."""
    fractions = [(lang, 1.5 * docs_per_language / n) for lang, n in counts.items()]
    fractions_df = broadcast(
        create_bounded_df(labelled.sparkSession, fractions, "lang STRING, share DOUBLE")
    )
    passages = ", ".join(
        f"substr(text, int(pmod(xxhash64(draw, {n}), greatest(length(text) - {n}, 1))) + 1, {n})"
        for n in _PASSAGE_LENGTHS
    )
    return (
        labelled.join(fractions_df, "lang")
        .filter("shiftrightunsigned(draw, 32) < share * pow(2, 32)")
        .selectExpr("lang", "draw", f"array({passages}) AS passages")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= docs_per_language)
        .select("lang", "rank", explode("passages").alias("passage"))
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, with one row of weights per classifier."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        documents_per_side: int = 2_000,
        language_families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Train on rows with a language label and at least one letter; skip all other rows.

        Each classifier is fitted in its own task on a sample of at most ``documents_per_side``
        documents per class, rounded up to an equal quota per language. Sampling uses a hash of
        the id and text, so the model does not depend on row order.
        """
        spark = docs.sparkSession
        labelled = docs.select(
            column(lang_col).cast("string").alias("lang"),
            column(text_col).alias("text"),
            xxhash64(column(id_col), column(text_col)).alias("draw"),
        ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        counts = dict(collect_bounded(labelled.groupBy("lang").count(), "languages"))
        family_by_lang = {
            lang: tuple(members)
            for members in language_families.values()
            for lang in members
        }
        langs_by_family = defaultdict(list)
        for lang in sorted(counts):
            langs_by_family[family_by_lang.get(lang, (lang,))].append(lang)
        families = list(langs_by_family.values())
        if (
            len(families) + sum(math.comb(len(family), 2) for family in families)
            > MAX_CLASSIFIERS
        ):
            raise ValueError(
                f"{len(counts)} languages need more than {MAX_CLASSIFIERS} machines"
            )

        problems = list(_iter_binary_problems(families))
        quotas = [
            (
                classifier_id,
                sign,
                lang,
                math.ceil(documents_per_side / len(class_langs)),
            )
            for classifier_id, classes in enumerate(problems)
            for sign, class_langs in zip((1, -1), classes)
            for lang in class_langs
        ]
        quotas_df = create_bounded_df(
            spark, quotas, "machine INT, sign INT, lang STRING, quota INT"
        )
        ship_package(spark)
        fitted = (
            _sample_passages(labelled, counts, documents_per_side)
            .join(broadcast(quotas_df), "lang")
            .filter("rank <= quota")
            .select("machine", "sign", make_valid_utf8("passage").alias("passage"))
            .repartition(task_count(spark, 4 * len(problems)), "machine")
            .groupBy("machine")
            .applyInArrow(_fit_linear_svm, "machine INT, weights BINARY")
        )
        weights = np.zeros((len(problems), N_FEATURES), np.float32)
        for classifier_id, weight_bytes in fitted.collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, "<f4")
        return cls(families, weights)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language and score, evaluating each distinct word only once."""
        words, n_words = split_words(texts)
        encoded = words.dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        features, feature_counts = _extract_features(encoded.dictionary)
        # Scale long texts like the longest training passage so length does not inflate confidence.
        n = np.maximum(segment_sums(feature_counts[word_idx], n_words), 1)
        scale = np.sqrt(np.minimum(n, MAX_NGRAM_LENGTH * _PASSAGE_LENGTHS[-1])) / n

        def compute_margins(classifier_id: int) -> np.ndarray:
            word_margins = segment_sums(
                self.weights[classifier_id].take(features), feature_counts, np.float64
            )
            return segment_sums(word_margins[word_idx], n_words, np.float64) * scale

        langs = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        family_margins = np.array(
            [
                compute_margins(classifier_id)
                for classifier_id in range(len(self.families))
            ]
        )
        pair_classifier_ids = iter(range(len(self.families), len(self.weights)))
        for family_idx, family in enumerate(self.families):
            pairs = list(zip(combinations(range(len(family)), 2), pair_classifier_ids))
            rows = np.flatnonzero(
                has_letter & (family_margins.argmax(axis=0) == family_idx)
            )
            if not len(rows):
                continue
            pair_scores = np.ones((len(rows), len(family), len(family)))
            for (first, second), classifier_id in pairs:
                pair_scores[:, first, second] = _logistic(
                    compute_margins(classifier_id)[rows]
                )
                pair_scores[:, second, first] = 1 - pair_scores[:, first, second]
            # Pick the language with the most votes; break ties by highest minimum pairwise score.
            min_scores = pair_scores.min(axis=2)
            winner = ((pair_scores > 0.5).sum(axis=2) + min_scores / 2).argmax(axis=1)
            langs[rows] = np.array(family, object)[winner]
            scores[rows] = (
                _logistic(family_margins[family_idx, rows])
                * min_scores[np.arange(len(rows)), winner]
            )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def _with_prediction(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predicted = apply_sliced_scalar(
        lambda texts: broadcast_model.value.predict(texts),
        "STRUCT<lang: STRING, score: DOUBLE>",
        column(text_col),
    )
    return wrap_record(docs, predicted=predicted)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model had
    no labelled training rows. Exact ties go to the first language by code. All rows are preserved,
    including duplicates. Other columns pass through unless an output overwrites them. Empty input
    gives empty output.
    """
    outputs = {"lang_pred": col("predicted.lang"), "score": col("predicted.score")}
    return unwrap_record(_with_prediction(docs, model, text_col), outputs)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``.

    Rows are scored as in :func:`identify_languages` and returned unchanged.
    """
    lang = col("predicted.lang")
    score = col("predicted.score")
    is_identified = (lang != UNDETERMINED_LANGUAGE) & (score >= min_score)
    return unwrap_record(
        _with_prediction(docs, model, text_col).filter(is_identified), {}
    )
