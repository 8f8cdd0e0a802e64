"""Tests for the Kneser-Ney language model and quality filters."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from topostack.llm import jobs
from topostack.llm.kneser_ney import MAX_IN_MEMORY_NGRAMS, KneserNeyModel
from topostack.llm.ngrams import NgramExtractor
from topostack.llm.quality import evaluate_quality, text_statistics
from topostack.session import settings

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney for a single language."""

    def __init__(self, texts, extractor, min_count):
        self.ngrams, self.min_count = extractor, min_count
        max_order_grams = [gram for text in texts for gram in self.grams(text)]
        self.raw = Counter(
            gram[n:] for gram in max_order_grams for n in range(extractor.order)
        )
        continuation_counts = Counter(gram[1:] for gram in self.raw)
        self.after = defaultdict(dict)
        self.tallies = Counter()
        for gram, n in self.raw.items():
            adjusted_count = (
                n
                if len(gram) == extractor.order or gram[0] == "<s>"
                else continuation_counts[gram]
            )
            self.after[gram[:-1]][gram[-1]] = adjusted_count
            self.tallies[len(gram), adjusted_count] += 1

    def grams(self, text):
        symbols = (
            split_words(text)
            if self.ngrams.unit == "word"
            else " ".join(split_words(text))
        )
        padded = (*["<s>"] * (self.ngrams.order - 1), *symbols, "</s>")
        return [padded[n : n + self.ngrams.order] for n in range(len(symbols) + 1)]

    def kept(self, gram):
        if self.raw[gram] < self.min_count:
            return 0
        count = self.after[gram[:-1]][gram[-1]]
        k = min(count, 3)
        n = [self.tallies[len(gram), c] for c in range(5)]
        discount = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1]
            else k
        )
        return count - (discount if 0 < discount < k else k / 2)

    def p(self, gram):
        if not gram:
            return 1 / (len(self.after[()]) + 1)
        context = gram[:-1]
        total = sum(self.after[context].values()) or 1
        backoff_weight = (
            1
            - sum(self.kept((*context, symbol)) for symbol in self.after[context])
            / total
        )
        return self.kept(gram) / total + backoff_weight * self.p(gram[1:])

    def log_probability(self, text):
        return sum(math.log(self.p(gram)) for gram in self.grams(text))


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, gram in enumerate(ngrams)
        if ngram_counts[gram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.mark.parametrize(
    ("ngrams", "min_count", "limits"),
    [(NgramExtractor(), 2, [10**6, 300]), (NgramExtractor(3, "word"), 1, [10**6, 0])],
)
def test_scores_match_reference_regardless_of_in_memory_limit(
    spark, ngrams, min_count, limits
):
    train_texts = {
        "en": [generate_text(n, 40) for n in range(25)] + [None, ""],
        None: [generate_text(n, 30, "ñ ci ón 漢") for n in range(8)] * 2,
    }
    rows = [(0, text, lang) for lang in train_texts for text in train_texts[lang]]
    model = KneserNeyModel.fit(
        create_df(spark, rows, LABELLED_SCHEMA), ngrams, min_count=min_count
    )
    ref_models = {
        lang: ReferenceKneserNeyModel(texts, ngrams, min_count)
        for lang, texts in train_texts.items()
    }
    context = ref_models["en"].grams(train_texts["en"][0])[7][:-1]
    assert sum(
        ref_models["en"].p((*context, s)) for s in [*ref_models["en"].after[()], "?"]
    ) == pytest.approx(1)

    eval_rows = [
        (t, lang)
        for t in (None, generate_text(0, 40), generate_text(99, 9), "zz é\tq")
        for lang in (*ref_models, "xx")
    ]
    docs = add_conflicting_columns(
        create_df(
            spark, [(n, *row) for n, row in enumerate(eval_rows)], LABELLED_SCHEMA
        ),
        "found",
    )
    expected = [
        (
            pytest.approx(ref_models[lang].log_probability(text))
            if lang in ref_models
            else None
        )
        for text, lang in eval_rows
    ]
    for limit in limits:
        with settings(spark, {MAX_IN_MEMORY_NGRAMS.key: limit}):
            assert len(model.resident().keys) <= limit
            scored = model.with_log_probability(docs).orderBy("doc_id").collect()
        assert [row.log_probability for row in scored] == expected
        assert preserves_conflicting_columns(scored)


def test_base_counts_match_reference_and_typical_documents_pass(spark, corpus, texts):
    rows = jobs.filter_by_perplexity(spark, corpus).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: reference_quality_counts(t) for i, t in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.85 * sum(
        not row.base_failed for row in rows
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(0)
    varied_syllables = " ".join(a + b for a in "bcdfgklmnprst" for b in "aeiou")
    # Synthetic outliers: random letters (high perplexity) and predictable text (low perplexity).
    noise = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(150)
    )
    predictable_text = " ".join(
        rng.choices(["th", "an", "er", "on", "re", "in"], k=150)
    )
    rows = [(n, generate_text(n, 150), "en") for n in range(150)]
    rows += [
        (n, generate_text(n, 150, varied_syllables), None) for n in range(150, 300)
    ]
    rows += [
        (-1, noise, "en"),
        (-2, predictable_text, "en"),
        (-3, generate_text(-3, 150, varied_syllables), "en"),
    ]
    rows += [(None, generate_text(0, 150), "en")] * 2
    docs = add_conflicting_columns(
        create_df(spark, rows, LABELLED_SCHEMA), "kept", "n_words"
    )
    scored = evaluate_quality(docs, KneserNeyModel.fit(docs)).collect()
    assert len(scored) == len(rows) and not any(row.base_failed for row in scored)
    exceeds_upper_bound = {
        row.doc_id: row.perplexity > row.most_perplexity
        for row in scored
        if not row.kept
    }
    assert exceeds_upper_bound == {-1: True, -2: False, -3: True}


def test_rejects_noise_when_a_third_of_documents_are_duplicates(spark):
    rng = random.Random(0)
    # Synthetic data: random letters, and a duplicated text built from a separate syllable set.
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(150)
    )
    duplicate_text = generate_text("copied", 150, "ba ko mi su lo gu pi ve")
    rows = [
        (n, generate_text(n, 150) if n < 150 else duplicate_text, "en")
        for n in range(225)
    ]
    docs = create_df(spark, [*rows, (-1, noise, "en")], LABELLED_SCHEMA)
    passed_by_id = dict(
        evaluate_quality(docs, KneserNeyModel.fit(docs))
        .select("doc_id", "kept")
        .collect()
    )
    assert len(passed_by_id) == len(rows) + 1
    assert not passed_by_id[-1] and all(passed_by_id[n] for n in range(150))


def test_rejects_delimited_keyword_lists_seen_in_training(spark):
    rng = random.Random(0)
    stop_words = "the of and to in is".split()
    keywords = generate_text("rare", 3_000).split()

    def make_text(separators):
        return " ".join(
            f"{rng.choice(keywords)} {rng.choice(separators)}" for _ in range(100)
        )

    # Synthetic data: every tenth document is a keyword list delimited by pipes or bullets.
    rows = [(n, make_text(stop_words if n % 10 else "|•"), "en") for n in range(200)]
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    scored = evaluate_quality(docs, KneserNeyModel.fit(docs)).collect()
    assert not any(row.base_failed for row in scored)
    assert {row.doc_id for row in scored if not row.kept} == set(range(0, 200, 10))


def test_lexical_words_have_a_letter_or_digit(spark):
    docs = create_df(spark, enumerate(EDGE_CASE_TEXTS))
    word_counts = docs.select(
        "doc_id", text_statistics(docs.text).n_lexical_words
    ).collect()
    expected = [
        sum(any(map(str.isalnum, word)) for word in split_words(text))
        for text in EDGE_CASE_TEXTS
    ]
    assert dict(word_counts) == dict(enumerate(expected))


def test_empty_input(spark):
    docs = create_df(spark, [], LABELLED_SCHEMA)
    model = KneserNeyModel.fit(docs)
    assert evaluate_quality(docs, model).collect() == []
    unseen = evaluate_quality(
        create_df(spark, [(1, generate_text(1, 20), "en")], LABELLED_SCHEMA), model
    ).first()
    assert unseen.kept and unseen.perplexity is None
