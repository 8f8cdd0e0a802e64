"""URL rules and host reputation. All hosts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    uses_python_udf,
    add_conflicting_columns,
    write_corpus,
)
from tests.support.tables import get_test_data_dir, read_rows
from topostack.llm import jobs
from topostack.llm.host_reputation import (
    ReputationModel,
    beta_lower_bound,
    classify_urls,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/#a?b",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://planet/",
    "http://net/",
    "http://É.org/fr/a\nb?u=http://example.com/de/",
]


def outcomes(spark, counts):
    """Build a DataFrame of labelled URLs from ``{host: (bad pages, total pages)}``."""
    rows = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, n_total) in counts.items()
        for n in range(n_total)
    ]
    return create_df(
        spark,
        [*rows, (None, True), ("http://a.test/", None)],
        "url STRING, is_bad BOOLEAN",
    )


def score_hosts(spark, model, hosts):
    urls = create_df(spark, [(f"https://{host}/x",) for host in hosts], "url STRING")
    return {row.host: row for row in classify_urls(urls, model).collect()}


def test_verdict_uses_longest_matching_rule_and_falls_back_to_reputation(
    spark, tmp_path
):
    tables = {
        name: read_rows(get_test_data_dir("sf0.001"), name)
        for name in ("pages", "documents", "labels")
    }
    spam_pages = [
        {"url": "http://spam.test/", "html": "<p>Win &amp; win again</p><p>ad</p>"}
    ] * 400
    extra_pages = [*({"url": url} for url in EDGE_CASE_URLS), *spam_pages]
    pages = tables["pages"] + [
        row | {"page_id": 1_000 + n} for n, row in enumerate(extra_pages)
    ]
    documents = [
        *tables["documents"],
        {"doc_id": -1, "text": "Hi\nWin & win again"},
        {"doc_id": -2},
    ]
    labels = [
        *tables["labels"],
        {"doc_id": -1, "toxic": 1},
        {"doc_id": -2, "quality": 0},
    ]
    result = jobs.filter_urls(
        spark, write_corpus(tmp_path, pages=pages, documents=documents, labels=labels)
    )
    bounds = {row.host: row.bad_share_bound for row in result.collect()}
    assert bounds["spam.test"] > 0.9 and bounds[""] < 0.3

    def build_expected_row(page):
        url_match = re.search("://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (
            (url_match[1].encode().lower().decode(), url_match[2])
            if url_match
            else ("", "")
        )
        matching_rules = [
            r
            for r in jobs.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.name), default=None)
        verdict = rule.verdict if rule else "block" if bounds[host] > 0.3 else "allow"
        return page["page_id"], host, path, rule and rule.name, verdict

    assert sorted(row[:5] for row in result.collect()) == sorted(
        map(build_expected_row, pages)
    )
    assert not uses_python_udf(result)


def test_hosts_with_few_labels_inherit_domain_and_suffix_priors(spark, tiny_limits):
    counts = {f"h{n}.good{n % 40}.co.uk": (n % 7, 40) for n in range(160)}
    counts |= {f"h{n}.bad.co.uk": (32 + n % 7, 40) for n in range(30)}
    counts |= {f"d{n}.junk": (40, 40) for n in range(60)}
    counts |= {
        "clean.bad.co.uk": (1, 40),
        "unlucky.good1.co.uk": (1, 1),
        "10.0.0.1": (40, 40),
    }
    blocked = ["new.bad.co.uk", "u@h1.bad.co.uk.:80", "new.junk", "10.0.0.1"]
    allowed = ["clean.bad.co.uk", "unlucky.good1.co.uk", "new.co.uk", "new.good2.co.uk"]
    rows = score_hosts(
        spark, ReputationModel.fit(outcomes(spark, counts)), blocked + allowed
    )
    assert sorted(host for host in rows if rows[host].verdict == "block") == sorted(
        blocked
    )
    assert 1 / 40 < rows["clean.bad.co.uk"].bad_share < 0.3


def test_high_volume_host_does_not_dominate_domain_prior(spark):
    counts = {f"h{n}.shared.test": (1, 20) for n in range(20)} | {
        "spam.shared.test": (9_000, 9_000)
    }
    rows = score_hosts(
        spark,
        ReputationModel.fit(outcomes(spark, counts)),
        ["new.shared.test", "spam.shared.test"],
    )
    assert (
        rows["new.shared.test"].bad_share < 0.15
        and rows["spam.shared.test"].verdict == "block"
    )


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    bad_counts = rng.binomial(30, rng.beta(4, 16, 1_000))
    counts = {f"h{n}.one.test": (int(k), 30) for n, k in enumerate(bad_counts)}
    assert ReputationModel.fit(outcomes(spark, counts)).strengths[
        "site"
    ] == pytest.approx(20, rel=0.2)


def test_beta_lower_bound_matches_posterior_quantile(spark):
    shape_params = [(0.1, 3.0), (1.0, 1.0), (2.0, 30.0), (9.0, 2.0), (400.0, 900.0)]
    bound = beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, actual in (
        create_df(spark, shape_params, "a DOUBLE, b DOUBLE")
        .select("*", bound)
        .collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 400_000)
        assert actual == pytest.approx(
            np.quantile(samples, 0.05), abs=0.012 if min(a, b) < 2 else 0.002
        )


def test_model_without_labels_allows_all_urls_and_preserves_rows(spark):
    model = ReputationModel.fit(create_df(spark, [], "url STRING, is_bad BOOLEAN"))
    urls = create_df(spark, [(None,), (None,), ("a://" + "b." * 50_000,)], "url STRING")
    rows = classify_urls(add_conflicting_columns(urls, "host", "mean"), model).collect()
    assert [row.verdict for row in rows] == [
        "allow"
    ] * 3 and preserves_conflicting_columns(rows)
    assert classify_urls(urls.limit(0), model).collect() == []
