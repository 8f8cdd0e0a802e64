"""Filter URLs using allow/block rules and host reputation learned from labelled pages.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the estimate for its
registered domain, the domain's on its suffix, and the suffix's on the global rate. The prior
strength at each level is estimated from the data by the beta-binomial method of moments
(Kleinman, 1973). A host with few or no labels therefore inherits its domain's reputation.

Counts are aggregated bottom-up, then estimates are propagated top-down. In the upward pass, a
host's effective page count is limited by its prior strength, so one large host cannot dominate
the estimate for its domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from topostack.llm.line_dedup import ascii_lower
from topostack.llm.records import column, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import (
    MaterializedFrame,
    materialize,
    write_scratch_table,
)

ALLOW, BLOCK = "allow", "block"
HOST_LEVELS = ("web", "suffix", "domain", "site")

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.au",
    "org.uk",
)

# Prior strength as a page pseudo-count: minimum, default when data is insufficient, and maximum.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 20.0
STRONGEST_PRIOR = 500.0


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host and the path; both are empty if the URL is null or lacks ``://``."""
    url, pattern = coalesce(url, lit("")), "://([^/?#]*)([^?#]*)"
    return ascii_lower(regexp_extract(url, pattern, 1)), regexp_extract(url, pattern, 2)


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; ties go to the first."""
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))


def _with_host_levels(df: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), ``suffix`` and ``domain``.

    An IP address is its own domain and has an empty suffix. The constant ``web`` column is the
    root of the hierarchy.
    """
    site = col("site")
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    candidates = [substring_index(site, ".", -n_labels) for n_labels in (4, 3, 2, 1)]
    suffix_matches = [
        when(suffix.isin(*long_suffixes), suffix) for suffix in candidates[:-1]
    ]
    registered_domain = expr(
        "substring_index(site, '.', -regexp_count(suffix, '[.]') - 2)"
    )
    return (
        df.withColumn("site", regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", ""))
        .withColumn(
            "suffix",
            when(is_ip_address, "").otherwise(
                coalesce(*suffix_matches, candidates[-1])
            ),
        )
        .withColumn("domain", when(is_ip_address, site).otherwise(registered_domain))
        .withColumn("web", lit(""))
    )


def _estimate_prior_strength(counts: DataFrame, parent: str) -> float:
    """Estimate prior strength, in pages, from the overdispersion of sibling ``(n, n_bad)`` counts."""
    parent_stats = counts.groupBy(parent).agg(
        expr("sum(n_bad * n_bad / n) - pow(sum(n_bad), 2) / sum(n) AS spread"),
        expr(
            "try_divide(sum(n_bad) * (1 - sum(n_bad) / sum(n)), sum(n) - 1) AS variance"
        ),
        expr("sum(n) - sum(n * n) / sum(n) AS size"),
        expr("count(*) - 1 AS freedom"),
    )
    moments = ("sum(spread - variance * freedom)", "sum(variance * (size - freedom))")
    excess_variance, scale = (
        parent_stats.filter("freedom > 0").selectExpr(*moments).first()
    )
    if (scale or 0) < 1:
        return DEFAULT_PRIOR
    correlation = max(excess_variance / scale, 1 / (STRONGEST_PRIOR + 1))
    # Round so the result does not depend on floating-point summation order across tasks.
    return round(max(1 / correlation - 1, WEAKEST_PRIOR), 3)


def _effective_page_weight(strength: float) -> Column:
    """Return the weight of each of a group's ``n`` pages in its parent's estimate (1 if ``n`` is 1)."""
    return (strength + 1) / (strength + col("n"))


def _propagate_prior_weight(parent_weight: Column, strength: float) -> Column:
    """Return the prior weight, discounted for uncertainty in the parent's mean."""
    return strength * parent_weight / (strength + parent_weight + 1)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the value that a beta variable exceeds with probability ``confidence``.

    The approximation (Paulson, 1942) is accurate to about 0.01 for shape parameters of at least 1
    and is biased towards zero below 0.5. The bound from Cantelli's inequality, which holds for any
    shape, is used instead when it is tighter.
    """
    z = NormalDist().inv_cdf(confidence)
    mean = alpha / (alpha + beta)
    cantelli_bound = mean - sqrt(
        mean * (1 - mean) / (alpha + beta + 1) * confidence / (1 - confidence)
    )
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    constant_term = (1 - a) ** 2 - z**2 * a
    root = constant_term / (
        (1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * constant_term)
    )
    paulson_bound = when(
        (alpha > 0.5) & (constant_term > 0), 1 - beta / (beta + alpha * root**3)
    )
    return greatest(paulson_bound, cantelli_bound, lit(0.0))


@dataclass(frozen=True)
class ReputationModel:
    """Posterior ``(mean, weight)`` estimates, globally and per labelled suffix, domain and site."""

    overall: dict[str, float]
    strengths: dict[str, float]
    posteriors: dict[str, MaterializedFrame]
    long_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    ) -> ReputationModel:
        """Fit on ``(url, is_bad)`` rows, counting duplicates and skipping rows with no host or label."""
        hosts = labelled_urls.select(
            parse_host_and_path(col("url"))[0].alias("host"), "is_bad"
        )
        counts = (
            _with_host_levels(
                hosts.filter("host != '' AND is_bad IS NOT NULL"), long_suffixes
            )
            .groupBy(*HOST_LEVELS)
            .agg(
                expr("double(count(*)) AS n"), expr("double(count_if(is_bad)) AS n_bad")
            )
        )
        counts_by_level, strengths = {}, {}
        for parent, level in reversed(list(pairwise(HOST_LEVELS))):
            counts_by_level[level] = materialize(counts).rows
            strengths[level] = _estimate_prior_strength(counts_by_level[level], parent)
            weighted_sums = (
                F.sum(_effective_page_weight(strengths[level]) * col(name)).alias(name)
                for name in ("n", "n_bad")
            )
            counts = (
                counts_by_level[level]
                .groupBy(*HOST_LEVELS[: HOST_LEVELS.index(level)])
                .agg(*weighted_sums)
            )

        # Smooth with two pseudo-pages at a 10% bad rate. This keeps the mean strictly between
        # 0 and 1 and does not block any URL on its own.
        overall = counts.selectExpr(
            "coalesce(sum(n), 0) + 2 AS weight",
            "(coalesce(sum(n_bad), 0) + 0.2) / weight AS mean",
        )
        model = cls(overall.first().asDict(), strengths, {}, long_suffixes)
        n, n_bad, mean, weight = map(col, ("n", "n_bad", "mean", "weight"))
        for parent, level in pairwise(HOST_LEVELS):
            # Leave-one-out prior: the parent's posterior minus this group's own contribution.
            page_weight = _effective_page_weight(strengths[level])
            prior_mean = (mean * weight - page_weight * n_bad) / (
                weight - page_weight * n
            )
            prior_weight = _propagate_prior_weight(
                weight - page_weight * n, strengths[level]
            )
            posterior_cols = {
                "weight": n + prior_weight,
                "mean": (n_bad + prior_weight * prior_mean) / (n + prior_weight),
            }
            joined = model._with_posterior(
                counts_by_level[level], parent, spread_by=level
            )
            model.posteriors[level] = materialize(
                joined.withColumns(posterior_cols).select(level, *posterior_cols)
            )
        return model

    def _with_posterior(self, df: DataFrame, level: str, spread_by: str) -> DataFrame:
        if level == "web":
            return df.withColumns(
                {name: lit(value) for name, value in self.overall.items()}
            )
        return skew_aware_join(
            df, self.posteriors[level], [level], "left", spread_by=[spread_by]
        )

    def of_hosts(self, hosts: DataFrame) -> DataFrame:
        """Return ``(host, mean, weight)`` for distinct hosts; unlabelled hosts use their prior."""
        scores = self._with_posterior(
            _with_host_levels(hosts, self.long_suffixes), "web", "host"
        )
        for level in HOST_LEVELS[1:]:
            parent_scores = scores.withColumnsRenamed(
                {"mean": "centre", "weight": "certainty"}
            )
            prior_weight = _propagate_prior_weight(
                col("certainty"), self.strengths[level]
            )
            scores = (
                self._with_posterior(parent_scores, level, "host")
                .withColumn("mean", coalesce("mean", "centre"))
                .withColumn("weight", coalesce("weight", prior_weight))
                .drop("centre", "certainty")
            )
        return scores.select("host", "mean", "weight")


def classify_urls(
    pages: DataFrame,
    reputation: ReputationModel,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    The longest matching rule sets the verdict. If no rule matches, a URL is blocked when the lower
    bound on its host's bad-page rate, at the given confidence, exceeds ``max_bad_share``. Null,
    empty or malformed URLs get an empty host and path and are treated as an unknown host.
    All rows are returned, including duplicates. Other columns pass through unless overwritten by
    an output column of the same name. Empty input produces empty output.
    """
    host, path = parse_host_and_path(column(url_col))
    parsed = wrap_record(pages, host=host, path=path)
    mean, weight = col("mean"), col("weight")
    bound = beta_lower_bound(mean * weight, (1 - mean) * weight, confidence).alias(
        "bound"
    )
    hosts = reputation.of_hosts(
        write_scratch_table(parsed.select("host").distinct(), "hosts").rows
    )
    scores = materialize(hosts.select("host", "mean", bound))
    scored = skew_aware_join(parsed, scores, ["host"], spread_by=["path"])
    scored = scored.withColumn(
        "rule", find_matching_rule(col("host"), col("path"), rules)
    )
    reputation_verdict = when(col("bound") > max_bad_share, BLOCK).otherwise(ALLOW)
    outputs = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", reputation_verdict),
        "bad_share": col("mean"),
        "bad_share_bound": col("bound"),
    }
    return unwrap_record(scored, outputs)


def _hash_longest_block(text: Column, strip_pattern: str, separator: str) -> Column:
    """Hash the longest text block after stripping characters that HTML escapes; null if empty."""
    blocks = split(regexp_replace(text, strip_pattern, ""), separator)
    longest = array_max(
        transform(
            blocks,
            lambda block: struct(octet_length(block).alias("n"), block.alias("text")),
        )
    )
    return nullif(xxhash64(coalesce(longest["text"], lit(""))), xxhash64(lit("")))


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url, is_bad)`` for the ``(url, html)`` pages that match a labelled document.

    ``labels`` has ``(doc_id, is_bad)`` for a subset of ``docs``. A page matches a document if its
    longest text block between tags equals the document's longest line. If duplicate documents have
    conflicting labels, the page is marked bad only when a strict majority of them are.
    """
    doc_hash = _hash_longest_block(col("text"), "[&<>\"']", "\n").alias("paragraph")
    majority_labels = (
        docs.select("doc_id", doc_hash)
        .join(labels.groupBy("doc_id").agg(bool_or("is_bad").alias("is_bad")), "doc_id")
        .groupBy("paragraph")
        .agg(expr("avg(int(is_bad)) > 0.5 AS is_bad"))
    )
    page_hash = _hash_longest_block(
        col("html"), r"&#?\w+;|[&\"']", r"<[^<>]*>|\n"
    ).alias("paragraph")
    joined = skew_aware_join(
        pages.select("url", page_hash),
        materialize(majority_labels),
        ["paragraph"],
        "left",
        spread_by=["url"],
        costly=True,
    )
    return write_scratch_table(joined.select("url", "is_bad"), "outcomes").rows.dropna(
        subset="is_bad"
    )
