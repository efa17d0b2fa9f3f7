"""URL filtering by host reputation, with manual allow and block rules as overrides.

Bad-page rates use hierarchical beta priors: a host's prior is centered on the rate of its registered
domain, a domain's on its public suffix, and a suffix's on the overall rate. Each level's prior strength
is estimated from the variance between its members (empirical Bayes). A host is blocked only if its
posterior lower bound exceeds the threshold, which avoids false positives from small samples. An unseen
host falls back to its domain. Only column expressions, aggregations and joins are used.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from marketlens.llm.corpus import null_to_empty, select_texts
from marketlens.llm.scratch import ScratchStorage, keep
from marketlens.llm.skew import salted_join_groups, join_lookup
from marketlens.sources.files import StoragePath

LEVELS = ("suffix", "domain", "host")
# Common second-level labels under country-code TLDs, as in co.uk or com.br.
COUNTRY_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
# Prior strength as a pseudo-count of pages. The default applies when a level has too few members to estimate it.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1_000.0


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def parse_urls(
    pages: DataFrame, url_column: str = "url", *extra_columns: Column
) -> DataFrame:
    """Return `extra_columns` plus the `host`, `path`, `domain` and `suffix` parsed from each URL.

    The parsed columns are empty if the URL is null or has no `://`. The host runs from the first `://`
    to the next `/`, `?` or `#` and is ASCII-lowercased. Domain and suffix ignore user info, the port
    and a trailing dot. For an IPv4 address, the domain is the address itself.
    """
    url = null_to_empty(col(url_column))
    host = translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = pages.select(
        *extra_columns,
        host.alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?$", "")
    is_ip_address = hostname.rlike(r"^[0-9.]+$")
    has_two_label_suffix = hostname.rlike(
        rf"\.({'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z][a-z]$"
    )

    def get_last_labels(count: int) -> Column:
        return call_function(
            "substring_index",
            hostname,
            lit("."),
            -count - has_two_label_suffix.cast("int"),
        )

    return parsed_df.withColumns(
        {
            "domain": when(is_ip_address, hostname).otherwise(get_last_labels(2)),
            "suffix": when(is_ip_address, "").otherwise(get_last_labels(1)),
        }
    )


@dataclass(frozen=True)
class HostReputation:
    """Posterior tables for each of `LEVELS`, with `name`, `pages`, `bad`, the mean `rate` and its `weight`."""

    overall_rate: float
    strengths: dict[str, float]
    posteriors: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, url_column: str = "url", bad_column: str = "bad"
    ) -> HostReputation:
        """Fit on all pages with a non-null outcome and a non-empty host. Rows are not deduplicated."""
        pages = parse_urls(
            outcomes, url_column, col(bad_column).cast("boolean").alias("bad")
        ).dropna()
        count_exprs = F.count("*").alias("pages"), count_if("bad").alias("bad")
        sum_exprs = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        strengths, posteriors = {}, {}
        with ScratchStorage() as scratch:
            hosts = scratch.keep(
                pages.filter(col("host") != "").groupBy(*LEVELS).agg(*count_exprs)
            )
            page_count, bad_count = hosts.agg(*sum_exprs).fillna(0).first()
            overall_rate = (bad_count + 0.5) / (page_count + 1)
            for parent, level in zip((None, *LEVELS), LEVELS):
                members = hosts.groupBy(
                    col(level).alias("member"), col(parent or level).alias("name")
                )
                members = scratch.keep(
                    members.agg(*sum_exprs, F.count("*").alias("hosts"))
                )
                if parent:
                    priors = posteriors[parent].selectExpr(
                        "name", "rate AS prior", "hosts AS load"
                    )
                    members = salted_join_groups(
                        members, priors, ["name"], "load", "member"
                    )
                else:
                    members = members.withColumn("prior", lit(overall_rate))
                strength = strengths[level] = _estimate_prior_strength(members)
                weight = (col("pages") + strength).alias("weight")
                rate = ((col("bad") + strength * col("prior")) / weight).alias("rate")
                posterior = members.select(
                    col("member").alias("name"), "hosts", "pages", "bad", rate, weight
                )
                posteriors[level] = keep(posterior)
        return cls(overall_rate, strengths, posteriors)

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        max_bad_rate: float = 0.5,
        confidence: float = 0.95,
        id_column: str = "page_id",
        url_column: str = "url",
    ) -> DataFrame:
        """Return `page_id`, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` for each page.

        `rules` should be a short list. The longest matching rule applies, and block rules win ties. If no
        rule matches, a page is blocked when its host's bad rate exceeds `max_bad_rate` at the given
        `confidence`. Null and malformed URLs get an empty host and fall back to the overall rate.
        Rows with a null id are dropped; duplicate rows are preserved.
        """
        parsed_df = keep(
            parse_urls(pages, url_column, col(id_column).alias("page_id")).dropna(
                subset="page_id"
            )
        )
        hosts = keep(parsed_df.groupBy(*LEVELS).agg(F.count("*").alias("load")))
        for level, posterior in self.posteriors.items():
            lookup_df = posterior.select(
                col("name").alias(level), struct("rate", "weight").alias(f"of_{level}")
            )
            hosts = join_lookup(hosts, lookup_df, level, "host")
        rate = coalesce(
            "of_host.rate", "of_domain.rate", "of_suffix.rate", lit(self.overall_rate)
        )
        # An unseen host inherits the uncertainty of its nearest known ancestor, plus the dispersion of each missing level.
        dispersion = lit(0.0)
        for level in LEVELS:
            dispersion = coalesce(
                1 / col(f"of_{level}.weight"), dispersion + 1 / self.strengths[level]
            )
        host_rates = hosts.select(
            "host", "load", rate.alias("bad_rate"), (1 / dispersion).alias("weight")
        )
        alpha = col("bad_rate") * col("weight")
        beta = (1 - col("bad_rate")) * col("weight")
        host_bounds = keep(
            host_rates.withColumn(
                "bad_rate_bound", beta_lower_bound(alpha, beta, confidence)
            )
        )

        scored_df = salted_join_groups(
            parsed_df, host_bounds, ["host"], "load", "page_id"
        ).withColumn("fit", _match_longest_rule(rules))
        reputation_verdict = when(
            col("bad_rate_bound") > max_bad_rate, "block"
        ).otherwise("allow")
        verdict = coalesce("fit.verdict", reputation_verdict).alias("verdict")
        return scored_df.select(
            "page_id", "host", "path", "fit.rule", verdict, "bad_rate", "bad_rate_bound"
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. `model.json` is written last and marks the model as ready to load."""
        for level, posterior in self.posteriors.items():
            posterior.write.parquet(f"{path}/{level}")
        metadata = {"overall_rate": self.overall_rate, "strengths": self.strengths}
        StoragePath(
            self.posteriors["host"].sparkSession, f"{path}/model.json"
        ).write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HostReputation:
        metadata = json.loads(StoragePath(spark, f"{path}/model.json").read_text())
        return cls(
            **metadata,
            posteriors={
                level: spark.read.parquet(f"{path}/{level}") for level in LEVELS
            },
        )


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(a, b) at `confidence`, using Paulson's approximation (1942).

    The cube root of a gamma variable is approximately normal, so the quantile of a ratio of two gamma
    variables is the root of a quadratic. The bound is 0 when `a` is too small for the approximation.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1.")
    z = NormalDist().inv_cdf(confidence)
    # The normal approximation breaks down for b < 0.5. Clamping is conservative: a larger b only lowers the bound.
    b = greatest(b, lit(0.5))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a**2 - z * z * var_a
    root = constant_term / (
        mean_a * mean_b + z * sqrt(var_b * constant_term + var_a * mean_b**2)
    )
    return when(mean_a > z * sqrt(var_a), 1 - b / (a * root**3 + b)).otherwise(0.0)


def page_outcomes(
    pages: DataFrame, documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return `url` and `bad` (toxic or low quality) for pages whose article matches a labelled document.

    Labels are keyed by document and pages have no `doc_id`, so the join key is a hash of the text's
    letters and digits, excluding the article's heading and markup.
    """

    def hash_content(text: Column) -> Column:
        return xxhash64(
            regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "")
        ).alias("content")

    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = labels.select("doc_id", is_bad.alias("bad")).dropna()
    doc_hashes = (
        select_texts(documents)
        .filter(col("text") != "")
        .select("doc_id", hash_content(col("text")))
    )
    labelled_df = doc_hashes.join(doc_labels, "doc_id")
    article = regexp_extract("html", r"(?s)<article>(?:<h1>.*?</h1>)?(.*)</article>", 1)
    page_hashes = pages.select(
        "url", hash_content(regexp_replace(article, r"<[^<>]*>|&#?\w+;", ""))
    )
    labels_by_hash = keep(labelled_df.groupBy("content").agg(F.max("bad").alias("bad")))
    return (
        join_lookup(page_hashes, labels_by_hash, "content", "url")
        .select("url", "bad")
        .dropna(subset="bad")
    )


def _estimate_prior_strength(members: DataFrame) -> float:
    """Estimate prior strength by the method of moments: overdispersion for n pages is 1 + (n - 1) / (strength + 1)."""
    page_count = col("pages")
    expected_bad = col("pages") * col("prior")
    excess_variance = (
        (col("bad") - expected_bad) ** 2 / (expected_bad * (1 - col("prior"))) - 1
    ) / (page_count - 1)
    # Cap the weights so that a single large host cannot dominate the estimate.
    weight = least(page_count - 1, lit(100))
    count, correlation = (
        members.filter(page_count > 1)
        .agg(F.count("*"), F.sum(weight * excess_variance) / F.sum(weight))
        .first()
    )
    if count < 3:
        return DEFAULT_STRENGTH
    return max(1 / max(correlation, 1 / (MAX_STRENGTH + 1)) - 1, MIN_STRENGTH)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_exprs.append(
            when(is_match, struct(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*rule_exprs, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
