import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marketlens.llm.queries import URL_RULES
from marketlens.llm.url_filter import (
    HostReputation,
    beta_lower_bound,
    page_outcomes,
    parse_urls,
)
from tests.llm.made_up import create_documents_df
from tests.support import collect_sorted_rows

# All hosts here are made up for the test.
OUTCOME_SCHEMA = "url string, bad boolean"


def create_pages_df(spark, urls):
    return spark.createDataFrame(
        [(n, url, "x") for n, url in enumerate(urls)],
        "page_id long, url string, host string",
    )


def make_outcome_rows(host, page_count, bad_count):
    return [(f"http://{host}/{n}", n < bad_count) for n in range(page_count)]


def make_uniform_domain_rows():
    rows = [(None, True), ("no scheme", True), ("http://www.good0.test/", None)]
    for n in range(12):
        rows += make_outcome_rows(f"www.good{n}.test", 40, n % 4) + make_outcome_rows(
            f"blog.good{n}.test", 30, n % 3
        )
    for n in range(5):
        rows += make_outcome_rows(f"shop{n}.spam.test", 30, 28)
    return rows


@pytest.fixture(scope="module")
def reputation(spark):
    rows = (
        make_uniform_domain_rows()
        + make_outcome_rows("unlucky.good1.test", 2, 2)
        + make_outcome_rows("hacked.good2.test", 400, 390)
    )
    return HostReputation.fit(spark.createDataFrame(rows, OUTCOME_SCHEMA))


def test_verdicts_combine_host_evidence_with_domain_prior(spark, reputation):
    expected_verdicts = {
        "shop1.spam.test": "block",
        "hacked.good2.test": "block",
        "www.good2.test": "allow",
        "unlucky.good1.test": "allow",
        "unseen.good3.test": "allow",
        "unseen.invalid": "allow",
    }
    scored_rows = reputation.judge(
        create_pages_df(
            spark, [f"https://{host.upper()}/" for host in expected_verdicts]
        )
    ).collect()
    assert {row.host: row.verdict for row in scored_rows} == expected_verdicts
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in scored_rows)


def test_unseen_host_inherits_domain_verdict_only_when_domains_are_uniform(
    spark, reputation
):
    unseen_df = create_pages_df(spark, ["http://unseen.spam.test/"])
    uniform_model = HostReputation.fit(
        spark.createDataFrame(make_uniform_domain_rows(), OUTCOME_SCHEMA)
    )
    uniform_result, mixed_result = (
        model.judge(unseen_df).first() for model in (uniform_model, reputation)
    )
    assert (uniform_result.verdict, mixed_result.verdict) == (
        "block",
        "allow",
    ) and mixed_result.bad_rate > 0.9


def test_rates_shrink_toward_parent_level_prior(reputation):
    prior = reputation.overall_rate
    for level, name in (
        ("suffix", "test"),
        ("domain", "good1.test"),
        ("host", "unlucky.good1.test"),
    ):
        row = reputation.posteriors[level].filter(col("name") == name).first()
        strength = reputation.strengths[level]
        prior = (row.bad + strength * prior) / (row.pages + strength)
        assert row.rate == pytest.approx(prior)
    assert (row.pages, row.bad) == (2, 2)


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(6, 14, 600)).tolist()
    rows = [
        row
        for n, bad_count in enumerate(bad_counts)
        for row in make_outcome_rows(f"h{n}.one.test", 30, bad_count)
    ]
    assert HostReputation.fit(spark.createDataFrame(rows, OUTCOME_SCHEMA)).strengths[
        "host"
    ] == pytest.approx(20, rel=0.25)


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [
        (0.01, 5.0),
        (0.6, 9.0),
        (2.0, 2.0),
        (9.0, 1.0),
        (30.0, 70.0),
        (4000.0, 500.0),
    ]
    bounds_df = spark.createDataFrame(shape_params, "a double, b double").select(
        beta_lower_bound(col("a"), col("b"), 0.95)
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shape_params
    ]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        sample_quantiles, abs=0.005
    )


def test_rule_matching_and_edge_case_urls(spark, reputation):
    expected = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "x://net/a://org/fr/#top": ("net", "/a://org/fr/", "net/", "block"),
        "http://Ünet/": ("Ünet", "/", None, "allow"),
        "http://example.com/de/"
        + "x\n"
        * 50_000: ("example.com", "/de/" + "x\n" * 50_000, "example.com/de/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_pages_df(spark, expected)
    duplicated_df = pages_df.union(pages_df).union(
        pages_df.withColumn("page_id", lit(None))
    )
    actual = collect_sorted_rows(
        reputation.judge(duplicated_df, URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (n, *row) for n, row in enumerate(expected.values()) for _ in range(2)
    ]


def test_parse_urls_extracts_domain_and_suffix(spark):
    urls = ["x://a.b.shop.co.uk", "x://me@www.shop.test.:8080/", "x://192.0.2.1/"]
    actual = collect_sorted_rows(
        parse_urls(create_pages_df(spark, urls), "url", col("page_id")),
        "page_id",
        "domain",
        "suffix",
    )
    assert actual == [
        (0, "shop.co.uk", "co.uk"),
        (1, "shop.test", "test"),
        (2, "192.0.2.1", ""),
    ]


def simulate_large_input(monkeypatch):
    monkeypatch.setattr("marketlens.runtime.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("marketlens.llm.skew.ROWS_PER_SALT", 1)


def test_salting_skewed_domains_preserves_verdicts(spark, reputation, monkeypatch):
    pages_df = create_pages_df(
        spark,
        [
            f"http://shop{n}.{domain}.test/"
            for n in range(40)
            for domain in ("spam", "unknown")
        ],
    )
    expected = collect_sorted_rows(reputation.judge(pages_df))
    simulate_large_input(monkeypatch)
    assert collect_sorted_rows(reputation.judge(pages_df)) == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_pages_inherit_labels_from_matching_documents(spark, monkeypatch, is_large):
    if is_large:
        simulate_large_input(monkeypatch)
    documents_df = create_documents_df(
        spark, [(1, "Tea & cake.\nMore."), (2, "Buy now"), (3, "Unlabelled"), (4, None)]
    )
    labels_df = spark.createDataFrame(
        [(1, 1, 0), (2, 0, None), (4, 0, 0)], "doc_id long, quality int, toxic int"
    )
    articles = {
        "a": "<h1>Tea</h1><p>Tea &amp; cake.</p><p>More.</p>",
        "b": "<p>Buy now",
        "c": "Unlabelled",
    }
    pages = [
        (url, f"<nav>x</nav><article>{body}</article>")
        for url, body in articles.items()
    ]
    pages += [("d", None), ("e", "")]
    outcomes_df = page_outcomes(
        spark.createDataFrame(pages, "url string, html string"), documents_df, labels_df
    )
    assert collect_sorted_rows(outcomes_df) == [("a", False), ("b", True)]


def test_save_and_load_preserves_verdicts(spark, reputation, tmp_path):
    reputation.save(str(tmp_path))
    pages_df = create_pages_df(
        spark, ["http://shop1.spam.test/", "http://unseen.good3.test/", None]
    )
    assert collect_sorted_rows(
        HostReputation.load(spark, str(tmp_path)).judge(pages_df)
    ) == collect_sorted_rows(reputation.judge(pages_df))


def test_empty_tables(spark, reputation):
    assert reputation.judge(create_pages_df(spark, [])).collect() == []
    empty_model = HostReputation.fit(spark.createDataFrame([], OUTCOME_SCHEMA))
    assert collect_sorted_rows(
        empty_model.judge(create_pages_df(spark, ["http://any.test/"])), "verdict"
    ) == [("allow",)]
