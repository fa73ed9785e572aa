"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.samples import collect_by_id, collect_column, prose
from twinlane.llm import host_reputation, queries
from twinlane.llm.host_reputation import compute_site_reputation
from twinlane.llm.url_filter import filter_urls, label_pages


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def outcomes(spark, counts_by_host):
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts_by_host.items()
        for page in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule_without_labels(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
        f"://{'a.' * 100_000}net/es/": (
            f"{'a.' * 100_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    }
    result = collect_by_id(
        filter_urls(
            make_pages_df(spark, cases), outcomes(spark, {}), queries.URL_RULES
        ),
        "page_id",
    )
    assert [
        tuple(result[n][name] for name in ("host", "path", "rule", "verdict"))
        for n in range(len(cases))
    ] == [*cases.values()]


def test_small_sample_rates_shrink_towards_domain_and_suffix_priors(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts_by_host = {
        f"h{host}.good{domain}.org": (1, 20)
        for host in range(3)
        for domain in range(20)
    }
    counts_by_host |= {f"h{host}.farm.co.uk": (19, 20) for host in range(8)}
    counts_by_host |= {f"shop{domain}.co.uk": (1, 20) for domain in range(20)}
    counts_by_host |= {f"site{domain}.junk": (20, 20) for domain in range(200)}
    counts_by_host |= {
        "unlucky.good1.org": (1, 1),
        "hacked.good2.org": (200, 200),
        "lucky.farm.co.uk": (0, 1),
    }
    hosts = [
        "unlucky.good1.org",
        "h0.good2.org",
        "new.co.uk",
        "u@hacked.good2.org.:8080",
        "h0.farm.co.uk",
    ]
    hosts += ["lucky.farm.co.uk", "new.farm.co.uk", "new.junk", "new.org"]
    verdicts_df = filter_urls(
        make_pages_df(spark, [f"https://{host}/" for host in hosts]),
        outcomes(spark, counts_by_host),
    )
    result = collect_by_id(verdicts_df, "host")
    assert [result[host]["verdict"] for host in hosts[:5]] == ["allow"] * 3 + [
        "block"
    ] * 2
    rates = {host: row["bad_rate"] for host, row in result.items()}
    assert rates["unlucky.good1.org"] < 0.6 and rates["lucky.farm.co.uk"] > 0.4
    assert (
        min(rates["new.farm.co.uk"], rates["new.junk"]) > 0.75
        and max(rates["new.co.uk"], rates["new.org"]) < 0.2
    )


def test_null_urls_do_not_cause_partition_skew(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = spark.range(600_000).selectExpr(
        "id AS page_id", "string(null) AS url", "map('a', 1) AS headers"
    )
    verdicts_df = filter_urls(pages_df, outcomes(spark, {"a.org": (1, 2)}))
    partition_sizes = [
        row["count"]
        for row in verdicts_df.groupBy(spark_partition_id(), "verdict")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 300_000


def test_posteriors_have_lower_mse_than_raw_rates_and_valid_lower_bounds(spark):
    rng, true_rates, rows = random.Random(0), {}, []
    for domain in range(150):
        domain_mean = rng.betavariate(1.5, 3.5)
        for host in range(rng.randint(1, 8)):
            site = f"h{host}.d{domain}.org"
            true_rates[site] = rng.betavariate(19 * domain_mean, 19 * (1 - domain_mean))
            rows += [
                (site, rng.random() < true_rates[site])
                for _ in range(rng.randint(1, 12))
            ]
    result = compute_site_reputation(
        spark.createDataFrame(rows, "site string, bad boolean")
    ).toPandas()
    true_rate = result["site"].map(true_rates)
    raw_rate = result["n_bad"] / result["n_labelled"]
    assert np.mean((result["bad_rate"] - true_rate) ** 2) < 0.45 * np.mean(
        (raw_rate - true_rate) ** 2
    )
    assert (
        np.mean(true_rate >= result["bad_rate_bound"]) >= 0.95
        and np.mean(result["bad_rate_bound"] > 0.1) > 0.1
    )


def test_estimates_sibling_correlation(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 6000)
    bad_counts = rng.binomial(page_counts, rng.beta(1, 3, 6000))
    rows = zip(
        (np.arange(6000) % 40).tolist(), map(float, page_counts), map(float, bad_counts)
    )
    nodes_df = spark.createDataFrame(list(rows), "domain int, pages double, bad double")
    assert host_reputation._estimate_sibling_correlation(
        nodes_df, "domain"
    ) == pytest.approx(1 / (1 + 3 + 1), abs=0.02)


def test_labels_pages_by_text_and_url(spark):
    good_html = f"<p>{prose(1)}"
    rows = [
        ("http://a.org/1", good_html),
        ("http://b.org/", "<p>$$$"),
        ("http://casino-c.org/", good_html),
    ]
    rows += [("http://d.org/", None), ("http://e.org/roads", good_html)]
    labelled_df = label_pages(spark.createDataFrame(rows, "url string, html string"))
    assert collect_column(labelled_df, "bad", "url") == [False, True, True, None, False]
