"""Test URL classification and host reputation. The sites and their labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from aquatally.llm.queries import URL_RULES, label_pages
from aquatally.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    estimate_host_reputation,
    classify_urls,
)
from tests.support import frame, collect_sorted_rows

REPUTATION_SCHEMA = "host string, alpha double, beta double"


def make_outcomes_df(spark, counts):
    """Build a pages DataFrame from per-host (bad, good) counts, adding one page with a null label per host."""
    rows = [
        (f"https://{host}/", label)
        for host, (bad, good) in counts.items()
        for label in [*[1] * bad, *[0] * good, None]
    ]
    return frame(spark, "url string, bad int", rows).withColumn("bad", col("bad") == 1)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
        "ftp://net/es/\n?u=http://a.com/": ("net", "/es/\n", "net/es/", BLOCK),
        "http://a.net/fr": ("a.net", "/fr", None, ALLOW),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "://É.Org#/x": ("É.org", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        frame(spark, "url string", zip(expected)),
        URL_RULES,
        frame(spark, REPUTATION_SCHEMA, []),
    )
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            classified_df, "url", "host", "path", "rule", "verdict"
        )
    } == expected


def test_rules_override_reputation_and_block_wins_ties(spark):
    rules = [UrlRule(ALLOW, "a.org"), UrlRule(ALLOW, "b.org"), UrlRule(BLOCK, "b.org")]
    pages = frame(spark, "url string", [(f"http://{name}.org/",) for name in "abc"])
    classified_df = classify_urls(
        pages,
        rules,
        frame(spark, REPUTATION_SCHEMA, [("a.org", 99, 1), ("c.org", 99, 1)]),
    )
    assert collect_sorted_rows(classified_df, "host", "verdict") == [
        ("a.org", ALLOW),
        ("b.org", BLOCK),
        ("c.org", BLOCK),
    ]


FEW_LABELS = {
    "new.spam.co.uk": ((0, 0), BLOCK),
    "me@h0.spam.co.uk.:8080": ((0, 0), BLOCK),
    "unlucky.site0.co.uk": ((2, 0), ALLOW),
    "unseen.co.uk": ((0, 0), ALLOW),
}
MANY_LABELS = {
    "honest.spam.co.uk": ((2, 150), ALLOW),
    "hacked.site1.co.uk": ((120, 10), BLOCK),
    "10.0.0.1": ((60, 0), BLOCK),
    "11.0.0.1": ((0, 30), ALLOW),
}


@pytest.mark.parametrize("tested", [FEW_LABELS, MANY_LABELS], ids=["few", "many"])
def test_parent_domain_prior_dominates_only_for_hosts_with_few_labels(spark, tested):
    counts = {
        f"h{host}.site{site}.co.uk": (host % 3, 20)
        for site in range(8)
        for host in range(6)
    }
    counts |= {f"h{host}.spam.co.uk": (20, host % 3) for host in range(6)}
    pages = make_outcomes_df(
        spark,
        counts | {host: label_counts for host, (label_counts, _) in tested.items()},
    )
    verdicts = dict(
        collect_sorted_rows(
            classify_urls(pages, [], estimate_host_reputation(pages)), "host", "verdict"
        )
    )
    assert {host: verdicts[host] for host in tested} == {
        host: verdict for host, (_, verdict) in tested.items()
    }


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(3)
    true_rates = {}
    counts = {}
    for site, site_rate in enumerate(rng.beta(2, 4, 40)):
        for host in (f"h{i}.site{site}.org" for i in range(10)):
            true_rates[host] = rng.beta(30 * site_rate, 30 * (1 - site_rate))
            counts[host] = (
                bad_count := int(rng.binomial(6, true_rates[host])),
                6 - bad_count,
            )
    pages = make_outcomes_df(spark, counts)
    classified_df = classify_urls(
        pages.filter("bad IS NULL"), [], estimate_host_reputation(pages)
    )
    estimates = collect_sorted_rows(
        classified_df, "host", "bad_share", "bad_share_bound"
    )
    raw_mse = np.mean(
        [(counts[host][0] / 6 - true_rates[host]) ** 2 for host in true_rates]
    )
    assert (
        np.mean([(rate - true_rates[host]) ** 2 for host, rate, _ in estimates])
        < 0.4 * raw_mse
    )
    assert (
        0.9
        <= np.mean([bound <= true_rates[host] for host, _, bound in estimates])
        <= 0.99
    )


@pytest.mark.parametrize(
    "counts",
    [{}, {"a.org": (0, 0)}, {"a.org": (0, 9), "b.org": (0, 1)}, {"a.org": (1, 0)}],
)
def test_sparse_or_uniform_labels_block_no_urls(spark, counts):
    pages = make_outcomes_df(spark, counts)
    assert (
        collect_sorted_rows(
            classify_urls(pages, [], estimate_host_reputation(pages)), "verdict"
        )
        == [(ALLOW,)] * pages.count()
    )


def test_beta_lower_bound_approximates_empirical_quantile(spark):
    shape_params = [(3.0, 30.0), (10.0, 10.0), (40.0, 5.0), (900.0, 800.0)]
    bounds = frame(spark, "a double, b double", shape_params).select(
        "a", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    empirical_quantiles = [
        np.quantile(np.random.default_rng(1).beta(a, b, 100_000), 0.05)
        for a, b in shape_params
    ]
    assert [bound for _, bound in collect_sorted_rows(bounds)] == pytest.approx(
        empirical_quantiles, abs=0.02
    )


def test_page_is_bad_if_any_document_label_is_bad(spark):
    labels = [
        (1, 1, 0),
        (2, 1, 0),
        (2, 1, 1),
        (3, 0, None),
        (4, None, None),
        (None, 0, 1),
    ]
    expected = {
        "/en/1.html": False,
        "/en/2/": True,
        "/3?page=1": True,
        "/4": None,
        "/a": None,
        "/" + "9" * 30: None,
    }
    pages = frame(spark, "url string", [(f"http://a.org{path}",) for path in expected])
    result = label_pages(
        pages, frame(spark, "doc_id bigint, quality int, toxic int", labels)
    )
    assert {
        url.removeprefix("http://a.org"): is_bad
        for url, is_bad in collect_sorted_rows(result)
    } == expected
