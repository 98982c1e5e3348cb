"""Tests for URL filtering rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfline.llm import queries
from shelfline.llm.urls.filtering import evaluate_urls
from shelfline.llm.urls.outcomes import is_low_quality_page
from shelfline.llm.urls.parts import (
    extract_registered_domain,
    normalize_host,
    extract_public_suffix,
)
from shelfline.llm.urls.reputation import beta_quantile, compute_host_reputation
from shelfline.runtime.local_rows import create_small_dataframe
from tests.llm.support import documents
from tests.support import assert_matches_sql_definition, assert_same_rows, rows_of

PAGE_SCHEMA = "page_id bigint, url string"


def create_labelled_pages(spark, host_counts):
    """Create labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    return create_small_dataframe(spark, rows, "url string, bad boolean")


def test_normalizes_host_and_extracts_domain_and_suffix(spark):
    expected = {
        "me:pw@a.b.example.com.:80": ("a.b.example.com", "example.com", "com"),
        "www.shop.co.uk": ("www.shop.co.uk", "shop.co.uk", "co.uk"),
        "10.0.0.1:8080": ("10.0.0.1", "10.0.0.1", ""),
        "[::1]": ("[::1]", "[::1]", ""),
        "localhost": ("localhost",) * 3,
    }
    site = normalize_host(col("host"))
    hosts_df = create_small_dataframe(
        spark, [(host,) for host in expected], "host string"
    )
    assert rows_of(
        hosts_df.select(
            site,
            extract_registered_domain(site, extract_public_suffix(site)),
            extract_public_suffix(site),
        )
    ) == list(expected.values())


def test_beta_quantile_approximates_empirical_quantile(spark):
    cases = [
        (alpha, beta) for alpha in (1.0, 2.5, 20.0, 900.0) for beta in (1.0, 4.0, 300.0)
    ]
    expected = [
        np.quantile(np.random.default_rng(1).beta(*case, 200_000), 0.05)
        for case in cases
    ]
    quantiles_df = create_small_dataframe(spark, cases, "a double, b double").select(
        beta_quantile(col("a"), col("b"), 0.05)
    )
    assert [row[0] for row in quantiles_df.collect()] == pytest.approx(
        expected, abs=0.01
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = {
        f"h{host}.d{domain}.s{domain % 3}": rng.beta(30 * rate, 30 * (1 - rate))
        for domain, rate in enumerate(rng.uniform(0.05, 0.95, 60))
        for host in range(12)
    }
    host_counts = {
        host: (int(rng.binomial(6, rate)), 6) for host, rate in true_rates.items()
    }
    estimates = compute_host_reputation(
        create_labelled_pages(spark, host_counts)
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.site]) ** 2 for row in estimates]
    )
    raw_mse = np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.site]) ** 2 for row in estimates]
    )
    assert shrinkage_mse < 0.35 * raw_mse
    assert (
        0.9
        < np.mean([row.bad_rate_bound < true_rates[row.site] for row in estimates])
        < 0.99
    )


def test_applies_rules_and_reputation_and_handles_edge_case_rows(spark):
    host_counts = {
        f"h{host}.good{domain}.net": (host % 2, 10)
        for domain in range(6)
        for host in range(5)
    }
    host_counts |= {f"h{host}.spam.net": (9 + host % 2, 10) for host in range(8)}
    host_counts |= {
        "huge.flood.net": (3000, 3000),
        "unlucky.good0.net": (1, 1),
        "bad.example.org": (50, 50),
    }
    expected = {
        "http://bad.example.org/x": ("bad.example.org", "/x", "org/", "allow"),
        "HTTPS://A.Example.ORG/es/1?u=http://b/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#/es/": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "://com/de/"
        + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "http://huge.flood.net:81/": ("huge.flood.net:81", "/", None, "block"),
        "http://new.spam.net/": ("new.spam.net", "/", None, "block"),
        "http://unlucky.good0.net/": ("unlucky.good0.net", "/", None, "allow"),
        "http://never.seen.net/": ("never.seen.net", "/", None, "allow"),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    verdicts_df = evaluate_urls(
        documents(spark, rows, PAGE_SCHEMA),
        create_labelled_pages(spark, host_counts),
        queries.URL_RULES,
    )
    actual = rows_of(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert_same_rows(actual, [(page_id, *expected[url]) for page_id, url in rows])


def test_handles_empty_input(spark):
    assert evaluate_urls(
        documents(spark, [], PAGE_SCHEMA), create_labelled_pages(spark, {})
    ).isEmpty()


def test_pages_are_labelled_by_visible_text(spark):
    clean_text = "some calm words " * 10
    expected = {
        f"<script>if (a < b) casino('</p>')</script><!-- xxx --><p class='CASINO'>{clean_text} alphabets</p>": False,
        f"<p>{clean_text} Casino</p>": True,
        f"<p>{clean_text.upper()}</p>": True,
        clean_text.replace(" ", " ### "): True,
        "<p>thin</p>": True,
        "": True,
        None: None,
    }
    pages_df = create_small_dataframe(
        spark, [(html,) for html in expected], "html string"
    )
    assert (
        dict(rows_of(pages_df.select("html", is_low_quality_page(col("html")))))
        == expected
    )


def test_sample_pages_match_sql_definition(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql_definition(verdicts_df, "url_rule_matches", data_dir)
