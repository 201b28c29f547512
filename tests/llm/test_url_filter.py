"""Tests for URL rules and host reputation. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from sigwatch.llm import queries, url_filter
from tests.llm.corpus import read_column_by_key, add_conflicting_columns


def make_page_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Build pages from (good, bad) counts per host, plus rows with a null URL or outcome."""
    rows = [
        (f"http://{host}/{n}", n < good)
        for host, (good, bad) in host_counts.items()
        for n in range(good + bad)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://a.test/", None)], "url string, good boolean"
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://NET/fr/é\n://b": ("net", "/fr/é\n://b", "net/fr/", "block"),
        "http://É.org?to=http://a.net/es/": ("É.org", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"://{'a.' * 100_000}net/es/": (
            f"{'a.' * 100_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    }
    pages = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    pages = add_conflicting_columns(
        pages, "host", "verdict", "good_share", "mean", "_spread"
    )
    reputation = url_filter.fit_reputation(make_page_outcomes(spark, {}))
    rows = url_filter.classify_urls(pages, reputation, queries.URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert (
        len(rows) == 2 * len(expected)
        and rows[0]["_spread"] == rows[0]["mean"] == "mine"
    )
    assert url_filter.classify_urls(pages.limit(0), reputation).collect() == []


def test_sparse_hosts_follow_domain_prior_and_high_volume_hosts_override_it(spark):
    host_counts = {
        f"h{n}.fine{d}.co.uk": (18 + n % 3, 2 - n % 3)
        for n in range(4)
        for d in range(6)
    }
    host_counts |= {f"h{n}.spam.co.uk": (1, 19) for n in range(20)} | {
        f"d{n}.junk": (0, 12) for n in range(12)
    }
    host_counts |= {
        "unlucky.fine0.co.uk": (0, 1),
        "hacked.fine1.co.uk": (100, 2900),
        "honest.spam.co.uk": (60, 0),
    }
    expected = {
        "unlucky.fine0.co.uk": "allow",
        "hacked.fine1.co.uk": "block",
        "new.fine1.co.uk": "allow",
        "user@new.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "unseen.junk": "block",
        "unseen.co.uk": "allow",
    }
    pages = spark.createDataFrame(
        [(f"http://{host}/",) for host in expected], "url string"
    )
    classified_df = url_filter.classify_urls(
        pages,
        url_filter.fit_reputation(make_page_outcomes(spark, host_counts)),
        confidence=0.8,
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_fit_recovers_prior_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.one.test": rate for n, rate in enumerate(rng.beta(14, 6, 1000))
    }
    good_counts = {
        host: int(rng.binomial(12, rate)) for host, rate in true_rates.items()
    }
    pages = make_page_outcomes(
        spark, {host: (good, 12 - good) for host, good in good_counts.items()}
    )
    reputation = url_filter.fit_reputation(pages)
    assert reputation.strengths["site"] == pytest.approx(20, rel=0.25)
    rows = url_filter.classify_urls(pages.where("url LIKE '%/0'"), reputation).collect()
    shrinkage_mse = np.mean(
        [(row.good_share - true_rates[row.host]) ** 2 for row in rows]
    )
    assert shrinkage_mse < 0.5 * np.mean(
        [(good_counts[host] / 12 - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert np.mean(
        [true_rates[row.host] <= row.good_share_bound for row in rows]
    ) == pytest.approx(0.9, abs=0.05)


def test_query_classifies_every_page(spark, sample_dir):
    urls = read_column_by_key(sample_dir, "pages", "url")
    rows = queries.url_filter_decisions(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
    assert {row.verdict for row in rows} == {"allow", "block"} and len(
        {row.good_share for row in rows}
    ) > 3
