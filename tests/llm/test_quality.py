"""Test quality metrics against a reference implementation, and host rejection on hosts of known quality."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, frame, odd_rows, prose, split_text_words
from viewtally.llm import quality
from viewtally.llm.quality import QualityRules


def measures(text):
    words = [word.decode() for word in split_text_words(text)]
    lines = [line for line in (text or "").split("\n") if split_text_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_reference(spark):
    five_gram = "a b c d e "
    rows = [
        *odd_rows(),
        (1, "x x x x x x"),
        (2, five_gram + prose(7, 40) + " " + five_gram),
        (3, five_gram + prose(7, 39) + " " + five_gram),
        (4, "a b c d"),
        (5, "e a b c d e"),
        (6, "line #1\nline #1\n \n \nline #1 \n<b>$5 & 7%|*</b>\nline #1"),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    quality_df = quality.evaluate_quality(frame(spark, rows))
    assert sort_rows(quality_df.select(columns)) == sort_rows(
        (row[0], *measures(row[1])) for row in rows
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_drops_entire_spam_host_but_keeps_small_host_with_failures(spark):
    def make_host_rows(host, first_id, n_good, n_bad):
        return [
            (first_id + n, prose(first_id + n, 30) if n < n_good else "short", host)
            for n in range(n_good + n_bad)
        ]

    good_host_rows = [
        row
        for host in range(12)
        for row in make_host_rows(f"good{host}", 1000 * host, 18, host % 4)
    ]
    rows = [
        *good_host_rows,
        *make_host_rows("farm", 50_000, 5, 55),
        *make_host_rows("small", 60_000, 1, 2),
        *make_host_rows(None, 70_000, 1, 30),
    ]
    filtered_df = quality.filter_by_quality(frame(spark, rows))
    assert filtered_df.columns == frame(spark, rows).columns
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        (i,) for i, text, host in rows if text != "short" and host != "farm"
    )


def make_hosts_df(spark, n_docs, n_failed):
    return spark.createDataFrame(pa.table({"n_docs": n_docs, "n_failed": n_failed}))


def grid_search_prior(host_counts):
    """Fit the beta prior by coarse-to-fine grid search, accumulating each host's likelihood one document at a time."""

    def log_likelihood(prior):
        mean, strength = prior
        return sum(
            math.log(
                (
                    mean * strength + n
                    if n < n_failed
                    else (1 - mean) * strength + n - n_failed
                )
                / (strength + n)
            )
            for n_docs, n_failed in host_counts
            for n in range(n_docs)
        )

    mean, strength = 0.5, 7.0
    for grid_scale in 0.7 ** np.arange(40):
        means = (mean + np.linspace(-0.5, 0.5, 7) * grid_scale).clip(1e-9, 1 - 1e-9)
        strengths = (strength * np.exp(np.linspace(-2, 2, 7) * grid_scale)).clip(
            1, QualityRules.max_prior_strength
        )
        mean, strength = max(
            ((m, s) for m in means for s in strengths), key=log_likelihood
        )
    return mean, strength


def test_host_rates_and_rejections_match_reference(spark):
    host_counts = [
        (40, 2),
        (3, 3),
        (1, 0),
        (25, 24),
        (30, 21),
        (12, 7),
        (9, 0),
        (60, 41),
        (5, 1),
        (50, 5),
        (20, 1),
        (2, 0),
    ]
    pages = [
        (str(host), n < n_failed)
        for host, (n_docs, n_failed) in enumerate(host_counts)
        for n in range(n_docs)
    ]
    rows = [
        (n, "short" if should_fail else prose(n, 30), host)
        for n, (host, should_fail) in enumerate(pages)
    ]
    (mean, strength), rejected_hosts = grid_search_prior(host_counts), set()
    for row in quality.evaluate_quality(frame(spark, rows)).collect():
        n_docs, n_failed = host_counts[int(row.host)]
        alpha = n_failed + mean * strength
        beta = n_docs - n_failed + (1 - mean) * strength
        rate = alpha / (alpha + beta)
        variance = alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
        if rate - 2 * math.sqrt(variance) > max(0.5, mean):
            rejected_hosts.add(row.host)
        assert row.host_rate == pytest.approx(rate, abs=1e-4)
        assert row.kept == (not pages[row.doc_id][1] and row.host not in rejected_hosts)
    assert rejected_hosts == {"3", "4", "7"}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = np.append(rng.integers(1, 30, 30_000), [10**9] * 5)
    hosts_df = make_hosts_df(
        spark, n_docs, rng.binomial(n_docs, rng.beta(3, 12, len(n_docs)))
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.04)


@pytest.mark.parametrize(
    "seed, small_hosts", [*((seed, 20_000) for seed in range(10)), (10, 300_000)]
)
def test_rejects_spam_host_despite_long_tail_of_small_hosts(spark, seed, small_hosts):
    n_failed = np.random.default_rng(seed).binomial(3, 0.15, small_hosts)
    hosts_df = make_hosts_df(
        spark, np.append(np.full(small_hosts, 3), 1000), np.append(n_failed, 950)
    )
    [spam_host] = (
        quality.evaluate_hosts(hosts_df, quality.fit_beta_prior(hosts_df))
        .filter("host_rejected")
        .collect()
    )
    assert spam_host.n_docs == 1000 and spam_host.host_rate > 0.9


def test_host_exactly_at_threshold_is_not_rejected(spark):
    result_df = quality.evaluate_hosts(
        make_hosts_df(spark, [12, 12], [7, 8]),
        (0.25, 4),
        QualityRules(host_margin_deviations=0),
    )
    assert sort_rows(result_df.select("host_rate", "host_rejected")) == [
        (0.5, False),
        (0.5625, True),
    ]


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org/a?b",), ("no url",), (None,)], "url string"
    )
    assert sort_rows(urls_df.select(quality.extract_host(F.col("url")))) == sort_rows(
        [("example.org",), (None,), (None,)]
    )
