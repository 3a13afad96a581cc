"""Rule-based quality filtering, applied per document and then per host.

A host whose documents mostly fail is dropped entirely, because its remaining pages are rarely
better, only harder to detect. Small hosts have noisy failure rates, so each rate is shrunk towards
a beta prior that is fitted to all hosts by maximum likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import flatten_to_bytes, factorize, split_words, segment_sums
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    map_texts,
    without,
)
from viewtally.operators.skew import lookup_join
from viewtally.workspace import ScratchSpace, materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

_GOLDEN_SECTION_RATIO = (3 - math.sqrt(5)) / 2
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for individual documents and for a host's failure rate.

    The prior's weight is capped at ``max_prior_strength`` documents, so that a host's own counts
    still matter regardless of how numerous or similar the other hosts are.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0
    max_prior_strength: float = 50.0

    def __post_init__(self):
        if self.max_prior_strength < 1:
            raise ValueError("max_prior_strength must be at least 1")

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def failed(self) -> Column:
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "word_chars"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_duplicate_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def _repeated_word_mask(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their text. N-grams are pruned once their prefix is unique."""
    codes, vocabulary = factorize(words)
    groups = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(words)) + WINDOW_WORDS <= offsets[groups + 1])
    groups = groups[starts]
    for step in range(WINDOW_WORDS):
        groups, _ = factorize(
            groups.astype(np.int64) * len(vocabulary) + codes[starts + step]
        )
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask


def _compute_metrics(texts: pa.Array) -> list:
    words, offsets = split_words(texts)
    data, word_offsets = flatten_to_bytes(words)
    byte_offsets = word_offsets[offsets]
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [
        np.diff(offsets),
        segment_sums((data & 0xC0) != 0x80, byte_offsets),
        segment_sums(is_symbol.take(data), byte_offsets),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        segment_sums(_repeated_word_mask(words, offsets), offsets),
    ]


def extract_host(url: Column) -> Column:
    """Return the URL's lower-cased host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function on [low, high], or the upper bound if the function is constant."""
    objective = cache(objective)
    best = high - (high - low) * _GOLDEN_SECTION_RATIO
    while high - low > 1e-6:
        far_bound = low if best - low > high - best else high
        left, right = sorted([best, best + (far_bound - best) * _GOLDEN_SECTION_RATIO])
        low, best, high = (
            (low, left, right)
            if objective(left) > objective(right)
            else (left, right, high)
        )
    return best


def fit_beta_prior(
    host_counts_df: DataFrame, max_strength: float = QualityRules.max_prior_strength
) -> tuple[float, float]:
    """Return the maximum-likelihood mean and strength (alpha + beta, at least 1) of the beta prior.

    The beta-binomial likelihood needs only histograms of the failed, passed and total document counts
    per host. With N documents, each histogram has fewer than sqrt(2N) + 1 distinct values.
    """
    exploded_counts = F.posexplode(
        F.expr("array(n_failed, n_docs - n_failed, n_docs)")
    ).alias("kind", "number")
    histogram = (
        host_counts_df.select(exploded_counts)
        .groupBy("kind", "number")
        .count()
        .toArrow()
    )
    if not len(histogram):
        return 0.0, 1.0
    kinds, doc_counts, frequencies = (
        column.to_numpy()
        for column in histogram.sort_by(
            [("kind", "ascending"), ("number", "ascending")]
        )
    )
    weights = np.where(kinds == 2, -frequencies, frequencies)
    log_gamma = np.vectorize(math.lgamma, [float])

    def log_likelihood(mean: float, strength: float) -> float:
        prior_counts = np.array([mean, 1 - mean, 1]) * strength
        return weights @ (
            log_gamma(prior_counts[kinds] + doc_counts) - log_gamma(prior_counts)[kinds]
        )

    def fit_at_strength(log_strength: float) -> tuple[float, float]:
        strength = math.exp(log_strength)
        return (
            _golden_section_search(lambda mean: log_likelihood(mean, strength), 0, 1),
            strength,
        )

    return fit_at_strength(
        _golden_section_search(
            lambda log_strength: log_likelihood(*fit_at_strength(log_strength)),
            0,
            math.log(max_strength),
        )
    )


def evaluate_hosts(
    host_counts_df: DataFrame,
    prior: tuple[float, float],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the smoothed failure rate ``host_rate`` and ``host_rejected`` to per-host ``n_docs`` and ``n_failed``.

    A host is rejected if its rate exceeds both ``max_host_failure_rate`` and the prior mean by more
    than ``host_margin_deviations`` posterior standard deviations. A host exactly at the threshold passes.
    """
    mean, strength = prior
    posterior_strength = F.col("n_docs") + strength
    rate = (F.col("n_failed") + mean * strength) / posterior_strength
    lower_bound = rate - rules.host_margin_deviations * F.sqrt(
        F.greatest(rate * (1 - rate), F.lit(0)) / (posterior_strength + 1)
    )
    return host_counts_df.withColumns(
        {
            "host_rate": rate,
            "host_rejected": lower_bound > max(rules.max_host_failure_rate, mean),
        }
    )


def _host_column(host: str | Column) -> Column:
    return (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")


def evaluate_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its metrics, ``base_failed``, ``failed``, host status and ``kept``.

    A document is kept if it passes every rule and its host is not rejected. Null and empty texts have no
    words and fail. A row without a host is evaluated on its text alone. Duplicate rows all count
    towards their host. Texts are processed in full regardless of length, read once and never shuffled.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        metrics_df = map_texts(
            select_keyed_texts(docs, _host_column(host)),
            _compute_metrics,
            _METRICS_SCHEMA,
        )
        metrics_df = scratch.save(
            metrics_df.withColumns(
                {"base_failed": rules.base_failed(), "failed": rules.failed()}
            )
        )
        count_exprs = F.count("*").alias("n_docs"), F.count_if("failed").alias(
            "n_failed"
        )
        host_counts_df = scratch.save(
            metrics_df.filter(F.col("host").isNotNull())
            .groupBy("host")
            .agg(*count_exprs)
        )
        prior = fit_beta_prior(host_counts_df, rules.max_prior_strength)
        host_status_df = evaluate_hosts(host_counts_df, prior, rules).select(
            "host", "host_rate", "host_rejected"
        )
        joined_df = lookup_join(
            metrics_df, host_status_df, ["host"], DOC_KEY_COLUMNS, "left"
        ).fillna({"host_rejected": False})
        return materialize(
            joined_df.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
        )


def filter_by_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as kept, unchanged."""
    rejected_df = (
        evaluate_quality(docs, host, rules)
        .filter(~F.col("kept"))
        .select(*DOC_KEY_COLUMNS, F.struct("host").alias("origin"))
    )
    return without(docs, rejected_df, F.struct(_host_column(host)).alias("origin"))
