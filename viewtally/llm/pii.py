"""Detect and redact PII using strict patterns and a boosted-tree classifier over candidate spans.

Strict patterns match unambiguous PII. High-recall generators produce many more candidates, which may
overlap, and the trees score each one on its format and context. Scores are calibrated on held-out
examples, which also determine the per-kind thresholds for the target precision.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    find_threshold_for_precision,
    probability,
)
from viewtally.llm.documents import map_texts, select_texts, sanitize_text
from viewtally.llm.pii_examples import generate_synthetic_examples
from viewtally.llm.pii_spans import (
    KINDS,
    TRIGGER_PATTERN,
    Span,
    find_strict_spans,
    find_candidate_spans,
    features,
)

MAX_EXAMPLES = 8000

Examples = Iterable[tuple[str, list[Span]]]

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, is_base: boolean, probability: double>>"


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, feature_rows: list[list[float]]) -> np.ndarray:
        slope, intercept = self.calibration
        return (
            probability(
                slope * self.trees.log_odds(np.array(feature_rows, np.float32))
                + intercept
            )
            if feature_rows
            else np.empty(0)
        )


def _build_candidate_dataset(
    examples: Examples,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of every candidate span in the labelled examples."""
    records = [
        (features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if len({label for _, label, _ in records}) < 2:
        raise ValueError(
            "the examples must give true and false candidates, both to learn from and to hold out"
        )
    feature_rows, labels, kinds = map(np.array, zip(*records))
    return feature_rows.astype(np.float32), labels, kinds


def fit(examples: Examples, held_out: Examples, precision: float = 0.95) -> PiiModel:
    """Train the trees on ``examples``, then fit the calibration and thresholds on ``held_out``."""
    trees, (feature_rows, labels, kinds) = fit_trees(
        *_build_candidate_dataset(examples)[:2]
    ), _build_candidate_dataset(held_out)
    log_odds = trees.log_odds(feature_rows)
    slope, intercept = calibration = fit_calibration(log_odds, labels)
    calibrated = probability(slope * log_odds + intercept)
    thresholds = {
        kind: find_threshold_for_precision(
            calibrated[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def fit_pii_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES, precision: float = 0.95
) -> PiiModel:
    """Train on a deterministic sample of at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    The sample is deduplicated by text, and a quarter of the distinct texts is held out for calibration.
    """
    examples_df = labelled_df.select(sanitize_text().alias("text"), "spans")
    sample = examples_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    spans_by_text = {
        text: [Span(span.kind, span.start, span.end) for span in spans or ()]
        for text, spans in sample
    }
    examples = list(spans_by_text.items())
    n_held_out = len(spans_by_text) // 4
    return fit(examples[n_held_out:], examples[:n_held_out], precision)


def build_default_model(max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Train a deterministic model on ``max_examples`` synthetic examples."""
    n_held_out = max_examples // 4
    return fit(
        generate_synthetic_examples(max_examples - n_held_out),
        generate_synthetic_examples(n_held_out, seed=100),
    )


def _select_spans(
    strict_spans: list[Span], scored_spans: list[tuple[float, Span]], model: PiiModel
) -> list[tuple]:
    """Keep all strict spans, then greedily add non-overlapping candidates that meet their threshold, most probable first."""
    selected = [(*span, True, 1.0) for span in strict_spans]
    starts = []
    ends = []
    for _, start, end in sorted(strict_spans, key=lambda span: span.start):
        starts.append(start)
        ends.append(max([end, *ends[-1:]]))
    for prob, span in sorted(
        scored_spans, key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1])
    ):
        insert_idx = bisect_left(starts, span.end)
        if prob >= model.thresholds[span.kind] and (
            not insert_idx or ends[insert_idx - 1] <= span.start
        ):
            starts.insert(insert_idx, span.start)
            ends.insert(insert_idx, span.end)
            selected.append((*span, False, prob))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_spans(texts: list[str], model: PiiModel) -> list[list[tuple]]:
    """Return each text's spans as (kind, start, end, strict match flag, probability), sorted by kind and start."""
    candidates = [find_candidate_spans(text) for text in texts]
    feature_rows = [
        features(text, span) for text, spans in zip(texts, candidates) for span in spans
    ]
    probs = iter(model.probabilities(feature_rows).tolist())
    return [
        _select_spans(
            find_strict_spans(text), list(zip(islice(probs, len(spans)), spans)), model
        )
        for text, spans in zip(texts, candidates)
    ]


def _find_spans_with_prefilter(texts: pa.Array, model: PiiModel) -> list[list[tuple]]:
    trigger_mask = pc.match_substring_regex(texts, TRIGGER_PATTERN)
    results = iter(find_spans(texts.filter(trigger_mask).to_pylist(), model))
    return [
        next(results) if has_trigger else [] for has_trigger in trigger_mask.to_pylist()
    ]


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per input row with its PII ``spans``, sorted by kind and start.

    Offsets are in code points and end-exclusive. Strict matches of different kinds may overlap, but
    predicted spans never overlap another span. Probability ties go to the longer candidate, then are
    broken by kind name and start. Null and empty texts have no spans. Texts are scanned whole, in
    linear time, regardless of length. No shuffle is required.
    """
    return map_texts(
        select_texts(docs),
        lambda texts: [_find_spans_with_prefilter(texts, model)],
        _SPANS_SCHEMA,
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII with placeholders, returning ``doc_id``, ``spans`` and the ``redacted`` text.

    Overlapping spans collapse into one placeholder named after the first span's kind. The spans match
    those of ``find_pii``, regardless of text length. Null texts become empty strings.
    """

    def redact_batch(texts: pa.Array) -> list:
        spans = _find_spans_with_prefilter(texts, model)
        return [spans, list(map(_redact_text, texts.to_pylist(), spans))]

    return map_texts(
        select_texts(docs), redact_batch, f"{_SPANS_SCHEMA}, redacted string"
    )
