"""Test strict spans against reference regexes, and the boosted trees on held-out examples. All PII here is synthetic."""

import math
import random
import re
import time

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from tests.llm.pii_sentences import parse_labelled_sentences
from viewtally.llm import boosting, pii
from viewtally.llm.pii_examples import generate_synthetic_examples
from viewtally.llm.pii_spans import (
    KINDS,
    Span,
    find_strict_spans,
    find_candidate_spans,
    features,
)

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn_check(digits):
        return (
            sum(
                n if position % 2 == 0 else 2 * n - 9 * (n > 4)
                for position, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model():
    return pii.build_default_model()


def test_strict_spans_match_reference_and_are_always_selected(model):
    rng = random.Random(6)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.2",
        "256",
        "007",
        "+1",
        " ",
        "-",
        "(",
        "😀",
        TEST_CARD_NUMBER,
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(3000)),
    ]
    assert {span[0] for text in texts for span in reference_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text, spans in zip(texts, pii.find_spans(texts, model)):
        assert (
            find_strict_spans(text)
            == [span[:3] for span in spans if span[3]]
            == reference_spans(text)
        )


def test_precision_and_recall_on_held_out_examples(model):
    texts, labels = zip(*generate_synthetic_examples(3000, seed=1))
    predictions = pii.find_spans(list(texts), model)
    true_spans = {(n, *span) for n, spans in enumerate(labels) for span in spans}
    predicted_spans = {
        (n, *span[:3]) for n, spans in enumerate(predictions) for span in spans
    }
    model_spans = {
        (n, *span[:3])
        for n, spans in enumerate(predictions)
        for span in spans
        if not span[3]
    }
    assert (
        len(model_spans) > 500
        and len(model_spans & true_spans) / len(model_spans) > 0.93
        and len(predicted_spans & true_spans) / len(true_spans) > 0.93
    )


def test_precision_and_recall_on_independently_labelled_sentences(model):
    texts, labels = zip(*parse_labelled_sentences())
    strict_spans = {(text, *span) for text in texts for span in find_strict_spans(text)}
    true_spans = {
        (text, *span) for text, spans in zip(texts, labels) for span in spans
    } - strict_spans
    model_spans = {
        (text, *span[:3])
        for text, spans in zip(texts, pii.find_spans(texts, model))
        for span in spans
    } - strict_spans
    assert len(model_spans & true_spans) >= 0.9 * len(model_spans), (
        model_spans - true_spans
    )
    assert len(model_spans & true_spans) >= 0.9 * len(true_spans), (
        true_spans - model_spans
    )


def reference_probability(model, feature_vector):
    log_odds = 0.0
    for split_features, thresholds, leaves in zip(
        model.trees.features, model.trees.cuts, model.trees.leaves
    ):
        log_odds += leaves[
            int(
                "".join(
                    str(int(feature_vector[feature] > threshold))
                    for feature, threshold in zip(split_features, thresholds)
                ),
                2,
            )
        ]
    return 1 / (1 + math.exp(-(model.calibration[0] * log_odds + model.calibration[1])))


def reference_span_selection(selected_spans, scored_spans, thresholds):
    for probability, span in sorted(
        scored_spans, key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1])
    ):
        if probability >= thresholds[span.kind] and all(
            span.end <= start or end <= span.start for _, start, end in selected_spans
        ):
            selected_spans = [*selected_spans, span]
    return sorted(selected_spans)


def test_span_scoring_and_selection_match_reference(model):
    rng = random.Random(7)
    phrases = [text for text, _ in generate_synthetic_examples(600, seed=3)]
    texts = [" ".join(rng.sample(phrases, 4)) for _ in range(150)]
    for text, spans in zip(texts, pii.find_spans(texts, model)):
        scored_spans = [
            (reference_probability(model, features(text, span)), span)
            for span in find_candidate_spans(text)
        ]
        assert sorted(span[:3] for span in spans) == reference_span_selection(
            reference_spans(text), scored_spans, model.thresholds
        )
        assert all(
            span[3] or (pytest.approx(span[4]), span[:3]) in scored_spans
            for span in spans
        )


def test_overlapping_candidates_break_ties_by_longest_span(model):
    def select_spans(strict_spans, scored_spans):
        return sorted(
            span[:3] for span in pii._select_spans(strict_spans, scored_spans, model)
        )

    short_span = Span("card", 0, 9)
    long_span = Span("phone", 5, 15)
    shifted_long_span = Span("phone", 6, 16)
    assert select_spans(
        [], [(1.0, short_span), (1.0, shifted_long_span), (1.0, long_span)]
    ) == [long_span]
    rng = random.Random(8)
    for _ in range(500):
        spans = [
            Span(rng.choice(KINDS), start, start + rng.randint(1, 9))
            for start in rng.choices(range(50), k=14)
        ]
        scored_spans = [
            (rng.choice([0.1, model.thresholds[span.kind], 1.0]), span)
            for span in spans[3:]
        ]
        assert select_spans(spans[:3], scored_spans) == reference_span_selection(
            spans[:3], scored_spans, model.thresholds
        )


def test_calibration_recovers_parameters_and_threshold_is_lowest_meeting_precision():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 3, 4000)
    labels = rng.random(4000) < (true_probs := boosting.probability(0.5 * log_odds - 1))
    assert boosting.fit_calibration(log_odds, labels) == pytest.approx(
        [0.5, -1], abs=0.1
    )
    valid_thresholds = [
        threshold
        for threshold in true_probs
        if threshold > 0.5 and labels[true_probs >= threshold].mean() >= 0.85
    ]
    assert (
        boosting.find_threshold_for_precision(true_probs, labels, 0.85)
        == min(valid_thresholds)
        > 0.6
    )


def test_redaction_uses_context_and_leaves_clean_text_unchanged(spark, model):
    cases = {
        "😀 Please call 415-555-0132 today": "😀 Please call [PHONE] today",
        "Your order 415-555-0132 has left": None,
        "write to jo.doe [at] example [dot] org, thanks": "write to [EMAIL], thanks",
        "my SSN is 123-45-6789.": "my SSN is [NATIONAL_ID].",
        "Look at this dot in the sky": None,
        "Foo a::b here": None,
        "scores 03 12 45 33 21": None,
        "IPv6 fe80::1 is my host": "IPv6 [IP] is my host",
        "The ratio 0.5772156649 is in Smith (1999) 234-5678": None,
        "Shop at example dot com for the RX-400-123-4567": None,
        "use @pytest.mark.parametrize here": None,
        "jo dot doe at example dot com": "[EMAIL]",
        "Printed on 2021-03-14 at 10:30:15, pages 1990-2004": None,
        f"jo@example.org paid with {TEST_CARD_NUMBER}": "[EMAIL] paid with [CARD]",
    }
    redacted_df = pii.redact_pii(
        frame(spark, [*odd_rows(), *enumerate(cases)]), model
    ).select("doc_id", "redacted")
    expected = [(n, after or before) for n, (before, after) in enumerate(cases.items())]
    assert sort_rows(redacted_df) == sort_rows(
        [*expected, *((row[0], row[1] or "") for row in odd_rows())]
    )


def test_fits_model_from_labelled_table(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = spark.createDataFrame(
        [*generate_synthetic_examples(2500, seed=2), (None, None)], schema
    )
    [spans] = pii.find_spans(
        ["phone: (415) 555-0132"], pii.fit_pii_model(labelled_df, max_examples=2000)
    )
    assert [span[:3] for span in spans] == [("phone", 7, 21)]


def test_long_character_runs_take_linear_time(model):
    start_time = time.process_time()
    pii.find_spans(
        [
            "a" * 300_000 + "@",
            "1" * 300_000,
            "+1" + " " * 300_000,
            prose(1, 30_000) + "@",
        ],
        model,
    )
    assert time.process_time() - start_time < 20
