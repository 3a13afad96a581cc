"""Tests for the line-level CRF classifier, including a brute-force check of its marginals and held-out accuracy."""

import itertools
import math
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import classifier, queries
from viewtally.llm.line_features import FEATURES, extract_line_features
from viewtally.llm.line_field import fit_crf, forward_backward, make_objective
from viewtally.sources.tables import read_table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_spam(seed, num_words):
    """Generate synthetic spam in one of three styles, selected by the seed."""
    words = prose(seed, num_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * num_words][
        seed % 3
    ]


def make_labelled_rows(count):
    return [
        (
            n,
            (
                prose(n, 60)
                if n % 4
                else "\n".join(generate_spam(n + 3 * k, 15) for k in range(4))
            ),
        )
        for n in range(count)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(300)
    return classifier.train(frame(spark, rows), make_labels_df(spark, rows))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 8, 10, 19])
    logits = rng.normal(0, 3, 19)
    coupling = rng.normal(1, 2, 19)
    coupling[offsets[:-1]] = 0
    p_good, p_agree = forward_backward(logits, coupling, offsets)
    for start, stop in itertools.pairwise(np.unique(offsets)):
        labellings = np.array(list(itertools.product([0, 1], repeat=stop - start)))
        agreements = labellings[:, 1:] == labellings[:, :-1]
        potentials = np.exp(
            labellings @ logits[start:stop] + agreements @ coupling[start + 1 : stop]
        )
        assert p_good[start:stop] == pytest.approx(
            potentials @ labellings / potentials.sum()
        )
        assert p_agree[start + 1 : stop] == pytest.approx(
            potentials @ agreements / potentials.sum()
        )


def test_gradient_matches_finite_differences():
    rows = [*make_labelled_rows(12), (13, "")]
    lines, _ = extract_line_features(pa.array([text for _, text in rows]))
    labels = np.array([doc_id % 3 > 0 for doc_id, _ in rows], float)
    initial_model = fit_crf(lines, labels, steps=0)
    loss = make_objective(lines, labels, initial_model, ridge=0.5)
    weights = initial_model.weights + np.random.default_rng(0).normal(
        0, 0.2, len(initial_model.weights)
    )
    numerical_gradient = [
        (loss(weights + step)[0] - loss(weights - step)[0]) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert loss(weights)[1] == pytest.approx(numerical_gradient, rel=1e-3, abs=1e-3)


def test_line_features_match_reference():
    texts = [
        *(row[1] or "" for row in odd_rows()[:-1]),
        "a a a B|\n\n \na a a B|\n7 up!",
        "a a",
    ]
    lines, line_numbers = extract_line_features(pa.array(texts))
    feature_rows = (
        dict(zip(FEATURES, row), line=line_number)
        for row, line_number in zip(lines.features, line_numbers)
    )
    for text in texts:
        seen_lines, seen_bigrams = set(), set()
        for line_number, words in enumerate(
            (line.split() for line in text.encode().split(b"\n")), 1
        ):
            if words:
                line_bytes = b"".join(words)
                bigrams = set(zip([None, *words], words))
                expected = {
                    "line": line_number,
                    "upper_case": math.sqrt(
                        sum(map(line_bytes.count, string.ascii_uppercase.encode()))
                        / len(line_bytes)
                    ),
                    "words_said_twice": sum(
                        a == b for a, b in itertools.pairwise(words)
                    )
                    / len(words),
                    "words_seen_in_line": 1 - len(set(words)) / len(words),
                    "phrases_seen_in_text": 1
                    - len(bigrams - seen_bigrams) / len(words),
                    "line_seen_in_text": int(line_bytes in seen_lines),
                    "ends_a_sentence": int(line_bytes[-1] in b".!?"),
                    "log_words": math.log(len(words)),
                }
                actual = next(feature_rows)
                assert {name: actual[name] for name in expected} == pytest.approx(
                    expected, abs=1e-6
                )
                seen_lines.add(line_bytes)
                seen_bigrams |= bigrams
    assert next(feature_rows, None) is None


def test_mixed_document_is_labelled_per_line_and_weighted_by_line_length(spark, model):
    good_lines = [" ".join(prose(seed, 14).split()) + "." for seed in range(1000, 1004)]
    lines = [
        good_lines[0],
        good_lines[1],
        "",
        generate_spam(3, 30),
        generate_spam(4, 30),
        generate_spam(5, 30),
        good_lines[2],
        good_lines[3],
    ]
    docs = frame(spark, [(1, "\n".join(lines))])
    labelled = classifier.label_lines(docs, model).orderBy("line").collect()
    assert [(row.line, row.is_good) for row in labelled] == [
        (n, n not in (4, 5, 6)) for n in (1, 2, 4, 5, 6, 7, 8)
    ]
    line_lengths = [len(b"".join(line.encode().split())) for line in lines if line]
    scored = classifier.score(docs, model).first()
    assert scored.good_share == pytest.approx(
        np.average([row.probability for row in labelled], weights=line_lengths)
    )
    assert (scored.n_lines, scored.n_good_lines) == (7, 4)


def test_adjacent_lines_affect_marginal(model):
    texts = [
        f"{neighbour}\nbako tunsel\n{neighbour}"
        for neighbour in (" ".join(prose(7, 14).split()) + ".", generate_spam(3, 15))
    ]
    marginals = model.marginals(extract_line_features(pa.array(texts))[0])
    assert marginals[1] > marginals[4] + 0.3


def test_edge_case_scores_are_valid_and_independent_of_partitioning(spark, model):
    rows = [*odd_rows(), (1, "Short line.\n" * 200_000)]
    single_partition, multi_partition = (
        sort_rows(classifier.score(frame(spark, rows, num_partitions), model))
        for num_partitions in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and len(single_partition) == len(rows)
        and all(0 < row[-1] < 1 for row in single_partition)
    )
    assert {row[1:] for row in single_partition if row[0] in (900, 901, 902)} == {
        (0, 0, 0.0, model.quality(0.0))
    }
    assert [row[1] for row in single_partition if row[0] == 1] == [200_000]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = make_labelled_rows(100)
    labels_df = make_labels_df(spark, rows).union(
        spark.createDataFrame([(906, 1), (None, 1), (5, None), (7777, 0)], LABEL_SCHEMA)
    )
    (lines_a, labels_a), (lines_b, labels_b) = (
        classifier.sample_training_data(
            frame(spark, [*rows * copies, *odd_rows()], 2 * copies), labels_df, 60, 200
        )
        for copies in (1, 2)
    )
    assert 20 < len(labels_a) < 60 and 190 < len(lines_a.sizes) <= 200
    assert (lines_a.features == lines_b.features).all() and (labels_a == labels_b).all()


def test_training_without_labels_gives_neutral_score(spark):
    docs = frame(spark, [(1, "some\nlines")])
    model = classifier.train(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert classifier.score(docs, model).first().score == pytest.approx(0.5)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    classifier.save_model(spark, model, str(tmp_path))
    docs = frame(spark, make_labelled_rows(9))
    loaded_model = classifier.load_model(spark, str(tmp_path))
    assert sort_rows(classifier.score(docs, loaded_model)) == sort_rows(
        classifier.score(docs, model)
    )


def test_held_out_recall_is_high_for_both_classes(spark, large_sample_dir):
    scored_df = queries.line_field_quality(spark, large_sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    recalls = dict(
        labelled_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert recalls[0] > 0.95 and recalls[1] > 0.99
