"""Test the unigram baseline against reference counts, and the context-mixing model on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, frame, odd_rows, prose, split_text_words
from tests.llm.mixing_by_hand import ReferenceModel, model_bytes
from tests.support import assert_same_rows
from viewtally.llm import mixing, scoring
from viewtally.llm.documents import select_texts
from viewtally.llm.mixing import MODEL_ORDER, UNITS_PER_BIT, CodeLengthTable
from viewtally.llm.word_counts import select_most_frequent
from viewtally.sources.tables import read_table
from viewtally.workspace import ScratchSpace


def tokens(text):
    return [*(word.lower() for word in split_text_words(text)), None]


@pytest.fixture(scope="module")
def model(spark):
    return scoring.train_model(
        frame(spark, [(n, prose(n, 300)) for n in range(200)]), shard_grams=2000
    )


@pytest.mark.parametrize("head_words", [0, 50, 10**6])
def test_unigram_scores_match_reference(spark, head_words):
    rows = [
        *odd_rows(),
        *((n, prose(n, 40).upper() if n % 5 == 0 else prose(n, 40)) for n in range(40)),
    ]
    held_out_mask = [
        row[0] is not None and row[0] > 0 and row[0] % 3 == 0 for row in rows
    ]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in tokens(row[1])
    )
    total, expected = counts.total(), []
    for row, is_held_out in zip(rows, held_out_mask):
        token_counts = [counts[token] for token in tokens(row[1])]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                row[0],
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    scored_df = scoring.score_corpus(
        frame(spark, rows), F.expr("doc_id > 0 AND doc_id % 3 = 0"), 5000, head_words
    )
    assert_same_rows(
        scored_df.select(
            "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )
    assert scored_df.filter("NOT (score < 0 AND score > -1e9)").isEmpty()


@pytest.mark.parametrize("held_grams", [1, 10**6])
def test_ngram_counts_match_reference(spark, held_grams):
    expected = Counter()
    for _, text, _ in odd_rows():
        normalized = (
            b"".join(word.lower() + b" " for word in split_text_words(text)) + b"\n"
        )
        expected.update(
            int.from_bytes(normalized[max(i - MODEL_ORDER, 0) : i + 1])
            for i in range(len(normalized))
        )
    assert (
        dict(
            scoring.count_ngrams(
                select_texts(frame(spark, odd_rows())), held_grams
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("task_grams", [20, 10**6])
def test_predicted_probabilities_sum_to_one(spark, model, monkeypatch, task_grams):
    monkeypatch.setattr(scoring, "SHARD_GRAMS", task_grams)
    contexts = (0, int.from_bytes(b"tuns"), int.from_bytes(b"#?!\xff"))
    ngrams_df = spark.createDataFrame(
        [((c << 8) + byte,) for c in contexts for byte in range(256)], "gram long"
    )
    with ScratchSpace(spark) as scratch:
        lengths_by_context = scoring.add_code_lengths(
            ngrams_df, model, scratch
        ).groupBy(F.shiftright("gram", 8))
        totals = dict(
            lengths_by_context.agg(
                F.sum(2 ** -(F.col("length") / UNITS_PER_BIT))
            ).collect()
        )
    assert totals == pytest.approx(dict.fromkeys(contexts, 1), abs=1e-4)


@pytest.mark.parametrize("size", [0, 1, 2, 256, 300])
def test_code_length_lookup_is_exact(size):
    rng = np.random.default_rng(0)
    ngrams = np.append(0, rng.integers(1, 1 << 48, 400))
    lengths = np.arange(size, dtype=np.int32)
    assert CodeLengthTable(ngrams[:size], lengths).of(ngrams).tolist() == [
        *lengths,
        *[-1] * (len(ngrams) - size),
    ]


def test_scores_are_independent_of_broadcast_size(spark, model):
    docs_df = frame(spark, [*odd_rows(), (1, prose(1, 300))])
    no_broadcast, partial_broadcast, full_broadcast = (
        sort_rows(scoring.score(docs_df, model, head_grams))
        for head_grams in (0, 500, 10**6)
    )
    assert (
        no_broadcast == partial_broadcast == full_broadcast
        and len(no_broadcast) == len(odd_rows()) + 1
    )


def test_scores_match_bitwise_reference_model(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BATCH_GRAMS", 64)
    train_texts = [prose(n, 150) for n in range(8)]
    model = scoring.train_model(frame(spark, enumerate(train_texts)), shard_grams=2000)
    reference_model = ReferenceModel(train_texts, model.shards, batch_grams=64)
    assert model.shards > 1 and model.mixer.weights == pytest.approx(
        reference_model.weights, abs=1e-3
    )

    edited_text = "".join(prose(51, 30).replace("ko", "ko"[: n % 3]) for n in range(6))
    documents = [
        None,
        "😀\x00",
        train_texts[0],
        prose(50, 100),
        prose(51, 20) * 5,
        edited_text,
        "a" * 200 + "b" + "a" * 50,
    ]
    for row in scoring.score(
        frame(spark, enumerate(documents)), model, head_grams=300
    ).collect():
        expected_bits = reference_model.bits(documents[row.doc_id])
        assert row.score == pytest.approx(-expected_bits * math.log10(2), rel=1e-3)
        assert row.bits_per_byte == pytest.approx(
            expected_bits / len(model_bytes(documents[row.doc_id])), rel=1e-3
        )


def test_model_adapts_within_document_and_resets_between_documents(spark, model):
    text = prose(1000, 200) + " "
    docs_df = frame(
        spark, [(1, text), (2, text * 20), (3, text), (4, text)], partitions=1
    )
    single_bits, repeated_bits, *subsequent_bits = (
        row.bits for row in scoring.score(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        subsequent_bits == [single_bits, single_bits]
        and single_bits < repeated_bits < 1.1 * single_bits
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = frame(spark, [(1, prose(1, 300)), (2, "unseen 😀 text")])
    path = str(tmp_path / "model [1]")
    scoring.save_model(model, path)
    assert sort_rows(
        scoring.score(docs_df, scoring.load_model(spark, path))
    ) == sort_rows(scoring.score(docs_df, model))


def test_model_size_grows_with_corpus_size(spark, model):
    small_model = scoring.train_model(
        frame(spark, [(n, prose(n, 300)) for n in range(3)]), shard_grams=2000
    )
    assert (
        small_model.grams.count() < model.grams.count() / 2
        and small_model.shards < model.shards
    )


@pytest.mark.parametrize(
    "limit, expected", [(0, []), (3, [2**50, 2**40]), (4, [2**50, 2**40, 2**30, 2**30])]
)
def test_select_most_frequent_respects_limit_with_large_counts(spark, limit, expected):
    counts_df = spark.createDataFrame(
        [(2**50,), (2**40,), (2**30,), (2**30,), (1,)], "count long"
    )
    assert (
        sorted(
            (count for (count,) in select_most_frequent(counts_df, limit).collect()),
            reverse=True,
        )
        == expected
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, large_sample_dir):
    scored_df = scoring.score_corpus(
        read_table(spark, large_sample_dir, "documents"), F.expr("doc_id % 7 = 0")
    )
    mixing_score, unigram_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert mixing_score > unigram_score


def test_held_out_prose_compresses_far_better_than_noise(spark, model):
    text = prose(1000, 400)
    reformatted_text = "  " + text.replace("b", "B").replace(" ", "\t\n")
    docs_df = frame(
        spark, [(1, text), (2, text[::-1]), (3, reformatted_text), (4, None)]
    )
    scores = {row.doc_id: row for row in scoring.score(docs_df, model).collect()}
    counts = Counter(text.encode())
    byte_entropy = (
        -sum(n * math.log2(n / counts.total()) for n in counts.values())
        / counts.total()
    )
    assert (
        scores[1].bits_per_byte < byte_entropy / 2
        and scores[2].bits_per_byte > 2 * scores[1].bits_per_byte
    )
    assert scores[3].score == scores[1].score and scores[4].model_bytes == 1


def test_model_is_independent_of_held_out_texts_and_partitioning(spark):
    rows = [(n, prose(n, 80)) for n in range(30)]
    first_df, second_df = (
        scoring.score_corpus(
            frame(spark, [*rows, (99, held_out_text)], n_partitions),
            F.col("doc_id") == 99,
            999,
        ).filter("doc_id < 99")
        for held_out_text, n_partitions in ((prose(0, 80), 1), ("other words", 5))
    )
    assert_same_rows(first_df, second_df)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = scoring.score_corpus(frame(spark, [(1, "two words")]), F.lit(True))
    assert sort_rows(
        scored_df.select("n_known", "base_score", F.round("bits_per_byte", 4))
    ) == [(0, 0.0, 8.0)]
