"""Test chunked encoding against whole-text SentencePiece encoding, and the encode/decode round trip."""

import itertools
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import pieces
from viewtally.llm.documents import read_tokenizer_file
from viewtally.llm.piece_lattice import PieceLattice
from viewtally.llm.piece_model import PieceModel
from viewtally.llm.queries import PIECE_MODEL_FILE

# Appending this trainer_spec message to a model file turns it into a unigram model with the same scores.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"

EDGE_CASE_DOCS = [
    (1, "a" * 333),
    (2, " " * 200 + "x" + " " * 77),
    (3, "internationalization" * 12 + "=" * 150 + "-" * 99),
    (4, "日本語のテキスト😀\x00\n\t" * 20),
    (5, prose(11, 150).replace(" ", "")),
    (6, "<s> </s> <unk> <0x41> " * 5),
    (7, "x" * 31),
]


@pytest.fixture(scope="module")
def model(spark):
    return read_tokenizer_file(spark, PIECE_MODEL_FILE)


@pytest.mark.parametrize("chunk_chars", [16, 37, pieces.CHUNK_CHARS])
def test_chunked_encoding_matches_whole_text_encoding(spark, model, chunk_chars):
    rows = [
        row
        for row in (*odd_rows(), *EDGE_CASE_DOCS)
        if len(row[1] or "") < 400 * chunk_chars
    ]
    processor = SentencePieceProcessor(model_proto=model)
    encoded_df = pieces.encode(frame(spark, rows), model, chunk_chars).cache()
    expected = [(row[0], processor.encode(row[1] or ""), True) for row in rows]
    assert sort_rows(encoded_df.select("doc_id", "ids", "round_trip")) == sort_rows(
        expected
    )
    assert not encoded_df.filter("n_chunks > 10").isEmpty()
    assert sort_rows(pieces.decode(encoded_df, model)) == sort_rows(
        (row[0], row[1] or "") for row in rows
    )
    encoded_df.unpersist()


def test_lattice_matches_sentencepiece_without_calling_its_encoder(model, monkeypatch):
    rng = random.Random(3)
    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = [
        processor.id_to_piece(n).replace("▁", " ")
        for n in range(259, processor.get_piece_size())
    ]
    edge_case_fragments = [*" \n\x00-=*.aé日😀\U0010ffff", " " * 7, "-" * 9, "<s>"]
    texts = [
        "",
        *vocabulary,
        *(prose(n, 30) for n in range(300)),
        *(char * n for char in " -=*a" for n in range(70)),
    ]
    for fragments in (vocabulary, vocabulary[:900], edge_case_fragments):
        texts += [
            "".join(rng.choices(fragments, k=rng.randint(2, 9))) for _ in range(15_000)
        ]
    expected = processor.encode(texts)
    for name in dir(SentencePieceProcessor):
        if "encode" in name.lower():
            monkeypatch.delattr(SentencePieceProcessor, name)
    lattice = PieceLattice(model)
    assert lattice.encode_closed(lattice.model.normalize(texts)).to_pylist() == expected


def test_large_texts_without_sync_points_encode_within_time_limit(spark, model):
    rows = [
        (1, " " * 1_000_003),
        (2, "-" * 200_001 + "=" * 50_000),
        (3, prose(1, 30_000) * 15),
    ]
    start_time = time.monotonic()
    encoded = (
        pieces.encode(frame(spark, rows), model)
        .select("doc_id", "ids")
        .toArrow()
        .sort_by("doc_id")
    )
    assert time.monotonic() - start_time < 120
    assert encoded["ids"].to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode([text for _, text in rows])


def test_rejects_model_with_user_defined_piece(model):
    # Append an extra piece "<x>" of type USER_DEFINED.
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(model + b"\x0a\x07\x0a\x03<x>\x18\x04")


def test_unigram_model_finds_highest_scoring_segmentation(spark, model):
    processor = SentencePieceProcessor(model_proto=model + UNIGRAM_MODEL_TYPE_PROTO)
    texts = {1: prose(12, 80), 2: "internationalization" * 9, 3: "a" * 100}
    for doc_id, _, ids, round_trip in pieces.encode(
        frame(spark, texts.items()), model + UNIGRAM_MODEL_TYPE_PROTO, 16
    ).collect():
        best_score = sum(map(processor.get_score, processor.encode(texts[doc_id])))
        assert round_trip and sum(map(processor.get_score, ids)) == best_score


def test_decodes_edge_case_ids_and_flags_lossy_round_trip(spark, model):
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [1, None, 3 + 0xFF, 2])], "doc_id long, ids array<int>"
    )
    assert sort_rows(pieces.decode(ids_df, model)) == [(1, ""), (2, ""), (3, "�")]
    assert not pieces.encode(frame(spark, [(1, "a▁b")]), model).first().round_trip


def test_boundary_states_form_optimal_path_when_scores_tie():
    rng = random.Random(4)
    for n_matrices in range(1, 8):
        state_counts = [rng.randint(1, 3) for _ in range(n_matrices + 1)]
        matrices = [
            np.array([rng.choices([0, 1], k=b) for _ in range(a)])
            for a, b in itertools.pairwise(state_counts)
        ]

        def score_path(states):
            return sum(
                matrix[transition]
                for matrix, transition in zip(
                    matrices, itertools.pairwise(states), strict=True
                )
            )

        assert score_path(pieces.resolve_boundary_states(matrices)) == max(
            map(score_path, itertools.product(*map(range, state_counts)))
        )
