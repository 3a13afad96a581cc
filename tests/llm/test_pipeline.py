"""Test the pipeline on known bad documents, and every report on edge-case and empty tables. The credential is fake."""

import hashlib
import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import pieces, queries, simhash
from viewtally.llm.documents import (
    select_keyed_rows,
    split_by_key_bitmap,
    read_tokenizer_file,
)

ITEM = prose(500, 35)
SECRET = 'token = "madeupvalue1"'
REPORTS = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
    if function not in (queries.benchmark_search, queries.conversation_repairs)
]


def write_corpus_dir(spark, path, rows) -> str:
    frame(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = [(903, 0), (905, 1), (905, None), (None, 1), (906, 1)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus_dir(spark, tmp_path_factory.mktemp("odd"), odd_rows())


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus_dir(spark, tmp_path_factory.mktemp("empty"), [])


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, prose(600 + n, 120)) for n in range(10)]
    dirty_rows = [
        (20, "buy now " * 40),
        (21, clean_rows[3][1].replace(" ", "  ")),
        (22, f"{prose(700, 50)} {ITEM} {prose(701, 50)}"),
        (23, f"{prose(702, 50)} {SECRET} end"),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, clean_rows + dirty_rows)
    )
    decoded_df = pieces.decode(
        encoded_df, read_tokenizer_file(spark, queries.PIECE_MODEL_FILE)
    )
    assert sort_rows(decoded_df) == sort_rows(
        [*clean_rows, (23, f'{prose(702, 50)} [SECRET]" end')]
    )


@pytest.fixture(scope="module")
def outcomes(spark, odd_corpus, empty_corpus):
    """Run the stages and reports concurrently on the edge-case and empty corpora, yielding (dtypes, rows) futures."""

    def run_and_collect(function, corpus_dir):
        input_dfs = (
            []
            if function in REPORTS
            else [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
        )
        result_df = function(spark, *input_dfs, corpus_dir)
        return result_df.dtypes, result_df.collect()

    functions = [*dict(corpus_pipeline.STAGES).values(), *REPORTS]
    corpus_dirs = (odd_corpus, empty_corpus)
    with ThreadPoolExecutor(4) as pool:
        yield {
            function: [
                pool.submit(run_and_collect, function, corpus_dir)
                for corpus_dir in corpus_dirs
            ]
            for function in functions
        }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(
    spark, outcomes, odd_corpus, name
):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    (dtypes, rows), empty_result = (
        future.result() for future in outcomes[dict(corpus_pipeline.STAGES)[name]]
    )
    assert empty_result == (dtypes, [])
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row.round_trip for row in rows] == [True] * len(odd_rows())
    else:
        assert (
            dtypes == docs_df.dtypes
            and set(sort_rows(rows)) <= set(sort_rows(docs_df))
            and 906 in [row.doc_id for row in rows]
        )


@pytest.mark.parametrize("report", REPORTS)
def test_each_report_returns_one_row_per_input_row(outcomes, report):
    (dtypes, rows), empty_result = (future.result() for future in outcomes[report])
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in odd_rows()
    ) and empty_result == (dtypes, [])


def test_multi_megabyte_text_is_not_truncated(spark, tmp_path):
    body = prose(800, 620_000)
    passage = prose(801, 60)
    text = f"{body}<{passage}> {ITEM} {SECRET} jo@example.org"
    # The language model holds out the first document and trains on the second.
    corpus_dir = write_corpus_dir(spark, tmp_path, [(1, passage), (2, text)])
    n_words = len(text.split())
    all_bytes_scored = f"round(-score / log10(2) / bits_per_byte) = {len(b' '.join(text.encode().split())) + 2}"
    predicates = {
        queries.suffix_array_dedup: f"n_removed = {len(passage.encode())}",
        queries.extendible_hash_shards: f"text_sha256 = '{hashlib.sha256(text.encode()).hexdigest()}'",
        queries.boosted_pii_spans: f"spans = 'email:{len(text) - 14}:{len(text)}'",
        queries.linked_secret_spans: f"spans = 'assign:{text.index(SECRET)}:{len(text) - 16}'",
        queries.orc_token_files: f"n_tokens > {2 * n_words}",
        queries.simhash_components: f"fingerprint = '{simhash.fingerprint(text.encode()) % 2**64:016x}'",
        queries.sentencepiece_ids: "round_trip AND n_chunks > 200",
        queries.host_quality_rules: f"n_words = {n_words}",
        queries.benchmark_contamination: "contaminated",
        queries.context_mixing_scores: (
            f"n_tokens = {n_words + 1} AND bits_per_byte BETWEEN 1 AND 3 AND {all_bytes_scored}"
        ),
        queries.line_field_quality: f"n_lines = {len(text.splitlines())}",
        queries.benchmark_search: "score > 0",
    }
    assert len(text) > 4_000_000 and predicates.keys() >= set(REPORTS)

    def evaluate_predicate(report):
        rows = (
            report(spark, corpus_dir).selectExpr("doc_id", predicates[report]).collect()
        )
        return [passed for doc_id, passed in rows if doc_id == 2]

    with ThreadPoolExecutor(6) as pool:
        assert dict(
            zip(predicates, pool.map(evaluate_predicate, predicates))
        ) == dict.fromkeys(predicates, [True])


def test_bitmap_prefilter_has_few_false_positives(spark):
    keyed_df = select_keyed_rows(frame(spark, [(n, "text") for n in range(20_000)]))
    unmatched_df, candidates_df = split_by_key_bitmap(
        keyed_df, keyed_df.filter("doc_key < 2000")
    )
    assert (
        unmatched_df.filter("doc_key < 2000").isEmpty()
        and 20_000 - unmatched_df.count() == candidates_df.count() < 2010
    )


def test_operator_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    pieces.encode(
        frame(session, [(1, "text")]),
        read_tokenizer_file(session, queries.PIECE_MODEL_FILE),
    ).collect()
    assert session.conf.getAll == original_conf


def test_digests_of_known_documents(spark, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = write_corpus_dir(
        spark, tmp_path, [(1, None), (2, f"é 10.0.0.1 a@b.test {SECRET}")]
    )
    pii_spans = "email:11:19,ip:2:10"
    secret_spans = "assign:20:41"
    empty_span_fields = sha256_hex(""), ""
    assert sort_rows(queries.boosted_pii_spans(spark, corpus_dir)) == [
        (1, 0, 0, 0, 0, *empty_span_fields),
        (2, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans),
    ]
    assert sort_rows(queries.linked_secret_spans(spark, corpus_dir)) == [
        (1, 0, 0, 0, *empty_span_fields),
        (2, 1, 0, 0, sha256_hex(secret_spans), secret_spans),
    ]
    duplicate_corpus_dir = write_corpus_dir(
        spark, tmp_path / "twice", [(1, f"<{ITEM}|{ITEM}>"), (2, None)]
    )
    n_removed = 2 * len(ITEM.encode())
    expected_dedup_rows = [
        (1, n_removed + 3, n_removed, 2, sha256_hex("<|>")),
        (2, 0, 0, 0, sha256_hex("")),
    ]
    assert (
        sort_rows(queries.suffix_array_dedup(spark, duplicate_corpus_dir))
        == expected_dedup_rows
    )
    assert sort_rows(queries.orc_token_files(spark, corpus_dir))[0] == (
        1,
        0,
        1,
        zlib.crc32(bytes(4)),
    )
    assert sort_rows(queries.simhash_components(spark, corpus_dir))[0] == (
        1,
        "0" * 16,
        1,
    )
