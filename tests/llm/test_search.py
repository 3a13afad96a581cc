"""Test BM25 search against brute-force scoring and the reference SQL query."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import queries, search
from viewtally.llm.search import Bm25Params, ShardLayout
from viewtally.llm.term_masks import IndexShard
from viewtally.sql import get_expected_sql

ITEM_SCHEMA = "item_id long, text string, rank string"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, items, top_k, k1=8, b=75):
    term_freqs = [Counter(extract_terms(row[1])) for row in rows]
    n_docs = sum(map(bool, term_freqs))
    total_terms = sum(tf.total() for tf in term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    length_norms = [
        100 - b + b * tf.total() * n_docs // total_terms for tf in term_freqs
    ]
    for item_id, text in set(items):
        term_idfs = [
            (t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1))))
            for t in extract_terms(text)
        ]
        scores = [
            (
                sum(
                    idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
                    for term, idf in term_idfs
                    if term in tf
                ),
                row[0],
            )
            for row, tf, norm in zip(rows, term_freqs, length_norms)
        ]
        ranked_hits = sorted(
            (hit for hit in scores if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1]),
        )
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked_hits[:top_k], 1)
        )


def make_items_df(spark, items):
    return spark.createDataFrame([(*item, "extra") for item in items], ITEM_SCHEMA)


@pytest.mark.parametrize(
    "top, bm25, layout",
    [
        (10, Bm25Params(), ShardLayout()),
        (
            3,
            Bm25Params(12, 100),
            ShardLayout(shard_documents=16, block_terms=200, broadcast_bytes=0),
        ),
    ],
)
def test_rankings_match_brute_force_bm25(spark, top, bm25, layout):
    duplicate_rows = [(2000 - n, "tied Copy, tied") for n in range(40)]
    rows = [
        *odd_rows(),
        *duplicate_rows,
        (None, "tied Copy, tied"),
        *((n, prose(n, n % 70)) for n in range(300)),
    ]
    items = [(n, prose(n, 1 + 9 * n)) for n in range(12)]
    items += [
        (20, "TIED copy"),
        (20, "TIED copy"),
        (20, "one-two"),
        (None, "日本語 É é"),
    ]
    items += [(21, None), (22, ""), (23, "?!"), (24, "absent"), (25, prose(6, 1500))]
    hits_df = search.search_top_documents(
        frame(spark, rows), make_items_df(spark, items), top, bm25, layout
    )
    assert sort_rows(hits_df) == sort_rows(
        brute_force_bm25(rows, items, top, bm25.k1_tenths, bm25.b_percent)
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, rows, items):
    hits_df = search.search_top_documents(
        frame(spark, rows), make_items_df(spark, items)
    )
    assert hits_df.isEmpty()
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_term_in_every_document_scores_zero(spark):
    rows = [(n, "all" if n else "all rare") for n in range(600)]
    items = [(1, "all"), (2, "all rare")]
    hits_df = search.search_top_documents(
        frame(spark, rows), make_items_df(spark, items)
    )
    assert sort_rows(hits_df.drop("score")) == [(2, 1, 0)]


def test_documents_are_grouped_by_term_mask_and_most_are_pruned(monkeypatch):
    rng = np.random.default_rng(1)
    term_doc_matrix = rng.random((90, 5003)) < 0.5 / np.arange(1, 91)[:, None]
    impacts = term_doc_matrix * rng.integers(80, 100, term_doc_matrix.shape)
    terms = np.arange(90)
    weights = np.arange(1, 91)
    shard = IndexShard(
        np.arange(5003),
        term_doc_matrix.sum(axis=1),
        np.nonzero(term_doc_matrix)[1],
        impacts[term_doc_matrix],
    )

    groups, upper_bounds = shard.groups(terms, weights)
    masks = [column.tobytes() for column in term_doc_matrix.T]
    assert len(set(zip(groups, masks))) == len(set(masks)) == len(upper_bounds)
    assert (
        upper_bounds[groups] == (weights * impacts.max(axis=1)) @ term_doc_matrix
    ).all()

    scored_docs, original_scores_fn = [], shard.scores
    monkeypatch.setattr(
        shard,
        "scores",
        lambda *args: scored_docs.extend(args[-1]) or original_scores_fn(*args),
    )
    assert (
        shard.best(terms, weights, 10)[0].tolist()
        == np.argsort(-weights @ impacts, kind="stable")[:10].tolist()
    )
    assert len(scored_docs) < 100


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(str(Path(sample_dir) / f"{table}.parquet")).create_view(
                table
            )
        expected = conn.execute(get_expected_sql(queries.benchmark_search)).fetchall()
    assert expected and sort_rows(
        queries.benchmark_search(spark, sample_dir)
    ) == sort_rows(expected)
