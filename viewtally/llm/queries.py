"""Queries that run each operator with production settings on its input table in a data directory.

The reports replace large outputs with digests, so that runs are easy to compare. They are
standalone jobs, so they call ``configure_arrow_batch_size`` themselves.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import (
    classifier,
    contamination,
    conversations,
    credentials,
    pieces,
    pii,
    quality,
    repeats,
    scoring,
    search,
    shards,
    simhash,
    token_files,
)
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    make_record_batch,
    select_keyed_texts,
    configure_arrow_batch_size,
    read_tokenizer_file,
)
from viewtally.llm.pii_spans import BASE_KINDS
from viewtally.sources.tables import read_table
from viewtally.workspace import create_output_folder, self_contained

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

QUALITY_THRESHOLD = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def _summarize_spans(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Return per-kind counts and a digest of the strict ``spans``, plus all spans formatted as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return F.coalesce(
            F.array_size(F.filter(base_spans, lambda span: span.kind == kind)), F.lit(0)
        ).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    counts = (count_spans(kind).alias(f"n_{kind}") for kind in kinds)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return found.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of a repeated 200-byte substring, and report what remains of each document."""
    deduplicated_df = repeats.remove_repeated_spans(
        _documents(spark, data_dir), min_bytes=200, keep_first=False
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extendible_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, then read them back and report each document."""
    path = create_output_folder(spark, "shards")
    shards.write_shards(_documents(spark, data_dir), path)
    text = F.coalesce("row.text", F.lit(""))
    return shards.read_shards(spark, path).select(
        "row.doc_id",
        "shard",
        F.expr("substr(bin(shard), 2) AS prefix"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("text_sha256"),
    )


def boosted_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    return _summarize_spans(
        pii.find_pii(_documents(spark, data_dir), pii.build_default_model()), BASE_KINDS
    )


def linked_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked credential parts in each document."""
    docs = _documents(spark, data_dir)
    span = F.struct("start", "rank", "kind", "end", (~F.col("weak")).alias("is_base"))
    spans_df = (
        credentials.find_secrets(docs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return _summarize_spans(
        select_keyed_texts(docs)
        .drop("text")
        .join(spans_df, list(DOC_KEY_COLUMNS), "left"),
        credentials.BASE_KINDS,
    )


def orc_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids as ORC files, then read them back and report each document's offset and checksum."""
    path = create_output_folder(spark, "tokens")
    schema_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    tokenizer = read_tokenizer_file(spark, BYTE_TOKENIZER_FILE, tokenizer_dir)
    schema = arrow_schema(schema_ddl)
    token_files.write_token_files(_documents(spark, data_dir), path, tokenizer)

    def compute_checksums(batches):
        for batch in batches:
            checksums = [
                zlib.crc32(np.asarray(ids.values, "<u4")) for ids in batch["ids"]
            ]
            yield make_record_batch(
                schema, [*batch.drop_columns("ids").columns, checksums]
            )

    return token_files.read_token_files(spark, path).mapInArrow(
        compute_checksums, schema_ddl
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest document id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(
        _documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode back to its text."""
    encoded_df = pieces.encode(
        _documents(spark, data_dir),
        read_tokenizer_file(spark, PIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "n_chunks",
        "round_trip",
        "ids",
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the document-level and host-level rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "host", "host_rate"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes the ``benchmark`` table, with the matching items and their spans."""
    docs = _documents(spark, data_dir)
    matches_df = contamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("item_id", "start", "end", "edits"))
    )
    doc_matches_df = matches_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), F.to_json(sorted_matches).alias("matches")
    )
    report_df = (
        select_keyed_texts(docs)
        .drop("text")
        .join(doc_matches_df, list(DOC_KEY_COLUMNS), "left")
        .fillna({"n_items": 0, "matches": "[]"})
    )
    return report_df.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "matches"
    )


@self_contained
def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's likelihood under models trained on six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored_df = scoring.score_corpus(_documents(spark, data_dir), held_out)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def line_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score from a model trained on four fifths of the ``labels`` table."""
    docs = _documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored_df = classifier.score(
        docs,
        classifier.train(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_lines",
        "n_good_lines",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each item in the ``benchmark`` table."""
    return search.search_top_documents(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), top=10
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors and minimum-cost repair for each conversation in the ``conversations`` table."""
    return conversations.build_repair_report(
        conversations.repair_conversations(read_table(spark, data_dir, "conversations"))
    )
