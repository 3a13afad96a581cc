"""Corpus preprocessing: quality filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage and is written to
Parquet, so losing an executor recomputes at most part of one stage. All stages but the last preserve the
input columns. The operators in ``viewtally.llm`` define how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm import contamination, credentials, pieces, quality, simhash
from viewtally.llm.documents import configure_arrow_batch_size, read_tokenizer_file
from viewtally.llm.queries import PIECE_MODEL_FILE
from viewtally.sources.tables import read_table
from viewtally.workspace import ScratchSpace, materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Texts are evaluated in full regardless of length. Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each cluster of similar fingerprints.

    Every shingle contributes to the fingerprint, even in long texts. Null and empty texts form one
    cluster, as do duplicate rows.
    """
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in ``sf_dir``, searching each text in full.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, scanning each text in full. No rows are dropped and null texts stay null."""
    return credentials.redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids using the SentencePiece model in ``TOKENIZER_DIR``.

    Null and empty texts produce no tokens. Long texts are encoded in chunks, with the same result as
    encoding them in one pass.
    """
    configure_arrow_batch_size(spark)
    return pieces.encode(docs, read_tokenizer_file(spark, PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
