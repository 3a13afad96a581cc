"""Document quality classifier that labels each line good or bad and aggregates the lines weighted by byte length.

The model has a few dozen parameters. It is trained on a bounded sample whose features are computed on
the executors, and applied to all texts in a single scan without a shuffle. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    map_slices,
    map_texts,
    select_texts,
)
from viewtally.llm.line_features import FEATURES, LineFeatures, extract_line_features
from viewtally.llm.line_field import LineCRF, line_length_fractions, fit_crf
from viewtally.models.files import load_json, save_json
from viewtally.workspace import ScratchSpace

MAX_DOCUMENTS = 10_000
MAX_LINES = 150_000


def _compute_line_feature_arrays(column: pa.Array) -> list:
    lines, _ = extract_line_features(column)
    return [
        list_array(lines.sizes, lines.offsets),
        list_array(lines.features.ravel(), lines.offsets * len(FEATURES)),
    ]


def _limit_to_line_budget(
    features_df: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Select documents in ``turn`` order within the line budget. Those that do not fit are skipped, not truncated."""
    selected_keys, remaining_lines = [], max_lines
    for sort_key, n_lines in (
        features_df.select("turn", F.size("sizes")).orderBy("turn").take(max_documents)
    ):
        if n_lines <= remaining_lines:
            selected_keys.append(sort_key)
            remaining_lines -= n_lines
    keys_df = features_df.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.int64())})
    )
    return features_df.join(F.broadcast(keys_df), "turn", "semi")


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> tuple[LineFeatures, np.ndarray]:
    """Return line features and labels for a deterministic, hash-based sample of whole documents within the limits."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double")
    ).filter("quality IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    valid_labels = valid_labels.join(
        select_texts(docs).select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_docs = select_keyed_texts(docs).join(
        F.broadcast(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)),
        "doc_id",
    )
    sampled_docs = sampled_docs.select(
        F.xxhash64(*DOC_KEY_COLUMNS).alias("turn"), "label", "text"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        features_df = map_texts(
            sampled_docs,
            _compute_line_feature_arrays,
            "sizes array<long>, features array<float>",
        ).dropDuplicates(["turn"])
        sample = (
            _limit_to_line_budget(scratch.save(features_df), max_documents, max_lines)
            .toArrow()
            .sort_by("turn")
        )
    sizes, features = (sample[name].combine_chunks() for name in ("sizes", "features"))
    features = features.flatten().to_numpy().reshape(-1, len(FEATURES))
    lines = LineFeatures(
        lengths_to_offsets(sizes.value_lengths().to_numpy()),
        sizes.flatten().to_numpy(),
        features,
    )
    return lines, sample["label"].to_numpy()


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> LineCRF:
    """Train on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1), using at most ``max_documents`` and ``max_lines``.

    Invalid and null labels, and labels with no matching document, are ignored. Multiple labels for an id
    are averaged, and duplicate documents count once. With no labels, every line gets a probability of 0.5.
    """
    if min(max_documents, max_lines) < 1:
        raise ValueError("max_documents and max_lines must be positive")
    return fit_crf(*sample_training_data(docs, labels, max_documents, max_lines))


def label_lines(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return one row per non-blank line with its ``line`` number, ``probability`` of being good, and ``is_good``.

    Lines are split on line feeds, and a probability of 0.5 counts as good. Null, empty and blank texts produce
    no rows. Duplicate input rows are not deduplicated. Each text is a single CRF sequence, regardless of length.
    """

    def label_batch(batch: pa.RecordBatch) -> list:
        lines, line_numbers = extract_line_features(batch["text"])
        good_probs = model.marginals(lines)
        return [
            batch["doc_id"].take(offsets_to_segment_ids(lines.offsets)),
            line_numbers,
            good_probs,
            good_probs >= 0.5,
        ]

    return map_slices(
        select_texts(docs),
        label_batch,
        "doc_id long, line long, probability double, is_good boolean",
    )


def score(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return ``n_lines``, ``n_good_lines``, ``good_share`` and a ``score`` from 0 to 1 for each input row.

    ``good_share`` is the length-weighted mean of the line marginals, and ``score`` is the probability of
    a good label given that share. Null, empty and blank texts have no lines and a share of 0. Identical
    texts get identical scores. Each text is a single CRF sequence, using memory linear in its length.
    """

    def score_texts(column: pa.Array) -> list:
        lines, _ = extract_line_features(column)
        good_probs = model.marginals(lines)
        good_shares = segment_sums(
            good_probs * line_length_fractions(lines), lines.offsets, np.float64
        ).clip(0, 1)
        return [
            np.diff(lines.offsets),
            segment_sums(good_probs >= 0.5, lines.offsets),
            good_shares,
            model.quality(good_shares),
        ]

    return map_texts(
        select_texts(docs),
        score_texts,
        "n_lines long, n_good_lines long, good_share double, score double",
    )


def save_model(spark: SparkSession, model: LineCRF, path: str) -> None:
    save_json(
        spark,
        path,
        "line_field",
        {name: values.tolist() for name, values in asdict(model).items()},
    )


def load_model(spark: SparkSession, path: str) -> LineCRF:
    return LineCRF(
        **{
            name: np.array(values)
            for name, values in load_json(spark, path, "line_field").items()
        }
    )
