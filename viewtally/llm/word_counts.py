"""A full-vocabulary unigram model with add-one smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent
words are broadcast, and only the remaining words are joined to the vocabulary. That join is salted
because long or out-of-vocabulary words can still be hot keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    split_words,
    segment_sums,
)
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    map_slices,
    map_texts,
    cache_per_worker,
)
from viewtally.operators.skew import salted_join
from viewtally.workspace import ScratchSpace

MAX_HEAD_WORDS = 1 << 19

_MAX_HEAD_WORD_BYTES = 32
_SLICE_BYTES = 1 << 22


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, returning the flattened words and each text's offsets into them."""
    return split_words(binary_array(*flatten_to_bytes(pc.ascii_lower(texts))))


def _count_batch_words(part: pa.RecordBatch) -> list:
    word_counts = pc.value_counts(tokenize_lowercase(part["text"])[0])
    # Words are never empty, so the empty string serves as the end-of-text token.
    words = pa.concat_arrays(
        [word_counts.field("values"), pa.array([b""], pa.large_binary())]
    )
    return [words, np.append(word_counts.field("counts").to_numpy(), part.num_rows)]


def count_words(training: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the ``text`` column. The empty word is the end-of-text token."""
    partial_counts = map_slices(
        training.select("text"),
        _count_batch_words,
        "word binary, count long",
        size=_SLICE_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` rows with the highest ``count``, without sorting.

    Counts are grouped into log-scale buckets about 4% wide, and each bucket is kept or dropped as a whole.
    """
    bucket = F.floor(16 * F.log2("count"))
    histogram = counts.groupBy(bucket.alias("level")).count().toArrow().sort_by("level")
    rows_at_or_above = np.cumsum(histogram["count"].to_numpy()[::-1])[::-1]
    excluded_buckets = histogram["level"].to_numpy()[rows_at_or_above > limit]
    return counts.filter(bucket > int(excluded_buckets.max(initial=-1)))


def compute_unigram_scores(
    rows: DataFrame,
    vocabulary: DataFrame,
    scratch: ScratchSpace,
    max_head_words: int = MAX_HEAD_WORDS,
) -> DataFrame:
    """Replace ``text`` in keyed rows with ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``base_score``."""
    totals = vocabulary.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.length("word") == 0, F.col("count"))),
    )
    train_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals.first())
    head_vocab = select_most_frequent(
        vocabulary.filter(F.length("word").between(1, _MAX_HEAD_WORD_BYTES)),
        max_head_words,
    ).toArrow()
    log_counts = np.append(np.log10(head_vocab["count"].to_numpy() + 1.0), 0.0)
    get_head_vocab = cache_per_worker(
        rows.sparkSession,
        lambda *arrays: arrays,
        head_vocab["word"].cast(pa.large_binary()),
        log_counts,
    )

    def score_head_words(texts: pa.Array) -> list:
        head_words, log_counts = get_head_vocab()
        words, offsets = tokenize_lowercase(texts)
        head_indices = pc.index_in(words, head_words).fill_null(-1).to_numpy()
        n_rare = segment_sums(head_indices < 0, offsets)
        rare_words = list_array(
            words.filter(head_indices < 0), lengths_to_offsets(n_rare)
        )
        log_count_sum = segment_sums(
            log_counts[head_indices], offsets, np.float64
        ) + math.log10(n_end_tokens + 1)
        return [
            np.diff(offsets) + 1,
            np.diff(offsets) - n_rare + (n_end_tokens > 0),
            log_count_sum,
            rare_words,
        ]

    score_schema = "n_tokens long, known long, gain double, rare array<binary>"
    head_scores = scratch.save(
        map_texts(rows, score_head_words, score_schema, _SLICE_BYTES)
    )
    # Duplicate rows of a document contribute the same words, so divide its sums by the number of copies.
    rare_words = salted_join(
        head_scores.select(*DOC_KEY_COLUMNS, F.explode("rare").alias("word")),
        vocabulary,
        ["word"],
        DOC_KEY_COLUMNS,
    )
    rare_scores = rare_words.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more"),
    )
    rare_scores = rare_scores.join(
        head_scores.groupBy(*DOC_KEY_COLUMNS).agg(F.count("*").alias("copies")),
        list(DOC_KEY_COLUMNS),
    )
    log_count_sum = F.col("gain") + F.coalesce(
        F.col("more") / F.col("copies"), F.lit(0)
    )
    return head_scores.join(rare_scores, list(DOC_KEY_COLUMNS), "left").select(
        *rows.drop("text").columns,
        "n_tokens",
        F.expr("known + coalesce(rare_known div copies, 0) AS n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
