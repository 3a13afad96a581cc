"""Score documents by how well a context-mixing model of the corpus compresses them.

Each text is normalized to its lowercased words, each followed by a space, plus an end marker.
The prediction for a byte depends only on the n-gram ending at that byte, so Spark first counts
the n-grams of all training texts. That table grows with the corpus and is never collected.

The table is sharded by the last three bytes of the context. Each shard therefore has all the counts
for its contexts of three or more bytes, which its task loads into a hash table sized to the shard.
Only the counts of shorter contexts are broadcast. Online learners train on the shards in parallel
and are then averaged.

For scoring, the code lengths of the most frequent n-grams (the head) are broadcast, and the rest
are shuffled to their shards. Both paths give the same length. A final adaptive stage is reset for
each document, so a document's score does not depend on which other documents are scored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.llm.arrays import (
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    slices,
    segment_sums,
)
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    SLICE_BYTES,
    arrow_schema,
    make_record_batch,
    select_keyed_texts,
    map_texts,
    cache_per_worker,
    select_texts,
)
from viewtally.llm.mixing import (
    EVIDENCE_SIZES,
    LONG_ORDERS,
    MODEL_ORDER,
    SHORT_ORDERS,
    UNITS_PER_BIT,
    CodeLengthTable,
    OnlineLearner,
    Mixer,
    ContextPredictors,
    count_bits,
)
from viewtally.llm.recall import predict_bytes
from viewtally.llm.word_counts import (
    MAX_HEAD_WORDS,
    count_words,
    select_most_frequent,
    compute_unigram_scores,
)
from viewtally.models.files import load_json, save_json
from viewtally.operators.skew import salted_join
from viewtally.workspace import ScratchSpace, materialize

SHARD_GRAMS = 100_000

# Maximum number of code lengths to broadcast, at 12 bytes each.
MAX_HEAD_NGRAMS = 1 << 21

_END_BYTE = 0x0A
_SLICE_BYTES = 1 << 22
_SLOTS_PER_GRAM = 16

# Roughly the number of possible three-byte sequences in lowercased UTF-8.
_SHORT_CONTEXT_SLOTS = 1 << 22


@dataclass(frozen=True)
class NgramModel:
    """A table with the ``count`` of every training ``gram``, and the parameters learned from it."""

    grams: DataFrame
    shards: int
    short_counts: np.ndarray
    mixer: Mixer


def _to_model_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts and return the model's input bytes with the offset of each text."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    data = np.insert(
        np.where((data >= 0x09) & (data <= 0x0D), np.uint8(0x20), data),
        offsets[1:],
        0x20,
    )
    keep_mask = data != 0x20
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = lengths_to_offsets(
        segment_sums(keep_mask, offsets + np.arange(len(offsets)))
    )
    return np.insert(data[keep_mask], offsets[1:], _END_BYTE), offsets + np.arange(
        len(offsets)
    )


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the packed n-gram ending at each byte, zero-padded at the start of each text."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    grams = np.ndarray(len(data), ">i8", padded, strides=1) & (
        (1 << 8 * (MODEL_ORDER + 1)) - 1
    )
    for position in range(MODEL_ORDER):
        grams[(offsets[:-1] + position)[np.diff(offsets) > position]] &= (
            1 << 8 * (position + 1)
        ) - 1
    return grams


def _added(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(sorted n-grams, counts)`` pairs, summing the counts of each n-gram."""
    grams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(grams, kind="stable")
    group_starts = np.flatnonzero(np.diff(grams[order], prepend=-1))
    return grams[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def count_ngrams(training: DataFrame, max_buffered_grams: int = 1 << 20) -> DataFrame:
    """Count each ``gram`` in the ``text`` column. A task flushes its buffer when it exceeds ``max_buffered_grams``."""
    schema_ddl = "gram long, count long"
    schema = arrow_schema(schema_ddl)

    def count_partition(batches):
        buffer = empty = np.empty(0, np.int64), np.empty(0, np.int64)
        for chunk in chain.from_iterable(
            slices(batch, "text", _SLICE_BYTES) for batch in batches
        ):
            grams = np.concatenate(
                [
                    _grams(*_to_model_bytes(rows["text"]))
                    for rows in slices(chunk, "text", SLICE_BYTES)
                ]
            )
            buffer = _added(buffer, np.unique(grams, return_counts=True))
            if len(buffer[0]) > max_buffered_grams:
                yield make_record_batch(schema, buffer)
                buffer = empty
        yield make_record_batch(schema, buffer)

    return (
        training.select("text")
        .mapInArrow(count_partition, schema_ddl)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _last_bytes(packed: Column, count: int) -> Column:
    return packed.bitwiseAND((1 << 8 * count) - 1)


def _shard_id(shards: int) -> Column:
    """Assign n-grams with the same long context to the same shard. A context has at most 256 ** 3 n-grams."""
    return F.pmod(
        F.xxhash64(_last_bytes(F.shiftright("gram", 8), LONG_ORDERS[0])), F.lit(shards)
    )


def _to_count_arrays(gram_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return gram_counts["gram"].to_numpy(), gram_counts["count"].to_numpy()


def _collect_short_context_counts(grams: DataFrame) -> np.ndarray:
    """Return hashed counts for the short contexts. The alphabet bounds their n-grams, so collecting is safe."""
    by_suffix = grams.groupBy(
        _last_bytes(F.col("gram"), SHORT_ORDERS[-1] + 1).alias("gram")
    )
    gram_counts = by_suffix.agg(F.sum("count").alias("count")).toArrow()
    return count_bits(
        *_to_count_arrays(gram_counts),
        SHORT_ORDERS,
        min(_SLOTS_PER_GRAM * len(gram_counts), _SHORT_CONTEXT_SLOTS),
    )


def _predictors(short_counts: np.ndarray, shard: pa.Table) -> ContextPredictors:
    return ContextPredictors(
        short_counts,
        count_bits(*_to_count_arrays(shard), LONG_ORDERS, _SLOTS_PER_GRAM * len(shard)),
    )


def train_model(training: DataFrame, shard_grams: int = SHARD_GRAMS) -> NgramModel:
    """Train a model on all texts in a table, with about ``shard_grams`` distinct n-grams per shard.

    Duplicate rows each count, and long texts are not truncated. With no rows, every bit has probability 0.5.
    """
    if shard_grams < 1:
        raise ValueError("shard_grams must be positive")
    grams = materialize(count_ngrams(select_texts(training)))
    shards = grams.count() // shard_grams + 1
    short_counts = _collect_short_context_counts(grams)
    get_short_counts = cache_per_worker(training.sparkSession, np.asarray, short_counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        learner = OnlineLearner(_predictors(get_short_counts(), shard))
        learner.learn(*_to_count_arrays(shard.sort_by("turn")))
        return pa.table(
            {"place": np.arange(sum(EVIDENCE_SIZES)), "value": learner.evidence()}
        )

    by_shard = grams.withColumns(
        {"shard": _shard_id(shards), "turn": F.xxhash64("gram")}
    ).groupBy("shard")
    totals = (
        by_shard.applyInArrow(train_shard, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    evidence = np.zeros(sum(EVIDENCE_SIZES))
    evidence[totals[0].to_numpy()] = totals[1].to_numpy()
    return NgramModel(grams, shards, short_counts, Mixer.from_evidence(evidence))


def save_model(model: NgramModel, path: str) -> None:
    """Write a model to a new directory. The mixer is written last, so its presence marks a complete save."""
    model.grams.write.parquet(storage.join(path, "grams"))
    mixer_params = {
        "weights": model.mixer.weights.tolist(),
        "refinements": model.mixer.refinements.tolist(),
    }
    save_json(
        model.grams.sparkSession,
        path,
        "mixer",
        {"shards": model.shards, **mixer_params},
    )


def load_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a model written by ``save_model``. It produces the same scores as the original."""
    saved = load_json(spark, path, "mixer")
    grams = spark.read.parquet(storage.literal(storage.join(path, "grams")))
    mixer = Mixer(
        np.array(saved["weights"]), np.array(saved["refinements"], np.float32)
    )
    return NgramModel(
        grams, saved["shards"], _collect_short_context_counts(grams), mixer
    )


def add_code_lengths(
    queries: DataFrame, model: NgramModel, scratch: ScratchSpace
) -> DataFrame:
    """Add the code ``length`` of each row's ``gram``, in units of 1 / ``UNITS_PER_BIT`` bits.

    If the queried n-grams far outnumber the model's, each shard is replicated across several tasks.
    """
    queries, n_queries = scratch.save_counting(queries)
    n_replicas = n_queries // (model.shards * 4 * SHARD_GRAMS) + 1
    mixer = model.mixer
    get_short_counts = cache_per_worker(
        queries.sparkSession, np.asarray, model.short_counts
    )
    query_columns = queries.columns

    def compute_lengths(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        lengths = mixer.lengths(
            _predictors(get_short_counts(), shard), shard_queries["gram"].to_numpy()
        )
        return shard_queries.select(query_columns).append_column(
            "length", pa.array(lengths)
        )

    def group_by_shard(df: DataFrame, replica_id: Column):
        return df.withColumns(
            {"shard": _shard_id(model.shards), "copy": replica_id.alias("copy")}
        ).groupBy("shard", "copy")

    model_groups = group_by_shard(
        model.grams, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    )
    query_groups = group_by_shard(
        queries, F.pmod(F.xxhash64("gram"), F.lit(n_replicas))
    )
    return model_groups.cogroup(query_groups).applyInArrow(
        compute_lengths, queries.withColumn("length", F.lit(0)).schema.toNullable()
    )


def _score_with_head(texts: pa.Array, head: CodeLengthTable) -> list:
    """Return each text's byte count, partial code length from ``head``, and remaining n-grams with their boosts.

    A correct prediction adds the gate's odds to its byte's probability. Every prediction, correct or
    not, then costs log2(1 + odds) bits to renormalize.
    """
    data, offsets = _to_model_bytes(texts)
    grams, (predicted_positions, is_correct, odds) = _grams(
        data, offsets
    ), predict_bytes(data, offsets)
    lengths = head.of(grams)
    boosts = np.zeros(len(data))
    correct_positions = predicted_positions[is_correct]
    missing, boosts[correct_positions] = np.flatnonzero(lengths < 0), odds[is_correct]
    lengths[correct_positions] = np.rint(
        -np.log2(
            np.exp2(lengths[correct_positions] / -UNITS_PER_BIT) + odds[is_correct]
        )
        * UNITS_PER_BIT
    )
    lengths[missing] = 0
    lengths[predicted_positions] += np.rint(np.log2(1 + odds) * UNITS_PER_BIT).astype(
        lengths.dtype
    )
    rare_grams = pa.StructArray.from_arrays(
        [grams[missing], boosts[missing]], ["gram", "boost"]
    )
    return [
        np.diff(offsets),
        segment_sums(lengths, offsets),
        list_array(rare_grams, np.searchsorted(missing, offsets)),
    ]


def score(
    docs: DataFrame, model: NgramModel, head_grams: int = MAX_HEAD_NGRAMS
) -> DataFrame:
    """Return ``model_bytes``, ``bits``, ``bits_per_byte`` and the log10 ``score`` for each input row.

    A null, empty or blank text is scored as just the end marker. Texts of any length are read in full,
    in linear memory, and repetition within a text costs few bits. Texts are never shuffled; only n-grams
    outside the model's ``head_grams`` most frequent are. ``head_grams`` does not affect the scores.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        head = add_code_lengths(
            select_most_frequent(model.grams, head_grams), model, scratch
        ).toArrow()
        head = head.sort_by([("count", "descending")])
        get_head = cache_per_worker(
            docs.sparkSession,
            CodeLengthTable,
            head["gram"].to_numpy(),
            head["length"].to_numpy(),
        )
        schema_ddl = "model_bytes long, units long, rare array<struct<gram: long, boost: double>>"
        head_scores = scratch.save(
            map_texts(
                select_keyed_texts(docs),
                lambda texts: _score_with_head(texts, get_head()),
                schema_ddl,
            )
        )
        rare_by_doc = (
            head_scores.filter(F.size("rare") > 0)
            .select(*DOC_KEY_COLUMNS, "rare")
            .distinct()
        )
        rare_grams = scratch.save(
            rare_by_doc.select(*DOC_KEY_COLUMNS, F.inline("rare"))
        )
        lengths = scratch.save(
            add_code_lengths(rare_grams.select("gram").distinct(), model, scratch)
        )
        boosted_length = F.rint(
            -F.log2(2 ** (F.col("length") / -UNITS_PER_BIT) + F.col("boost"))
            * UNITS_PER_BIT
        ).cast("long")
        tail_scores = (
            salted_join(rare_grams, lengths, ["gram"], DOC_KEY_COLUMNS)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sum(boosted_length).alias("more"))
        )
        bits = (F.col("units") + F.coalesce("more", F.lit(0))) / UNITS_PER_BIT
        score_columns = {
            "bits": bits,
            "bits_per_byte": bits / F.col("model_bytes"),
            "score": -bits * math.log10(2),
        }
        return materialize(
            head_scores.join(tail_scores, list(DOC_KEY_COLUMNS), "left")
            .withColumns(score_columns)
            .drop("units", "rare", "more")
        )


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    shard_grams: int = SHARD_GRAMS,
    head_words: int = MAX_HEAD_WORDS,
) -> DataFrame:
    """Train on rows that are not ``held_out``, then score all rows and add an add-one unigram ``base_score``.

    Rows where ``held_out`` is null are used for training. Texts are never truncated.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    training = select_texts(docs.filter(~held_out))
    with ScratchSpace(docs.sparkSession) as scratch:
        model_scores = (
            score(docs, train_model(training, shard_grams))
            .drop("doc_id")
            .dropDuplicates(list(DOC_KEY_COLUMNS))
        )
        vocabulary = scratch.save(count_words(training))
        base_scores = compute_unigram_scores(
            select_keyed_texts(docs, held_out.alias("held_out")),
            vocabulary,
            scratch,
            head_words,
        )
        return materialize(
            base_scores.join(model_scores, list(DOC_KEY_COLUMNS)).drop(*DOC_KEY_COLUMNS)
        )
