"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A window is a ``min_bytes``-byte substring of one document. It is a duplicate (LATER) if its longest
previous factor covers it, and a first occurrence (ORIGINAL) if a duplicate points back to it.

A global suffix array would shuffle every position in the corpus, so suffixes are partitioned by
content instead. A window's anchor is its minimizer: the short substring with the smallest hash.
Equal windows have equal anchors, and adjacent windows usually share one, so:

1. consecutive windows are grouped into runs by anchor, and runs whose anchor occurs once are dropped;
2. the remaining runs are extracted from their texts and shuffled into buckets by anchor;
3. each bucket builds its own suffix array and LPF array.

A skewed anchor is salted across several buckets, each of which resolves the duplicates it contains.
The unresolved windows are reprocessed with a longer, more selective anchor. Eventually the anchor
is the whole window, at which point each pass leaves one copy per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from viewtally.llm.documents import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    make_record_batch,
    select_keyed_texts,
    map_slices,
)
from viewtally.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from viewtally.workspace import ScratchSpace, materialize, session_settings

# Target number of runs per bucket. An anchor with more runs is salted across several buckets.
RUNS_PER_BUCKET = 1024

LATER, ORIGINAL, UNSETTLED = 1, 2, 3

# Each step shuffles roughly the whole corpus, so delete its shuffle files as soon as the step is saved.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_POSITION_BITS = 16
_CHUNK_SIZE = 1 << 15

# Each pass divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 12

# A fragment is a whole document, or a substring of one starting at byte offset ``origin``.
_FRAGMENT_KEY = [*DOC_KEY_COLUMNS, "origin"]
_RUNS_SCHEMA = "doc_key long, text_key long, origin int, start int, windows int, anchor long, repeats boolean"
_MARKS_SCHEMA = (
    "doc_key long, text_key long, start int, windows int, mark tinyint, bytes binary"
)


def _iter_anchors(
    data: np.ndarray, min_bytes: int, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the window offsets where the anchor changes, with each anchor's hash and position."""
    initial_width = 1 << max(min_bytes // 3, 1).bit_length() - 1
    n_candidates = max((min_bytes - initial_width + 1) // _NARROWING_FACTOR**step, 1)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    for start in range(0, len(data) - min_bytes + 1, _CHUNK_SIZE):
        hashes = rolling_hashes(
            data[start : start + _CHUNK_SIZE + min_bytes - 1],
            min_bytes - n_candidates + 1,
            seed=step,
        )
        minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        change_points = np.append(
            0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        )
        positions = (minimizers[change_points] & position_mask).view(np.int64)
        yield change_points + start, hashes[positions].view(np.int64), positions + start


def _build_anchor_runs(batch: pa.RecordBatch, min_bytes: int, step: int) -> list:
    """Build runs of up to ``min_bytes`` windows sharing an anchor. ``repeats`` flags an anchor that recurs in its run."""
    data, offsets = flatten_to_bytes(batch["text"])
    change_points, hashes, positions = np.concatenate(
        [np.empty((3, 0), np.int64), *_iter_anchors(data, min_bytes, step)], axis=1
    )
    first_indices = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    bounds = np.append(change_points[first_indices], len(data))
    anchor_repeats = (
        positions[first_indices]
        != positions[np.append(first_indices, len(change_points))[1:] - 1]
    )

    # The texts were scanned as one buffer, so clip each run to the windows that lie within a single text.
    rows = np.flatnonzero(np.diff(offsets) >= min_bytes)
    starts, ends = offsets[rows], offsets[rows + 1] - min_bytes + 1
    first_run = np.searchsorted(bounds, starts, "right") - 1
    counts = np.searchsorted(bounds, ends) - first_run
    runs, rows = concat_ranges(first_run, counts), np.repeat(rows, counts)
    starts = np.maximum(bounds[runs], np.repeat(starts, counts))
    ends = np.minimum(bounds[runs + 1], np.repeat(ends, counts))

    # A periodic text has the same anchor throughout, so split long runs to bound their size.
    counts = -((starts - ends) // min_bytes)
    starts = (
        np.repeat(starts, counts)
        + concat_ranges(np.zeros_like(counts), counts) * min_bytes
    )
    runs, rows, ends = (np.repeat(column, counts) for column in (runs, rows, ends))
    keys = batch.select(_FRAGMENT_KEY).take(rows).columns
    return [
        *keys,
        starts - offsets[rows],
        np.minimum(ends - starts, min_bytes),
        hashes[first_indices][runs],
        anchor_repeats[runs],
    ]


def _mark_bucket(bucket: pa.Table, min_bytes: int) -> list:
    """Mark a bucket's runs of windows as LATER, ORIGINAL or, if their anchor was salted, UNSETTLED."""
    [bucket] = (
        bucket.sort_by([(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")])
        .combine_chunks()
        .to_batches()
    )

    # Deduplicate segments before suffix sorting; the first occurrence represents all its copies.
    codes, segments = factorize(bucket["bytes"])
    _, first_rows, copy_counts = np.unique(codes, return_index=True, return_counts=True)
    data, offsets = flatten_to_bytes(segments)
    window_counts = np.diff(offsets) - min_bytes + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    segment_ids = np.repeat(np.arange(len(segments)), window_counts)
    suffix_array, lcp = build_suffix_array(data, window_starts, min_bytes)
    # Segments are numbered in corpus order, so a window's index serves as its position.
    lpf, sources = longest_previous_factors(suffix_array, lcp, floor=min_bytes)

    marks = np.where(copy_counts[segment_ids] > 1, ORIGINAL, 0)
    marks[suffix_array[sources[lpf > 0]]] = ORIGINAL
    marks[suffix_array[lpf > 0]] = LATER
    is_unsettled = bucket["is_spread"].to_numpy(zero_copy_only=False)[first_rows][
        segment_ids
    ] & (marks != LATER)
    labels = 2 * marks + is_unsettled

    run_starts = np.flatnonzero(np.diff(segment_ids * 8 + labels, prepend=-1))
    run_lengths = np.diff(run_starts, append=len(marks))
    marked_runs = np.flatnonzero(marks[run_starts])
    unsettled_runs = np.flatnonzero(is_unsettled[run_starts])
    selected_runs = np.concatenate([marked_runs, unsettled_runs])
    run_starts = run_starts[selected_runs]
    run_lengths = run_lengths[selected_runs]
    duplicate_rows = np.flatnonzero(np.arange(len(codes)) != first_rows[codes])
    rows = np.concatenate([first_rows[segment_ids[run_starts]], duplicate_rows])
    shifts = np.append(
        window_starts[run_starts] - offsets[segment_ids[run_starts]],
        np.zeros_like(duplicate_rows),
    )
    run_marks = np.concatenate(
        [
            marks[run_starts[: len(marked_runs)]],
            [UNSETTLED] * len(unsettled_runs),
            [LATER] * len(duplicate_rows),
        ]
    )
    run_lengths = np.append(run_lengths, window_counts[codes[duplicate_rows]])
    byte_lengths = np.where(run_marks == UNSETTLED, run_lengths + min_bytes - 1, 0)
    run_bytes = binary_array(
        data[concat_ranges(offsets[codes[rows]] + shifts, byte_lengths)],
        lengths_to_offsets(byte_lengths),
    )
    keys = bucket.select(DOC_KEY_COLUMNS).take(rows).columns
    return [
        *keys,
        bucket["start"].to_numpy()[rows] + shifts,
        run_lengths,
        run_marks.astype(np.int8),
        run_bytes,
    ]


def _extract_run_bytes(
    fragments: DataFrame, fragment_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the bytes covered by each of a fragment's ``runs``."""
    segment_sql = f"struct(origin + r.start, r.bucket, r.is_spread, substr(own, r.start + 1, r.windows + {min_bytes - 1}))"
    # Bind the text to a lambda variable so it is read once per row; using the column in the inner lambda reads it per run.
    segments = F.expr(
        f"transform(array(text), own -> transform(runs, r -> {segment_sql}))[0]"
    )
    joined = fragments.join(fragment_runs.hint("shuffle_hash"), _FRAGMENT_KEY)
    return joined.select(*DOC_KEY_COLUMNS, F.inline(segments)).toDF(
        *DOC_KEY_COLUMNS, "start", "bucket", "is_spread", "bytes"
    )


def _marks(
    fragments: DataFrame,
    min_bytes: int,
    bucket_runs: int,
    step: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run one pass over the fragments: compute anchors, bucket the runs and mark each bucket."""
    schema = arrow_schema(_MARKS_SCHEMA)

    def mark_group(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [make_record_batch(schema, _mark_bucket(bucket, min_bytes))]
        )

    runs = scratch.save(
        map_slices(
            fragments,
            lambda batch: _build_anchor_runs(batch, min_bytes, step),
            _RUNS_SCHEMA,
        )
    )
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"), F.bool_or("repeats").alias("repeats")
    )
    anchors = scratch.save(anchors.filter("runs > 1 OR repeats").drop("repeats"))
    n_buckets = (anchors.agg(F.sum("runs")).first()[0] or 0) // bucket_runs + 1
    n_salts = F.ceil(F.col("runs") / bucket_runs)
    bucket_id = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64(*_FRAGMENT_KEY, "start"), n_salts)),
        F.lit(n_buckets),
    )
    candidate_runs = runs.join(anchors.hint("shuffle_hash"), "anchor").withColumns(
        {"bucket": bucket_id, "is_spread": n_salts > 1}
    )
    distinct_runs = F.collect_set(
        F.struct("start", "windows", "bucket", "is_spread")
    ).alias("runs")
    fragment_runs = candidate_runs.groupBy(*_FRAGMENT_KEY).agg(
        distinct_runs, F.count("*").alias("listed")
    )
    fragment_runs, n_duplicated = scratch.save_counting(
        fragment_runs, "listed > size(runs)"
    )
    # Deduplicating rows shuffles the texts, so skip it unless there are duplicates; most tables have none.
    segments = _extract_run_bytes(
        fragments.distinct() if n_duplicated else fragments, fragment_runs, min_bytes
    )
    return segments.groupBy("bucket").applyInArrow(mark_group, _MARKS_SCHEMA)


def find_repeated_windows(
    docs: DataFrame, min_bytes: int = 200, bucket_runs: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return runs of repeated windows, with their ``start`` byte offset, number of ``windows`` and ``mark``.

    A window is LATER if it also occurs earlier, ordered by ``doc_id`` and then position; otherwise it is
    ORIGINAL. Runs may overlap, in which case LATER takes precedence. Matches never cross document boundaries.
    """
    if not 1 <= min_bytes <= _CHUNK_SIZE or bucket_runs < 2:
        raise ValueError(
            f"min_bytes must be between 1 and {_CHUNK_SIZE}, and bucket_runs at least 2"
        )
    fragments = select_keyed_texts(docs).select(
        *DOC_KEY_COLUMNS, F.lit(0).alias("origin"), F.col("text").cast("binary")
    )
    is_unsettled = f"mark = {UNSETTLED}"
    settled_dfs = []
    with ScratchSpace(docs.sparkSession) as scratch, session_settings(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        for step in count():
            marks = _marks(fragments, min_bytes, bucket_runs, step, scratch)
            marks, n_unsettled = scratch.save_counting(marks, is_unsettled)
            settled_dfs.append(marks.filter(f"NOT {is_unsettled}").drop("bytes"))
            if not n_unsettled:
                return materialize(reduce(DataFrame.union, settled_dfs))
            fragments = marks.filter(is_unsettled).selectExpr(
                *DOC_KEY_COLUMNS, "start AS origin", "bytes AS text"
            )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def _remove_spans(batch: pa.RecordBatch, min_bytes: int) -> list:
    data, offsets = flatten_to_bytes(batch["text"])
    runs = batch["runs"].flatten()
    run_counts = batch["runs"].value_lengths().fill_null(0).to_numpy()
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = np.repeat(padded_offsets[:-1], run_counts) + runs.field("start").to_numpy()
    starts, ends = _merged(
        starts, starts + runs.field("windows").to_numpy() + min_bytes - 1
    )
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    boundaries = np.stack([starts - rows, ends - rows], axis=1).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    kept_bytes = binary_array(data[keep_mask], offsets - cumulative_removed)
    return [
        batch["doc_id"],
        np.diff(offsets),
        np.diff(cumulative_removed),
        list_array(spans, span_offsets),
        kept_bytes,
    ]


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_runs: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Return ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each input row.

    A byte is removed if a LATER window covers it or, when ``keep_first`` is false, an ORIGINAL one does.
    Windows are matched against the unmodified input, and overlapping matches count. Spans are UTF-8 byte
    offsets and may split a character. Nothing is removed from null, empty or short texts, and duplicate rows
    do not match each other. Documents are ordered by id, and different texts with the same id by text hash.
    Texts of any length are compared in full, including against themselves, in bounded-size fragments.
    """
    marks = find_repeated_windows(docs, min_bytes, bucket_runs)
    to_remove = marks.filter(F.col("mark") == LATER) if keep_first else marks
    runs = to_remove.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    docs_with_runs = (
        select_keyed_texts(docs)
        .join(runs.hint("shuffle_hash"), list(DOC_KEY_COLUMNS), "left")
        .drop(*DOC_KEY_COLUMNS)
    )
    output_schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_slices(
        docs_with_runs, lambda batch: _remove_spans(batch, min_bytes), output_schema
    )
