"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import repeats
from viewtally.llm.suffix_arrays import longest_previous_factors, build_suffix_array


def reference_remove_repeats(rows, width, keep_first):
    documents = sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    encoded = {doc: doc[1].encode() for doc in documents}
    windows = {
        doc: [data[start : start + width] for start in range(len(data) - width + 1)]
        for doc, data in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    results = {}
    for doc, data in encoded.items():
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows[doc]):
            if window in seen if keep_first else counts[window] > 1:
                removed_mask[start : start + width] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc] = (
            len(data),
            int(removed_mask.sum()),
            [*map(tuple, spans.tolist())],
            remaining_bytes,
        )
    return sort_rows((row[0], *results[row[0], row[1] or ""]) for row in rows)


def collect_removal_results(docs_df, *args):
    rows = repeats.remove_repeated_spans(docs_df, *args).collect()
    return sort_rows(
        (*row[:3], [*map(tuple, row.spans)], bytes(row.kept)) for row in rows
    )


@pytest.mark.parametrize("bucket_runs", [3, repeats.RUNS_PER_BUCKET])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_span_removal_matches_reference(spark, keep_first, bucket_runs):
    passage = prose(40, 90)
    ascii_text = prose(41, 60).encode("ascii", "ignore").decode()
    rows = [
        *odd_rows(),
        *(
            (n, prose(100 + n % 9, 30) + passage[n * 3 :] + prose(200 + n, n % 4 * 10))
            for n in range(30)
        ),
        (40, "a" * 200),
        (41, "b" * 201),
        (42, "<" + ascii_text[:199] + ">" + ascii_text[:199]),
        (43, "(" + ascii_text[100:300] + ")" + ascii_text[100:300]),
        (44, "é日" * 700 + prose(42, 50)),
        (45, prose(43, 60)[:150]),
        (46, prose(43, 60)[150:]),
        (47, prose(43, 60)),
        (48, prose(6, 50_000)[32_500:33_200]),
        (None, passage),
    ]
    assert collect_removal_results(
        frame(spark, rows), 200, keep_first, bucket_runs
    ) == reference_remove_repeats(rows, 200, keep_first)


@pytest.mark.parametrize("width", [1, 12])
def test_short_windows_over_binary_alphabet_match_reference(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\x00", k=rng.randint(0, 60)))) for n in range(80)]
    assert collect_removal_results(
        frame(spark, rows), width, True, 16
    ) == reference_remove_repeats(rows, width, True)


def test_longest_previous_factors_match_brute_force():
    text = bytes(random.Random(5).choices(b"ab", k=300))
    depth = 9
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = build_suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    lengths, sources = longest_previous_factors(suffix_array, lcp)
    for start, length, source in zip(suffix_array, lengths, sources):
        prefix_lengths = [
            len(commonprefix([text[start : start + depth], text[prev_start:]]))
            for prev_start in range(start)
        ]
        assert length == max(prefix_lengths, default=0) and (
            not length or prefix_lengths[suffix_array[source]] == length
        )
