"""Tests for contamination detection, comparing the q-gram filter with brute-force alignment of every probe and text."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, frame, odd_rows, prose
from viewtally.llm import contamination, probes, seeds
from viewtally.llm.probes import FuzzyMatcher, SearchConfig, to_code_points, fold_item

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(probe, text):
    code_points = np.array([*map(ord, text)])
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(probe, 1):
        costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char)))
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs.min()


def reference_matches(texts, items, search):
    for item_index, item in enumerate(
        re.sub(r"\s+", " ", item.strip().lower()) for item in items
    ):
        last_start = max(len(item) - search.probe_chars, 0)
        item_probes = [
            item[start : start + search.probe_chars]
            for start in {*range(0, last_start, search.stride), last_start}
        ]
        for text_index, text in enumerate(texts):
            edits = min(
                min_edit_distance(probe, re.sub(r"\s+", " ", text.lower()))
                for probe in item_probes
            )
            if edits <= int(search.edit_rate * len(item_probes[0])):
                yield text_index, item_index, int(edits)


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "q", "é"])
    return "".join(chars)


@pytest.fixture(scope="module")
def planted():
    """Return texts containing edited benchmark items, the items, and the expected matches.

    The item lengths cover each distinct q-gram size and edit budget.
    """
    rng = random.Random(1)
    source_text = "_".join(prose(23, 200).split())
    long_items = [prose(20, 22), prose(21, 14), prose(22, 6), "ab" * 45]
    short_items = [
        "Z",
        "qé",
        "too short",
        *(source_text[20 * n : 21 * n] for n in (5, 12, 13, 19, 24, 25, 29, 38)),
    ]
    edited_items = [
        apply_random_edits(long_items[n % 4], rng.randint(0, 16), rng)
        for n in range(120)
    ]
    edited_items += [
        apply_random_edits(item, num_edits, rng)
        for item in short_items[2:]
        for num_edits in (0, 1, 2, 2, 3, 4)
    ]
    texts = [
        prose(n, n % 3 * 9) + edited_item + prose(-n, n % 2 * 9)
        for n, edited_item in enumerate(edited_items, 100)
    ]
    texts += [
        "",
        "z",
        "too short",
        long_items[1][:40],
        long_items[1][40:],
        long_items[0].upper().replace(" ", " \n "),
    ]
    items = long_items + short_items
    # Two edits in a 25-character item, positioned so that no 10-gram stays intact.
    texts.append(f"{items[12][:8]}#{items[12][9:16]}#{items[12][17:]}")
    expected = sorted(reference_matches(texts, items, SearchConfig()))
    assert 40 < sum(item_index < 4 for _, item_index, _ in expected) < 110
    assert {item_index for _, item_index, _ in expected} == set(range(len(items))) and (
        12,
        2,
    ) in [row[1:] for row in expected]
    return texts, items, expected


def test_qgram_filter_finds_all_matches_within_edit_budget(planted, monkeypatch):
    monkeypatch.setattr(probes, "_STRETCH_CHARS", 1000)
    monkeypatch.setattr(probes, "_MAX_HITS", 500)
    texts, items, expected = planted
    matches = FuzzyMatcher([*map(fold_item, items)], SearchConfig()).matches(texts)
    assert list(zip(*(column.tolist() for column in matches[:3]))) == expected


def find_shared_seeds(item, text, search):
    item_hashes = np.concatenate(
        [hashes for _, hashes, *_ in seeds.iter_item_seeds([item], search)]
    ).view(np.int64)
    shapes = seeds.get_seed_shapes(min(len(item), search.probe_chars), search)
    full_bitmap = np.full(8, 255, np.uint8)
    text_hashes = np.concatenate(
        [
            hashes
            for _, hashes in seeds.iter_text_seeds(
                to_code_points(text), shapes, full_bitmap
            )
        ]
    )
    return np.intersect1d(item_hashes, text_hashes)


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(edit_rate=0),
        SearchConfig(40, 5, 0.2),
        SearchConfig(20, 3, 0.49),
    ],
)
def test_seed_matches_within_edit_budget_for_every_probe_length(search):
    rng = random.Random(2)
    for length in range(1, search.probe_chars + 1):
        item = "".join(chr(0x4E00 + n) for n in range(length))
        for _ in range(25):
            assert len(
                find_shared_seeds(
                    item, apply_random_edits(item, search.budget(length), rng), search
                )
            )


@pytest.mark.parametrize("edit", ["", "#", "{}#"])
def test_seed_matches_for_every_combination_of_edited_segments(edit):
    item = "".join(chr(0x4E00 + n) for n in range(80))
    for edit_positions in combinations(range(3, 80, 8), 6):
        text = "".join(
            edit.format(char) if pos in edit_positions else char
            for pos, char in enumerate(item)
        )
        assert len(find_shared_seeds(item, text, SearchConfig()))


def test_shared_long_words_do_not_produce_seed_matches():
    item = "which international agreement of the twentieth century first limited the size of battleships?"
    text = "battleships were costly, so an agreement was sought; no international court sat in that century."
    assert not len(find_shared_seeds(item, text, SearchConfig()))


@pytest.mark.parametrize("bitmap_bits", [7, 28])
def test_join_strategy_matches_reference_and_broadcast_strategy(
    spark, planted, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(contamination, "_BITMAP_BITS", bitmap_bits)
    monkeypatch.setattr(contamination, "_SEGMENT_PROBES", 3)
    monkeypatch.setattr(contamination, "_PASSAGE_CHARS", 50)
    texts, items, expected = planted
    docs = frame(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame([*enumerate(items)], BENCHMARK_SCHEMA)
    joined_df = contamination.find_benchmark_matches(
        docs, benchmark_df, broadcast_chars=0
    )
    assert sort_rows(joined_df.select("doc_id", "item_id", "edits")) == sort_rows(
        expected
    )
    assert sort_rows(joined_df) == sort_rows(
        contamination.find_benchmark_matches(docs, benchmark_df)
    )


@pytest.mark.parametrize("broadcast_chars", [300, 10**6])
def test_locates_items_of_any_length_in_single_scan(spark, broadcast_chars):
    first_item = prose(30, 40)
    second_item = prose(31, 40)
    long_item = prose(32, 3000)
    math_item = "What is 17 * 23 + 4"
    japanese_item = "日本で一番高い山の名前は何ですか？"
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    items += [(6, math_item), (7, japanese_item), (8, long_item)]
    contaminated_rows = [
        (1, f"😀😀 {first_item} tail"),
        (None, f"quoting {second_item[90:200]}"),
    ]
    contaminated_rows += [(2, f"{math_item}\n\n{japanese_item}"), (3, long_item[-99:])]
    rows = [*odd_rows(), (1, "other text"), *contaminated_rows]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        return (rows_read.add(batch.num_rows) or batch for batch in batches)

    docs = frame(spark, rows)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    matches_df = contamination.find_benchmark_matches(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark_df,
        SearchConfig(),
        broadcast_chars,
    )
    assert rows_read.value == len(rows)
    exact_df = matches_df.filter("edits = 0").select("doc_id", "item_id")
    assert sort_rows(exact_df) == sort_rows(
        [(1, 1), (None, None), (2, 6), (2, 7), (3, 8)]
    )
    spans_df = matches_df.filter(
        F.col("item_id").isin(1, 6, 7) | (F.col("edits") > 0)
    ).select("item_chars", "start", "end")
    assert sort_rows(spans_df) == sort_rows(
        [
            (len(first_item), 3, 3 + len(first_item)),
            (19, 0, 19),
            (len(japanese_item), 21, 21 + len(japanese_item)),
        ]
    )
    assert sort_rows(contamination.drop_contaminated(docs, benchmark_df)) == sort_rows(
        frame(spark, [*odd_rows(), (1, "other text")])
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert contamination.find_benchmark_matches(
        frame(spark, odd_rows()), spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).isEmpty()
