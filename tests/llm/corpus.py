"""Small test corpora for the LLM operators. All texts, addresses, numbers and credentials are synthetic."""

import random
from functools import cache

import pyarrow as pa

CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that collide with the operators' own columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc_key",
    "text_key",
    "host",
    "count",
    "fingerprint",
    "start",
    "end",
    "hash",
    "shard",
    "utf8",
]


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ko",
        "ri",
        "é",
        "tun",
        "sel",
        "ma",
        "ßo",
        "Vi",
        "dor",
        "ne",
        "pa",
        "lu",
        "xe",
    ]
    separators = [" "] * 12 + [". ", ",\t", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).strip()


@cache
def odd_rows() -> tuple[tuple, ...]:
    """Return edge-case rows.

    Covers nulls in every column; blank, tiny and very long texts; duplicate rows; and duplicate or extreme ids.
    """
    return (
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c ", None),
        (903, "One", "a"),
        (904, "two  WORDS joined\x00 😀 日本語", "b"),
        (None, prose(1, 70), "a"),
        (None, prose(2, 70), None),
        (None, None, None),
        (905, prose(3, 90), "b"),
        (905, prose(3, 90), "b"),
        (905, prose(4, 90), "b"),
        (-(2**63), prose(5, 60), ""),
        (906, prose(6, 50_000), "b"),
    )


def frame(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding extra columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, (*row, "a"))) for row in rows], CORPUS_SCHEMA
    )
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(rows) -> list:
    """Return the rows as tuples in a deterministic, null-safe order for order-insensitive comparison."""
    return sorted(
        (tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)),
        key=repr,
    )


def split_text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
