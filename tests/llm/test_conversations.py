"""Tests for conversation repair against a brute-force reference, across block sizes. All chat turns are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from tests.llm.corpus import sort_rows, prose
from tests.llm.repair_by_hand import (
    find_min_cost_repair,
    detect_faults,
    group_sorted_turns,
    build_expected_report,
)
from viewtally.llm import queries
from viewtally.llm.conversations import repair_conversations, build_repair_report
from viewtally.llm.grammar import Grammar, re_pair
from viewtally.llm.turn_edits import (
    END,
    ROW_KINDS,
    START,
    EditCosts,
    compute_best_edits,
    build_terminal_matrices,
)
from viewtally.sources.tables import read_table

ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
]
TEXTS = [
    "Same.",
    "Same.",
    "cut",
    "",
    " \t\n",
    None,
    "\xa0",
    "Ends in space? \n",
    "日本語。",
]


def table(spark, rows):
    rows = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return rows.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("conv", "block", "rows", "bytes", "cost")),
    )


def generate_random_turns(rng, conv_id, count):
    for n in range(count):
        turn = rng.choice([n, n, n, 2 * n, n // 3, None])
        yield conv_id, turn, rng.choice(ROLES), rng.choice(
            [*TEXTS, *[f"Turn {n}!"] * 12, f"turn {n}"]
        )


def expected_reports(rows):
    return sort_rows(
        (conv_id, *build_expected_report(turns))
        for conv_id, turns in group_sorted_turns(rows).items()
    )


def test_re_pair_is_lossless_and_leaves_no_repeated_pairs():
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 60)) for _ in range(50)] + [
        [0] * 37,
        [1, 2] * 64,
    ]
    rules, compressed = re_pair(sequences, 3)

    def expand(symbols):
        return [
            terminal
            for symbol in symbols
            for terminal in ([symbol] if symbol < 3 else expand(rules[symbol - 3]))
        ]

    assert list(map(expand, compressed)) == sequences
    assert (
        max(
            Counter(
                pair for sequence in compressed for pair in itertools.pairwise(sequence)
            ).values()
        )
        == 1
    )
    assert (
        rules[0]
        == Counter(
            pair for sequence in sequences for pair in itertools.pairwise(sequence)
        ).most_common(1)[0][0]
    )


def test_alternating_conversations_compress_to_few_rules():
    pair = [ROW_KINDS.index(("u", None)), ROW_KINDS.index(("a", None))]
    grammar = Grammar(
        build_terminal_matrices(compute_best_edits(EditCosts())),
        [pair * num_pairs + [END] for num_pairs in range(1000, 1020)],
    )
    assert len(grammar.rules) < 100 and grammar.matrix(7)[0, START, START] == 0


def test_grammar_repair_matches_exhaustive_search():
    turn_templates = [
        *itertools.product(["system", "user", "assistant", "?"], ["{}.", "{}"]),
        ("user", ""),
    ]
    conversations = [
        [(turn, role, text.format(turn)) for turn, (role, text) in enumerate(rows)]
        for count in range(4)
        for rows in itertools.product(turn_templates, repeat=count)
    ]
    sequences = [
        map(ROW_KINDS.index, zip([row[1][0] for row in turns], detect_faults(turns)))
        for turns in conversations
    ]
    best_edits = compute_best_edits(EditCosts())
    grammar = Grammar(
        build_terminal_matrices(best_edits),
        [[*sequence, END] for sequence in sequences],
    )
    for index, rows in enumerate(conversations):
        audit = "".join(
            best_edits[cell].audit for cell in grammar.path(index, START, START)
        )
        assert (grammar.matrix(index)[0, START, START], audit) == find_min_cost_repair(
            rows, exhaustive=True
        )[:2]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 1500, "group_blocks": 5}])
def test_reports_match_reference_implementation(spark, sizes):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in [None, *range(300)]
        for row in generate_random_turns(rng, conv_id, rng.randint(1, 12))
    ]
    rows += [
        *generate_random_turns(rng, None, 30),
        *generate_random_turns(rng, -1, 400),
        *[(-1, 7, "user", "Copied.")] * 90,
    ]
    rows += [
        (-2, 0, "user", prose(1, 50_000)),
        (-2, 1, "user", "Fine."),
        *[(-3, None, None, None)] * 20,
    ]
    assert sort_rows(
        build_repair_report(repair_conversations(table(spark, rows), **sizes))
    ) == expected_reports(rows)


def test_skewed_conversation_is_split_into_bounded_blocks(spark):
    turns_df = spark.range(30_001).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    blocks = repair_conversations(turns_df).orderBy("block").collect()
    assert [(row.block, row.is_last) for row in blocks] == [
        (n, n == 7) for n in range(8)
    ]
    assert max(len(row.repaired) for row in blocks) < 4096
    assert "".join(row.audit for row in blocks) == "K" * 30_001 + "I"


def test_repair_with_default_and_custom_edit_costs(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "And then"),
    ]
    turns_df = table(spark, [(1, 2 * turn, *row) for turn, row in enumerate(turns)])
    block = repair_conversations(turns_df).first()
    assert block[:-1] == (1, 0, True, 4, 0, 1, 1, 3, 11, "KKDRD")
    assert block.repaired == [
        (0, "system", "Be brief."),
        (2, "user", "Hi."),
        (6, "assistant", "Hello!"),
    ]
    padded_block = repair_conversations(
        turns_df, EditCosts(insert=1, truncated=0)
    ).first()
    assert (padded_block.cost, padded_block.audit, padded_block.repaired[2]) == (
        7,
        "KKDIKIKI",
        (None, "assistant", ""),
    )


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    extreme_df = build_repair_report(
        repair_conversations(
            table(spark, [(1, -(2**63), "u", "A."), (1, 2**63 - 1, "a", "B.")])
        )
    )
    empty_df = build_repair_report(repair_conversations(table(spark, [])))
    assert sort_rows(extreme_df.select("gaps", "audit")) == [(None, "KK")]
    assert empty_df.isEmpty() and empty_df.dtypes == extreme_df.dtypes


def test_repair_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "conversations")
        .select("conv_id", "turn", "role", "text")
        .collect()
    )
    assert sort_rows(
        queries.conversation_repairs(spark, sample_dir)
    ) == expected_reports(rows)
