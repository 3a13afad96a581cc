"""Repair conversation structure with minimum-cost edits, and record every edit in an audit trail.

Spark sorts the rows, detects faults and packs the rows into bounded-size blocks. Only one symbol
per row is sent to Python, where the blocks in a batch share a grammar and its transfer matrices.
Spark then applies the edits to the texts.

Most conversations fit in one block. Longer ones are split into several: the block matrices are multiplied
in a tree reduction with bounded fan-in, and the boundary states are propagated back down. No task has to
hold an entire long conversation, and the repair is still globally optimal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import factorize, lengths_to_offsets
from viewtally.llm.documents import arrow_schema, make_record_batch, sanitize_text
from viewtally.llm.grammar import Grammar
from viewtally.llm.turn_edits import (
    END,
    FAULTS,
    ROLE_INITIALS,
    START,
    STATES,
    EditCosts,
    Edits,
    compute_best_edits,
    build_terminal_matrices,
)
from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.operators.skew import lookup_join, with_group_totals
from viewtally.workspace import ScratchSpace, materialize

BLOCK_BYTES = 1 << 20
BLOCKS_PER_GROUP = 256

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Bytes counted per row in addition to its text and role. This also bounds the number of rows per block.
_ROW_OVERHEAD_BYTES = 256

_SORT_COLUMNS = ["turn", "role", "text"]
_WHITESPACE = " \t\n\x0b\x0c\r"
_FIRST_SYMBOL = ord("a")
_EDIT_SCRIPT_SCHEMA = (
    "cost long, audit string, steps array<struct<source: int, role: string>>"
)
_MATRIX_TYPE = pa.list_(pa.float64())


def _row_with_fault_code(is_duplicate: Column) -> Column:
    """Build a row struct with the code of its first fault. Among identical rows, duplicates sort last."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    conditions = {
        "blank": last_char == "",
        "duplicate": is_duplicate,
        "truncated": ~last_char.isin(*".!?"),
    }
    fault = F.coalesce(
        *(
            F.when(condition, FAULTS.index(name))
            for name, condition in conditions.items()
        ),
        F.lit(0),
    )
    return F.struct(
        *_SORT_COLUMNS, is_duplicate.alias("is_duplicate"), fault.alias("fault")
    )


def _role_initial_index(role: Column) -> Column:
    return F.array_position(F.lit(list(ROLE_INITIALS[1:])), F.left(role, F.lit(1)))


def _encode_block_symbols() -> Column:
    """Encode a block's ``rows`` as one character each, plus an end marker on the conversation's last block."""
    symbols = F.transform(
        "rows",
        lambda row: F.char(
            _FIRST_SYMBOL + _role_initial_index(row.role) * len(FAULTS) + row.fault
        ),
    )
    return F.concat_ws("", symbols, F.when(F.col("is_last"), chr(_FIRST_SYMBOL + END)))


def _build_row_grammar(
    symbols: pa.Array, terminals: np.ndarray
) -> tuple[list[int], Grammar]:
    codes, distinct = factorize(symbols)
    sequences = [
        [byte - _FIRST_SYMBOL for byte in block_symbols.encode()]
        for block_symbols in distinct.to_pylist()
    ]
    return codes.tolist(), Grammar(terminals, sequences)


def _build_block_grammar(groups: pa.Array) -> Grammar:
    matrices = (
        groups.flatten().flatten().to_numpy().reshape(-1, 2, len(STATES), len(STATES))
    )
    terminals, symbols = np.unique(matrices, axis=0, return_inverse=True)
    sequences = np.split(
        symbols.ravel(), lengths_to_offsets(groups.value_lengths().to_numpy())[1:-1]
    )
    return Grammar(terminals, [sequence.tolist() for sequence in sequences])


def _build_edit_script(path: list[Edits]) -> dict:
    """Return a block's edit cost and audit string, plus each repaired row's ``source`` index and new ``role``, if any."""
    steps = [
        {"source": None if edit == "I" else source, "role": role}
        for source, edits in enumerate(path)
        for edit, role in zip(edits.audit, edits.roles)
        if edit != "D"
    ]
    return {
        "cost": sum(edits.cost for edits in path),
        "audit": "".join(edits.audit for edits in path),
        "steps": steps,
    }


def _make_block_functions(costs: EditCosts) -> tuple[Callable, Callable]:
    """Create UDFs that map a block's symbols to its transfer matrix and to its edit script between two states."""
    best_edits = compute_best_edits(costs)
    script_type = pa.struct(arrow_schema(_EDIT_SCRIPT_SCHEMA))
    terminals = build_terminal_matrices(best_edits)

    def compute_matrices(symbols):
        codes, grammar = _build_row_grammar(symbols, terminals)
        return pa.array([grammar.matrix(code).ravel() for code in codes], _MATRIX_TYPE)

    def compute_scripts(symbols, entry_states, exit_states):
        codes, grammar = _build_row_grammar(symbols, terminals)
        index_by_key = {}
        script_indices = [
            index_by_key.setdefault(key, len(index_by_key))
            for key in zip(codes, entry_states.to_pylist(), exit_states.to_pylist())
        ]
        scripts = [
            _build_edit_script(
                [best_edits[transition] for transition in grammar.path(*key)]
            )
            for key in index_by_key
        ]
        return pa.array(scripts, script_type).take(script_indices)

    return F.arrow_udf(compute_matrices, "array<double>"), F.arrow_udf(
        compute_scripts, _EDIT_SCRIPT_SCHEMA
    )


def _resolve_boundary_states(
    blocks: DataFrame, group_blocks: int, scratch: ScratchSpace
) -> DataFrame:
    """Use each block's ``matrix`` to find its ``entry`` and ``exit`` states on the conversation's optimal path."""

    def multiply_matrices(groups):
        grammar = _build_block_grammar(groups)
        return pa.array(
            [grammar.matrix(group).ravel() for group in range(len(groups))],
            _MATRIX_TYPE,
        )

    def compute_child_states(groups, entry_states, exit_states):
        grammar = _build_block_grammar(groups)
        boundaries = zip(entry_states.to_pylist(), exit_states.to_pylist())
        states = [
            [transition[1:] for transition in grammar.path(group, *boundary)]
            for group, boundary in enumerate(boundaries)
        ]
        return pa.array(
            states, pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
        )

    matrices = F.sort_array(F.collect_list(F.struct("block", "matrix")))[
        "matrix"
    ].alias("matrices")
    groups = blocks.groupBy("conv", F.expr(f"block div {group_blocks} AS parent")).agg(
        matrices
    )
    groups, num_extra_groups = scratch.save_counting(
        groups.withColumnRenamed("parent", "block"), "block > 0"
    )
    if num_extra_groups:
        products = groups.select(
            "conv",
            "block",
            F.arrow_udf(multiply_matrices, "array<double>")("matrices").alias("matrix"),
        )
        groups = groups.join(
            _resolve_boundary_states(products, group_blocks, scratch), ["conv", "block"]
        )
    else:
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(START)})
    states = F.arrow_udf(compute_child_states, "array<struct<entry: int, exit: int>>")(
        "matrices", "entry", "exit"
    )
    children = groups.select(
        "conv", "block", F.posexplode(states).alias("place", "states")
    )
    return children.select(
        "conv",
        (F.col("block") * group_blocks + F.col("place")).alias("block"),
        "states.*",
    )


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Build one block per conversation. Each conversation must fit in a single block."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged = rows.repartition("conv_id").withColumn("is_duplicate", occurrence > 1)
    blocks = flagged.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(_row_with_fault_code(F.col("is_duplicate")))).alias(
            "rows"
        )
    )
    constant_columns = {
        "block": F.lit(0).cast("long"),
        "is_last": F.lit(True),
        "entry": F.lit(START),
        "exit": F.lit(START),
    }
    return blocks.withColumns(
        {
            **constant_columns,
            "before": F.lit(None).cast("struct<turn: long, role: string>"),
        }
    )


def _split_into_blocks(
    rows: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Split long conversations into consecutive blocks, with the preceding row's turn and role in ``before``.

    Identical rows are first aggregated into counts, and only exploded again within their blocks.
    """
    row_counts = rows.groupBy("conv", *_SORT_COLUMNS, "bytes").agg(
        F.count("*").alias("copies")
    )
    row_counts = scratch.save(row_counts.withColumn("digest", F.sha2("text", 256)))
    with_first_turn = with_group_totals(
        row_counts,
        ["conv", "role", "digest"],
        ["turn"],
        {"first": ("min", F.struct("turn"))},
    )
    sliced = assign_range_slices(
        with_first_turn.drop("digest"), ["conv", *_SORT_COLUMNS], scratch=scratch
    )
    with_offsets = with_running_totals(
        sliced, ["conv"], _SORT_COLUMNS, {"size": F.expr("copies * bytes")}
    )

    def count_copies_before(block_expr: str) -> Column:
        return F.expr(
            f"least(greatest((({block_expr}) * {block_bytes} - size_before + bytes - 1) div bytes, 0), copies)"
        )

    block_range_expr = f"sequence(size_before div {block_bytes}, (size_before + (copies - 1) * bytes) div {block_bytes})"
    partitioned = with_offsets.withColumn(
        "block", F.explode(F.expr(block_range_expr))
    ).repartition("conv", "block")
    exploded = partitioned.withColumn(
        "copy",
        F.explode(
            F.sequence(
                count_copies_before("block"), count_copies_before("block + 1") - 1
            )
        ),
    )
    row_struct = _row_with_fault_code(
        F.expr("copy > 0 OR turn IS DISTINCT FROM first.turn")
    )
    is_last = F.bool_or(F.expr("size_before + (copy + 1) * bytes = size_total")).alias(
        "is_last"
    )
    blocks = exploded.groupBy("conv", "block").agg(
        F.sort_array(F.collect_list(row_struct)).alias("rows"), is_last
    )
    blocks = scratch.save(blocks)
    last_row = F.element_at("rows", -1)
    preceding_rows = blocks.select(
        "conv", F.expr("block + 1 AS block"), _turn_and_role(last_row).alias("before")
    )
    return scratch.save(blocks.join(preceding_rows, ["conv", "block"], "left"))


def _turn_and_role(row: Column) -> Column:
    return F.struct(row.turn.alias("turn"), row.role.alias("role"))


def _apply_repairs(blocks: DataFrame, script_udf: Callable) -> DataFrame:
    """Count each block's faults, including those at the boundary with the previous block, and apply its edits."""

    def build_repaired_row(step: Column) -> Column:
        source = F.get("rows", step.source)
        role = F.coalesce(step.role, source.role)
        text = F.coalesce(source.text, F.lit(""))
        return F.struct(
            source.turn.alias("turn"), role.alias("role"), text.alias("text")
        )

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda fault: fault == FAULTS.index(name)))
            .cast("long")
            .alias(name)
        )

    turns = F.array_distinct(
        F.array_compact(F.array_prepend("rows.turn", F.col("before.turn")))
    )
    gaps = F.try_subtract(F.array_max(turns), F.array_min(turns)) - (F.size(turns) - 1)
    roles = F.array_compact(F.array_prepend("rows.role", F.col("before.role")))
    initials = F.concat_ws(
        "",
        F.transform(
            roles, lambda role: F.lit(list(ROLE_INITIALS))[_role_initial_index(role)]
        ),
    )
    return blocks.withColumn(
        "script", script_udf(_encode_block_symbols(), "entry", "exit")
    ).select(
        "conv_id",
        "block",
        "is_last",
        F.when(F.size(turns) > 0, gaps).otherwise(0).alias("gaps"),
        *map(count_faults, FAULTS[1:]),
        F.regexp_count(initials, F.lit("(?!su|ua|au).(?=.)"))
        .cast("long")
        .alias("illegal"),
        "script.cost",
        "script.audit",
        F.transform("script.steps", build_repaired_row).alias("repaired"),
    )


def repair_conversations(
    rows: DataFrame,
    costs: EditCosts = EditCosts(),
    block_bytes: int = BLOCK_BYTES,
    group_blocks: int = BLOCKS_PER_GROUP,
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation ``block``.

    Each block has its ``repaired`` rows (original turn, or null if inserted, plus role and text), an ``audit``
    string with the initial of each edit, and the ``COUNT_COLUMNS``, which can be summed per conversation:

    - ``gaps``: turn numbers missing between the minimum and the maximum (null on long overflow);
    - each row's first fault: ``blank``, a ``duplicate`` of an earlier role and text, or ``truncated``
      if it does not end in . ! or ?. Blank rows and duplicates are always deleted;
    - ``illegal``: role transitions other than system-user, user-assistant and assistant-user;
    - ``cost``: the total edit cost. Ties go to the repair whose full audit string sorts first.

    Rows are ordered by turn (nulls first), then by role and text. Null roles and texts are treated as
    empty, rows with a null ``conv_id`` form one conversation, repeated rows count as duplicates, and other
    columns are ignored. Empty input returns no blocks. A conversation larger than ``block_bytes`` is split
    into blocks numbered from 0, but a text is never split. Neither size parameter affects the repair.
    """
    if block_bytes < 1 or group_blocks < 2:
        raise ValueError("block_bytes must be positive and group_blocks at least 2")
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )
    rows = rows.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role,
        sanitize_text().alias("text"),
    )
    row_bytes = F.least(
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _ROW_OVERHEAD_BYTES,
        F.lit(block_bytes),
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = rows.withColumns({"conv": F.struct("conv_id"), "bytes": row_bytes})
    matrix_udf, script_udf = _make_block_functions(costs)

    with ScratchSpace(rows.sparkSession) as scratch:
        long_convs = (
            rows.groupBy("conv_id")
            .agg((F.sum("bytes") > block_bytes).alias("is_long"))
            .filter("is_long")
        )
        long_conv_keys, num_long_convs = scratch.save_counting(
            long_convs.select(F.struct("conv_id").alias("conv"), "is_long")
        )
        if not num_long_convs:
            return _apply_repairs(_build_single_blocks(rows), script_udf)
        rows = lookup_join(rows, long_conv_keys, ["conv"], _SORT_COLUMNS, "left")
        blocks = _split_into_blocks(rows.filter("is_long"), block_bytes, scratch)
        matrices = blocks.select(
            "conv", "block", matrix_udf(_encode_block_symbols()).alias("matrix")
        )
        blocks = blocks.join(
            _resolve_boundary_states(matrices, group_blocks, scratch), ["conv", "block"]
        )
        repaired_long_convs = materialize(
            _apply_repairs(blocks.select("conv.conv_id", "*"), script_udf)
        )
    return _apply_repairs(
        _build_single_blocks(rows.filter(F.isnull("is_long"))), script_udf
    ).unionByName(repaired_long_convs)


def _iter_conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for conv_id, conv_blocks in groupby(blocks, lambda block: block["conv_id"]):
        digest = hashlib.sha256()
        audits = []
        separator = b""
        for block in conv_blocks:
            audits.append(block["audit"])
            if block["transcript"]:
                digest.update(separator + block["transcript"].encode())
                separator = b"\n"
        yield conv_id, "".join(audits), digest.hexdigest()


def build_repair_report(blocks: DataFrame) -> DataFrame:
    """Return each repaired conversation's ``COUNT_COLUMNS``, ``audit`` and the SHA-256 of its "role:text" lines.

    Per-block SHA-256 digests cannot be merged, so the blocks of a long conversation are streamed through the hash in order.
    """
    schema_ddl = "conv_id long, audit string, repaired_sha256 string"
    schema = arrow_schema(schema_ddl)

    def compute_digests(batches):
        return (
            make_record_batch(schema, [[value] for value in row])
            for row in _iter_conversation_digests(batches)
        )

    transcript = F.array_join(
        F.transform("repaired", lambda row: F.concat(row.role, F.lit(":"), row.text)),
        "\n",
    )
    is_single_block = (F.col("block") == 0) & F.col("is_last")
    single_block_df = blocks.filter(is_single_block).select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2(transcript, 256).alias("repaired_sha256"),
    )
    multi_block_df = blocks.filter(~is_single_block).select(
        "conv_id", "block", "audit", transcript.alias("transcript")
    )
    digests = (
        multi_block_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInArrow(compute_digests, schema_ddl)
    )
    counts_and_digests = (
        blocks.filter(~is_single_block)
        .select("conv_id", *COUNT_COLUMNS)
        .unionByName(digests, allowMissingColumns=True)
    )
    totals = (F.try_sum(name).alias(name) for name in COUNT_COLUMNS)
    return single_block_df.union(
        counts_and_digests.groupBy("conv_id").agg(
            *totals, F.max("audit"), F.max("repaired_sha256")
        )
    )
