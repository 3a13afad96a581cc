"""Connected components, 2-core and shortest paths for an undirected graph with edge columns a and b.

Plain message passing needs one iteration per edge of the longest path. These algorithms contract
every path by a constant factor per iteration instead, so a path of a million edges takes dozens of
iterations. Large neighbourhoods are never collected into one row or one task: nodes are aggregated,
and joins on a node key are salted unless the total row count is known to be small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.skew import salted_join, with_group_totals
from viewtally.workspace import ScratchSpace, materialize

# Up to this many rows fit comfortably in one task, even if they all share the same key.
MAX_BROADCAST_ROWS = 100_000

# Only nodes up to this degree are contracted, which bounds the number of shortcuts between their neighbours.
MAX_BYPASSED_DEGREE = 8

_MAX_UNION_TABLES = 10


def _to_bidirectional_arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into one arc per direction, with columns node, neighbour and ``extra_cols``."""
    endpoints = F.expr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )
    return edges.select(endpoints, *extra_cols)


def _node_priority(node_col: str, seed: int) -> Column:
    """Return a pseudo-random node priority that varies with ``seed`` but is deterministic across retries."""
    return F.xxhash64(F.lit(seed), node_col)


def _join_on_node(
    df: DataFrame,
    max_rows: int,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    how: str,
) -> DataFrame:
    """Join ``df`` to a table with one row per node, salting against skew if its size bound ``max_rows`` is large."""
    return (
        df.join(lookup_df, join_key, how)
        if max_rows <= MAX_BROADCAST_ROWS
        else salted_join(df, lookup_df, [join_key], [salt_col], how)
    )


def _build_arcs_with_leaders(
    edges: DataFrame, max_rows: int, iteration: int
) -> DataFrame:
    """Return deduplicated arcs in both directions with each node's ``leader``; ``speaks`` flags one arc per node."""
    # Reuse the priorities for two consecutive iterations, which is enough to collapse a star.
    node_rank, neighbour_rank = (
        F.struct(
            _node_priority(endpoint, iteration // 2), F.col(endpoint).alias("leader")
        )
        for endpoint in ("node", "neighbour")
    )
    min_exprs = {
        "first": F.least(node_rank, neighbour_rank),
        "first_neighbour": F.col("neighbour"),
    }
    if max_rows <= MAX_BROADCAST_ROWS:
        arcs = _to_bidirectional_arcs(edges).repartition("node").distinct()
        arcs = arcs.withColumns(
            {
                name: F.min(expr).over(Window.partitionBy("node"))
                for name, expr in min_exprs.items()
            }
        )
    else:
        aggregations = {name: ("min", expr) for name, expr in min_exprs.items()}
        arcs = with_group_totals(
            _to_bidirectional_arcs(edges).distinct(),
            ["node"],
            ["neighbour"],
            aggregations,
        )
    return arcs.selectExpr(
        "node", "neighbour", "first.leader", "neighbour = first_neighbour AS speaks"
    )


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, always_salted: bool = False
) -> DataFrame:
    """Label each node with its ``component``, identified by an arbitrary member, and save the result in ``scratch``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the first, by
    priority, of itself and its neighbours, until no edges remain. The merges are then composed.
    ``always_salted`` spreads high-degree nodes across tasks even in iterations with few rows.
    """
    leader_mappings = []
    min_rows = MAX_BROADCAST_ROWS + 1 if always_salted else 0
    edges, num_rows = scratch.save_counting(edges.select("a", "b"))
    for iteration in count():
        arcs, num_rows = scratch.save_counting(
            _build_arcs_with_leaders(edges, max(num_rows, min_rows), iteration)
        )
        if leader_mappings and not num_rows:
            break
        leader_mappings.append(
            (arcs.filter("speaks").select("node", "leader"), max(num_rows, min_rows))
        )
        # Grouping an edge's two arcs yields the leaders of both endpoints without a join.
        arcs_by_edge = arcs.groupBy(
            F.least("node", "neighbour"), F.greatest("node", "neighbour")
        )
        edges = arcs_by_edge.agg(
            F.min("leader").alias("a"), F.max("leader").alias("b")
        ).filter("a <> b")

    components = leader_mappings.pop()[0].toDF("node", "component")
    for leaders, num_rows in reversed(leader_mappings):
        joined = _join_on_node(
            leaders,
            num_rows,
            components.toDF("leader", "component"),
            "leader",
            "node",
            "left",
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return scratch.save(components)


def _rake_and_compress(edges: DataFrame, iteration: int) -> DataFrame:
    """Run one tree contraction iteration, mapping each edge to the edge it merges ``into`` and that
    edge's endpoints. ``dangles`` flags edges incident to a leaf.

    A degree-2 node is spliced out only if it precedes both neighbours by priority, so that no
    edge is spliced at both endpoints in the same iteration.
    """
    incident_edge = F.struct("edge", "neighbour")
    nodes = (
        _to_bidirectional_arcs(edges, "edge")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.min(incident_edge).alias("one"),
            F.max(incident_edge).alias("other"),
        )
    )
    priority = _node_priority("node", iteration)
    is_leaf = F.col("degree") == 1
    is_spliced = (
        (F.col("degree") == 2)
        & (priority < _node_priority("one.neighbour", iteration))
        & (priority < _node_priority("other.neighbour", iteration))
    )
    spliced_into = F.expr(
        "struct(one.edge AS into, one.neighbour AS a, other.neighbour AS b)"
    )
    edge_updates = nodes.filter(is_leaf | is_spliced).select(
        F.explode(F.array_distinct(F.array("one.edge", "other.edge"))).alias("edge"),
        F.when(is_spliced, spliced_into).alias("spliced"),
        is_leaf.alias("dangles"),
    )
    unchanged = edges.selectExpr(
        "edge", "struct(edge AS into, a, b) AS kept", "false AS dangles"
    )
    return (
        unchanged.unionByName(edge_updates, allowMissingColumns=True)
        .groupBy("edge")
        .agg(
            F.coalesce(F.max("spliced"), F.max("kept")).alias("fate"),
            F.bool_or("dangles").alias("dangles"),
        )
        .select("edge", "fate.*", "dangles")
    )


def two_core(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core, which remain after repeatedly removing degree-1 nodes.

    Uses tree contraction (Miller and Reif, 1985): each iteration drops leaf edges and splices chains.
    Spliced edges are kept or dropped together, and are mapped back to the original edges at the end.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        indexed_edges = scratch.save(
            edges.withColumn("edge", F.monotonically_increasing_id())
        )
        remaining, edge_mappings = indexed_edges.select("edge", "a", "b"), []
        for iteration in count():
            edge_mapping, num_dangling = scratch.save_counting(
                _rake_and_compress(remaining, iteration), "dangles"
            )
            if not num_dangling:
                break
            edge_mappings.append(edge_mapping)
            merged = edge_mapping.groupBy(F.col("into").alias("edge"), "a", "b").agg(
                F.bool_or("dangles").alias("dangles")
            )
            remaining = merged.filter(~F.col("dangles")).drop("dangles")

        core_edge_ids = edge_mapping.select("edge")
        for edge_mapping in reversed(edge_mappings):
            core_edge_ids = edge_mapping.join(
                core_edge_ids.toDF("into"), "into", "semi"
            ).select("edge")
        return materialize(
            indexed_edges.join(core_edge_ids, "edge", "semi").drop("edge")
        )


def _edges_to_walks(edges: DataFrame) -> DataFrame:
    """Convert edges to one-step walks. A walk leaves ``node`` via ``first`` and reaches ``far`` via ``last`` in ``steps`` hops."""
    return _to_bidirectional_arcs(edges).selectExpr(
        "node", "neighbour AS first", "neighbour AS far", "node AS last", "1L AS steps"
    )


def _build_chain_transitions(walks: DataFrame) -> DataFrame:
    """For each degree-2 node, map a walk's previous node (``came_from``) to its next node (``first``)."""
    adjacency = walks.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.min("first").alias("a"),
        F.max("first").alias("b"),
    )
    return adjacency.filter("degree = 2").selectExpr(
        "node",
        "inline(array(struct(a AS came_from, b AS first), struct(b AS came_from, a AS first)))",
    )


def _double_walks(
    walks: DataFrame, transitions: DataFrame, max_steps: int
) -> DataFrame:
    """Extend each walk that ends at a degree-2 node with the walk continuing from it (pointer doubling)."""
    continuations = walks.join(transitions, ["node", "first"]).selectExpr(
        "node AS far",
        "came_from AS last",
        "far AS next_far",
        "last AS next_last",
        "steps AS next_steps",
    )
    # A walk around a cycle would grow forever, so stop extending it once it exceeds any possible distance.
    return walks.join(
        continuations.filter(F.col("next_steps") < max_steps), ["far", "last"], "left"
    ).selectExpr(
        "node",
        "first",
        "coalesce(next_far, far) AS far",
        "coalesce(next_last, last) AS last",
        "steps + coalesce(next_steps, 0) AS steps",
        "next_steps IS NOT NULL AS grew",
    )


def _walks_to_arcs(walks: DataFrame) -> DataFrame:
    return walks.selectExpr(
        "inline(array(struct(node, far), struct(far AS node, node AS far)))",
        "steps AS length",
    )


def _contract_low_degree_nodes(
    arcs: DataFrame, max_rows: int, iteration: int
) -> DataFrame:
    """Replace an independent set of low-degree nodes with shortcuts between their neighbours and return the arcs.

    A node is contracted if it precedes all its neighbours by degree and priority, so adjacent nodes never both
    are. Distances between the remaining nodes are preserved. ``is_new`` flags arcs that were added or shortened.
    """
    low_degree_nodes = (
        arcs.groupBy("node")
        .count()
        .filter(F.col("count") <= MAX_BYPASSED_DEGREE)
        .select("node")
    )
    arcs_by_node = _join_on_node(
        arcs, max_rows, low_degree_nodes, "node", "far", "semi"
    ).groupBy("node")
    rank = F.struct(F.count("*"), _node_priority("node", iteration)).alias("turn")
    nodes = arcs_by_node.agg(
        F.collect_list(F.struct("far", "length")).alias("ways"), rank
    )
    min_neighbour_ranks = (
        nodes.selectExpr("explode(ways.far) AS node", "turn")
        .groupBy("node")
        .agg(F.min("turn").alias("rival"))
    )
    contracted_nodes = nodes.join(min_neighbour_ranks, "node", "left").filter(
        "rival IS NULL OR turn < rival"
    )
    # A row with a null length is a tombstone that deletes its arc.
    changes = contracted_nodes.selectExpr(
        "node", "ways", "explode(ways) AS way"
    ).selectExpr(
        """inline(concat(
        transform(ways, other -> struct(way.far AS node, other.far AS far, way.length + other.length AS length)),
        array(struct(node, way.far AS far, NULL AS length), struct(way.far AS node, node AS far, NULL AS length))
    ))"""
    )
    combined = arcs.withColumn("held", F.col("length")).unionByName(
        changes.filter("node <> far"), allowMissingColumns=True
    )
    is_new = F.expr("min(length) IS DISTINCT FROM min(held) AS is_new")
    is_deleted = F.expr("any(length IS NULL) AS gone")
    merged = combined.groupBy("node", "far").agg(
        F.min("length").alias("length"), is_new, is_deleted
    )
    return merged.filter("NOT gone").drop("gone")


def _iter_shortcut_arcs(
    edges: DataFrame, scratch: ScratchSpace
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Yield the known arcs, the new shortcut arcs and an upper bound on their row count for each search iteration.

    Walks along degree-2 chains first double in length. Once they span from junction to junction, each
    iteration contracts a fraction of the junctions (Geisberger, Sanders, Schultes and Delling, 2008).
    """
    walks, max_rows = scratch.save_counting(_edges_to_walks(edges))
    base_arcs = walks.selectExpr("node", "far", "steps AS length")
    transitions = scratch.save(_build_chain_transitions(walks))
    any_extended = True
    while any_extended:
        walks, any_extended = scratch.save_counting(
            _double_walks(walks, transitions, max_rows), "grew"
        )
        known_arcs = base_arcs.union(
            _walks_to_arcs(walks.filter("steps > 1 AND NOT grew"))
        )
        yield known_arcs, _walks_to_arcs(walks.filter("grew")), 3 * max_rows

    arcs = (
        walks.join(transitions, ["node", "first"], "anti")
        .filter("node <> far")
        .groupBy("node", "far")
    )
    arcs = arcs.agg(F.min("steps").alias("length"))
    num_remaining = max_rows
    max_rows = 3 * max_rows
    for iteration in count():
        if iteration % _MAX_UNION_TABLES == 0 or not num_remaining:
            known_arcs, max_rows = scratch.save_counting(known_arcs)
        while not num_remaining:
            yield known_arcs, known_arcs.limit(0), max_rows
        remaining, num_remaining = scratch.save_counting(
            _contract_low_degree_nodes(arcs, num_remaining, iteration)
        )
        arcs = remaining.drop("is_new")
        shortcuts = remaining.filter("is_new").drop("is_new")
        max_rows = max_rows + num_remaining
        yield known_arcs, shortcuts, max_rows
        known_arcs = known_arcs.union(shortcuts)


def _propagate_labels(labels: DataFrame, arcs: DataFrame, max_rows: int) -> DataFrame:
    """Propagate each node's label along its outgoing arcs, adding the arc length to ``steps``."""
    propagated_label = F.col("label").withField(
        "steps", F.col("label.steps") + F.col("length")
    )
    return (
        _join_on_node(arcs, max_rows, labels, "node", "far", "inner")
        .select("far", propagated_label)
        .toDF("node", "label")
    )


def _find_improved_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the minimum candidate ``label`` for each node where it improves on all current labels."""
    combined = labels.withColumn("held", F.col("label")).unionByName(
        candidates, allowMissingColumns=True
    )
    min_labels = combined.groupBy("node").agg(
        F.min("label").alias("label"), F.min("held").alias("held")
    )
    return min_labels.filter("label IS DISTINCT FROM held").drop("held")


def _min_label_per_node(label_dfs: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, label_dfs)
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )


def find_nearest_source(
    edges: DataFrame, sources: DataFrame, payload_cols: Sequence[str]
) -> DataFrame:
    """Return each reachable node's minimum ``steps`` from a source and the smallest payload at that distance.

    ``sources`` has node, initial steps and ``payload_cols``; edges must be distinct. Labels propagate
    along edges and increasingly long shortcuts until convergence. Each iteration writes only the improved
    labels, and only those are propagated along previously known arcs. Chains, ladders and other narrow
    subgraphs converge in a number of iterations logarithmic in their length. A wide mesh has few nodes
    to contract, and needs up to one iteration per hop across it.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        label_dfs = [
            scratch.save(
                _min_label_per_node(
                    [
                        sources.select(
                            "node", F.struct("steps", *payload_cols).alias("label")
                        )
                    ]
                )
            )
        ]
        for known_arcs, new_arcs, max_rows in _iter_shortcut_arcs(edges, scratch):
            current_labels = reduce(DataFrame.union, label_dfs)
            candidates = _propagate_labels(label_dfs[-1], known_arcs, max_rows).union(
                _propagate_labels(current_labels, new_arcs, max_rows)
            )
            frontier, num_improved = scratch.save_counting(
                _find_improved_labels(current_labels, candidates)
            )
            if not num_improved:
                return materialize(
                    _min_label_per_node(label_dfs).select("node", "label.*")
                )
            if len(label_dfs) == _MAX_UNION_TABLES:
                label_dfs = [scratch.save(_min_label_per_node(label_dfs))]
            label_dfs.append(frontier)
