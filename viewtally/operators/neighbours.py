"""Approximate k-nearest-neighbour search by cosine similarity on non-negative unit vectors, with an error bound.

Vectors are sorted along a Z-order curve and split into blocks of bounded size, which co-locates similar
vectors however skewed their distribution is. Each vector first searches its own block. That resolves
most of them, because no bounding box can contain a neighbour that is better by more than the tolerance.
The rest traverse a two-level index and probe only the blocks that cannot be pruned.
Given B blocks, each run of sqrt(B) forms a region. Only the region boxes are broadcast, while the block
boxes stay in a DataFrame, so a vector is compared with about sqrt(B) boxes at each level.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from viewtally.workspace import ScratchSpace, materialize

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCKS_PER_REGION = 1 << 32
# A heavily probed block or region is replicated across tasks, each handling about this many queries.
_PROBES_PER_TASK = 50_000
_MATMUL_BATCH_ROWS = 128
_QUERY_SCHEMA = "id string, vector array<double>, visits array<bigint>"

# Z-order key with eight levels, each interleaving one more bit of every coordinate.
_Z_ORDER_SQL = """transform(sequence(1, 8), level ->
    aggregate(vector, 0L, (bits, x) -> bits * 2 + CAST(least(x, 0.999999D) * shiftleft(1, level) AS BIGINT) % 2))"""


def _top_k_by_cosine(
    ids: np.ndarray,
    vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and cosines of each vector's top k candidates, best first, padding cosines with -inf if too few."""
    self_indices = pd.Index(candidate_ids).get_indexer(ids)
    top_indices = np.empty((len(ids), k), np.intp)
    cosines = np.empty((len(ids), k))
    for start in range(0, len(ids), _MATMUL_BATCH_ROWS):
        batch = slice(start, start + _MATMUL_BATCH_ROWS)
        scores = vectors[batch] @ candidates.T
        self_cols = self_indices[batch]
        rows = np.arange(len(scores))
        scores[rows[self_cols >= 0], self_cols[self_cols >= 0]] = -np.inf
        # For small k, repeated argmax is several times faster than argpartition.
        for rank in range(k):
            top_indices[batch, rank] = best = scores.argmax(axis=1)
            cosines[batch, rank] = scores[rows, best]
            scores[rows, best] = -np.inf
    return candidate_ids[top_indices], np.minimum(cosines, 1.0)


def _candidate_box_mask(
    vectors: np.ndarray, thresholds: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a vector-by-box mask of the boxes that could contain a unit vector with a cosine above the threshold."""
    squared_distances = np.zeros((len(vectors), len(low)))
    for coordinates, lows, highs in zip(vectors.T[:, :, None], low.T, high.T):
        squared_distances += (coordinates - coordinates.clip(lows, highs)) ** 2
    return np.minimum(1 - squared_distances / 2, vectors @ high.T) > thresholds[:, None]


def _select_by_mask(values: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Return the values selected by each row of a boolean mask."""
    return np.split(values[mask.nonzero()[1]], mask.sum(axis=1).cumsum()[:-1])


def _search_own_block(
    block: pd.DataFrame, region_index: dict[str, np.ndarray], k: int, tolerance: float
) -> pd.DataFrame:
    """Find each vector's initial top k neighbours and the regions that could contain better ones."""
    ids = block["id"].to_numpy()
    vectors = np.stack(block["vector"])
    neighbour_ids, cosines = _top_k_by_cosine(ids, vectors, ids, vectors, k)
    probe_mask = np.zeros((len(ids), len(region_index["region"])), bool)

    unresolved = np.flatnonzero(cosines[:, -1] + tolerance < 1)
    if len(unresolved):
        # One landmark per region represents each dense cluster, which avoids probing all of its blocks.
        is_outside_block = ~pd.Index(region_index["id"]).isin(ids)
        candidate_ids = np.concatenate([ids, region_index["id"][is_outside_block]])
        candidates = np.concatenate([vectors, region_index["vector"][is_outside_block]])
        neighbour_ids[unresolved], cosines[unresolved] = _top_k_by_cosine(
            ids[unresolved], vectors[unresolved], candidate_ids, candidates, k
        )
        probe_mask[unresolved] = _candidate_box_mask(
            vectors[unresolved],
            cosines[unresolved, -1] + tolerance,
            region_index["low"],
            region_index["high"],
        )
    result_cols = {
        "names": list(neighbour_ids),
        "cosines": list(cosines),
        "visits": _select_by_mask(region_index["region"], probe_mask),
    }
    return block[["id", "vector", "block"]].assign(**result_cols)


def _select_probe_blocks(pdf: pd.DataFrame, k: int, tolerance: float) -> pd.DataFrame:
    """Select each query's blocks to probe in a region: those of its best landmarks and those that cannot be pruned."""
    boxes = pdf[pdf["to_beat"].isna()]
    queries = pdf[pdf["to_beat"].notna()]
    block_ids, probes = boxes["block"].to_numpy(), []
    landmarks, low, high = (
        np.stack(boxes[column]) for column in ("vector", "low", "high")
    )
    for start in range(0, len(queries), 8 * _MATMUL_BATCH_ROWS):
        batch = queries.iloc[start : start + 8 * _MATMUL_BATCH_ROWS]
        vectors = np.stack(batch["vector"])
        thresholds = batch["to_beat"].to_numpy()
        is_other_block = block_ids != batch["block"].to_numpy()[:, None]
        cosines = np.where(is_other_block, vectors @ landmarks.T, -np.inf)
        top_indices = np.argsort(-cosines, axis=1)[:, :k]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        # The k-th best landmark gives a lower bound that any other block must exceed.
        lower_bounds = (
            np.maximum(thresholds, top_cosines[:, -1])
            if len(block_ids) >= k
            else thresholds
        )
        probe_mask = (
            _candidate_box_mask(vectors, lower_bounds + tolerance, low, high)
            & is_other_block
        )
        query_indices, ranks = np.nonzero(
            (top_cosines > thresholds[:, None]) & (lower_bounds > thresholds)[:, None]
        )
        probe_mask[query_indices, top_indices[query_indices, ranks]] = True
        probes += _select_by_mask(block_ids, probe_mask)
    return queries[["id", "vector", "to_beat"]].assign(
        visits=pd.Series(probes, queries.index, dtype=object)
    )


def _search_probed_block(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return up to k block members per query that are more similar than its current k-th neighbour."""
    members = pdf[pdf["to_beat"].isna()]
    queries = pdf[pdf["to_beat"].notna()]
    if queries.empty:
        return pd.DataFrame(columns=["id", "neighbour", "similarity"])
    ids = queries["id"].to_numpy()
    neighbour_ids, cosines = _top_k_by_cosine(
        ids,
        np.stack(queries["vector"]),
        members["id"].to_numpy(),
        np.stack(members["vector"]),
        k,
    )
    rows, ranks = np.nonzero(cosines > queries["to_beat"].to_numpy()[:, None])
    return pd.DataFrame(
        {
            "id": ids[rows],
            "neighbour": neighbour_ids[rows, ranks],
            "similarity": cosines[rows, ranks],
        }
    )


def _assign_blocks(points: DataFrame, num_points: int, block_rows: int) -> DataFrame:
    """Assign each point to a region and block by Z-order."""
    num_regions = max(math.ceil(math.sqrt(num_points / block_rows)), 1)
    partitioned = points.withColumn("z", F.expr(_Z_ORDER_SQL)).repartitionByRange(
        num_regions, "z", "id"
    )
    # The low 33 bits of monotonically_increasing_id are the row number within the partition.
    block_offset = F.expr(f"monotonically_increasing_id() % {1 << 33} DIV {block_rows}")
    with_region = partitioned.sortWithinPartitions("z", "id").withColumn(
        "region", F.spark_partition_id().cast("bigint")
    )
    return with_region.select(
        "id",
        "vector",
        "region",
        (F.col("region") * _BLOCKS_PER_REGION + block_offset).alias("block"),
    )


def _compute_bounding_boxes(
    df: DataFrame, group_cols: list[str], low_col: str, high_col: str, dimensions: int
) -> DataFrame:
    """Compute each group's bounding box and pick one of its points as a landmark."""

    def corner_sql(agg_func: str, column: str) -> str:
        return f"array({', '.join(f'{agg_func}({column}[{axis}])' for axis in range(dimensions))})"

    landmark_aggs = {"id": "min(id)", "vector": "min_by(vector, id)"}
    aggregations = {
        "low": corner_sql("min", low_col),
        "high": corner_sql("max", high_col),
        **landmark_aggs,
    }
    return df.groupBy(*group_cols).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregations.items())
    )


def _build_region_index(
    block_boxes: DataFrame, dimensions: int
) -> dict[str, np.ndarray]:
    """Collect the region bounding boxes as arrays. A trillion points in blocks of 2,048 yield about 22,000 regions."""
    regions = _compute_bounding_boxes(
        block_boxes, ["region"], "low", "high", dimensions
    )
    rows = regions.collect()
    return {
        name: np.array([row[name] for row in rows], object if name == "id" else None)
        for name in regions.columns
    }


def _extract_neighbours(search_results: DataFrame) -> DataFrame:
    exploded = search_results.select(
        "id", "cosines", F.posexplode("names").alias("position", "neighbour")
    )
    neighbours = exploded.selectExpr(
        "id", "position + 1 AS place", "neighbour", "cosines[position] AS similarity"
    )
    return neighbours.where(F.col("similarity") > -math.inf)


def _group_queries_with_targets(
    queries: DataFrame, targets: DataFrame, target_col: str
) -> GroupedData:
    """Group queries with the rows of each region or block in their ``visits``, salting hot keys by ``lane``."""
    queries = queries.withColumn(target_col, F.explode("visits")).drop("visits")
    salt_counts = queries.groupBy(target_col).agg(
        F.ceil(F.count("*") / _PROBES_PER_TASK).alias("lanes")
    )
    salted_queries = queries.join(salt_counts, target_col).withColumn(
        "lane", F.pmod(F.xxhash64("id"), "lanes")
    )
    replicated_targets = targets.join(salt_counts, target_col).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return salted_queries.unionByName(
        replicated_targets, allowMissingColumns=True
    ).groupBy(target_col, "lane")


def find_nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int = 5,
    tolerance: float = 0.01,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return the k nearest other points for each point, as id, place (rank), neighbour and similarity.

    ``points`` has a unique string id and a vector. Every similarity is an exact cosine, at most
    ``tolerance`` below the optimum for its rank. A tolerance of 0 makes the search exact.
    """
    spark = points.sparkSession
    with ScratchSpace(spark) as scratch:
        points, num_points = scratch.save_counting(points)
        blocks = scratch.save(_assign_blocks(points, num_points, block_rows))
        boxes, num_blocks = scratch.save_counting(
            _compute_bounding_boxes(
                blocks, ["region", "block"], "vector", "vector", dimensions
            )
        )
        region_index = spark.sparkContext.broadcast(
            _build_region_index(boxes, dimensions)
        )
        # The search is CPU-bound, so set the partition count explicitly rather than by input size.
        num_partitions = max(
            min(num_blocks, spark.sparkContext.defaultParallelism), num_blocks // 32, 1
        )
        repartitioned = blocks.repartition(num_partitions, "block")
        initial_results = scratch.save(
            repartitioned.groupBy("block").applyInPandas(
                lambda block: _search_own_block(
                    block, region_index.value, k, tolerance
                ),
                f"{_QUERY_SCHEMA}, block bigint, names array<string>, cosines array<double>",
            )
        )
        region_index.destroy()

        is_resolved = F.size("visits") == 0
        queries = initial_results.select(
            "id",
            "vector",
            "block",
            "visits",
            F.element_at("cosines", k).alias("to_beat"),
        )
        routed_queries = _group_queries_with_targets(
            queries, boxes, "region"
        ).applyInPandas(
            lambda pdf: _select_probe_blocks(pdf, k, tolerance),
            f"{_QUERY_SCHEMA}, to_beat double",
        )
        probe_results = _group_queries_with_targets(
            scratch.save(routed_queries), blocks.drop("region"), "block"
        ).applyInPandas(
            lambda pdf: _search_probed_block(pdf, k),
            "id string, neighbour string, similarity double",
        )
        candidates = (
            _extract_neighbours(initial_results.where(~is_resolved))
            .drop("place")
            .union(probe_results)
        )
        deduplicated = candidates.groupBy("id", "neighbour").agg(
            F.max("similarity").alias("similarity")
        )
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
        )
        reranked = deduplicated.withColumn("place", rank).where(F.col("place") <= k)
        return materialize(
            _extract_neighbours(initial_results.where(is_resolved)).unionByName(
                reranked
            )
        )
