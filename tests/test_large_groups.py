"""Test that operators that split large groups across tasks match their single-task equivalents."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    MOVIES,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    make_record,
    make_records_df,
)
from viewtally.operators.neighbours import find_nearest_neighbours
from viewtally.operators.ranking import exact_median, compute_value_distribution
from viewtally.operators.skew import lookup_join, with_group_totals
from viewtally.reports import apps, content
from viewtally.sources.tables import read_archive
from viewtally.sql import get_expected_sql


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows share a hot key and a third of the values are tied."""
    rng = random.Random(5)
    data = [
        (
            rng.choice(["hot", "", f"key{rng.randrange(30)}"]),
            n,
            rng.choice([7.0, -1.5 * n, n / 4]),
        )
        for n in range(3000)
    ]
    return spark.createDataFrame(data, "key string, number int, value double")


def test_distribution_across_partitions_matches_local_sort(rows):
    distribution_df = compute_value_distribution(rows, ["key"], "value", slices=13)
    values_by_key = {
        key: sorted(values)
        for key, values in rows.groupBy("key").agg(F.collect_list("value")).collect()
    }
    for row in distribution_df.collect():
        group = values_by_key[row.key]
        rows_before = group.index(row.value)
        assert (row.occurrences, row.rows_before, row.rows_total) == (
            group.count(row.value),
            rows_before,
            len(group),
        )
        assert (row.sum_before, row.sum_total) == (sum(group[:rows_before]), sum(group))
    medians_df = distribution_df.groupBy("key").agg(exact_median("value"))
    assert_same_rows(
        medians_df,
        [(key, statistics.median(group)) for key, group in values_by_key.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_above_broadcast_threshold(spark, rows, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("key3", 3), (None, 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, extra int")
    with_nulls_df = rows.withColumn("key", F.nullif("key", F.lit("key4")))
    salted_df = lookup_join(
        with_nulls_df,
        lookup_df,
        ["key"],
        spread_by=["number"],
        how=how,
        broadcast_bytes=0,
    )
    assert "salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, with_nulls_df.join(lookup_df, "key", how))


def test_group_totals_match_window_aggregation(rows):
    aggregations = {"size": ("sum", F.lit(1)), "least": ("min", F.col("value"))}
    key_window = Window.partitionBy("key")
    expected_df = rows.withColumns(
        {
            "size": F.count("*").over(key_window),
            "least": F.min("value").over(key_window),
        }
    )
    assert_same_rows(
        with_group_totals(rows, ["key"], ["number"], aggregations), expected_df
    )


def test_audience_overlap_matches_sql_with_small_tiles(spark, odd_dir):
    overlap_df = apps.compute_audience_overlap(
        read_archive(spark, odd_dir), apps_per_tile=3
    )
    assert_matches_sql(overlap_df, get_expected_sql(apps.app_audience_overlap), odd_dir)


def test_association_rule_thresholds_are_inclusive(spark):
    baskets = [["a", "b"]] * 12 + [["a"]] * 8 + [["b"]] * 9 + [["other"]] * 571
    records_df = make_records_df(
        spark,
        [
            make_record(f"C{n}", app=app)
            for n, basket in enumerate(baskets)
            for app in basket
        ],
    )
    assert_same_rows(
        apps.mine_association_rules(records_df), [("a", "b", 12, 0.6, 0.6 / (21 / 600))]
    )


def test_top_contracts_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "100, Partial" in get_physical_plan(
        content.top_contracts_per_category(spark, sample_dir)
    )


def test_rollup_explodes_only_aggregates_across_grains(spark):
    january_records = [
        make_record("A", "x", "VOD"),
        make_record("A", "x", "BHD"),
        make_record("A", None, None),
        make_record(None, "A", "?"),
    ]
    rollup_df = content.build_content_rollup(
        make_records_df(spark, [*january_records, make_record("A", "y", "VOD", on=40)])
    )
    (explode_node,) = (
        line
        for line in get_physical_plan(rollup_df).splitlines()
        if "Generate posexplode" in line
    )
    assert "member#" not in explode_node
    count_columns = "records", "contracts", "devices"
    subtotals_df = rollup_df.filter("grain <> 'app'").select(
        F.month("month_start"), "category", *count_columns
    )
    month_totals = [(None, None, 5, 1, 3), (1, None, 4, 1, 2), (2, None, 1, 1, 1)]
    assert_same_rows(
        subtotals_df,
        [
            *month_totals,
            (1, MOVIES, 2, 1, 1),
            (1, "Error", 2, 1, 1),
            (2, MOVIES, 1, 1, 1),
        ],
    )


def make_edge_case_vectors() -> np.ndarray:
    rng = np.random.default_rng(2)
    sparse_vectors = rng.exponential(size=(900, 6)) * (rng.random((900, 6)) < 0.5)
    dense_cluster = np.array([1, 1, 0, 0, 0, 0]) + rng.random((300, 6)) / 100
    vectors = np.vstack(
        [
            sparse_vectors[sparse_vectors.any(axis=1)],
            dense_cluster,
            np.tile([1.0, 0, 0, 0, 0, 0], (600, 1)),
        ]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "size, tolerance, block_rows",
    [(None, 0.01, 80), (None, 0.0, 80), (None, 0.01, 7), (4, 0.01, 80), (1, 0.01, 80)],
)
def test_neighbours_match_brute_force_within_tolerance(
    spark, size, tolerance, block_rows
):
    vectors = make_edge_case_vectors()[:size]
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id string, vector array<double>"
    )
    neighbours = find_nearest_neighbours(
        points_df, 6, tolerance=tolerance, block_rows=block_rows
    ).collect()

    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    sorted_similarities = -np.sort(-similarities, axis=1)
    k = min(5, len(vectors) - 1)
    assert sorted((int(row.id), row.place) for row in neighbours) == [
        (point_id, rank + 1) for point_id in range(len(vectors)) for rank in range(k)
    ]
    assert len({(row.id, row.neighbour) for row in neighbours}) == len(neighbours)
    for row in neighbours:
        assert row.similarity == pytest.approx(
            similarities[int(row.id), int(row.neighbour)], abs=1e-9
        )
        assert (
            row.similarity
            >= sorted_similarities[int(row.id), row.place - 1] - tolerance - 1e-9
        )
