"""Test k-anonymous grouping, campaign allocation and adopter matching against row-by-row reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import KIDS, assert_same_rows, day, make_record, make_records_df
from viewtally.operators.grouping import similar_groups
from viewtally.operators.matching import nearest_join
from viewtally.operators.profiles import compute_contract_totals
from viewtally.plans import campaigns, release
from viewtally.reports import launches
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import session_settings

TOTALS_SCHEMA = "contract string, " + ", ".join(
    f"{column} double" for column in STANDARD.columns
)


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def sample_totals(spark, sample_dir):
    return [
        tuple(row)
        for row in compute_contract_totals(read_archive(spark, sample_dir))
        .drop("total_devices")
        .collect()
    ]


def generate_tied_totals(count, seed):
    rng = random.Random(seed)
    durations = [0.0, 0.0, 0.0, 60.0, 1800.0, *map(float, rng.sample(range(10**6), 12))]
    contracts = (f"{rng.choice('Aaé😀')}{n}" for n in range(count))
    return [
        (contract, *(rng.choice(durations[: 17 - 3 * i]) for i in range(5)))
        for contract in contracts
    ]


def to_log_features(rows):
    return np.log1p(np.array([row[1:] for row in rows]).clip(0))


def bisect_recursively(rows):
    if len(rows) < 20:
        return [rows]
    split_axis = 1 + to_log_features(rows).var(axis=0).round(9).argmax()
    rows = sorted(rows, key=lambda row: (max(row[split_axis], 0), row[0]))
    return bisect_recursively(rows[: len(rows) // 2]) + bisect_recursively(
        rows[len(rows) // 2 :]
    )


def group_by_assignment(assignment, rows):
    groups = defaultdict(list)
    rows_by_contract = {row[0]: row for row in rows}
    for contract, group_id, *_ in assignment:
        groups[group_id].append(rows_by_contract.pop(contract))
    assert not rows_by_contract
    return groups


@pytest.mark.parametrize(
    "count, task_rows", [(700, 100), (700, 1000), (39, 20), (10, 20)]
)
def test_groups_match_recursive_bisection_for_any_task_size(
    spark, many_slices, count, task_rows
):
    rows = generate_tied_totals(count, 1)
    assignment_df = similar_groups(
        spark.createDataFrame(rows, TOTALS_SCHEMA),
        "contract",
        STANDARD.columns,
        10,
        task_rows,
    )
    assert sorted(
        map(sorted, group_by_assignment(assignment_df.collect(), rows).values())
    ) == sorted(map(sorted, bisect_recursively(rows)))


def test_release_contains_only_means_of_groups_with_10_to_19_members(
    spark, sample_dir, sample_totals, tmp_path
):
    def information_loss(groups):
        return sum(
            to_log_features(members).var(axis=0).sum() * len(members)
            for members in groups
        )

    groups = group_by_assignment(
        release.anonymous_profile_release(spark, sample_dir, str(tmp_path)).collect(),
        sample_totals,
    )
    assert {len(members) for members in groups.values()} <= set(range(10, 20))
    assert information_loss(groups.values()) <= 1.01 * information_loss(
        bisect_recursively(sample_totals)
    )
    expected_means = [
        (
            group_id,
            len(members),
            *np.expm1(to_log_features(members)).mean(axis=0).tolist(),
        )
        for group_id, members in groups.items()
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "release")), expected_means)
    assert spark.read.parquet(str(tmp_path / "assignment")).columns == [
        "contract",
        "group_id",
    ]


def test_nothing_is_released_if_a_group_is_too_small(spark, tmp_path, monkeypatch):
    totals_df = spark.createDataFrame(generate_tied_totals(9, 2), TOTALS_SCHEMA)
    assert release.release_profiles(totals_df, str(tmp_path / "few")).isEmpty()
    monkeypatch.setattr(
        release,
        "similar_groups",
        lambda df, *_: df.selectExpr("contract", "1L AS group_id"),
    )
    with pytest.raises(RuntimeError, match="fewer than 10 members"):
        release.release_profiles(totals_df, str(tmp_path / "faulty"))
    assert not (tmp_path / "faulty").exists()


def reference_greedy_allocation(rows, percent):
    candidates = sorted(
        (-total, row[0], i)
        for row in rows
        for i, total in enumerate(row[1:])
        if total > 0
    )
    capacity = -(-len({row[1] for row in candidates}) * percent // 100)
    assigned = set()
    audience_sizes = Counter()
    preference_ranks = Counter()
    for negated_total, contract, campaign in candidates:
        preference_ranks[contract] += 1
        if contract not in assigned and audience_sizes[campaign] < capacity:
            assigned.add(contract)
            audience_sizes[campaign] += 1
            yield contract, STANDARD.labels[campaign], -negated_total, audience_sizes[
                campaign
            ], preference_ranks[contract]


@pytest.mark.parametrize("percent", [10, 22])
def test_audiences_match_sequential_greedy_allocation(spark, many_slices, percent):
    rows = [*generate_tied_totals(600, percent), ("negative", -5.0, 0.0, 0.0, 0.0, 0.0)]
    expected = list(reference_greedy_allocation(rows, percent))
    assert max(row[-1] for row in expected) > 2
    assert_same_rows(
        campaigns.allocate_audiences(
            spark.createDataFrame(rows, TOTALS_SCHEMA), percent
        ),
        expected,
    )


def test_audience_output_is_partitioned_by_category(
    spark, sample_dir, sample_totals, tmp_path
):
    expected = list(
        reference_greedy_allocation(
            [row for row in sample_totals if row[0] not in ("", "0")], 10
        )
    )
    assert_same_rows(
        campaigns.campaign_audience_allocation(
            spark, sample_dir, str(tmp_path / "lists")
        ),
        expected,
    )
    partition_df = spark.read.parquet(str(tmp_path / "lists" / f"category={KIDS}"))
    assert_same_rows(
        partition_df, [(row[0], *row[2:]) for row in expected if row[1] == KIDS]
    )


def test_nearest_join_finds_matches_across_partitions(spark, many_slices):
    rng = random.Random(4)
    rows = [
        (n, rng.choice([0, 0, 1, 2]), rng.choice([50, rng.randrange(400)]))
        for n in range(1500)
    ]
    candidates = [
        (n, n % 2, rng.randrange(20, 380, 10)) for n in rng.sample(range(99), 14)
    ]

    def find_nearest_id(group, value):
        group_candidates = (
            candidate for candidate in candidates if candidate[1] == group
        )
        return min(
            group_candidates,
            key=lambda candidate: (abs(candidate[2] - value), candidate),
            default=[None],
        )[0]

    input_dfs = (
        spark.createDataFrame(data, "id long, kind long, value long")
        for data in (rows, candidates)
    )
    matches_df = nearest_join(*input_dfs, ["kind"], "value", spread_by=["id"]).select(
        "id", "match.id"
    )
    assert_same_rows(
        matches_df, [(n, find_nearest_id(group, value)) for n, group, value in rows]
    )


def test_launch_report_matches_hand_computed_example(spark):
    def make_viewer_records(contract, pre_seconds, post_seconds, app_seconds=0):
        app_records = [make_record(contract, app="NEW", duration=app_seconds, on=40)]
        return [
            make_record(contract, app=None, duration=pre_seconds, on=12),
            make_record(contract, duration=post_seconds, on=67),
            *app_records,
        ]

    rows = [
        *make_viewer_records("adopter", 100, 30, 50),
        *make_viewer_records("lower", 90, 95),
        *make_viewer_records("higher", 110, 130),
    ]
    rows += [
        *make_viewer_records("unmatched", 5, 5, 7),
        make_record("unmatched", on=39),
        *make_viewer_records("0", 100, 100),
        *make_viewer_records("gone", 100, 0),
    ]
    rows += [
        make_record("adopter", on=11),
        make_record("adopter", on=68),
        make_record("stuck", app="NEW", duration=90_000, on=2),
    ]
    records_df = make_records_df(spark, rows)
    assert (
        launches.launch_day(records_df, "NEW") == day(40)
        and launches.launch_day(records_df, "absent") is None
    )
    pairs_df = launches.match_adopters_to_controls(
        launches.aggregate_pre_post_viewing(records_df, "NEW", day(40))
    )
    expected = [
        ("adopter", 1, 50, 100, 30, "higher", 110, 130, -90),
        ("unmatched", 2, 7, 65, 5, *[None] * 4),
    ]
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        launches.summarize_launch(pairs_df, day(40)), [(day(40), 1, 1, 50.0, -90.0)]
    )
