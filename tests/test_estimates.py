"""Test sketch-based estimates and stratified samples against exact results."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    exact_records,
    get_physical_plan,
    make_record,
    make_records_df,
)
from viewtally.devices import usage
from viewtally.operators.profiles import build_profiles
from viewtally.quality import volume
from viewtally.reports import estimates, segments
from viewtally.sources.tables import read_archive


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def distinct(rows, field: str) -> int:
    return len({row[field] for row in rows} - {None})


def group_rows(rows, get_keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        for key in get_keys(row):
            groups[key].append(row)
    return groups


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 200,000 skewed records, each with a unique device. One hot contract has a third of the rows."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "date '2022-01-03' + int(id % 10) AS log_date",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 IN (1, 2) THEN 'just over'
                WHEN id % 1002 = 4 THEN 'just under' ELSE string(id) END AS contract""",
        "string(id) AS mac",
        "CASE WHEN id % 5 = 0 THEN 'SPORT' ELSE 'VOD' END AS app_name",
        "id * id % 10007 AS duration",
    )


def test_reach_per_week_and_category(spark, data_dir):
    def get_cube_keys(row):
        week_start = str(row["log_date"] - timedelta(row["log_date"].weekday()))
        return [
            (week, category)
            for week in (week_start, "ALL")
            for category in (row["category"], "ALL")
        ]

    groups = group_rows(exact_records(data_dir), get_cube_keys)
    reach = {
        row[:2]: row[2:]
        for row in estimates.approx_category_reach(spark, data_dir).collect()
    }
    assert reach == {
        key: (
            len(rows),
            *(
                pytest.approx(distinct(rows, field), rel=0.05, abs=2)
                for field in ("contract", "mac")
            ),
        )
        for key, rows in groups.items()
    }


def test_duration_quantiles(spark, data_dir):
    rows_with_duration = [
        row for row in exact_records(data_dir) if row["duration"] is not None
    ]
    groups = group_rows(
        rows_with_duration,
        lambda row: [(row["log_date"].replace(day=1), row["category"])],
    )
    result = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(list(groups))
    for row in result:
        durations = sorted(record["duration"] for record in groups[row[:2]])
        assert row.records == len(durations) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(durations, value) + 1
            max_rank = bisect.bisect_right(durations, value)
            tolerance = len(durations) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )


def test_merged_device_counts(spark, data_dir):
    groups = group_rows(
        exact_records(data_dir),
        lambda row: [row["contract"]] if row["contract"] is not None else [],
    )
    merged = collect_by_key(usage.merged_distinct_devices(spark, data_dir))
    assert merged.keys() == groups.keys()
    for contract, rows in groups.items():
        assert merged[contract].active_days == distinct(rows, "log_date")
        assert merged[contract].approx_devices == pytest.approx(
            distinct(rows, "mac"), rel=0.05, abs=1
        )
        assert (merged[contract].approx_devices == 0) == (distinct(rows, "mac") == 0)


def test_device_sketch_size_is_bounded_and_merge_is_idempotent(spark, crowd):
    edge_cases_df = make_records_df(
        spark, [make_record("empty mac", mac=""), make_record("no mac", mac=None)]
    ).select(*crowd.columns)
    sketches_df = usage.build_daily_device_sketches(
        crowd.filter("contract = 'hot'").union(edge_cases_df)
    )
    assert sketches_df.agg(F.max(F.length("devices"))).first()[0] < 17_000
    merged = collect_by_key(usage.merge_device_sketches(sketches_df.union(sketches_df)))
    assert merged["hot"][1:] == (10, pytest.approx(66_667, rel=0.05))
    assert (merged["empty mac"].approx_devices, merged["no mac"].approx_devices) == (
        1,
        0,
    )


def assert_heavy_hitters(actual_df, rows):
    approx_counts = {row[:2]: row.approx_records for row in actual_df.collect()}
    for field_name, column in (("Contract", "contract"), ("Mac", "mac")):
        exact_counts = Counter(row[column] for row in rows if row[column] is not None)
        total = sum(exact_counts.values())
        for value, count in exact_counts.items():
            estimate = approx_counts.pop((field_name, value), None)
            if estimate is None:
                assert count < 0.002 * total
            else:
                assert count >= 0.001 * total >= abs(estimate - count)
    assert not approx_counts


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(
        volume.heavy_hitter_keys(spark, data_dir), exact_records(data_dir)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    assert_heavy_hitters(volume.find_heavy_hitters(crowd.coalesce(2)), crowd.collect())


def test_stratified_sample_has_exact_stratum_sizes_and_ignores_row_order(
    spark, data_dir
):
    records_df = read_archive(spark, data_dir)
    profiles = collect_by_key(build_profiles(records_df))
    segment_sizes = Counter(profile.most_watched for profile in profiles.values())
    sample = segments.stratified_profile_sample(spark, data_dir).collect()
    assert Counter(row.most_watched for row in sample) == {
        label: math.ceil(n / 20) for label, n in segment_sizes.items()
    }
    for row in sample:
        profile, size = profiles[row.contract], segment_sizes[row.most_watched]
        assert row[1:] == (
            profile.most_watched,
            sum(profile[1:6]),
            size / math.ceil(size / 20),
        )
    reordered_df = records_df.repartition(5).sortWithinPartitions("mac")
    assert_same_rows(
        segments.draw_stratified_sample(build_profiles(reordered_df)), sample
    )


def test_stratified_sample_is_uniform_within_segment(crowd):
    profiles_df = build_profiles(crowd).filter("most_watched = 'Thể Thao'")
    sample_df = segments.draw_stratified_sample(profiles_df)
    assert "SinglePartition" not in get_physical_plan(sample_df)
    sampled_contracts = {row.contract for row in sample_df.collect()}
    population = profiles_df.collect()
    for sort_key in (lambda row: row.contract, lambda row: (row.sport, row.contract)):
        lower_half = {
            row.contract
            for row in sorted(population, key=sort_key)[: len(population) // 2]
        }
        assert (
            0.45 < len(sampled_contracts & lower_half) / len(sampled_contracts) < 0.55
        )
