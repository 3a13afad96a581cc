"""Tests for the profile business rules, using datasets small enough to verify by hand."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    ENTERTAINMENT,
    KIDS,
    MOVIES,
    SPORT,
    TV,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    make_record,
    make_records_df,
)
from viewtally.operators import steps
from viewtally.operators.profiles import (
    build_profiles,
    build_profiles_by_file,
    compute_contract_totals,
    merge_profiles,
    merge_totals,
    with_labels,
)
from viewtally.plans.archive import (
    archive_contract_profile,
    keep_latest_versions,
    build_taste_lists,
)
from viewtally.plans.exploration import build_exploratory_profiles
from viewtally.taxonomy import STANDARD, Category, Taxonomy

RECORDS = [
    make_record("leader changes", "m1", "CHANNEL", 100, on=1),
    make_record("leader changes", "m1", "KPlus", 50, on=1),
    make_record("leader changes", "m2", "VOD", 200, on=2),
    make_record("tie", "m3", "SPORT", 60, on=1),
    make_record("tie", "m3", "CHILD", 60, on=2),
    make_record("unmapped only", "m4", "kplus", 500, on=1),
    make_record("unmapped only", "m4", None, 20, on=2),
    make_record("no device", None, "RELAX", 1, on=1),
    make_record("no device", None, "DSHD", 900, on=1),
    make_record("no duration", "m5", "FIMS", None, on=1),
    make_record("negative", "m6", "CHANNEL", -10, on=2),
    make_record("repeated", "m7", "SPORT", 5, on=2),
    make_record("repeated", "m7", "SPORT", 5, on=2),
    make_record(None, "m8", "VOD", 70, on=1),
]

EXPECTED_PROFILES = [
    ("leader changes", 150.0, 200.0, 0.0, 0.0, 0.0, 3, MOVIES, TV),
    ("tie", 0.0, 0.0, 0.0, 60.0, 60.0, 2, KIDS, KIDS),
    ("unmapped only", 0.0, 0.0, 0.0, 0.0, 0.0, 2, TV, "Error"),
    ("no device", 900.0, 0.0, 1.0, 0.0, 0.0, 0, TV, ENTERTAINMENT),
    ("no duration", 0.0, 0.0, 0.0, 0.0, 0.0, 1, TV, "Error"),
    ("negative", -10.0, 0.0, 0.0, 0.0, 0.0, 1, MOVIES, "Error"),
    ("repeated", 0.0, 0.0, 0.0, 0.0, 10.0, 2, SPORT, SPORT),
]

FILE_RECORD_SCHEMA = (
    "file_name string, contract string, mac string, app_name string, duration double"
)


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(spark, RECORDS)


def test_builds_profiles_in_single_pass(records):
    assert_same_rows(build_profiles(records), EXPECTED_PROFILES)


def test_builds_profiles_by_file(records):
    assert_same_rows(
        build_profiles_by_file(records.withColumn("file_name", F.col("log_date"))),
        EXPECTED_PROFILES,
    )


def test_composed_steps_produce_same_profiles(records):
    totals = steps.sum_by_category(
        steps.select_viewing_time(steps.with_category(records))
    )
    device_counts = steps.count_devices(records).select("contract", "total_devices")
    assert_same_rows(
        with_labels(
            steps.join_on_contract(steps.pivot_taxonomy(totals), device_counts)
        ),
        EXPECTED_PROFILES,
    )


def test_nan_zeroes_full_total_in_single_pass_but_only_file_subtotal_by_file(spark):
    rows = [
        ("a", "C", "m", "VOD", math.nan),
        ("a", "C", "m", "VOD", 5.0),
        ("b", "C", "m", "VOD", 7.0),
    ]
    records = spark.createDataFrame(rows, FILE_RECORD_SCHEMA)
    assert build_profiles(records).first().movies == 0
    assert build_profiles_by_file(records).first().movies == 7


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c"]),
            st.sampled_from(["C1", "C2", "", None]),
            st.sampled_from(["m", None]),
            st.sampled_from([*STANDARD.codes, "other", None]),
            st.none() | st.integers(-5, 5).map(float),
        ),
        max_size=30,
    )
)
def test_profiles_are_independent_of_file_split_and_merge_order(spark, rows):
    records = spark.createDataFrame(rows, FILE_RECORD_SCHEMA)
    partial_totals = compute_contract_totals(records, per=["file_name"])
    merged_df = merge_totals(partial_totals.filter("file_name <> 'c'"))
    increment_df = partial_totals.filter("file_name = 'c'").drop("file_name")
    assert_same_rows(
        merge_profiles(steps.union_partial_profiles(merged_df, increment_df)),
        build_profiles(records),
    )


def test_exploratory_profiles_include_unmapped_duration_and_count_all_records(records):
    profiles = collect_by_key(build_exploratory_profiles(records))
    assert (
        profiles["unmapped only"].unmapped,
        profiles["unmapped only"].customer_taste,
    ) == (520, "Error")
    assert profiles["no device"].total_devices == 2
    assert dict(build_exploratory_profiles(records).dtypes)["tv"] == "bigint"


def test_dynamic_pivot_includes_only_observed_categories(records):
    viewing_time_df = steps.select_viewing_time(
        steps.with_category(records.filter("contract IN ('tie', 'unmapped only')"))
    )
    assert steps.pivot_observed_categories(viewing_time_df).columns == [
        "contract",
        "unmapped",
        "kids",
        "sport",
    ]


def test_taste_list_includes_all_watched_categories(records):
    taste_lists = collect_by_key(build_taste_lists(records))
    assert taste_lists["leader changes"][1:] == (f"{TV}, {MOVIES}", 2)
    assert taste_lists["negative"][1:] == ("Error", 0)


def test_deduplication_keeps_latest_version_and_all_null_id_records(spark):
    rows = [
        make_record(record_id="a", duration=900, delay=1),
        make_record(record_id="a", duration=None, delay=5),
        make_record(record_id="a", duration=3, delay=5),
        make_record(record_id=None, duration=1),
        make_record(record_id=None, duration=1),
    ]
    deduplicated_df = keep_latest_versions(make_records_df(spark, rows)).select(
        "record_id", "duration"
    )
    assert_same_rows(deduplicated_df, [("a", 3), (None, 1), (None, 1)])


def test_custom_taxonomy_controls_columns_tie_breaking_and_taste(records):
    taxonomy = Taxonomy(
        (
            Category("Games", "games", ("SPORT",)),
            Category("Cartoons", "cartoons", ("CHILD",)),
        ),
        taste_order=("cartoons", "games"),
        fallback="None",
    )
    profiles = collect_by_key(build_profiles(records, taxonomy=taxonomy))
    assert tuple(profiles["tie"]) == ("tie", 60.0, 60.0, 2, "Games", "Cartoons")
    assert profiles["negative"].customer_taste == "None"


@pytest.mark.parametrize(
    "categories, taste_order",
    [
        ([("A", "a", ("X",))], ["a"]),
        ([("A", "a", ("X",)), ("B", "b", ("X",))], ["a", "b"]),
        ([("A", "a", ("X",)), ("Error", "b", ("Y",))], ["a", "b"]),
        ([("A", "a", ("X",)), ("B", "b", ("Y",))], ["a"]),
    ],
)
def test_rejects_invalid_taxonomy(categories, taste_order):
    with pytest.raises(ValueError):
        Taxonomy(tuple(Category(*fields) for fields in categories), tuple(taste_order))


def test_archive_profile_plan_has_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    profiles = archive_contract_profile(spark, sample_dir)
    plan = get_physical_plan(profiles)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "IsNotNull(_source.Contract)" in plan
    assert not any(
        fragment in plan for fragment in ("Join", "Python", "received_at", "_id#")
    )
