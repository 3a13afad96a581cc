"""Model tests, including evaluation on held-out data against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    KIDS,
    MOVIES,
    SPORT,
    assert_same_rows,
    collect_by_key,
    day,
    exact_records,
    make_record,
    make_records_df,
)
from viewtally.models import (
    app_categories,
    cancellation,
    clusters,
    forecast,
    lookalikes,
    next_month,
    outliers,
    recommendations,
)
from viewtally.models.files import load_json
from viewtally.models.logistic import LogisticModel, fit_logistic
from viewtally.reports.segments import compute_category_shares
from viewtally.sources.tables import read_archive, read_table
from viewtally.taxonomy import STANDARD

FEBRUARY = date(2022, 2, 1)
MARCH = date(2022, 3, 1)
APRIL = date(2022, 4, 1)


def repartition_and_reorder(df):
    return df.repartition(5).sortWithinPartitions(F.desc(df.columns[-1]))


def totals(rows, key: str, start=date.min, until=date.max) -> dict[str, Counter]:
    durations = defaultdict(Counter)
    for row in rows:
        if row["contract"] is not None and start <= row["log_date"] < until:
            durations[row["contract"]][row[key]] += row["duration"] or 0
    return durations


def compute_roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return float(np.mean((np.sign(pairwise_diffs) + 1) / 2))


def test_logistic_regression_recovers_known_weights(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(100, 10, 20_000)
    labels = rng.random(len(x)) < 1 / (1 + np.exp(-(x - 105) / 10))
    train_df = spark.createDataFrame(
        zip(x.tolist(), labels.tolist()), "x double, label boolean"
    )
    model = fit_logistic(train_df.withColumn("constant", F.lit(1)), ["x", "constant"])
    assert model.weights == {"x": pytest.approx(0.1, rel=0.06)}
    assert model.intercept == pytest.approx(-10.5, rel=0.06)
    single_class_model = fit_logistic(train_df.filter("label").limit(8), ["x"])
    assert single_class_model == LogisticModel(pytest.approx(math.log(9), rel=1e-5), {})


def test_cancellation_risk_beats_recency_baseline_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    records = read_archive(spark, large_sample_dir)
    outcomes = read_table(spark, large_sample_dir, "contract_outcomes")
    risks = collect_by_key(
        cancellation.score_holdout(records, outcomes, str(tmp_path / "first"))
    )
    holdout = collect_by_key(outcomes.filter("holdout"))
    assert risks.keys() == holdout.keys()

    last_seen = dict(records.groupBy("contract").agg(F.max("log_date")).collect())
    cancelled = [row.cancelled == 1 for row in holdout.values()]
    auc = compute_roc_auc([risks[contract].risk for contract in holdout], cancelled)
    assert auc > 0.01 + compute_roc_auc(
        [-last_seen.get(c, date.min).toordinal() for c in holdout], cancelled
    )
    metrics = load_json(spark, str(tmp_path / "first"), "evaluation")
    assert metrics == {"held_out_area_under_roc": pytest.approx(auc)}

    masked_df = outcomes.withColumn("cancelled", F.expr("if(holdout, 0, cancelled)"))
    assert (
        collect_by_key(
            cancellation.score_holdout(
                repartition_and_reorder(records), masked_df, str(tmp_path / "second")
            )
        )
        == risks
    )
    assert LogisticModel.load(spark, str(tmp_path / "first")) == LogisticModel.load(
        spark, str(tmp_path / "second")
    )


def test_cancellation_risk_scores_all_holdout_contracts_even_without_records(
    spark, odd_dir
):
    risks = collect_by_key(cancellation.cancellation_risk(spark, odd_dir))
    assert (
        risks.keys()
        == collect_by_key(
            read_table(spark, odd_dir, "contract_outcomes").filter("holdout")
        ).keys()
    )
    assert "never seen" in risks and all(0 < row.risk < 1 for row in risks.values())


def test_next_month_beats_previous_month_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    rows = exact_records(sample_dir)
    february = totals(rows, "category", FEBRUARY, MARCH)
    march = totals(rows, "category", MARCH, APRIL)
    predictions = collect_by_key(next_month.next_month_most_watched(spark, sample_dir))
    assert predictions.keys() == february.keys()

    def get_top_category(durations: Counter) -> str:
        return max(STANDARD.labels, key=durations.__getitem__)

    eval_contracts = [
        contract
        for contract in predictions
        if march[contract][get_top_category(march[contract])] > 0
    ]
    accuracy = np.mean(
        [
            predictions[contract].predicted == get_top_category(march[contract])
            for contract in eval_contracts
        ]
    )
    assert accuracy > 0.01 + np.mean(
        [
            get_top_category(february[contract]) == get_top_category(march[contract])
            for contract in eval_contracts
        ]
    )
    assert np.mean(
        [predictions[contract].confidence for contract in eval_contracts]
    ) == pytest.approx(accuracy, abs=0.1)

    history_df = repartition_and_reorder(
        read_archive(spark, sample_dir).filter(F.col("log_date") < MARCH)
    )
    assert (
        collect_by_key(next_month.predict_month(history_df, MARCH, str(tmp_path)))
        == predictions
    )
    assert LogisticModel.load(spark, str(tmp_path)).weights


def test_next_month_falls_back_to_recent_viewing_without_training_data(spark, tmp_path):
    rows = [
        make_record("A", app="SPORT", on=40),
        make_record("", app=None, duration=None, on=40),
        make_record(None, on=40),
    ]
    predictions = collect_by_key(
        next_month.predict_month(make_records_df(spark, rows), MARCH, str(tmp_path))
    )
    assert {contract: row.predicted for contract, row in predictions.items()} == {
        "A": SPORT,
        "": STANDARD.labels[0],
    }


def sum_duration_by_app(rows, start=date.min, until=date.max) -> dict[str, Counter]:
    watched = [
        row
        for row in rows
        if row["app_name"] in STANDARD.codes and (row["duration"] or 0) > 0
    ]
    return totals(watched, "app_name", start, until)


def get_apps_by_contract(rows, start=date.min, until=date.max) -> dict[str, set]:
    return defaultdict(
        set,
        {
            contract: set(apps)
            for contract, apps in sum_duration_by_app(rows, start, until).items()
        },
    )


def collect_recommendations(df) -> dict[str, list[str]]:
    by_contract = defaultdict(list)
    for row in sorted(df.collect()):
        assert row.place == len(by_contract[row.contract]) + 1
        assert (
            not by_contract[row.contract]
            or row.score <= by_contract[row.contract][-1].score
        )
        by_contract[row.contract].append(row)
    return {
        contract: [row.app_name for row in rows]
        for contract, rows in by_contract.items()
    }


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_recommendations_are_up_to_three_unused_apps(spark, request, data):
    data_dir = request.getfixturevalue(data)
    recommended = collect_recommendations(
        recommendations.app_recommendations(spark, data_dir)
    )
    used = get_apps_by_contract(exact_records(data_dir), until=MARCH)
    assert recommended.keys() <= used.keys()
    for contract, apps in used.items():
        unused = set(STANDARD.codes) - apps
        assert (
            len(unused.intersection(recommended.get(contract, [])))
            == len(recommended.get(contract, []))
            == min(3, len(unused))
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    rows = exact_records(sample_dir)
    prior_apps = get_apps_by_contract(rows, until=MARCH)
    march_apps = get_apps_by_contract(rows, MARCH, APRIL)
    adopted = {
        contract: march_apps[contract] - apps
        for contract, apps in prior_apps.items()
        if march_apps[contract] - apps
    }
    popular = [
        app
        for app, _ in Counter(
            app for apps in prior_apps.values() for app in apps
        ).most_common()
    ]
    recommended = collect_recommendations(
        recommendations.app_recommendations(spark, sample_dir)
    )
    hit_rate = np.mean(
        [
            bool(apps.intersection(recommended[contract]))
            for contract, apps in adopted.items()
        ]
    )
    top_unused = {
        contract: [app for app in popular if app not in prior_apps[contract]][:3]
        for contract in adopted
    }
    baseline = np.mean(
        [
            bool(apps.intersection(top_unused[contract]))
            for contract, apps in adopted.items()
        ]
    )
    assert hit_rate > baseline + 0.01


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_lookalikes_approximate_exact_nearest_neighbours(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = sum_duration_by_app(exact_records(data_dir))
    contract_index = {contract: i for i, contract in enumerate(durations)}
    vectors = np.array(
        [[apps[code] for code in STANDARD.codes] for apps in durations.values()],
        dtype=float,
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))
    sorted_similarities = -np.sort(-similarities, axis=1)

    neighbours = lookalikes.lookalike_contracts(spark, data_dir).collect()
    assert (
        len({(row.contract, row.lookalike) for row in neighbours})
        == len(neighbours)
        == 5 * len(durations)
    )
    for row in neighbours:
        assert row.similarity == pytest.approx(
            similarities[contract_index[row.contract], contract_index[row.lookalike]]
        )
        assert (
            row.similarity
            >= sorted_similarities[contract_index[row.contract], row.place - 1] - 0.01
        )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_clustering_beats_top_category_baseline_and_is_deterministic(
    spark, request, tmp_path, data
):
    records = read_archive(spark, request.getfixturevalue(data))
    assignments = collect_by_key(
        clusters.cluster_contracts(records, str(tmp_path / "first"))
    )
    shares = collect_by_key(compute_category_shares(records))
    assert assignments.keys() == shares.keys()

    points = np.array([row[1:] for row in shares.values()])
    cluster_ids = np.array([assignments[contract].cluster_no for contract in shares])
    centroids = np.array(
        load_json(spark, str(tmp_path / "first"), "centres")["centres"]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        set(cluster_ids) == set(range(6))
        and (cluster_ids == distances.argmin(axis=1)).all()
    )
    assert [assignments[contract].distance for contract in shares] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert within_cluster_sum_of_squares(
        points, cluster_ids
    ) <= 0.9 * within_cluster_sum_of_squares(points, points.argmax(axis=1))
    assert (
        collect_by_key(
            clusters.cluster_contracts(
                repartition_and_reorder(records), str(tmp_path / "second")
            )
        )
        == assignments
    )


def test_clustering_converges_on_full_dataset_even_from_single_grid_cell(
    spark, sample_dir
):
    shares = compute_category_shares(read_archive(spark, sample_dir)).cache()
    for cells_per_axis in (0, 12):
        centroids = clusters.fit_centres(shares, cells_per_axis=cells_per_axis)
        means = (
            clusters.assign_clusters(shares, centroids)
            .groupBy("cluster_no")
            .avg(*clusters.SHARE_COLUMNS)
            .collect()
        )
        assert [list(row[1:]) for row in sorted(means)] == [
            pytest.approx(centroid, abs=1e-6) for centroid in centroids
        ]


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    rows = [
        make_record("A"),
        make_record("B", duration=5),
        make_record("C", app="SPORT"),
        make_record("D", duration=-1),
    ]
    assignments = collect_by_key(
        clusters.cluster_contracts(make_records_df(spark, rows), str(tmp_path))
    )
    assert (
        assignments["A"].cluster_no
        == assignments["B"].cluster_no
        != assignments["C"].cluster_no
    )
    assert [row.distance for row in assignments.values()] == [0, 0, 0]


def test_forecast_beats_weekday_mean_baseline_without_lookahead(spark, sample_dir):
    volume = Counter(
        (row["log_date"], row["category"]) for row in exact_records(sample_dir)
    )
    cutoff_date = date(2022, 3, 17)
    result = forecast.daily_viewing_forecast(spark, sample_dir).collect()
    expected_keys = [
        (cutoff_date + timedelta(horizon), label)
        for horizon in range(1, 15)
        for label in STANDARD.all_labels
    ]
    assert sorted(row[:2] for row in result) == sorted(expected_keys)

    def weekday_mean(target_date: date, label: str) -> float:
        lookback_dates = (cutoff_date - timedelta(lag) for lag in range(28))
        return (
            sum(
                volume[log_date, label]
                for log_date in lookback_dates
                if log_date.weekday() == target_date.weekday()
            )
            / 4
        )

    abs_error = sum(abs(row.forecast - volume[row[:2]]) for row in result)
    assert abs_error < sum(
        abs(weekday_mean(*key) - volume[key]) for key in expected_keys
    )
    history_df = read_archive(spark, sample_dir).filter(
        F.col("log_date") <= cutoff_date
    )
    assert_same_rows(forecast.forecast_volume(history_df, cutoff_date), result)


def test_forecast_ignores_outages_and_spikes(spark):
    normal_counts = {
        day_number: 8 if day(day_number).weekday() > 4 else 4
        for day_number in range(1, 57)
    }
    observed_counts = normal_counts | {30: 0, 45: 1, 51: 40}
    records = make_records_df(
        spark,
        [
            make_record(None, on=day_number)
            for day_number, count in observed_counts.items()
            for _ in range(count)
        ],
    )
    for row in forecast.forecast_volume(records, day(56)).collect():
        assert row.forecast == (row.category == MOVIES) * (
            8 if row.log_date.weekday() > 4 else 4
        )


def test_forecast_gives_older_days_lower_nonzero_weight(spark):
    def get_max_forecast(peak_days):
        rows = [
            make_record(None, on=day_number)
            for day_number in range(1, 141)
            for _ in range(12 if day_number in peak_days else 10)
        ]
        return (
            forecast.forecast_volume(make_records_df(spark, rows), day(140))
            .agg(F.max("forecast"))
            .first()[0]
        )

    assert 10 < get_max_forecast({1, 8, 15}) < get_max_forecast({120, 127, 134})


def test_cancellation_features_use_exact_distinct_app_count(spark):
    rows = [
        make_record("A", app=f"app {i % 300}", on=1 + i % 9) for i in range(700)
    ] + [make_record(None, on=12)]
    features = cancellation.behaviour(
        make_records_df(spark, rows), spark.createDataFrame([("A",)], "contract string")
    )
    assert features.select(F.round(F.expm1("log_apps")), "idle_days").first() == (
        300,
        3,
    )


def test_injected_outliers_rank_first_with_expected_reason(spark):
    rng = random.Random(4)

    def generate_records(contract, num_records=30, **overrides):
        for i in range(num_records):
            app = rng.choice(["CHANNEL", "CHANNEL", "VOD"])
            defaults = {"mac": contract, "app": app, "duration": rng.randrange(4000)}
            yield make_record(
                contract,
                on=1 + i % 30,
                **defaults
                | {field: factory(i) for field, factory in overrides.items()},
            )

    rows = [
        *(row for i in range(150) for row in generate_records(f"home {i}")),
        *generate_records("many_devices", mac=lambda i: f"m{i}"),
        *generate_records("heavy_viewing", duration=lambda i: 80_000 + i),
        *generate_records(
            "impossible_durations", duration=lambda i: 2**32 - 1 if i % 2 else 2000 + i
        ),
        *generate_records("constant_duration", duration=lambda i: 1800),
        *generate_records("odd_app_mix", app=lambda i: "KARAOKE"),
        make_record("", mac=None, app=None, duration=None),
        make_record(None),
    ]
    ranked = sorted(
        outliers.rank_outliers(make_records_df(spark, rows)).collect(),
        key=lambda row: row.place,
    )
    assert [row.place for row in ranked] == list(range(1, 157))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(row.main_reason == row.contract for row in ranked[:5])


def test_outlier_scores_cover_all_contracts_and_are_deterministic(spark, odd_dir):
    ranked = collect_by_key(outliers.unusual_contract_scores(spark, odd_dir))
    assert ranked.keys() == {row["contract"] for row in exact_records(odd_dir)} - {None}
    assert ranked["0"].main_reason == "many_devices"
    assert (
        collect_by_key(
            outliers.rank_outliers(
                repartition_and_reorder(read_archive(spark, odd_dir))
            )
        )
        == ranked
    )


def test_infers_category_of_masked_app_codes_from_behaviour(spark, sample_dir):
    masked_codes = {"DSHD", "KPlus", "FIMS", "DANET", "BHD"}
    reduced_categories = tuple(
        replace(c, codes=tuple(sorted(set(c.codes) - masked_codes)))
        for c in STANDARD.categories
    )
    records = read_archive(spark, sample_dir).replace(
        {code: f"?{code}" for code in masked_codes}, subset="app_name"
    )
    suggestions = collect_by_key(
        app_categories.suggest_categories(
            records, replace(STANDARD, categories=reduced_categories)
        ),
        "app_name",
    )
    for category in STANDARD.categories:
        for code in masked_codes.intersection(category.codes):
            suggestion = suggestions[f"?{code}"]
            assert (suggestion.suggested_category, suggestion.basis) == (
                category.label,
                "behaviour",
            )


def test_app_name_match_takes_precedence_over_behaviour(spark):
    rows = [
        *(
            make_record(f"family {n}", app=app)
            for n in range(8)
            for app in ("CHILD", "CARTOONS", " sport", "VOD?resume=1")
        ),
        *(make_record(f"fan {n}", app="SPORT") for n in range(8)),
        make_record(None, app="ORPHAN", duration=None),
        make_record("fan 1", app=None),
    ]
    suggestions = collect_by_key(
        app_categories.suggest_categories(make_records_df(spark, rows)), "app_name"
    )
    assert {
        name: (row.suggested_category, row.basis) for name, row in suggestions.items()
    } == {
        " sport": (SPORT, "spelling"),
        "VOD?resume=1": (MOVIES, "name"),
        "CARTOONS": (KIDS, "behaviour"),
        "ORPHAN": (None, None),
    }
