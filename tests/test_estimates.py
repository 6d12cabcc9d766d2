"""Compare approximate statistics and baseline models with brute-force reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from swipesieve.errors import TrainingError
from swipesieve.models import baselines, training
from swipesieve.operators.moments import correlations, mahalanobis_distance
from swipesieve.operators.reshape import create_local_df
from swipesieve.plans import evaluation, features, monitoring
from swipesieve.plans.common_sql import scoring_ctes
from swipesieve.plans.training import (
    logistic_baseline,
    score_calibration,
    transaction_clusters,
)
from swipesieve.schema import FEATURES, KEY, LABEL, PCA_FEATURES, TRAINING_END
from swipesieve.sources.parquet import read_table
from tests.support import assert_same_rows, read_pandas, roc_auc, run_sql


@pytest.fixture(params=["awkward", "large_tables"])
def sketched_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_labelled_payments(data_dir):
    payments = read_pandas(data_dir, "card_transactions")
    return payments[payments[LABEL].isin([0, 1])]


def read_complete_payments(data_dir):
    payments = read_pandas(data_dir, "card_transactions").set_index(KEY)
    return payments[np.isfinite(payments[list(PCA_FEATURES)]).all(axis=1)]


def test_approx_quantiles_are_within_rank_tolerance(spark, sketched_tables):
    payments = read_pandas(sketched_tables, "card_transactions")
    actual = (
        monitoring.approx_feature_quantiles(spark, sketched_tables)
        .toPandas()
        .sort_values("pct")
    )
    assert set(actual.feature) == set(FEATURES)
    for name, group in actual.groupby("feature"):
        values = np.sort(payments[name][np.isfinite(payments[name])])
        rank = group.pct * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert list(group.pct) == list(range(1, 100)) and set(group.n_values) == {
            len(values)
        }
        assert (
            group.quantile_value.is_monotonic_increasing
            and np.isin(group.quantile_value, values).all()
        )
        assert (
            np.searchsorted(values, group.quantile_value, "left") <= rank + tolerance
        ).all()
        assert (
            np.searchsorted(values, group.quantile_value, "right") >= rank - tolerance
        ).all()


def test_approx_modes_are_within_frequency_tolerance(spark, sketched_tables):
    payments = read_pandas(sketched_tables, "card_transactions")
    actual = monitoring.approx_feature_modes(spark, sketched_tables).collect()
    assert sorted(row.feature for row in actual) == sorted(FEATURES)
    for name, n_values, value, count in actual:
        counts = payments[name].value_counts()
        tolerance = 0.0005 * n_values
        assert n_values == counts.sum()
        assert counts[value] >= counts.max() - tolerance
        assert count >= 1 and abs(count - counts[value]) <= tolerance


def test_approx_key_counts_are_within_five_percent(spark, sketched_tables):
    keys_sql = "SELECT arrived_at::DATE, transaction_id FROM feature_updates WHERE transaction_id IS NOT NULL"
    days, keys = map(
        pd.Series, zip(*run_sql(sketched_tables, keys_sql)[1], strict=True)
    )
    actual = features.approx_daily_key_counts(spark, sketched_tables).collect()
    assert sorted(row.arrival_date for row in actual) == sorted(set(days))
    for day, n_rows, daily_key_count, cumulative_key_count in actual:
        assert n_rows == (days == day).sum()
        assert daily_key_count == pytest.approx(
            keys[days == day].nunique(), rel=0.05, abs=2
        )
        assert cumulative_key_count == pytest.approx(
            keys[days <= day].nunique(), rel=0.05, abs=2
        )


def test_approx_weekly_auc_is_within_error_bound(spark, tables):
    source_sql = (
        "FROM card_transactions WHERE class_label IN (0, 1) AND occurred_at IS NOT NULL"
    )
    margins_sql = f"WITH RECURSIVE {scoring_ctes(source_sql)} SELECT date_trunc('week', occurred_at)::DATE, class_label, margin"
    scored = pd.DataFrame(
        run_sql(tables, f"{margins_sql} FROM scored")[1],
        columns=["week", "label", "margin"],
    )
    actual = sorted(evaluation.approx_weekly_auc(spark, tables).collect())
    for row, (week_start, group) in zip(actual, scored.groupby("week"), strict=True):
        assert row[:3] == (
            week_start,
            (group.label == 1).sum(),
            (group.label == 0).sum(),
        )
        exact_auc = (
            roc_auc(group.label, group.margin) if row.n_fraud and row.n_honest else None
        )
        assert row.roc_auc == pytest.approx(exact_auc, abs=0.002)


def test_mahalanobis_distance_uses_non_fraud_training_covariance(spark, tables):
    payments = read_complete_payments(tables)
    points = payments[list(PCA_FEATURES)]
    baseline = points[(payments[LABEL] == 0) & (payments.occurred_at < TRAINING_END)]
    centered = (points - baseline.mean()).to_numpy()
    distances = np.sqrt(
        (centered @ np.linalg.inv(baseline.cov()) * centered).sum(axis=1)
    )
    expected = {
        key: (key, None, None) for key in read_pandas(tables, "card_transactions")[KEY]
    }
    expected |= {
        key: (key, dist, dist > 8)
        for key, dist in zip(points.index, distances.tolist(), strict=True)
    }
    assert_same_rows(
        monitoring.out_of_distribution_distance(spark, tables), expected.values()
    )


@pytest.mark.parametrize("second", ["3 * a + 1", "5D", "double(NULL)"])
def test_mahalanobis_distance_is_null_for_singular_covariance(spark, second):
    df = spark.range(50).selectExpr("sqrt(id) AS a", f"{second} AS b")
    assert_same_rows(
        df.select(mahalanobis_distance(df, ["a", "b"])).distinct(), [(None,)]
    )


def test_correlation_is_numerically_stable_with_large_offset(spark):
    df = spark.range(5000).selectExpr(
        "double(id % 17) AS a", "double(id % 17 + id % 5) AS b"
    )
    expected = [("a", "b", 5000, df.toPandas().corr().a.b)]
    assert_same_rows(
        correlations(df.withColumn("a", F.col("a") + 1e9), ["a", "b"]), expected
    )


def test_logistic_fit_matches_newtons_method(spark, tables):
    payments = read_labelled_payments(tables)
    values = payments[list(FEATURES)].where(np.isfinite)
    design_matrix = (
        ((values - values.mean()) / values.std(ddof=0)).fillna(0).assign(intercept=1.0)
    )
    x = design_matrix.to_numpy()
    y = payments[LABEL].to_numpy()
    ridge = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    expected = dict(zip(design_matrix.columns, np.exp(weights), strict=True))
    assert dict(logistic_baseline(spark, tables).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_logistic_fit_raises_if_not_converged(spark, small_tables):
    df = read_table(spark, small_tables, "card_transactions").where(
        F.col(LABEL).isin(0, 1)
    )
    with pytest.raises(TrainingError, match="did not converge"):
        baselines.fit_logistic(
            df, LABEL, PCA_FEATURES[:5], penalty=0.005, max_iterations=1
        )


@pytest.mark.parametrize("pools_per_task", [baselines.POOLS_PER_TASK, 50])
def test_distributed_calibration_matches_single_pass_isotonic_fit(
    spark, tables, monkeypatch, pools_per_task
):
    monkeypatch.setattr(baselines, "POOLS_PER_TASK", pools_per_task)
    monkeypatch.setattr(training, "_MIN_ROWS_PER_TASK", 5)
    payments = read_labelled_payments(tables)
    counts = (
        payments[np.isfinite(payments.risk_score)]
        .groupby("risk_score")[LABEL]
        .agg(["size", "sum"])
        .astype(int)
    )
    pools = []
    for n_rows, n_fraud in counts.to_numpy():
        pool = np.array([n_fraud, n_rows, 1])
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    counts["probability"] = [
        n_fraud / n_rows for n_fraud, n_rows, n_scores in pools for _ in range(n_scores)
    ]
    assert_same_rows(score_calibration(spark, tables), counts.itertuples())


def test_calibration_pools_locally_increasing_rates_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(baselines, "POOLS_PER_TASK", 10)
    rows = [*((float(i), 100, i) for i in range(1, 80)), (80.0, 10**6, 0)]
    counts_df = create_local_df(
        spark, rows, "risk_score double, n_rows bigint, n_fraud bigint"
    )
    model = baselines.fit_calibration(counts_df, "risk_score")
    assert list(model.boundaries) == [1.0, 80.0] and list(
        model.predictions
    ) == pytest.approx([3160 / 1_007_900] * 2)


def test_clusters_are_compact_and_centroid_distances_are_exact(
    spark, workspace, medium_tables
):
    actual = (
        transaction_clusters(spark, medium_tables, workspace)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    points = read_complete_payments(medium_tables)[list(PCA_FEATURES)].sort_index()
    assert actual.index.equals(points.index) and set(actual.cluster_no) == set(range(8))
    centroids = points.groupby(actual.cluster_no).mean().to_numpy()
    saved_df = spark.read.parquet(
        (workspace.artifacts / "cluster_means").path, recursiveFileLookup=True
    )
    assert np.allclose(
        [centroid for _, centroid in sorted(saved_df.collect())], centroids
    )
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(points)), actual.cluster_no]
    )
    assert (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.8 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_kmeans_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = create_local_df(
        spark, [(0.0, 0.0)] * 200 + [(0.0, 1e-9), (9.0, 9.0)], "x double, y double"
    )
    assignments_df, centroids = baselines.fit_kmeans(points_df, ["x", "y"], 8)
    assert sorted(centroids.values()) == [[0.0, 0.0], [0.0, 1e-9], [9.0, 9.0]]
    assert_same_rows(assignments_df.select("distance").distinct(), [(0.0,)])
