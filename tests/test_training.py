"""Tests for model training and evaluation on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from swipesieve.errors import TrainingError
from swipesieve.models.experiment import Experiment
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureSource
from swipesieve.models.registry import PRODUCTION, STAGING
from swipesieve.models.scoring import register_function, with_scores
from swipesieve.models.training import (
    Boosting,
    Forest,
    classify,
    fit_classifier,
    fit_ensemble,
)
from swipesieve.models.validation import walk_forward
from swipesieve.operators.preprocessing import split_name
from swipesieve.operators.reshape import create_local_df
from swipesieve.plans import training
from swipesieve.plans.common_sql import feature_snapshot_sql
from swipesieve.plans.training_data_sql import CURRENT_LABELS
from swipesieve.schema import FEATURES, FRAUD_MODEL, KEY, LABEL, TRAINING_END, VERDICT
from swipesieve.sources.parquet import read_table
from swipesieve.storage.tables import AppendTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_amount_threshold_model,
    read_pandas,
    roc_auc,
    run_sql,
)


def read_labelled_keys(tables, since=None):
    payments = read_pandas(tables, "card_transactions").query(f"{LABEL} in (0, 1)")
    return sorted(
        payments[KEY] if since is None else payments[KEY][payments.occurred_at >= since]
    )


def get_next_version(tables):
    return (
        read_pandas(tables, "model_versions")
        .query(f"model_name == '{FRAUD_MODEL}'")
        .model_version.max()
        + 1
    )


def get_production_versions(model):
    return [
        row.model_version
        for row in model.registry.versions(model.name).collect()
        if row.stage == PRODUCTION
    ]


def test_exported_ensemble_matches_spark_ml_scores(spark):
    df = spark.range(600, numPartitions=1).selectExpr(
        "CASE id % 23 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE id % 10 END AS x",
        "double(id % 7) AS y",
        "double(NULL) AS empty",
        "int(id % 10 + id % 7 > 9) AS label",
    )
    boundary_df = df.union(
        df.withColumns({"x": F.col("x") + 0.5, "y": F.col("y") + 0.5})
    )
    feature_cols = ["x", "y", "empty"]
    algorithm = Boosting(trees=4)
    spark_ml_df = classify(
        boundary_df, fit_classifier(df, "label", feature_cols, algorithm)
    )
    scores_pdf = with_scores(
        spark_ml_df, fit_ensemble(df, "label", feature_cols, algorithm), "exported_"
    ).toPandas()
    assert np.allclose(scores_pdf.score, scores_pdf.exported_score, atol=1e-5)
    assert roc_auc(scores_pdf.label, scores_pdf.score) > 0.9


def test_unseen_category_encodes_as_all_zeros(spark):
    df = create_local_df(
        spark,
        [(0.0, "chip", 0), (0.0, "", 0), (0.0, None, 1)] * 40,
        "x double, way string, label int",
    )
    model = fit_classifier(df, "label", ["x"], Boosting(trees=2), ["way"])
    test_df = create_local_df(
        spark,
        [(0.0, way) for way in ("", None, "missing", "Chip")],
        "x double, way string",
    )
    indicators = {
        row.way: list(row.features.toArray()[1:])
        for row in model.transform(test_df).collect()
    }
    assert indicators == {
        "": [1, 0, 0],
        None: [0, 0, 1],
        "missing": [0, 0, 1],
        "Chip": [0, 0, 0],
    }


def test_encodes_categorical_columns_with_different_cardinalities(spark):
    rows = [("chip", "Y", 0), ("swipe", "Y", 0), ("web", "N", 1)]
    df = create_local_df(spark, rows * 40, "way string, present string, label int")
    model = fit_classifier(df, "label", [], Boosting(trees=1), ["way", "present"])
    indicators = {
        row.way: list(row.features.toArray()) for row in model.transform(df).collect()
    }
    assert indicators == {
        "chip": [1, 0, 0, 0, 1],
        "swipe": [0, 1, 0, 0, 1],
        "web": [0, 0, 1, 1, 0],
    }


def test_training_accepts_single_class_but_rejects_empty_input(spark):
    negatives_df = spark.range(40).selectExpr("double(id) AS x", "0 AS label")
    scored_df = classify(
        negatives_df, fit_classifier(negatives_df, "label", ["x"], Forest(trees=2))
    )
    assert_same_rows(scored_df.select("score").distinct(), [(0.0,)])
    with pytest.raises(TrainingError, match="no labelled rows"):
        fit_ensemble(negatives_df.where("false"), "label", ["x"])


def test_training_registers_and_promotes_refit_model(spark, workspace, medium_tables):
    result_df = training.train_evaluate_register(spark, medium_tables, workspace)
    pdf = result_df.toPandas()
    expected_labels = run_sql(
        medium_tables, f"SELECT {KEY}, {VERDICT} FROM ({CURRENT_LABELS})"
    )[1]
    assert_same_rows(pdf[[KEY, VERDICT]].itertuples(index=False), expected_labels)
    test_pdf = pdf[pdf.split_name == "test"]
    assert abs(len(test_pdf) - len(pdf) / 4) <= 2 * math.sqrt(len(pdf))
    assert roc_auc(test_pdf[VERDICT], test_pdf.score) >= 0.75
    assert (pdf.prediction == (pdf.score > 0.5)).all()

    model = ModelLifecycle(workspace, FRAUD_MODEL)
    assert (
        get_production_versions(model)
        == list(set(pdf.model_version))
        == [get_next_version(medium_tables)]
    )
    logged_metrics = dict(
        model.experiment.metrics().select("metric", "rounded_value").collect()
    )
    assert len(logged_metrics) == 6
    assert logged_metrics["recall_testing"] == round(
        (test_pdf.prediction == test_pdf[VERDICT]).mean(), 2
    )
    _, lineage = model.experiment.load_model(model.registry.load(FRAUD_MODEL).run_id)
    assert (lineage.key, tuple(lineage.features), lineage.label) == (
        KEY,
        FEATURES,
        VERDICT,
    )
    predictions_df = model.score(result_df.select(KEY)).select(KEY, "prediction")
    assert_same_rows(
        predictions_df, pdf[[KEY, "final_prediction"]].itertuples(index=False)
    )

    final_model = model.registry.load(FRAUD_MODEL).ensemble
    assert (
        len(final_model.trees) == 50
        and max(max(tree) for tree in final_model.trees).bit_length() - 1 == 6
    )
    register_function(spark, "detect_with_refit", final_model, FEATURES)
    udf_df = model.score(result_df.select(KEY)).select(
        KEY, F.call_function("detect_with_refit", *FEATURES)
    )
    assert_same_rows(udf_df, predictions_df.collect())


@pytest.mark.parametrize(
    ("job", "least_area"),
    [(training.random_forest_challenger, 0.8), (training.mixed_type_classifier, 0.75)],
)
def test_reloaded_model_meets_min_auc_on_holdout_period(
    spark, medium_tables, job, least_area
):
    pdf = job(spark, medium_tables).toPandas()
    assert sorted(pdf[KEY]) == read_labelled_keys(medium_tables, TRAINING_END)
    assert pdf.score.between(0, 1).all() and (pdf.prediction == (pdf.score > 0.5)).all()
    assert roc_auc(pdf[LABEL], pdf.score) >= least_area


def test_retrained_model_is_promoted_only_if_holdout_auc_improves(
    spark, workspace, medium_tables
):
    pdf = training.retrain_and_promote_if_better(
        spark, medium_tables, workspace
    ).toPandas()
    old_auc = roc_auc(pdf[LABEL], pdf.old_score)
    new_auc = roc_auc(pdf[LABEL], pdf.new_score)
    version = get_next_version(medium_tables)
    assert (
        sorted(pdf[KEY]) == read_labelled_keys(medium_tables, "2025-03-24")
        and new_auc >= 0.75
    )
    assert set(pdf.new_stage) == {PRODUCTION if new_auc > old_auc else STAGING} and set(
        pdf.new_version
    ) == {version}
    assert (
        version in get_production_versions(ModelLifecycle(workspace, FRAUD_MODEL))
    ) == (new_auc > old_auc)


def test_hyperparameter_search_selects_depth_with_best_out_of_fold_auc(
    spark, workspace, medium_tables
):
    pdf = training.hyperparameter_search(spark, medium_tables, workspace).toPandas()
    auc_by_depth = {
        depth: roc_auc(group[LABEL], group.score)
        for depth, group in pdf.groupby("max_depth")
    }
    best_depth = max(auc_by_depth, key=auc_by_depth.get)
    assert list(auc_by_depth) == [3, 6] and auc_by_depth[best_depth] >= 0.8
    assert sorted(pdf[KEY]) == sorted(read_labelled_keys(medium_tables) * 2)
    assert (pdf.chosen == (pdf.max_depth == best_depth)).all() and (
        pdf.fold == pdf[KEY] % 3
    ).all()
    metrics_df = Experiment(workspace, "depth_search").metrics().select("metric_value")
    assert_same_rows(metrics_df, [(auc,) for auc in auc_by_depth.values()])


def test_backtest_trains_only_on_labels_from_earlier_weeks(
    spark, workspace, medium_tables
):
    payments = read_pandas(medium_tables, "card_transactions")
    labels = read_pandas(medium_tables, "label_feed").query(f"{VERDICT} in (0, 1)")
    weeks = (
        training.walk_forward_backtest(spark, medium_tables, workspace)
        .toPandas()
        .groupby("week_start")
    )
    assert tuple(map(str, weeks.groups)) == training.BACKTEST_WEEKS
    metrics_df = Experiment(workspace, "backtest").metrics().where("metric = 'roc_auc'")
    aucs = dict(
        metrics_df.select(
            F.get_json_object("settings", "$.week_start"), "metric_value"
        ).collect()
    )
    for day, week_pdf in weeks:
        start = pd.Timestamp(day)
        in_train = (payments.occurred_at < start) & payments[KEY].isin(
            labels[KEY][labels.labeled_at < start]
        )
        in_week = payments.occurred_at.between(
            start, start + pd.Timedelta(days=7), inclusive="left"
        )
        test_pdf = week_pdf.query(f"{LABEL} in (0, 1)")
        assert set(week_pdf.n_train) == {in_train.sum()} and sorted(
            week_pdf[KEY]
        ) == sorted(payments[KEY][in_week])
        assert (
            roc_auc(test_pdf[LABEL], test_pdf.score) == pytest.approx(aucs[str(day)])
            and aucs[str(day)] >= 0.7
        )


def test_backtest_scores_are_null_without_positive_labels(spark, workspace, awkward):
    payments = read_table(spark, awkward, "card_transactions")
    labels = read_table(spark, awkward, "label_feed")
    scores = walk_forward(
        payments,
        labels.where(f"{VERDICT} = 0"),
        [date(2025, 3, 17)],
        Experiment(workspace, "weeks"),
    )
    assert_same_rows(scores.select("score").distinct(), [(None,)])


def test_scoring_stream_switches_to_retrained_model(spark, workspace, medium_tables):
    model = ModelLifecycle(workspace, FRAUD_MODEL)
    baseline_row = (
        "blind",
        FRAUD_MODEL,
        1,
        PRODUCTION,
        None,
        None,
        *make_amount_threshold_model(1e12).to_columns(),
    )
    model.registry.import_versions(
        create_local_df(spark, [baseline_row], model.registry.versions().schema)
    )

    gold_df = training.continuous_retraining_stream(spark, medium_tables, workspace)

    feature_keys = {
        key
        for (key,) in run_sql(
            medium_tables, f"SELECT {KEY} FROM ({feature_snapshot_sql()})"
        )[1]
    }
    label_keys = {
        key
        for (key,) in run_sql(medium_tables, f"SELECT {KEY} FROM ({CURRENT_LABELS})")[1]
    }
    assert_same_rows(
        gold_df.select(KEY, "model_version"),
        [(key, 1 if key in label_keys else 2) for key in feature_keys],
    )
    retrainings_df = AppendTable.open(workspace, "retrainings").read().drop("run_id")
    assert_same_rows(
        retrainings_df,
        [(len(label_keys), len(label_keys & feature_keys), 2, PRODUCTION)],
    )


def test_scoring_stream_uses_point_in_time_credit_limit(spark, medium_tables):
    gold_df = training.lineage_scoring_stream(spark, medium_tables)
    expected_sql = f"""
        SELECT {KEY}, amount, credit_limit, valid_from AS profile_at
        FROM card_transactions AS paid LEFT JOIN card_profiles AS held
        ON paid.card_id = held.card_id AND valid_from <= occurred_at
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from DESC, profile_id DESC) = 1"""
    assert_matches_sql(gold_df.drop("score", "prediction"), medium_tables, expected_sql)
    pdf = gold_df.toPandas().merge(
        read_pandas(medium_tables, "card_transactions"), on=KEY
    )
    test_pdf = pdf[pdf[KEY].isin(read_labelled_keys(medium_tables, TRAINING_END))]
    assert (
        roc_auc(test_pdf[LABEL], test_pdf.score) >= 0.75
        and (pdf.prediction == (pdf.score > 0.5)).all()
    )


def test_holdout_rows_do_not_leak_into_evaluated_model(spark, workspace):
    df = spark.range(400).selectExpr(
        f"id AS {KEY}", "nullif(id % 9 * 1D, 0) AS x", f"int(id % 9 > 5) AS {VERDICT}"
    )
    is_held_out = split_name(KEY) == "test"
    perturbed_df = df.withColumns(
        {name: F.when(is_held_out, 1).otherwise(F.col(name)) for name in ("x", VERDICT)}
    )
    model = ModelLifecycle(workspace, "trial", Boosting(trees=2))
    lineage = Lineage([FeatureSource("t", KEY, ["x"])], VERDICT)
    baseline, perturbed = (
        model.train_and_promote(input_df, lineage) for input_df in (df, perturbed_df)
    )
    assert (
        baseline.evaluated == perturbed.evaluated and baseline.final != perturbed.final
    )


def test_model_keeps_only_predictive_categories_of_high_cardinality_column(spark):
    shop_expr = "decode(id % 4000, 0, 'Night Shop', 1, 'night shop', 2, NULL, string(id)) AS shop"
    df = spark.range(120_000).selectExpr(shop_expr, "int(id % 4000 IN (0, 2)) AS label")
    model = fit_ensemble(df, "label", ["shop"], Boosting(trees=1))
    assert set(model.indicators.values()) == {
        ("shop", "Night Shop"),
        ("shop", "missing"),
    }
    assert with_scores(df, model).where("prediction != label").isEmpty()
