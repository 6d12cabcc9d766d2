"""Boosting on binned blocks, the training path for large datasets. All test data is synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from swipesieve.deployment import Deployment
from swipesieve.feature_tables import build_feature_table
from swipesieve.models import binned_boosting, training
from swipesieve.models.experiment import Experiment
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureSource
from swipesieve.models.registry import PRODUCTION
from swipesieve.models.scoring import with_scores
from swipesieve.models.training import Boosting, classify, fit_classifier, fit_ensemble
from swipesieve.models.validation import cross_validate, walk_forward
from swipesieve.operators.preprocessing import split_name
from swipesieve.operators.reshape import create_local_df
from swipesieve.schema import FEATURES, KEY, LABEL, VERDICT
from swipesieve.storage.scratch import materialize
from swipesieve.streaming.retraining import start_retraining
from swipesieve.streaming.scoring import start_lineage_scoring
from tests.support import assert_same_rows, make_amount_threshold_model

SMALL_BOOSTING_CONFIG = Boosting(trees=2, max_depth=2)


@pytest.fixture
def binned(monkeypatch):
    """Force binned training for any row count and make any use of Spark ML boosting fail."""
    monkeypatch.setattr(training, "MIN_BINNED_ROWS", 1)
    monkeypatch.delattr(Boosting, "estimator")


@pytest.fixture
def noisy(spark):
    df = spark.range(6000, numPartitions=3).selectExpr(
        "CASE id % 23 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE randn(1) END AS x",
        "int(id % 7) AS y",
        "double(NULL) AS empty",
        "decode(id % 5, 0, 'chip', 1, '', 2, NULL, 'web') AS way",
        "IF(id % 97 = 0, string(id), string(id % 3)) AS shop",
    )
    risk_expr = "least(2, coalesce(nanvl(x, 0), 0)) + y / 4 + int(way IS NULL) - int(shop = '1') + randn(2)"
    return df.withColumn("label", F.expr(f"int({risk_expr} > 1)"))


@pytest.fixture
def payments(spark):
    """Return payments labeled as fraud when the amount is at least 7."""
    df = spark.range(600, numPartitions=1).selectExpr(
        f"id AS {KEY}",
        "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(int(id % 13)) AS occurred_at",
        *(
            f"double(id % {10 if name == 'amount' else 1}) AS {name}"
            for name in FEATURES
        ),
        f"int(id % 10 >= 7) AS {LABEL}",
    )
    return materialize(df)


def test_binned_trees_match_spark_ml(noisy, request):
    feature_cols = ["x", "y", "empty", "way", "shop"]
    config = Boosting(trees=12, max_depth=3, min_leaf_rows=40)
    expected = fit_ensemble(noisy, "label", feature_cols, config)
    request.getfixturevalue("binned")
    actual = fit_ensemble(noisy, "label", feature_cols, config)
    assert actual.fills == expected.fills and {"way", "shop"} <= set(actual.columns)
    actual_nodes = actual.to_columns()[2]
    expected_nodes = expected.to_columns()[2]
    assert [node[:-1] for node in actual_nodes] == [
        node[:-1] for node in expected_nodes
    ]
    assert np.allclose(
        [node[-1] for node in actual_nodes],
        [node[-1] for node in expected_nodes],
        0,
        1 / 65536,
    )


def test_trees_are_independent_of_task_count(noisy, binned, monkeypatch):
    feature_cols = ["x", "y", "way"]
    config = Boosting(trees=2)
    single_task_model = fit_ensemble(noisy, "label", feature_cols, config)
    monkeypatch.setattr(binned_boosting, "_MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(binned_boosting, "_MAX_COLLECTED_TASKS", 1)
    assert fit_ensemble(noisy, "label", feature_cols, config) == single_task_model


def test_cross_validation_uses_binned_training_for_all_folds_and_depths(
    workspace, payments, binned
):
    candidates = [Boosting(trees=2, max_depth=0), SMALL_BOOSTING_CONFIG]
    scores_df, best = cross_validate(
        payments, KEY, LABEL, ["amount"], candidates, Experiment(workspace, "depths")
    )
    assert best == 1 and scores_df.count() == 1200
    assert (
        scores_df.filter(f"candidate = 1 AND int(score > 0.5) = {LABEL}").count() == 600
    )


def make_label_feed(payments):
    return payments.selectExpr(
        KEY, f"{KEY} AS label_id", "occurred_at AS labeled_at", f"{LABEL} AS {VERDICT}"
    )


def as_stream(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(path))


def make_baseline_model(workspace):
    lifecycle = ModelLifecycle(workspace, "cards", SMALL_BOOSTING_CONFIG)
    version = lifecycle.registry.register(
        "cards", "blind", make_amount_threshold_model(1e12), ""
    )
    lifecycle.registry.transition("cards", version, PRODUCTION)
    return lifecycle


def test_label_stream_triggers_binned_retraining(workspace, payments, binned, tmp_path):
    features = build_feature_table(workspace, payments.select(KEY, "amount"))
    retraining = start_retraining(
        as_stream(make_label_feed(payments), tmp_path / "feed"),
        features,
        make_baseline_model(workspace),
    )
    assert_same_rows(
        retraining.finish().read().drop("run_id"), [(600, 600, 2, PRODUCTION)]
    )


def test_binned_model_scores_key_only_stream(workspace, payments, binned, tmp_path):
    features = build_feature_table(workspace, payments.select(KEY, "amount"))
    ModelLifecycle(workspace, "cards", SMALL_BOOSTING_CONFIG).train_and_promote(
        payments, Lineage([FeatureSource.of(features)], LABEL)
    )
    gold = start_lineage_scoring(
        workspace, "cards", as_stream(payments.select(KEY), tmp_path / "keys")
    ).finish()
    assert_same_rows(
        gold.read(["prediction"]),
        payments.selectExpr(KEY, f"double({LABEL})").collect(),
    )


def test_deployment_uses_binned_training(spark, workspace, binned):
    lines = ["Amount,Class", *(f"{i % 10},{int(i % 10 >= 7)}" for i in range(400))]
    rows = [(1, line_no, line) for line_no, line in enumerate(lines, start=1)]
    deployment = Deployment(
        workspace,
        ModelLifecycle(workspace, "cards", SMALL_BOOSTING_CONFIG),
        records_per_file=1000,
    )
    gold = deployment.run(
        create_local_df(spark, rows, "file_id bigint, line_no bigint, line_text string")
    )
    assert_same_rows(
        gold.read(["prediction"]), [(i, float(i % 10 >= 7)) for i in range(400)]
    )


def test_holdout_rows_do_not_leak_into_evaluated_model(workspace, payments, binned):
    is_holdout = split_name(KEY) == "test"
    perturbed_df = payments.withColumns(
        {
            name: F.when(is_holdout, 1).otherwise(F.col(name))
            for name in ("amount", LABEL)
        }
    )
    lifecycle = ModelLifecycle(workspace, "cards", SMALL_BOOSTING_CONFIG)
    lineage = Lineage([FeatureSource("t", KEY, ["amount"])], LABEL)
    original, perturbed = (
        lifecycle.train_and_promote(df, lineage) for df in (payments, perturbed_df)
    )
    assert (
        original.evaluated == perturbed.evaluated and original.final != perturbed.final
    )


def test_binned_challenger_replaces_weaker_champion(workspace, payments, binned):
    train_df = payments.filter(f"{KEY} < 400")
    holdout_df = payments.filter(f"{KEY} >= 400")
    result = make_baseline_model(workspace).challenge(
        train_df, holdout_df, Lineage([FeatureSource("t", KEY, ["amount"])], LABEL)
    )
    assert (result.version, result.stage) == (2, PRODUCTION)
    assert result.scored.filter(f"int(new_score > 0.5) = {LABEL}").count() == 200


def test_backtest_fits_binned_model_on_prior_week(workspace, payments, binned):
    scores_df = walk_forward(
        payments,
        make_label_feed(payments),
        [date(2025, 3, 10)],
        Experiment(workspace, "weeks"),
        SMALL_BOOSTING_CONFIG,
    )
    n_train = sum(key % 13 < 7 for key in range(600))
    expected = [(key, n_train, key % 10 >= 7) for key in range(600) if key % 13 >= 7]
    assert_same_rows(scores_df.selectExpr(KEY, "n_train", "score > 0.5"), expected)


def test_saved_binned_model_preserves_fill_values_and_categories(
    noisy, binned, tmp_path
):
    model = fit_classifier(
        noisy, "label", ["x", "y"], Boosting(trees=2, max_depth=4), ["way", "shop"]
    )
    model.save(str(tmp_path / "model"))
    input_df = materialize(noisy.union(noisy.withColumn("way", F.lit("unseen"))))
    reloaded_scores_df = classify(input_df, PipelineModel.load(str(tmp_path / "model")))
    assert reloaded_scores_df.filter("score BETWEEN 0 AND 1").count() == 12_000
    assert reloaded_scores_df.exceptAll(classify(input_df, model)).isEmpty()


def test_category_indices_beyond_one_byte_do_not_collide(spark, binned):
    df = spark.range(12_000).selectExpr(
        "string(1000 + id % 400) AS shop", "int(id % 400 = 300) AS label"
    )
    model = fit_ensemble(df, "label", ["shop"], Boosting(trees=1))
    assert list(model.indicators.values()) == [("shop", "1300")]
    assert with_scores(df, model).filter("prediction != label").isEmpty()


def test_binning_imputes_null_and_nan(spark):
    rows = [(0, 1.0, 3), (1, None, None), (0, float("nan"), 4), (1, 2.0, 5)]
    raw_df = materialize(
        create_local_df(spark, rows, "label int, x double, y int").coalesce(1)
    )
    (block,) = binned_boosting.BinnedRows.of(
        raw_df, len(rows), [7.0, 4.0], [], seed=1, cores=1
    ).blocks.collect()
    assert block.bins.tolist() == [
        [0, 2, 2, 1],
        [0, 1, 1, 2],
    ] and block.signs.tolist() == [-1, 1, -1, 1]


def test_binned_model_classifies_without_assembling_vectors(payments, binned, capsys):
    model = fit_classifier(payments, LABEL, ["amount"], SMALL_BOOSTING_CONFIG)
    scores_df = classify(payments, model).select(KEY, "score")
    scores_df.explain()
    assert "UDF" not in capsys.readouterr().out
    pipeline_rows = model.transform(payments).select(KEY, "probability").collect()
    assert dict(scores_df.collect()) == {
        key: probability[1] for key, probability in pipeline_rows
    }


def test_binning_indexes_strings_by_exact_match_with_one_bin_for_unknowns(spark):
    rows = [(0, category) for category in ("chip", "", "Chip", "chip ", "é", "web")]
    raw_df = materialize(
        create_local_df(spark, rows, "label int, way string").coalesce(1)
    )
    (block,) = binned_boosting.BinnedRows.of(
        raw_df, len(rows), [], [["", "chip", "é"]], seed=1, cores=1
    ).blocks.collect()
    assert block.bins.tolist() == [[1, 0, 3, 3, 2, 3]]
