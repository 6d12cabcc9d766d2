"""Tests for the model registry, experiment tracking and the model lifecycle from training to production."""

import pytest
from pyspark.sql import functions as F

from swipesieve.errors import ModelNotFoundError
from swipesieve.feature_tables import build_feature_table
from swipesieve.models import registry
from swipesieve.models.experiment import Experiment
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureSource
from swipesieve.models.registry import ARCHIVED, PRODUCTION, STAGING, ModelRegistry
from swipesieve.models.training import Boosting
from swipesieve.plans.evaluation import class_report_by_version
from swipesieve.plans.scoring import gold_model_handover_stream
from swipesieve.schema import FRAUD_MODEL, KEY, VERDICT
from swipesieve.sources.parquet import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_amount_threshold_model,
    get_reference_sql,
)


def stages(model_registry, model_name):
    return model_registry.versions(model_name).select("model_version", "stage")


def test_versions_are_numbered_promoted_and_removed_per_model(workspace):
    model_registry = ModelRegistry(workspace)
    runs = [("cards", "a"), ("cards", "b"), ("cards", "a"), ("loans", "c")]
    assert [
        model_registry.register(name, run_id, make_amount_threshold_model(5), "nowhere")
        for name, run_id in runs
    ] == [1, 2, 1, 1]
    with pytest.raises(ModelNotFoundError, match="no version in stage Production"):
        model_registry.load("cards")
    with pytest.raises(ModelNotFoundError, match="no version 3"):
        model_registry.transition("cards", 3, PRODUCTION)
    for name, version in (("loans", 1), ("cards", 2), ("cards", 1)):
        model_registry.transition(name, version, PRODUCTION)
    assert model_registry.load("cards").version == 2

    model_registry.transition("cards", 1, PRODUCTION, archive_existing=True)
    assert_same_rows(stages(model_registry, "cards"), [(1, PRODUCTION), (2, ARCHIVED)])

    model_registry.remove("cards")
    assert_same_rows(
        model_registry.versions().select("model_name", "stage"), [("loans", PRODUCTION)]
    )
    assert model_registry.load("loans").ensemble == make_amount_threshold_model(5)


@pytest.mark.parametrize("job", [class_report_by_version, gold_model_handover_stream])
def test_versions_exceeding_node_limit_are_loaded_in_groups(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(registry, "NODES_PER_GROUP", 10)
    group_loaders = registry.version_groups(
        read_table(spark, awkward, "model_versions"), FRAUD_MODEL, promoted_only=True
    )
    assert [
        [model.version for model in load_group()] for load_group in group_loaders
    ] == [[3], [10], [9], [2]]
    assert_matches_sql(job(spark, awkward), awkward, get_reference_sql(job))


def test_run_metrics_are_logged_once_and_rounded_half_to_even(workspace):
    experiment = Experiment(workspace, "trial")
    assert experiment.log_values(
        "any/name", {"down": 0.125, "up": 0.375, "undefined": None}, 8, {}
    )
    assert not experiment.log_values("any/name", {"down": 1.0}, 8, {})
    metrics_df = experiment.metrics().select("metric", "rounded_value")
    assert_same_rows(metrics_df, [("down", 0.12), ("up", 0.38), ("undefined", None)])


def test_challenger_is_promoted_only_if_strictly_better(spark, workspace):
    labeled_df = spark.range(400).selectExpr(
        f"id AS {KEY}", "double(id % 20) AS amount", f"int(amount < 5) AS {VERDICT}"
    )
    feature_table = build_feature_table(workspace, labeled_df.drop(VERDICT))
    lineage = Lineage(
        [FeatureSource(feature_table.qualified_name, KEY, ["amount"])], VERDICT
    )
    lifecycle = ModelLifecycle(workspace, "cards", Boosting(trees=2))
    lifecycle.registry.transition(
        "cards",
        lifecycle.registry.register(
            "cards", "poor", make_amount_threshold_model(5), ""
        ),
        PRODUCTION,
    )
    splits = labeled_df.filter(F.col(KEY) < 300), labeled_df.filter(F.col(KEY) >= 300)

    assert [
        lifecycle.challenge(*splits, lineage, run_id).stage
        for run_id in ("better", "equal")
    ] == [PRODUCTION, STAGING]

    assert_same_rows(
        stages(lifecycle.registry, "cards"),
        [(1, ARCHIVED), (2, PRODUCTION), (3, STAGING)],
    )
    metrics_df = (
        lifecycle.experiment.metrics()
        .filter("run_id = 'better'")
        .select("metric", "metric_value")
    )
    assert_same_rows(metrics_df, [("roc_auc_old", 0.0), ("roc_auc_new", 1.0)])
    scored_df = lifecycle.score(spark.range(4, 6).toDF(KEY))
    assert_same_rows(
        scored_df.select(KEY, "features_found", "prediction"),
        [(4, True, 1.0), (5, True, 0.0)],
    )
