"""Tests that stored models score the same as a SQL expression, an Arrow UDF and a reference tree traversal."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from swipesieve import gold
from swipesieve.errors import SchemaMismatchError
from swipesieve.feature_tables import build_feature_table
from swipesieve.models import scoring
from swipesieve.models.ensemble import Node, TreeEnsemble
from swipesieve.models.registry import ModelVersion
from swipesieve.operators.reshape import create_local_df
from swipesieve.plans.scoring import (
    detect_anomaly_sql_function,
    gold_model_handover_stream,
    gold_rescore_changed_features,
)
from swipesieve.plans.scoring_sql import GOLD_MODEL_HANDOVER_STREAM
from swipesieve.schema import KEY
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.scoring import start_gold_scoring
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_amount_threshold_model,
    get_physical_plan,
)

FEATURE_COLUMNS = f"{KEY} bigint, amount double"


def make_leaf(value):
    return Node(None, None, value)


MODEL = TreeEnsemble(
    base_margin=-0.5,
    fills={"x": 1.0, "odd `name`": -3.0},
    trees=[
        {1: make_leaf(0.25)},
        {
            1: Node("x", 1.0, 0.0),
            2: make_leaf(-1.0),
            3: Node("odd `name`", 0.0, 0.5),
            6: make_leaf(0.25),
            7: make_leaf(2.0),
        },
        *[{1: Node("x", 2.0, 0.0), 2: make_leaf(0.0), 3: make_leaf(1 / 64)}] * 70,
    ],
)


def compute_expected_margin(model, feature_values):
    margin = model.base_margin
    for tree in model.trees:
        node_id = 1
        while (node := tree[node_id]).feature:
            value = feature_values[node.feature]
            value = (
                model.fills[node.feature]
                if value is None or math.isnan(value)
                else value
            )
            node_id = 2 * node_id + (value >= node.threshold)
        margin += node.value
    return margin


def version(number, threshold):
    return ModelVersion(
        number, f"run {number}", None, make_amount_threshold_model(threshold)
    )


@pytest.mark.parametrize("compiled_nodes", [scoring.MAX_COMPILED_NODES, 0])
def test_all_scoring_paths_match_reference_traversal(
    spark, monkeypatch, compiled_nodes
):
    monkeypatch.setattr(scoring, "MAX_COMPILED_NODES", compiled_nodes)
    edge_cases = [
        None,
        math.nan,
        -math.inf,
        -0.0,
        math.nextafter(1, 0),
        1.0,
        2.0,
        math.inf,
    ]
    pairs = list(itertools.product(edge_cases, repeat=2))
    df = create_local_df(spark, pairs, "x double, y double").toDF(*MODEL.inputs)
    scoring.register_function(spark, "is_suspect", MODEL, MODEL.inputs)
    extra_columns = {
        "called": F.expr("is_suspect(x, `odd ``name```)"),
        "listed": scoring.margins([MODEL, MODEL])[1],
    }
    margins = [
        compute_expected_margin(MODEL, dict(zip(MODEL.inputs, pair, strict=True)))
        for pair in pairs
    ]
    expected = [
        (
            *pair,
            margin,
            1 / (1 + math.exp(-margin)),
            float(margin > 0),
            float(margin > 0),
            margin,
        )
        for pair, margin in zip(pairs, margins, strict=True)
    ]
    assert 0.0 in margins
    assert_same_rows(
        scoring.with_scores(df, MODEL).withColumns(extra_columns), expected
    )


def test_handover_with_uncompiled_models_matches_reference_sql(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_COMPILED_NODES", 0)
    assert_matches_sql(
        gold_model_handover_stream(spark, awkward), awkward, GOLD_MODEL_HANDOVER_STREAM
    )


def test_scores_are_null_without_promoted_model(spark):
    df = spark.sql("SELECT 9D AS amount, TIMESTAMP_NTZ '2025-03-09' AS paid_at")
    scored_df = gold.score_as_of(df, [version(1, threshold=5)], "paid_at")
    assert_same_rows(
        scored_df.select("model_version", "score", "prediction"), [(None, None, None)]
    )


def test_model_round_trips_through_json():
    assert TreeEnsemble.from_json(MODEL.to_json()) == MODEL


def test_missing_feature_error_names_the_column(spark):
    with pytest.raises(SchemaMismatchError, match="amount in the feature table"):
        scoring.score_keys(
            spark.range(1), spark.range(1), make_amount_threshold_model(5), "id"
        )


def test_sql_function_plan_has_no_python_udf_or_shuffle(spark, small_tables):
    plan = get_physical_plan(detect_anomaly_sql_function(spark, small_tables))
    assert "Python" not in plan and "Exchange" not in plan


def test_running_stream_picks_up_new_features_and_promoted_models(spark, workspace):
    feature_table = build_feature_table(
        workspace, create_local_df(spark, [(1, 50.0), (2, 50.0)], FEATURE_COLUMNS)
    )
    queue = AppendTable.create(
        workspace, TableSpec("queue", feature_table.spec.schema[:1], "Keys to score")
    )
    promoted_models = [version(1, threshold=10)]

    def enqueue(*keys):
        queue.append(
            create_local_df(
                spark, [(key,) for key in keys], queue.spec.schema
            ).coalesce(1)
        )

    enqueue(1, 1, None, 4)
    stream = start_gold_scoring(
        queue.stream({}),
        feature_table,
        lambda: promoted_models[-1],
        Pace(every="0 seconds"),
    )
    try:
        stream.catch_up()
        promoted_models.append(version(2, threshold=100))
        feature_table.merge(
            create_local_df(spark, [(3, 500.0), (4, 500.0)], FEATURE_COLUMNS)
        )
        enqueue(2, 3, 5)
        stream.catch_up()
    finally:
        stream.query.stop()
    gold_table = stream.output
    second_batch_rows = [(2, 2, True, 0.0), (3, 2, True, 1.0), (5, 2, False, 0.0)]
    assert_same_rows(
        gold_table.read().drop("score"),
        [(1, 1, True, 1.0), (4, 1, False, 0.0), *second_batch_rows],
    )
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {gold_table.qualified_name}").collect())[
            "quality"
        ]
        == "gold"
    )

    gold.rescore_late_arrivals(gold_table, feature_table, promoted_models[-1])
    assert_same_rows(
        gold_table.read().drop("score"),
        [(1, 1, True, 1.0), (4, 2, True, 1.0), *second_batch_rows],
    )

    start_gold_scoring(
        queue.stream({}), feature_table, lambda: promoted_models[-1], rescan=True
    ).finish()
    assert_same_rows(
        gold_table.read().drop("score"),
        [(1, 2, True, 0.0), (4, 2, True, 1.0), *second_batch_rows],
    )


def test_gold_rescoring_is_idempotent(spark, workspace, awkward):
    report = gold_rescore_changed_features(spark, awkward, workspace).collect()
    commits = KeyedTable.open(workspace, gold.GOLD).history()
    assert_same_rows(gold_rescore_changed_features(spark, awkward, workspace), report)
    assert KeyedTable.open(workspace, gold.GOLD).history() == commits
