"""Scoring rows that a stream has prefetched from the feature table. All test data is synthetic."""

import math

import pytest

from swipesieve.models import scoring
from swipesieve.models.ensemble import Node, TreeEnsemble, indicator_name
from swipesieve.operators.reshape import create_local_df
from swipesieve.storage.scratch import materialize
from tests.support import assert_same_rows


def make_stump(feature, threshold, left_value, right_value):
    return {
        1: Node(feature, threshold, 0.0),
        2: Node(None, None, left_value),
        3: Node(None, None, right_value),
    }


@pytest.mark.parametrize("compiled_nodes", [scoring.MAX_COMPILED_NODES, 0])
def test_prefetched_rows_are_scored_before_joining_to_keys(
    spark, monkeypatch, capsys, compiled_nodes
):
    monkeypatch.setattr(scoring, "MAX_COMPILED_NODES", compiled_nodes)
    missing_indicator = indicator_name("way", "missing")
    trees = [
        make_stump("amount", 4.25, -1.0, 1.0),
        make_stump(missing_indicator, 0.5, 0.0, 0.25),
    ]
    model = TreeEnsemble(0.5, {"amount": 9.0, missing_indicator: 0.0}, trees)
    keys_df = spark.range(4)
    rows = [(0, 1.0, "chip"), (1, None, "web"), (2, math.nan, None)]
    features_df = materialize(
        create_local_df(spark, rows, "id bigint, amount double, way string")
    )
    scored_df = scoring.score_prefetched_keys(keys_df, features_df, model, "id").select(
        "id", "features_found", "margin", "prediction"
    )
    assert_same_rows(
        scored_df,
        [
            (0, True, -0.5, 0.0),
            (1, True, 1.5, 1.0),
            (2, True, 1.75, 1.0),
            (3, False, 1.75, 1.0),
        ],
    )
    scored_df.explain()
    above_join, join, below_join = capsys.readouterr().out.partition("Join")
    assert join and "amount" in below_join and "amount" not in above_join
