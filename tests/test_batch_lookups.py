"""Tests for micro-batch feature lookups across multiple tables. All rows are synthetic."""

import pytest

from swipesieve.feature_tables import build_feature_table
from swipesieve.models import lineage
from swipesieve.models.lineage import Lineage, FeatureLookups, FeatureSource
from swipesieve.schema import KEY
from swipesieve.storage.scratch import materialize, scratch_folder
from tests.support import assert_same_rows


@pytest.fixture
def features(spark, workspace):
    features_df = spark.range(2).selectExpr(
        f"id AS {KEY}", "id + 5 AS amount", "id AS shop", "id + 2 AS fee"
    )
    return build_feature_table(workspace, features_df)


def test_widest_table_is_joined_last_and_never_materialized(
    spark, workspace, features, monkeypatch
):
    materialized_columns = set()
    monkeypatch.setattr(
        lineage,
        "materialize",
        lambda df, destination: materialized_columns.update(df.columns)
        or materialize(df, destination),
    )
    spark.range(3).selectExpr(
        "7 AS card", "id AS since", "id * 10 AS ceiling"
    ).createOrReplaceTempView("ceilings")
    sources = [
        FeatureSource.of(features),
        FeatureSource("ceilings", "card", ["ceiling"], "since", "paid"),
    ]
    requests_df = spark.range(1, 3).selectExpr(
        f"id AS {KEY}", "7 AS card", "id AS paid"
    )
    with scratch_folder(spark) as scratch:
        enriched_df = FeatureLookups(workspace, Lineage(sources, "label")).for_batch(
            requests_df, scratch
        )
        assert enriched_df.columns == [
            *requests_df.columns,
            "amount",
            "shop",
            "fee",
            "features_found",
            "ceiling",
            "since",
        ]
        assert_same_rows(
            enriched_df,
            [
                (1, 7, 1, 6, 1, 3, True, 10, 1),
                (2, 7, 2, None, None, None, False, 20, 2),
            ],
        )
    assert "amount" not in materialized_columns


def test_lookup_runs_after_lookup_that_provides_its_join_key(
    spark, workspace, features
):
    spark.range(2).selectExpr(
        "id AS shop", "id + 100 AS region"
    ).createOrReplaceTempView("shops")
    lookups = FeatureLookups(
        workspace,
        Lineage(
            [FeatureSource.of(features), FeatureSource("shops", "shop", ["region"])],
            "label",
        ),
    )
    with scratch_folder(spark) as scratch:
        enriched_df = lookups.for_batch(spark.range(2).toDF(KEY), scratch)
        assert_same_rows(enriched_df.select(KEY, "region"), [(0, 100), (1, 101)])
