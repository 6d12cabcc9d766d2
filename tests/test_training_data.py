"""Tests for feature lookups, train/test splitting, imputation and encoding."""

import math

import pytest
from pyspark.sql import functions as F

from swipesieve.errors import SchemaMismatchError
from swipesieve.operators import preprocessing
from swipesieve.operators.lookup import FeatureLookup, build_training_set
from swipesieve.operators.reshape import create_local_df
from swipesieve.plans import training_data, training_data_sql
from swipesieve.schema import KEY, LABEL
from swipesieve.storage.tables import AppendTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    read_pandas,
)


def test_invalid_lookup_raises_descriptive_errors(spark):
    features_df = spark.range(1).selectExpr("id", "1.0 AS amount")
    with pytest.raises(SchemaMismatchError, match="speed"):
        FeatureLookup(features_df, "id", ["amount", "speed"])
    with pytest.raises(SchemaMismatchError, match="already have a column amount"):
        FeatureLookup(features_df, "id").apply(features_df)
    with pytest.raises(ValueError, match="version_order"):
        FeatureLookup(features_df, "id", at="time")


def test_point_in_time_lookup_returns_latest_version_as_of_timestamp_including_nulls(
    spark,
):
    versions = [
        (1, 10, 0, "old"),
        (1, 20, 0, "loses the tie"),
        (1, 20, 1, None),
        (1, None, 0, "x"),
        (None, 0, 0, "x"),
    ]
    features_df = create_local_df(
        spark, versions, "id int, since int, serial int, value string"
    )
    expected = [
        (1, 9, None),
        (1, 10, "old"),
        (1, 19, "old"),
        (1, 19, "old"),
        (1, 20, None),
        (1, None, None),
    ]
    expected += [(None, 15, None), (2, 15, None)]
    labels_df = create_local_df(
        spark, [row[:2] for row in expected], "id int, asked int"
    )
    lookup = FeatureLookup(
        features_df, "id", at="asked", version_order=["since", "serial"]
    )
    assert_same_rows(build_training_set(labels_df, [lookup]), expected)


def test_split_holds_out_about_a_quarter_of_each_group(spark, large_tables):
    splits = training_data.train_test_split(spark, large_tables).drop(LABEL).toPandas()
    payments = read_pandas(large_tables, "card_transactions").merge(
        splits, on=KEY, how="left", validate="1:1"
    )
    assert set(payments.split_name) == {"train", "test"}
    for group_keys in (
        payments[KEY] * 0,
        payments[LABEL],
        payments.occurred_at.dt.date,
        payments[KEY] % 2,
    ):
        for _, group_splits in payments.split_name.groupby(group_keys, dropna=False):
            assert abs(
                (group_splits == "test").sum() - len(group_splits) / 4
            ) <= 2.5 * math.sqrt(len(group_splits))


def test_split_assignment_depends_only_on_key_and_seed(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in df.where(
                preprocessing.split_name("id", seed=seed) == "test"
            ).collect()
        }

    superset_test_ids = get_test_ids(spark.range(-500, 500).repartition(7), seed=123)
    subset_test_ids = get_test_ids(spark.range(200), seed=123)
    assert subset_test_ids == superset_test_ids & set(range(200))
    assert subset_test_ids != get_test_ids(spark.range(200), seed=1)


def test_mode_ignores_missing_values_and_breaks_ties_by_lowest_value(spark):
    columns = [
        [math.nan] * 3 + [5.0, 2.0],
        [None] * 4 + [math.nan],
        [0.0, -0.0, -1.0, 7.0, None],
    ]
    df = create_local_df(
        spark, zip(*columns, strict=True), "tied double, empty double, zeros double"
    )
    assert preprocessing.fit_modes(df, df.columns) == {
        "tied": 2.0,
        "empty": None,
        "zeros": 0.0,
    }


def test_imputation_reuses_stored_fill_values_on_new_data(
    spark, workspace, awkward, small_tables
):
    training_data.mode_imputation(spark, small_tables, workspace)
    fill_values = dict(AppendTable.open(workspace, "fill_values").read().collect())
    keys_to_impute = (
        read_pandas(awkward, "card_transactions").query("time_s.isna()")[KEY].tolist()
    )
    imputed_df = training_data.mode_imputation(spark, awkward, workspace).where(
        F.col(KEY).isin(keys_to_impute)
    )
    assert_same_rows(imputed_df.select("time_s").distinct(), [(fill_values["time_s"],)])


def test_one_hot_encoding_matches_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward, tiny_hot_keys, monkeypatch
):
    monkeypatch.setattr(preprocessing, "MAX_BROADCAST_VOCABULARY_BYTES", 0)
    assert_matches_sql(
        training_data.one_hot_encoding(spark, awkward),
        awkward,
        training_data_sql.ONE_HOT_ENCODING,
    )


def test_invalid_labels_are_quarantined_once(spark, workspace, awkward):
    for _ in range(2):
        training_data.current_labels(spark, awkward, workspace)
    expected_sql = "SELECT DISTINCT * FROM label_feed WHERE transaction_id IS NULL OR coalesce(fraud NOT IN (0, 1), true)"
    assert_matches_sql(
        AppendTable.open(workspace, "current_labels_quarantine").read(),
        awkward,
        expected_sql,
    )


@pytest.mark.parametrize(
    "job", [training_data.train_test_split, training_data.constant_imputation]
)
def test_row_wise_jobs_avoid_shuffle_and_prune_feature_columns(
    spark, small_tables, job
):
    plan = get_physical_plan(job(spark, small_tables))
    assert "Exchange" not in plan and "time_s" not in plan
