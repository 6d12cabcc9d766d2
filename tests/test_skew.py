"""Tests that skew-aware operators distribute hot keys across tasks and match standard Spark results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipesieve.operators import hot_keys, pruning
from swipesieve.operators.as_of import as_of_join
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.pruning import (
    compute_split_points,
    find_occupied_ranges,
    overlaps,
    within_ranges,
)
from swipesieve.operators.reshape import create_local_df
from swipesieve.operators.timeline import (
    SEGMENT,
    NearestNonNull,
    Timeline,
    RunningSum,
    add_row_numbers,
)
from swipesieve.storage.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(session, num_rows):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 + 1 END AS key"
    return session.range(num_rows, numPartitions=16).selectExpr(
        "id", key_expr, "IF(id % 97 < 5, id, NULL) AS value"
    )


def compute_max_group_fraction(df, *group_cols):
    return (
        df.groupBy(*group_cols).count().agg(F.max("count") / F.sum("count")).first()[0]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_window_functions(spark, tiny_hot_keys, keys):
    df = make_skewed_df(spark, 1500)
    value = F.col("value")
    timeline = Timeline(df, keys, ["id"])
    total = RunningSum(value)
    nearest = NearestNonNull(value)
    actual_df = timeline.scan(
        df,
        before={"spent": total, "last": nearest},
        after={"due": total, "next": nearest},
    )
    window = Window.partitionBy(*keys).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        F.last(value, ignorenulls=True).over(preceding),
        F.coalesce(F.sum(value).over(following), F.lit(0)),
        F.first(value, ignorenulls=True).over(following),
    )
    assert timeline.cut_count > 4
    assert_same_rows(actual_df, expected_df.collect())


def test_timeline_splits_hot_keys_into_small_segments(cluster):
    df = make_skewed_df(cluster, 600_000)
    assert (
        compute_max_group_fraction(
            Timeline(df, ["key"], ["id"]).segmented(df), "key", SEGMENT
        )
        < 0.08
    )


def test_row_numbers_are_contiguous_and_assigned_in_parallel(cluster, tiny_hot_keys):
    numbered_df = add_row_numbers(
        cluster.range(0, 9000, 3).repartition(7), ["id"], "number", first=5
    )
    assert_same_rows(numbered_df, [(i + 5, 3 * i) for i in range(3000)])
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("number").alias("size")
    )
    assert partition_sizes_df.agg(F.max("size")).first()[0] < 3000 / 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, tiny_hot_keys, how):
    fact_df = make_skewed_df(spark, 900)
    lookup_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS partner")
    assert_same_rows(
        join_many_to_one(fact_df, lookup_df, "key", how),
        fact_df.join(lookup_df, "key", how).collect(),
    )


def test_skew_join_is_correct_when_hot_keys_exceed_broadcast_limit(
    spark, tiny_hot_keys, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 2)
    fact_df = spark.range(500).selectExpr("id % 5 AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS partner")
    assert_same_rows(
        join_many_to_one(fact_df, lookup_df, "key"),
        fact_df.join(lookup_df, "key").collect(),
    )


def test_skew_join_produces_balanced_partitions(cluster):
    lookup_df = cluster.range(501).selectExpr("id AS key", "-id AS partner")
    assert (
        compute_max_group_fraction(
            join_many_to_one(make_skewed_df(cluster, 300_000), lookup_df, "key"),
            F.spark_partition_id(),
        )
        < 0.08
    )


def test_as_of_join_on_wide_rows_supports_column_pruning(spark):
    columns = [f"c{i}" for i in range(40)]
    wide_df = materialize(
        spark.range(3).select(
            "id", *((F.col("id") * 1.0).alias(name) for name in columns)
        )
    )
    versions_df = spark.range(3).selectExpr("id", "1D AS since", "-id AS found")
    joined_df = as_of_join(
        wide_df, versions_df, ["id"], F.col("c0"), ["since"], ["found"]
    )
    assert_same_rows(
        joined_df.select("found", F.greatest(*columns[1:])).filter("found < 0"),
        [(-1, 1.0), (-2, 2.0)],
    )


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        latest_per_key(make_skewed_df(spark, 10), ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [5],
        [-(2**63), -1, 0, 2**63 - 1],
        [None, *(3**power for power in range(39))],
    ],
)
def test_ranges_cover_all_non_null_values(spark, monkeypatch, values):
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    df = create_local_df(spark, [(value,) for value in values], "id bigint")
    ranges = find_occupied_ranges(
        df, F.col("id"), compute_split_points([(-(2**63), 2**63 - 1), (0, 5000)])
    )
    assert_same_rows(
        df.filter(within_ranges("id", ranges)),
        [(value,) for value in values if value is not None],
    )
    assert all(overlaps(ranges, value, value) for value in values if value is not None)


def test_ranges_exclude_gaps_between_batch_and_outlier_keys(spark):
    batch_df = spark.range(99_000, 99_500).union(spark.range(17, 60_000, 40_000))
    ranges = find_occupied_ranges(
        batch_df, F.col("id"), compute_split_points([(0, 99_999)])
    )
    assert spark.range(100_000).filter(within_ranges("id", ranges)).count() == 502
    assert not overlaps(ranges, 18, 40_016)


def test_only_scans_with_low_parallelism_are_repartitioned(spark, tmp_path):
    session = spark.newSession()
    arrow_table = pa.table({"id": range(4000)})
    session.conf.set("spark.sql.files.openCostInBytes", "100")
    for row_group_size, expect_shuffle in ((4000, True), (100, False)):
        path = tmp_path / f"{row_group_size}.parquet"
        pq.write_table(arrow_table, path, row_group_size=row_group_size)
        assert (
            "Exchange"
            in get_physical_plan(ensure_parallelism(session.read.parquet(str(path))))
        ) is expect_shuffle
