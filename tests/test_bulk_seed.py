"""Bulk-loading a keyed table into multiple files. All test data is synthetic."""

from itertools import pairwise

from pyspark.sql import functions as F

from swipesieve.feature_tables import build_feature_table
from swipesieve.schema import KEY
from swipesieve.storage import keyed_table
from tests.support import assert_same_rows


def test_seed_range_partitions_evenly_without_recomputing_values(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_MIN_FILE_BYTES", 1)
    udf_calls = spark.sparkContext.accumulator(0)
    amount_udf = F.udf(lambda x: udf_calls.add(1) or float(x), "double")
    df = spark.range(-200, 200).select(
        F.expr(f"id * id * id AS {KEY}"), amount_udf("id").alias("amount")
    )
    stored_df = build_feature_table(workspace, df).read()
    assert udf_calls.value == 400
    assert_same_rows(stored_df, [(i**3, float(i)) for i in range(-200, 200)])
    file_stats_df = stored_df.groupBy(F.input_file_name()).agg(
        F.min(KEY), F.max(KEY), F.count("*")
    )
    file_stats = sorted(row[1:] for row in file_stats_df.collect())
    assert [row_count for _, _, row_count in file_stats] == [100] * 4
    assert all(lower[1] < upper[0] for lower, upper in pairwise(file_stats))
