"""Check that every job with deterministic output matches its reference SQL."""

import inspect

import pytest

from swipesieve.plans.catalog import discover_jobs
from tests import awkward_tables
from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_reference_sql(job)]
# Streaming jobs run against the edge-case tables in their restart tests.
BATCH_JOBS = [
    job for job in JOBS_WITH_SQL if "pace" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_typical_data(spark, small_tables, job):
    assert_matches_sql(job(spark, small_tables), small_tables, get_reference_sql(job))


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward, tiny_hot_keys, job
):
    result_df = job(spark, awkward)
    assert_matches_sql(result_df, awkward, get_reference_sql(job))
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("csv_to_bronze_silver_landing", 0),
        ("feature_log_compaction", 0),
        ("gold_scoring_stream", 0),
        ("feature_drift", 0),
        ("logistic_baseline", 0),
        ("score_calibration", 0),
        ("transaction_clusters", 0),
        ("csv_schema_inference", 31),
        ("threshold_sweep", 101),
        ("ranking_metrics", 2),
        ("boosting_round_curve", 7),
        ("class_report_by_version", 10),
        ("feature_correlations", 465),
        ("training_serving_skew", 30),
    ],
)
def test_empty_input_returns_only_fixed_report_rows(spark, tmp_path, name, rows):
    awkward_tables.write_empty_tables(tmp_path)
    assert len(discover_jobs()[name](spark, str(tmp_path)).collect()) == rows
