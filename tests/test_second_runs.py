"""Tests that incremental runs ingest new data and match a full rebuild. All payments are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta

import duckdb
import pytest

from swipesieve.deployment import Deployment
from swipesieve.errors import SchemaMismatchError
from swipesieve.feature_tables import FEATURE_TABLE
from swipesieve.medallion import Medallion
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.training import Boosting
from swipesieve.operators.reshape import create_local_df
from swipesieve.operators.velocity import compute_card_velocity
from swipesieve.plans import features
from swipesieve.schema import FRAUD_MODEL, KEY
from swipesieve.sources.text_files import read_lines
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable
from swipesieve.streaming.runner import Pace
from tests.awkward_tables import NUM_BATCHES, write_batch
from tests.support import assert_matches_sql, assert_same_rows, get_reference_sql


def export(folder, amounts, header="Time,Amount,Class"):
    folder.mkdir()
    lines = [f"{amount},{amount},{int(amount >= 30)}" for amount in amounts]
    (folder / "export.csv").write_text("\n".join([header, "junk", *lines]))
    return str(folder)


@pytest.mark.parametrize(
    "job", [features.feature_table_build, features.timestamped_feature_table]
)
def test_incremental_run_merges_new_payments_and_late_rows(
    spark, workspace, tmp_path, job
):
    for batch_index in range(NUM_BATCHES):
        write_batch(tmp_path / "tables", batch_index)
        assert_matches_sql(
            job(spark, str(tmp_path / "tables"), workspace),
            tmp_path / "tables",
            get_reference_sql(job),
        )


def test_late_rows_from_earlier_batch_do_not_overwrite_later_batches(
    spark, workspace, tmp_path, awkward
):
    for table_name in ("card_transactions", "feature_updates"):
        on_time_filter = (
            "WHERE batch_no <> 2 OR update_id % 2 = 0"
            if table_name == "feature_updates"
            else ""
        )
        duckdb.sql(
            f"COPY (FROM '{awkward}/{table_name}.parquet/*.parquet' {on_time_filter}) TO '{tmp_path}/{table_name}.parquet'"
        )
    features.feature_table_build(spark, str(tmp_path), workspace)
    initial_versions = KeyedTable.open(workspace, FEATURE_TABLE).batch_versions()
    for job in (
        features.feature_table_build,
        features.feature_table_rollback,
        features.feature_table_build,
    ):
        assert_matches_sql(
            job(spark, awkward, workspace), awkward, get_reference_sql(job)
        )
    table = KeyedTable.open(workspace, FEATURE_TABLE)
    assert all(
        (initial_versions[batch] == version) == (batch < 2)
        for batch, version in table.batch_versions().items()
    )
    commits = table.history()
    features.feature_table_build(spark, awkward, workspace)
    assert table.history() == commits


def test_rows_with_null_key_or_timestamp_are_quarantined_once(
    spark, workspace, awkward
):
    invalid_updates_sql = (
        f"FROM feature_updates WHERE {KEY} IS NULL OR changed_at IS NULL"
    )
    expected_queries = {
        "feature_versions_quarantine": f"SELECT {KEY} FROM card_transactions WHERE occurred_at IS NULL",
        "feature_versions_updates_quarantine": f"SELECT {KEY} {invalid_updates_sql}",
        "feature_history_quarantine": f"SELECT {KEY} {invalid_updates_sql}",
    }
    for job in [
        features.timestamped_feature_table,
        features.feature_history_scd2_stream,
    ] * 2:
        job(spark, awkward, workspace)
    for table_name, query in expected_queries.items():
        assert_matches_sql(
            AppendTable.open(workspace, table_name).read().select(KEY), awkward, query
        )


def test_second_export_is_appended_scored_and_removed_on_teardown(
    spark, workspace, tmp_path
):
    lifecycle = ModelLifecycle(workspace, FRAUD_MODEL, Boosting(trees=1))
    deployment = Deployment(
        workspace, lifecycle, Pace.backlog(spark), excluded=["time_s"]
    )
    monday_dir = export(tmp_path / "monday", range(40))
    tuesday_dir = export(tmp_path / "tuesday", range(40, 70))
    for export_dir in (monday_dir, tuesday_dir, monday_dir):
        deployment.load(read_lines(spark, export_dir))
    gold = deployment.run(read_lines(spark, tuesday_dir))
    deployment.compact()

    for df in (gold.read(), Medallion.open(workspace).bronze.read()):
        assert_same_rows(
            df.select(KEY, "amount"), [(key, float(key)) for key in range(70)]
        )
    assert AppendTable.open(workspace, "csv_quarantine").read().count() == 2
    assert lifecycle.registry.load(FRAUD_MODEL).ensemble.inputs == ["amount"]
    with pytest.raises(SchemaMismatchError, match="Speed"):
        deployment.load(
            read_lines(spark, export(tmp_path / "other", [1], "Speed,Amount,Class"))
        )
    with pytest.raises(SchemaMismatchError, match="no column speed"):
        replace(deployment, excluded=["speed"]).train("second")

    experiment_dirs = (
        workspace.artifacts / FRAUD_MODEL,
        workspace.tables / "fraud_model_metrics",
    )
    deployment_dirs = (workspace.checkpoints, workspace.feeds, *experiment_dirs)
    assert all(folder.exists() for folder in deployment_dirs)
    for _ in range(2):
        deployment.tear_down()
        assert (
            not any(folder.exists() for folder in deployment_dirs)
            and not workspace.tables.names()
        )
        assert not spark.catalog.databaseExists(workspace.database)


def test_rolling_sum_handles_extreme_amounts_without_residual_error(spark):
    amounts_by_hour = {
        0: 1e30,
        1: -1.5e300,
        2: 0.1,
        3: 2.5e12,
        25: 0.2,
        26: 0.0,
        30: 1.0,
    }
    rows = [
        (hour, 1, datetime(2025, 3, 3) + timedelta(hours=hour), amount)
        for hour, amount in amounts_by_hour.items()
    ]
    payments_df = create_local_df(
        spark,
        rows,
        f"{KEY} bigint, card_id bigint, occurred_at timestamp_ntz, amount double",
    )
    expected_sums = [0.0, 1e30, -1.5e300, -1.5e300, -1.5e300, 2.5e12 + 0.3, 0.2]
    assert_same_rows(
        compute_card_velocity(payments_df).select(KEY, "amount_24h"),
        zip(amounts_by_hour, expected_sums, strict=True),
    )
