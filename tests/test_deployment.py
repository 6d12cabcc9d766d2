"""End-to-end deployment tests for the Python API and the CLI."""

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from swipesieve.cli import main
from swipesieve.deployment import Deployment
from swipesieve.errors import TableExistsError
from swipesieve.feature_tables import FEATURE_TABLE
from swipesieve.medallion import Medallion, load_csv
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.plans import features, ingestion
from swipesieve.plans.catalog import discover_jobs
from swipesieve.plans.common_sql import CSV_LINES, feature_snapshot_sql
from swipesieve.plans.features_sql import FEATURE_TABLE_ROLLBACK
from swipesieve.plans.ingestion_sql import CSV_APPEND_NEXT_IDS, CSV_QUARANTINE_REPORT
from swipesieve.plans.training import csv_to_gold_end_to_end
from swipesieve.schema import CSV_SCHEMA, FRAUD_MODEL, KEY, VERDICT
from swipesieve.sources.csv_exports import header_schema
from swipesieve.sources.json_lines import LANDING_FORMAT
from swipesieve.sources.text_files import read_lines
from swipesieve.storage import folders
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable
from tests.support import assert_matches_sql, assert_same_rows, roc_auc, wait_until

NUM_PAYMENTS = 200


@pytest.fixture
def export(tmp_path):
    """Write a synthetic CSV with a custom schema and one malformed line. Rows with speed >= 7 are fraud."""
    lines = [f'{i % 10},{i},"{int(i % 10 >= 7)}"' for i in range(NUM_PAYMENTS)]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(['"speed","Amount","Class"', "junk", *lines]))
    return str(path)


def test_deployment_scores_all_valid_rows_and_generalises_to_streamed_half(
    spark, medium_tables
):
    gold_df = csv_to_gold_end_to_end(spark, medium_tables)
    expected_sql = f"""
        WITH {CSV_LINES}
        SELECT position AS {KEY}, if(position < count(*) OVER () // 2, 'batch', 'stream') AS origin,
               class_label AS {VERDICT}, amount, true AS features_found
        FROM good_lines"""
    assert_matches_sql(gold_df.drop("score", "prediction"), medium_tables, expected_sql)
    streamed_pdf = gold_df.where(
        f"origin = 'stream' AND {VERDICT} IN (0, 1)"
    ).toPandas()
    assert roc_auc(streamed_pdf[VERDICT], streamed_pdf.score) >= 0.7


def test_cli_runs_resumes_queries_and_tears_down_deployment(
    spark, tmp_path, export, monkeypatch, capsys
):
    database = f"test_{uuid.uuid4().hex[:12]}"

    def run_cli(*args):
        """Run a CLI command, resetting the catalog and created-folder tracking to simulate a new process."""
        monkeypatch.setattr(folders, "_made_in_this_run", set())
        try:
            return main(
                [
                    *args,
                    "--workspace",
                    str(tmp_path / "fraud"),
                    "--database",
                    database,
                    "--trees",
                    "2",
                ]
            )
        finally:
            spark.catalog.setCurrentDatabase("default")
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

    assert run_cli("load", "--csv", export, "--records-per-file", "60") == 0
    for _ in range(2):
        assert run_cli("run", "--csv", export) == 0
    for command in (["train"], ["score", "--rescan"], ["repair"]):
        assert run_cli(*command) == 0
    statement = f"""SELECT {KEY}, gold.amount, model_version, {VERDICT}, prediction, detect_anomaly(speed, 0) AS called
                    FROM gold JOIN labels USING ({KEY}) JOIN {FEATURE_TABLE} USING ({KEY})"""
    assert run_cli("sql", statement, "--output", str(tmp_path / "answer")) == 0
    expected = [
        (key, float(key), 2, int(key % 10 >= 7), *[float(key % 10 >= 7)] * 2)
        for key in range(NUM_PAYMENTS)
    ]
    assert_same_rows(
        pd.read_parquet(tmp_path / "answer").itertuples(index=False), expected
    )

    assert run_cli("teardown") == 0
    assert run_cli("score") == 1
    assert "does not exist" in capsys.readouterr().err


def test_running_streams_ingest_late_arriving_file(spark, workspace, tmp_path, export):
    landing = tmp_path / "landing"
    deployment = Deployment(
        workspace,
        ModelLifecycle(workspace, FRAUD_MODEL),
        landing=Folder(spark, str(landing)),
    )
    deployment.load(read_lines(spark, export))
    deployment.build_features()
    labels = Medallion.open(workspace).labels
    feature_table = KeyedTable.open(workspace, FEATURE_TABLE)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(deployment.stream_continuously, "1 second")
        try:
            wait_until(lambda: future.done() or labels.read().count() == NUM_PAYMENTS)
            correction = json.dumps({KEY: 0, "speed": 99, "Class": 1})
            Folder(spark, str(landing)).publish_text("late.json", correction)
            wait_until(lambda: future.done() or labels.read().count() > NUM_PAYMENTS)
            wait_until(
                lambda: future.done()
                or feature_table.read().where("speed = 99").count()
            )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
    assert_same_rows(
        feature_table.read(["speed", "amount"]).where(f"{KEY} = 0"), [(0, 99.0, None)]
    )


def test_load_csv_reports_highest_id(spark, workspace, export):
    lines_df = read_lines(spark, export)
    layout = LANDING_FORMAT.with_values(header_schema(lines_df, CSV_SCHEMA))
    assert (
        load_csv(
            lines_df, workspace, workspace.feeds / "landing", layout=layout
        ).highest_id
        == NUM_PAYMENTS - 1
    )


def test_initial_load_fails_if_tables_exist(spark, workspace, export):
    Medallion.declare(workspace)
    with pytest.raises(TableExistsError, match="bronze, features, labels"):
        load_csv(read_lines(spark, export), workspace, workspace.feeds / "landing")


def test_reloading_same_files_is_idempotent(spark, workspace, awkward):
    ingestion.csv_append_next_ids(spark, awkward, workspace)
    assert_matches_sql(
        ingestion.csv_append_next_ids(spark, awkward, workspace),
        awkward,
        CSV_APPEND_NEXT_IDS,
    )
    assert_matches_sql(
        AppendTable.open(workspace, "csv_quarantine").read(),
        awkward,
        CSV_QUARANTINE_REPORT,
    )


def test_feature_table_supports_rollback_after_compaction(spark, workspace, awkward):
    features.feature_log_compaction(spark, awkward, workspace)
    feature_table = KeyedTable.open(workspace, FEATURE_TABLE)
    assert_matches_sql(feature_table.read(), awkward, feature_snapshot_sql())
    assert_matches_sql(
        features.feature_table_rollback(spark, awkward, workspace),
        awkward,
        FEATURE_TABLE_ROLLBACK,
    )
    assert_matches_sql(
        feature_table.read(), awkward, feature_snapshot_sql("batch_no <= 4")
    )
    quarantine_df = AppendTable.open(
        workspace, "feature_table_updates_quarantine"
    ).read()
    assert_matches_sql(
        quarantine_df, awkward, f"FROM feature_updates WHERE {KEY} IS NULL"
    )


def test_cli_lists_and_runs_jobs_by_name(spark, awkward, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    command = ["job", "daily_top_alerts", "--data", awkward]
    assert (
        main([*command, "--set", "queue_length=2", "--output", str(tmp_path / "queue")])
        == 0
    )
    assert set(pd.read_parquet(tmp_path / "queue").alert_rank) == {1, 2}
    assert main([*command, "--set", "length=2"]) == 1
    assert "it has queue_length" in capsys.readouterr().err
