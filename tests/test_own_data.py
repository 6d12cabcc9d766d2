"""Tests for user-supplied JSON folders, CSV exports and table repairs. All records, valid or not, are synthetic."""

import json
from dataclasses import replace

import pandas as pd
import pytest

from swipesieve.cli import main
from swipesieve.csv_project import CsvProject
from swipesieve.errors import SchemaMismatchError
from swipesieve.medallion import Medallion
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.registry import PRODUCTION, ModelRegistry, ModelVersion
from swipesieve.models.training import Boosting
from swipesieve.plans.landing_streams import quarantine_replay
from swipesieve.schema import FRAUD_MODEL, KEY
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming import repairs
from swipesieve.streaming.runner import Pace, Running, start_stream
from swipesieve.watched_folder import WatchedFolder
from tests.support import Interruption, assert_same_rows, make_amount_threshold_model

MODEL = ModelVersion(1, "run", None, make_amount_threshold_model(100))
FILE_NAME_PATTERN = r"/(\d+)-(\d+)\.json"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def exports(tmp_path):
    """Write a labeled and an unlabeled CSV. Shop names with a comma are fraud, and ``time_s`` leaks the label."""
    history = [
        f'r{n},"{"a,b" if n % 4 == 0 else "A b"}",{n % 7}.5,{n % 4},{int(n % 4 == 0)}'
        for n in range(120)
    ]
    fresh = [
        'x1,"a,b",NaN,3',
        "x2,unseen,-Infinity,0",
        "x3,,,",
        "x4,A b,oops,1",
        ",A b,1,1",
        "x5,short",
    ]
    (tmp_path / "history.csv").write_text(
        "\n".join(["ref,shop name,sum,time_s,bad", *history])
    )
    (tmp_path / "fresh.csv").write_text("\n".join(["ref,shop name,sum,time_s", *fresh]))
    return str(tmp_path / "history.csv"), str(tmp_path / "fresh.csv")


def write_landing_file(inbox, name, *records):
    (inbox / name).write_text(
        "".join(
            f"{record if isinstance(record, str) else json.dumps(record)}\n"
            for record in records
        )
    )


def die(*arguments):
    raise Interruption


def test_watched_folder_preserves_fields_and_supports_schema_evolution(
    spark, workspace, inbox
):
    watched = WatchedFolder(workspace, str(inbox), FILE_NAME_PATTERN)
    write_landing_file(
        inbox,
        "20-7.json",
        {KEY: 1, "Amount": 500, "amount": 2, "file_id": "own"},
        "{cut",
        {KEY: 2, "Amount": 5},
    )
    watched.run(lambda: MODEL, Pace())
    write_landing_file(inbox, "10-8.json", {KEY: 1, "Amount": 1, "tip": "a\nb"})
    write_landing_file(
        inbox, "30-9.json", {KEY: 2, "Amount": 900, "Class": 0, "tip": 3}
    )
    gold = watched.run(lambda: MODEL, Pace())
    assert_same_rows(
        gold.read(["file_id", "amount", "prediction"]),
        [(1, 7, 500.0, 1.0), (2, 9, 900.0, 1.0)],
    )
    quarantined_df = AppendTable.open(workspace, "to_bronze_quarantine").read()
    assert_same_rows(
        quarantined_df.select("file_id", "line_no", "line_text"), [(7, 2, "{cut")]
    )

    rows_before = watched.tables().bronze.read().collect()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(repairs, "store_schema", die)
        watched.add_fields("tip STRING")
    assert_same_rows(watched.tables().bronze.read().drop("tip"), rows_before)
    watched.add_fields("tip STRING")
    files_before = watched.tables().bronze.read().inputFiles()
    watched.add_fields("tip STRING")
    assert watched.tables().bronze.read().inputFiles() == files_before
    with pytest.raises(SchemaMismatchError, match="another type"):
        watched.add_fields("tip INT")

    write_landing_file(inbox, "40-1.json", {KEY: 3, "tip": "new"})
    assert watched.run(lambda: MODEL, Pace()).read().count() == 3
    expected = [
        (1, 2, "own", None),
        (1, None, None, "a\nb"),
        *[(2, None, None, None)] * 2,
        (3, None, None, "new"),
    ]
    for table_name in ("bronze", "features"):
        assert_same_rows(
            spark.table(workspace.qualified(table_name)).select(
                KEY, "amount_2", "file_id_2", "tip"
            ),
            expected,
        )
    assert (
        Medallion.open(workspace).labels.read().count() == 5
        and len(list(inbox.iterdir())) == 4
    )


def test_rewrite_is_atomic_and_lagging_stream_loses_no_rows(spark, workspace):
    source, sink = (
        AppendTable.create(workspace, TableSpec(name, spark.range(0).schema, ""))
        for name in "ab"
    )

    def append_batches(*batch_ids):
        return [
            source.append(
                spark.range(10 * batch_id, 10 * batch_id + 10), f"writer.{batch_id}"
            )
            for batch_id in batch_ids
        ]

    def run_copy_stream():
        Running(
            start_stream(
                workspace, "copy", source.stream({}), sink.append, Pace(), [sink]
            ),
            sink,
        ).finish()

    append_batches(8)
    run_copy_stream()
    append_batches(9, 10)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(Folder, "reveal", die)
        source.rewrite()
    assert source.read().count() == 30
    assert source.rewrite(rows_per_file=15) and not source.rewrite()
    assert append_batches(10, 11) == [False, True] and source.rewrite(rows_per_file=30)
    assert (
        append_batches(12)
        and source.rewrite(rows_per_file=30)
        and len(source.read().inputFiles()) == 3
    )
    append_batches(13)
    run_copy_stream()
    for df in (source.read(), spark.table(source.qualified_name), sink.read()):
        assert_same_rows(df, zip(range(80, 140)))


def test_quarantine_replay_is_idempotent_and_retains_only_invalid_lines(
    spark, workspace, awkward
):
    outcomes = quarantine_replay(spark, awkward, workspace).collect()
    commits = KeyedTable.open(workspace, "feature_table").history()
    assert_same_rows(quarantine_replay(spark, awkward, workspace), outcomes)
    assert KeyedTable.open(workspace, "feature_table").history() == commits
    remaining_df = (
        AppendTable.open(workspace, "to_feature_table_quarantine")
        .read()
        .select("file_id", "line_no")
    )
    assert_same_rows(
        remaining_df, [row[:2] for row in outcomes if row.outcome == "still_bad"]
    )
    lenient_df = quarantine_replay(
        spark, awkward, workspace, repair=lambda raw_key: raw_key.try_cast("bigint")
    )
    assert (
        lenient_df.count()
        == len(outcomes)
        > remaining_df.count()
        > lenient_df.where("outcome = 'still_bad'").count()
    )


def test_csv_with_categorical_column_and_custom_label_is_scored_to_gold(
    spark, workspace, exports
):
    lifecycle = ModelLifecycle(workspace, "shops", Boosting(trees=2))
    project, (history_path, fresh_path) = (
        CsvProject(workspace, lifecycle, "ref", "bad", ["time_s"]),
        exports,
    )
    for invalid_config in ({"key": "id"}, {"label": "id"}, {"excluded": ["id"]}):
        with pytest.raises(SchemaMismatchError, match="no column id"):
            replace(project, **invalid_config).load(history_path, "history")
    for _ in range(2):
        project.load(history_path, "history")
        project.train()
        project.load(fresh_path, "fresh")
        gold_df = project.score().read(["origin", "prediction"])

    expected = [(f"r{n}", "history", float(n % 4 == 0)) for n in range(120)]
    assert_same_rows(
        gold_df.where("ref NOT IN ('x2', 'x3')"), [*expected, ("x1", "fresh", 1.0)]
    )
    assert (
        gold_df.count() == AppendTable.open(workspace, "bronze").read().count() == 123
    )
    assert AppendTable.open(workspace, "csv_quarantine").read().count() == 3
    assert lifecycle.registry.load("shops").ensemble.columns == ["sum", "shop_name"]


def test_cli_scores_json_and_csv_inputs(spark, workspace, tmp_path, inbox, exports):
    def run_and_count_gold_rows(command, *arguments):
        common_args = [
            "--workspace",
            str(tmp_path / command),
            "--database",
            f"{workspace.database}_{command}",
            "--trees",
            "1",
        ]
        assert (
            main(
                [
                    command,
                    *common_args,
                    "--location",
                    f"gold={tmp_path / command}_gold",
                    *arguments,
                ]
            )
            == 0
        )
        return len(
            pd.concat(
                map(pd.read_parquet, tmp_path.glob(f"{command}_gold/**/*.parquet"))
            )
        )

    registry = ModelRegistry(workspace)
    registry.transition(
        FRAUD_MODEL,
        registry.register(FRAUD_MODEL, "run", MODEL.ensemble, ""),
        PRODUCTION,
    )
    write_landing_file(inbox, "any.json", {KEY: 1, "Amount": 500})
    assert (
        run_and_count_gold_rows(
            "watch", "--json", str(inbox), "--models", str(tmp_path / "workspace")
        )
        == 1
    )
    assert (
        run_and_count_gold_rows(
            "classify",
            "--csv",
            exports[0],
            "--csv",
            exports[1],
            "--key",
            "ref",
            "--label",
            "bad",
        )
        == 123
    )
