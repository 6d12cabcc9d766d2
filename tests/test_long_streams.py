"""Micro-batch cost and model or table changes in long-running streams. All test data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from swipesieve.errors import SchemaMismatchError, TableNotFoundError
from swipesieve.feature_tables import build_feature_table
from swipesieve.gold import GOLD
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureSource
from swipesieve.models.registry import PRODUCTION
from swipesieve.models.training import Boosting
from swipesieve.operators.reshape import create_local_df
from swipesieve.schema import KEY, UPDATE_ORDER_SCHEMA, VERDICT
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import get_checkpoint_folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming.retraining import score_while_retraining
from swipesieve.streaming.runner import Pace, Running, start_stream
from swipesieve.streaming.scoring import start_lineage_scoring
from tests.support import assert_same_rows, make_amount_threshold_model, wait_until

NOON = "TIMESTAMP_NTZ '2025-03-03 12:00:00'"


def feed(workspace, table_name, df):
    table = AppendTable.create_if_absent(
        workspace, TableSpec(table_name, df.schema, "A feed")
    )
    table.append(df.coalesce(1))
    return table.stream(Pace().options)


def promote_to_production(lifecycle, ensemble, lineage):
    path = lifecycle.experiment.save_model("given", ensemble, lineage)
    lifecycle.registry.transition(
        lifecycle.name,
        lifecycle.registry.register(lifecycle.name, "given", ensemble, path),
        PRODUCTION,
    )


def test_file_reads_and_commit_listings_per_batch_stay_bounded_as_table_grows(
    spark, workspace, monkeypatch
):
    for batch_no in range(56):
        with_late_updates_df = spark.range(
            100 * batch_no - 150, 100 * batch_no + 100
        ).filter(f"id >= {100 * batch_no} OR id % 40 = 0")
        source = feed(
            workspace,
            "arrivals",
            with_late_updates_df.selectExpr("id", f"{batch_no} AS batch"),
        )
    table = KeyedTable.create(workspace, TableSpec("latest", source.schema, "", ["id"]))
    file_counts = []
    entry_counts = []
    original_names = Folder.names

    def list_and_count_names(folder):
        entry_counts[-1] += len(entries := original_names(folder))
        return entries

    def look_up_and_merge(batch_df, token):
        entry_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "names", list_and_count_names)
            file_counts.append(len(table.find(batch_df.select("id")).inputFiles()))
            table.merge(batch_df, token, unique=True)

    Running(
        start_stream(workspace, "latest", source, look_up_and_merge, Pace()), table
    ).finish()
    assert (
        len(file_counts) == 56
        and max(file_counts[40:]) <= max(file_counts[:24]) <= 9
        and not any(entry_counts[1:])
    )
    assert table.read().count() == 5603


def test_scoring_query_picks_up_two_model_promotions_without_restart(spark, workspace):
    def make_payments(start, stop):
        return spark.range(start, stop).selectExpr(
            f"id AS {KEY}", "id % 10 * 1D AS amount", "id DIV 400 * 1D AS era"
        )

    def make_labels(start, stop, fraud_condition):
        labels_df = make_payments(start, stop).selectExpr(
            KEY, f"int({fraud_condition}) AS {VERDICT}"
        )
        return labels_df.selectExpr("*", f"{NOON} AS labeled_at", "1L AS label_id")

    def make_updates(start, stop):
        return make_payments(start, stop).selectExpr(
            "*", "1 AS batch_no", f"{NOON} AS arrived_at", "1L AS update_id"
        )

    def is_scored_or_done(key, version):
        gold_df = KeyedTable.open(workspace, GOLD).read()
        return (
            future.done()
            or not gold_df.filter(
                f"{KEY} = {key} AND model_version = {version}"
            ).isEmpty()
        )

    def get_scoring_run_ids():
        return [
            query.runId
            for query in spark.streams.active
            if query.name.endswith("to_gold")
        ]

    checkpoints_before = get_checkpoint_folder(spark).names()
    features = build_feature_table(
        workspace, make_payments(0, 200), UPDATE_ORDER_SCHEMA
    )
    lifecycle = ModelLifecycle(workspace, "cards", Boosting(trees=2))
    promote_to_production(
        lifecycle,
        make_amount_threshold_model(1e9),
        Lineage([FeatureSource.of(features)], VERDICT),
    )
    sources = feed(workspace, "changes", make_updates(200, 1300)), feed(
        workspace, "labels", make_labels(0, 400, "amount > 6")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            score_while_retraining,
            features,
            *sources,
            lifecycle,
            Pace(every="1 second"),
        )
        try:
            wait_until(lambda: future.done() or len(spark.streams.active) == 3)
            initial_run_ids = get_scoring_run_ids()
            wait_until(lambda: is_scored_or_done(1299, 2))
            feed(workspace, "labels", make_labels(400, 1200, "amount < 3"))
            wait_until(lambda: is_scored_or_done(1299, 3))
            feed(workspace, "changes", make_updates(1300, 1301))
            wait_until(lambda: is_scored_or_done(1300, 3))
            final_run_ids = get_scoring_run_ids()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        gold_df = (
            future.result()
            .read(["model_version", "prediction"])
            .filter(f"{KEY} IN (9, 409, 1299, 1300)")
        )
    assert (
        initial_run_ids == final_run_ids
        and get_checkpoint_folder(spark).names() == checkpoints_before
    )
    assert_same_rows(
        gold_df, [(9, 1, 0.0), (409, 2, 1.0), (1299, 3, 0.0), (1300, 3, 1.0)]
    )


def test_scoring_reads_current_feature_tables_and_raises_on_missing_table_or_column(
    spark, workspace
):
    def make_limit(day, amount):
        row = (7, datetime(2025, 3, day), amount)
        return create_local_df(
            spark, [row], "card bigint, since timestamp_ntz, amount double"
        )

    def score(*days):
        rows = [(day, 7, datetime(2025, 3, day)) for day in days]
        requests_df = create_local_df(
            spark, rows, f"{KEY} bigint, card bigint, at timestamp_ntz"
        )
        return start_lineage_scoring(
            workspace,
            "cards",
            feed(workspace, "requests", requests_df),
            shown=["amount"],
        ).finish()

    features = build_feature_table(
        workspace, spark.range(9).selectExpr(f"id AS {KEY}", "0D AS speed")
    )
    spec = TableSpec(
        "limits",
        make_limit(1, 0.0).schema,
        "",
        ["card", "since"],
        timestamp_key="since",
    )
    limits = KeyedTable.create(workspace, spec)
    lineage = Lineage(
        [FeatureSource.of(features), FeatureSource.of(limits, at="at")], VERDICT
    )
    promote_to_production(
        ModelLifecycle(workspace, "cards"), make_amount_threshold_model(100), lineage
    )
    limits.merge(make_limit(2, 500.0))
    score(1, 2, 5)
    limits.merge(make_limit(4, 5.0))
    expected = [
        (1, None, 0.0),
        (2, 500.0, 1.0),
        (5, 500.0, 1.0),
        (3, 500.0, 1.0),
        (6, 5.0, 0.0),
    ]
    assert_same_rows(score(3, 6).read(["amount", "prediction"]), expected)

    workspace.drop_table("limits")
    with pytest.raises(TableNotFoundError, match="limits"):
        score(7)
    KeyedTable.create(
        workspace, TableSpec("limits", spec.schema[:2], "", spec.keys, "since")
    )
    with pytest.raises(SchemaMismatchError, match="no column amount"):
        score(7)
