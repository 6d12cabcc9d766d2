"""Batch, SQL and streaming scoring jobs for the registered fraud model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve import gold
from swipesieve.feature_tables import build_feature_table, merge_change_feed
from swipesieve.functions.sql import quote_all
from swipesieve.functions.temporal import day_of
from swipesieve.models.diagnostics import (
    top_alerts_per_group,
    top_contributing_features,
)
from swipesieve.models.registry import version_groups
from swipesieve.models.scoring import register_function, score_keys, with_scores
from swipesieve.operators.latest import latest_per_key
from swipesieve.plans.registry import fraud_model
from swipesieve.schema import FEATURES, FRAUD_MODEL, KEY, SQL_FUNCTION, UPDATE_ORDER
from swipesieve.sources.parquet import read_table, stream_table
from swipesieve.storage.scratch import materialize
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.scoring import start_gold_scoring, start_point_in_time_scoring


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key in the label feed with its stored features and the Production model's prediction."""
    keys = read_table(spark, data_dir, "label_feed").select(KEY)
    scored = score_keys(
        keys,
        _read_initial_features(spark, data_dir),
        fraud_model(spark, data_dir).ensemble,
        KEY,
    )
    return scored.drop("score")


def detect_anomaly_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the Production model as the SQL function ``detect_anomaly`` and score all transactions."""
    return _score_with_sql_function(spark, data_dir, SQL_FUNCTION, arrow=False)


def detect_anomaly_arrow_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all transactions with the Arrow UDF ``detect_anomaly_arrow``, which supports models of any size."""
    return _score_with_sql_function(
        spark, data_dir, f"{SQL_FUNCTION}_arrow", arrow=True
    )


def gold_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Update the feature table, score the stream of labelled keys, and return the gold table."""
    model = fraud_model(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark, "gold")
    pace = pace or Pace.backlog(spark)
    feature_table = build_feature_table(
        workspace, _read_initial_features(spark, data_dir)
    )
    merge_change_feed(feature_table, read_table(spark, data_dir, "feature_updates"))
    # Compact first: every lookup reads all uncompacted merges, and full update batches are large.
    feature_table.compact()
    keys = stream_table(spark, data_dir, "label_feed", pace.options)
    return (
        start_gold_scoring(keys, feature_table, lambda: model, pace, rescan=rescan)
        .finish()
        .read()
    )


def gold_rescore_changed_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score the labelled keys into gold, rescore those whose features changed, and return the rescored rows."""
    model = fraud_model(spark, data_dir)
    table = gold.get_or_create_gold_table(
        workspace or Workspace.scratch(spark, "rescoring")
    )
    keys = read_table(spark, data_dir, "label_feed").select(KEY).dropna().distinct()
    gold.score_into_gold(
        table,
        keys,
        _read_initial_features(spark, data_dir),
        model,
        token="first_scoring",
    )
    updates = read_table(spark, data_dir, "feature_updates")
    latest_updates = latest_per_key(updates, [KEY], UPDATE_ORDER)
    # The feed is append-only, so its row count identifies the target state in the idempotency token.
    return gold.rescore(
        table, latest_updates, model, token=f"rescoring_{updates.count()}"
    )


def gold_latecomer_repair(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score each key as of its first label, then rescore and return those with late-arriving features."""
    model = fraud_model(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark, "latecomers")
    initial_df = _read_initial_features(spark, data_dir)
    updates = read_table(spark, data_dir, "feature_updates")
    labels = read_table(spark, data_dir, "label_feed").filter(F.isnotnull(KEY))
    keys = materialize(labels.groupBy(KEY).agg(F.min("labeled_at").alias("scored_at")))
    table = gold.get_or_create_gold_table(workspace)
    gold.score_into_gold(
        table,
        keys,
        gold.features_as_of_scoring(keys, initial_df, updates),
        model,
        token="first_scoring",
    )
    feature_table = build_feature_table(workspace, initial_df)
    merge_change_feed(feature_table, updates)
    gold.rescore_late_arrivals(table, feature_table, model)
    first_arrivals = updates.groupBy(KEY).agg(F.min("arrived_at").alias("features_at"))
    rescored = keys.join(first_arrivals, KEY).join(
        gold.backfilled_predictions_since(table, table.version_of("first_scoring")), KEY
    )
    return rescored.withColumn(
        "flipped", F.col("old_prediction") != F.col("new_prediction")
    )


def gold_model_handover_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Stream transactions into gold, scoring each with the model version active at its event time."""
    workspace = workspace or Workspace.scratch(spark, "handover")
    pace = pace or Pace.backlog(spark)
    transactions = stream_table(spark, data_dir, "card_transactions", pace.options)
    load_version_groups = partial(
        version_groups,
        read_table(spark, data_dir, "model_versions"),
        FRAUD_MODEL,
        promoted_only=True,
    )
    return (
        start_point_in_time_scoring(workspace, transactions, load_version_groups, pace)
        .finish()
        .read()
    )


def prediction_reasons(
    spark: SparkSession, data_dir: str, reasons: int = 3
) -> DataFrame:
    """Return the features that most increased the margin of each flagged transaction."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return top_contributing_features(
        transactions, fraud_model(spark, data_dir).ensemble, KEY, reasons
    )


def daily_top_alerts(
    spark: SparkSession, data_dir: str, queue_length: int = 20
) -> DataFrame:
    """Return each day's top ``queue_length`` transactions by Production model score."""
    transactions = read_table(spark, data_dir, "card_transactions").filter(
        F.isnotnull("occurred_at")
    )
    scored = with_scores(
        transactions.withColumn("txn_date", day_of("occurred_at")),
        fraud_model(spark, data_dir).ensemble,
    )
    alerts = top_alerts_per_group(scored, ["txn_date"], KEY, queue_length)
    return alerts.select("txn_date", "alert_rank", KEY, "card_id", "amount", "score")


def _read_initial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").select(KEY, *FEATURES)


def _score_with_sql_function(
    spark: SparkSession, data_dir: str, name: str, arrow: bool
) -> DataFrame:
    register_function(
        spark, name, fraud_model(spark, data_dir).ensemble, FEATURES, arrow
    )
    query = (
        f"SELECT {KEY}, {name}({quote_all(FEATURES)}) AS prediction FROM {{payments}}"
    )
    return spark.sql(query, payments=read_table(spark, data_dir, "card_transactions"))
