"""Jobs that evaluate registered models and the card network's risk score against the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_binary, is_finite
from swipesieve.functions.temporal import day_of, is_before, week_of
from swipesieve.models import diagnostics
from swipesieve.models.experiment import Experiment
from swipesieve.models.registry import STAGING, VersionLoader, version_groups
from swipesieve.models.scoring import margin, with_scores
from swipesieve.operators.classification import sweep_thresholds, weighted_metrics
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.ranking import approximate_roc_auc, compare_scores
from swipesieve.operators.reshape import union_by_name
from swipesieve.plans.registry import fraud_model
from swipesieve.schema import FRAUD_MODEL, LABEL, TRAINING_END
from swipesieve.sources.parquet import read_table, stream_table
from swipesieve.storage.scratch import materialize
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.totals import start_confusion_counts, start_hourly_alerts


def weighted_class_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Log and return the Production model's weighted precision, recall and F1 for the training and test periods."""
    model = fraud_model(spark, data_dir)
    scored_df = with_scores(
        _read_labelled_transactions(spark, data_dir).filter(F.isnotnull("occurred_at")),
        model.ensemble,
    )
    period = F.when(is_before("occurred_at", training_end), "training").otherwise(
        "testing"
    )
    experiment = Experiment(
        workspace or Workspace.scratch(spark, "evaluation"), FRAUD_MODEL
    )
    experiment.log(
        model.run_id,
        weighted_metrics(scored_df, LABEL, period),
        {"training_end": training_end},
    )
    metrics_df = experiment.metrics().filter(F.col("run_id") == model.run_id)
    return metrics_df.select(
        "metric", "run_id", "metric_value", "rounded_value", "n_rows"
    )


def class_report_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for every fraud model version on the same transactions."""

    def build_report(loader: VersionLoader) -> DataFrame:
        models = {model.version: model.ensemble for model in loader()}
        return diagnostics.report_versions(
            _read_labelled_transactions(spark, data_dir), models, LABEL
        )

    *other_loaders, last_loader = version_groups(
        read_table(spark, data_dir, "model_versions"), FRAUD_MODEL
    )
    return union_by_name(
        [
            *(materialize(build_report(loader)) for loader in other_loaders),
            build_report(last_loader),
        ]
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily disagreements between the Production and Staging models, and which model was correct."""
    champion = fraud_model(spark, data_dir)
    challenger = fraud_model(spark, data_dir, STAGING)
    transactions_df = read_table(spark, data_dir, "card_transactions").filter(
        F.isnotnull("occurred_at")
    )
    txn_date = day_of("occurred_at").alias("txn_date")
    return diagnostics.compare_models(
        transactions_df, champion.ensemble, challenger.ensemble, LABEL, txn_date
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and missed amount at each network risk score threshold."""
    return sweep_thresholds(
        _read_labelled_transactions(spark, data_dir).filter(is_finite("risk_score")),
        LABEL,
        "risk_score",
        "amount",
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the Production model and the network's risk score."""
    scores = {
        "model": margin(fraud_model(spark, data_dir).ensemble),
        "network": F.col("risk_score"),
    }
    scored_df = (
        _read_labelled_transactions(spark, data_dir)
        .filter(is_finite("risk_score"))
        .withColumns(scores)
    )
    return compare_scores(scored_df, LABEL, list(scores))


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Production model's weekly ROC AUC to within 0.002 using quantile sketches."""
    transactions_df = _read_labelled_transactions(spark, data_dir).withColumn(
        "week_start", week_of("occurred_at")
    )
    scored_df = with_scores(
        transactions_df.filter(F.isnotnull("occurred_at")),
        fraud_model(spark, data_dir).ensemble,
    )
    return approximate_roc_auc(scored_df, ["week_start"], LABEL, "margin")


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production model's loss and error counts per boosting round, to help tune the tree count."""
    return diagnostics.loss_by_tree_count(
        _read_labelled_transactions(spark, data_dir),
        fraud_model(spark, data_dir).ensemble,
        LABEL,
    )


def feature_ablation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the Production model's predictions degrade when each input feature is missing."""
    return diagnostics.ablation(
        ensure_parallelism(_read_labelled_transactions(spark, data_dir)),
        fraud_model(spark, data_dir).ensemble,
        LABEL,
    )


def hourly_alert_rate_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Score the transactions as a stream, and return the monitoring table of hourly alerts and scores."""
    model = fraud_model(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark, "alerts")
    pace = pace or Pace.backlog(spark)
    transactions_df = stream_table(spark, data_dir, "card_transactions", pace.options)
    return (
        start_hourly_alerts(workspace, transactions_df, model.ensemble, pace)
        .finish()
        .read()
    )


def running_confusion_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Stream the verdicts, and return the Production model's confusion counts per transaction date."""
    model = fraud_model(spark, data_dir)
    transactions_df = read_table(spark, data_dir, "card_transactions")
    workspace = workspace or Workspace.scratch(spark, "confusion")
    pace = pace or Pace.backlog(spark)
    verdicts_df = stream_table(spark, data_dir, "label_feed", pace.options)
    return (
        start_confusion_counts(
            workspace, verdicts_df, transactions_df, model.ensemble, pace
        )
        .finish()
        .read()
    )


def _read_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").filter(is_binary(LABEL))
