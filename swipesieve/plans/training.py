"""Jobs that train models, evaluate them on holdout data, and deploy them."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.deployment import Deployment
from swipesieve.feature_tables import build_feature_table
from swipesieve.functions.numeric import is_binary, is_finite
from swipesieve.functions.temporal import is_before
from swipesieve.medallion import LOAD, Medallion
from swipesieve.models import baselines, validation
from swipesieve.models.experiment import Experiment, new_run_id
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureLookups, FeatureSource
from swipesieve.models.scoring import with_scores
from swipesieve.models.training import Boosting, Forest, classify, fit_classifier
from swipesieve.operators.moments import all_finite
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.preprocessing import split_name
from swipesieve.operators.reshape import create_local_df
from swipesieve.operators.verdicts import get_latest_verdicts
from swipesieve.schema import (
    CATEGORICAL_COLUMNS,
    CSV_SCHEMA,
    FEATURES,
    FRAUD_MODEL,
    KEY,
    LABEL,
    PCA_FEATURES,
    TRAINING_END,
    UPDATE_ORDER_SCHEMA,
    VERDICT,
)
from swipesieve.sources.parquet import read_table, stream_table, table_name
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.retraining import score_while_retraining
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.scoring import start_lineage_scoring

BACKTEST_WEEKS = ("2025-03-10", "2025-03-17", "2025-03-24")

# About 10 MB of JSON per file, which keeps the file count low enough for efficient listing.
_BULK_RECORDS_PER_FILE = 25_000


def train_evaluate_register(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train on the latest verdicts, log holdout metrics, then refit on all examples and promote to Production.

    Returns every example with its train/test split, the evaluated model's score and the final model's prediction.
    """
    lifecycle = _create_model_lifecycle(spark, data_dir, workspace)
    features = read_table(spark, data_dir, "card_transactions").select(KEY, *FEATURES)
    labels = get_latest_verdicts(read_table(spark, data_dir, "label_feed")).select(
        KEY, VERDICT
    )
    examples = materialize(labels.join(features, KEY, "left"))
    run = lifecycle.train_and_promote(examples, _build_lineage(data_dir, VERDICT))
    return with_scores(
        with_scores(examples, run.evaluated), run.final, "final_"
    ).select(
        KEY,
        VERDICT,
        split_name(KEY).alias("split_name"),
        "score",
        "prediction",
        "final_prediction",
        F.lit(run.version).cast("bigint").alias("model_version"),
    )


def csv_to_gold_end_to_end(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the full pipeline on the CSV exports and return the gold rows with their label and origin (batch or stream)."""
    workspace = workspace or Workspace.scratch(spark, "deployment")
    lifecycle = ModelLifecycle(workspace, FRAUD_MODEL)
    deployment = Deployment(
        workspace,
        lifecycle,
        Pace.backlog(spark),
        records_per_file=_BULK_RECORDS_PER_FILE,
    )
    gold = deployment.run(
        ensure_parallelism(read_table(spark, data_dir, "csv_lines")), CSV_SCHEMA
    )
    origin = F.when(F.col("token") == LOAD, "batch").otherwise("stream").alias("origin")
    labels = Medallion.open(workspace).labels.read_with_files()
    return (
        gold.read()
        .join(labels, KEY)
        .select(KEY, origin, VERDICT, "amount", "features_found", "score", "prediction")
    )


def retrain_and_promote_if_better(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    training_end: str = "2025-03-24",
) -> DataFrame:
    """Train a challenger and promote it only if it ranks the holdout transactions better than the Production model."""
    lineage = _build_lineage(data_dir, LABEL)
    result = _create_model_lifecycle(spark, data_dir, workspace).challenge(
        *_split_by_time(spark, data_dir, training_end), lineage
    )
    promotion_columns = {
        "new_version": F.lit(result.version).cast("bigint"),
        "new_stage": F.lit(result.stage),
    }
    return result.scored.withColumns(promotion_columns)


def continuous_retraining_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert feature updates, retrain on verdicts and score transactions in three concurrent streams.

    Returns the gold table, where each row records the model version that last scored it.
    """
    workspace = workspace or Workspace.scratch(spark, "retraining")
    pace = pace or Pace.backlog(spark)
    initial_features = read_table(spark, data_dir, "card_transactions").select(
        KEY, *FEATURES
    )
    feature_table = build_feature_table(
        workspace, initial_features, UPDATE_ORDER_SCHEMA
    )
    lifecycle = _create_model_lifecycle(spark, data_dir, workspace)
    updates = stream_table(spark, data_dir, "feature_updates", pace.options)
    verdicts = stream_table(spark, data_dir, "label_feed", pace.options)
    return score_while_retraining(
        feature_table, updates, verdicts, lifecycle, pace
    ).read()


def lineage_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Train on transaction features and point-in-time credit limits, then score key-only requests by model name."""
    workspace = workspace or Workspace.scratch(spark, "lineage")
    pace = pace or Pace.backlog(spark)
    transactions = read_table(spark, data_dir, "card_transactions")
    profiles = read_table(spark, data_dir, "card_profiles")
    feature_table = build_feature_table(workspace, transactions.select(KEY, *FEATURES))
    request_columns = [KEY, "card_id", "occurred_at"]
    keys = ["card_id", "valid_from"]
    schema = profiles.select("card_id", "valid_from", "credit_limit").schema
    spec = TableSpec(
        "card_limits",
        schema,
        "Each card's credit limit over time",
        keys,
        timestamp_key="valid_from",
    )
    limits_table = KeyedTable.create_if_absent(workspace, spec)
    limits_table.merge(profiles, order_by=["profile_id"])
    limits_table.compact()

    lifecycle = ModelLifecycle(workspace, FRAUD_MODEL)
    if not lifecycle.has_released("first_training"):
        lineage = Lineage(
            [
                FeatureSource.of(feature_table),
                FeatureSource.of(limits_table, at="occurred_at"),
            ],
            LABEL,
        )
        labelled_df = _split_by_time(spark, data_dir, TRAINING_END)[0].select(
            *request_columns, LABEL
        )
        lifecycle.train_and_promote(
            materialize(FeatureLookups(workspace, lineage).for_all(labelled_df)),
            lineage,
            "first_training",
        )

    requests = stream_table(spark, data_dir, "card_transactions", pace.options).select(
        *request_columns
    )
    output_columns = ["amount", "credit_limit", "valid_from"]
    gold = start_lineage_scoring(
        workspace, FRAUD_MODEL, requests, pace, output_columns
    ).finish()
    return gold.read().selectExpr(
        KEY, "amount", "credit_limit", "valid_from AS profile_at", "score", "prediction"
    )


def random_forest_challenger(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit and save a random forest on the training period, then reload it and score the holdout set."""
    return _score_holdout(spark, data_dir, workspace, Forest(), categorical=())


def mixed_type_classifier(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit and save boosted trees on numeric and categorical features, then reload them and score the holdout set."""
    return _score_holdout(spark, data_dir, workspace, Boosting(), CATEGORICAL_COLUMNS)


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    depths: Sequence[int] = (3, 6),
) -> DataFrame:
    """Run 3-fold cross-validation over tree depths and return all out-of-fold scores, flagging the best depth."""
    depths = sorted(set(depths))
    experiment = Experiment(
        workspace or Workspace.scratch(spark, "search"), "depth_search"
    )
    candidates = [Boosting(max_depth=depth) for depth in depths]
    scores, best_index = validation.cross_validate(
        _read_labelled_transactions(spark, data_dir),
        KEY,
        LABEL,
        FEATURES,
        candidates,
        experiment,
    )
    depth = F.lit(depths)[F.col("candidate")]
    is_best = F.col("candidate") == best_index
    return scores.select(
        depth.alias("max_depth"), KEY, "fold", LABEL, "score", is_best.alias("chosen")
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    week_starts: Sequence[str] = BACKTEST_WEEKS,
) -> DataFrame:
    """Score each week with a model trained only on the verdicts available at the start of that week."""
    transactions = read_table(spark, data_dir, "card_transactions")
    label_feed = read_table(spark, data_dir, "label_feed")
    experiment = Experiment(
        workspace or Workspace.scratch(spark, "backtest"), "backtest"
    )
    return validation.walk_forward(
        transactions,
        label_feed,
        [date.fromisoformat(start) for start in week_starts],
        experiment,
    )


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit and save a ridge logistic regression, and return each feature's odds ratio per standard deviation."""
    odds_ratios = []
    if model := baselines.fit_logistic(
        _read_labelled_transactions(spark, data_dir), LABEL, FEATURES, penalty
    ):
        _save_model(spark, workspace, "logistic", model)
        odds_ratios = baselines.odds_ratios(model, FEATURES)
    return create_local_df(spark, odds_ratios, "term string, odds_ratio double")


def score_calibration(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit and save an isotonic regression that calibrates the network's risk score to the observed fraud probability."""
    labelled_df = _read_labelled_transactions(spark, data_dir).filter(
        is_finite("risk_score")
    )
    score_counts = materialize(
        baselines.count_by_score(labelled_df, LABEL, "risk_score")
    )
    if score_counts.isEmpty():
        return score_counts.withColumn("probability", F.lit(None).cast("double"))
    path = _save_model(
        spark,
        workspace,
        "calibration",
        baselines.fit_calibration(score_counts, "risk_score"),
    )
    return IsotonicRegressionModel.load(path).transform(score_counts)


def transaction_clusters(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    clusters: int = 8,
) -> DataFrame:
    """Run k-means on rows with all-finite PCA features, save the centroids, and return each row's cluster and distance."""
    points = (
        read_table(spark, data_dir, "card_transactions")
        .filter(all_finite(PCA_FEATURES))
        .select(KEY, *PCA_FEATURES)
    )
    assignments, centroids = baselines.fit_kmeans(points, PCA_FEATURES, clusters)
    baselines.centroids_to_dataframe(spark, centroids).coalesce(1).write.parquet(
        _artifact_path(spark, workspace, "cluster_means")
    )
    return assignments.select(KEY, "cluster_no", "distance")


def _read_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").filter(is_binary(LABEL))


def _split_by_time(
    spark: SparkSession, data_dir: str, training_end: str
) -> tuple[DataFrame, DataFrame]:
    """Split labelled transactions into training (before ``training_end``) and holdout sets, dropping null timestamps."""
    labelled_df = _read_labelled_transactions(spark, data_dir)
    is_training = is_before("occurred_at", training_end)
    return labelled_df.filter(is_training), labelled_df.filter(~is_training)


def _build_lineage(data_dir: str, label: str) -> Lineage:
    return Lineage(
        [FeatureSource(table_name(data_dir, "card_transactions"), KEY, FEATURES)], label
    )


def _create_model_lifecycle(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> ModelLifecycle:
    """Create the fraud model's lifecycle, seeding the workspace registry from the ``model_versions`` table."""
    lifecycle = ModelLifecycle(
        workspace or Workspace.scratch(spark, "training"), FRAUD_MODEL
    )
    lifecycle.registry.import_versions(read_table(spark, data_dir, "model_versions"))
    return lifecycle


def _score_holdout(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    method: Boosting | Forest,
    categorical: Sequence[str],
) -> DataFrame:
    train_df, holdout_df = _split_by_time(spark, data_dir, TRAINING_END)
    path = _save_model(
        spark,
        workspace,
        "classifier",
        fit_classifier(train_df, LABEL, FEATURES, method, categorical),
    )
    return classify(holdout_df, PipelineModel.load(path)).select(
        KEY, LABEL, "score", "prediction"
    )


def _save_model(
    spark: SparkSession, workspace: Workspace | None, name: str, model: MLWritable
) -> str:
    path = _artifact_path(spark, workspace, name)
    model.save(path)
    return path


def _artifact_path(spark: SparkSession, workspace: Workspace | None, name: str) -> str:
    return (
        (workspace or Workspace.scratch(spark, name)).artifacts / name / new_run_id()
    ).path
