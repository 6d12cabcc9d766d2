"""Jobs that build training datasets from labels and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.feature_tables import EFFECTIVE_AT
from swipesieve.functions.temporal import is_before
from swipesieve.operators import preprocessing, verdicts
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.lookup import FeatureLookup, build_training_set
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.reshape import create_local_df, union_by_name
from swipesieve.schema import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY,
    LABEL,
    PROFILE_ATTRIBUTES,
    TRAINING_END,
    VERDICT,
)
from swipesieve.sources.parquet import read_table, stream_table
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable, TableSpec, quarantine_table
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.pairing import start_pairing
from swipesieve.streaming.runner import Pace

# Fitted parameters are written once per workspace, so scoring applies the same preprocessing as training.
_LEARNED = "learned"


def training_set_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per verdict with its transaction's features, excluding the key so a model can't learn from it."""
    lookup = FeatureLookup(
        read_table(spark, data_dir, "card_transactions").select(KEY, *FEATURES), KEY
    )
    labels = read_table(spark, data_dir, "label_feed").select(KEY, VERDICT)
    return build_training_set(labels, [lookup], exclude=[KEY]).select(
        *lookup.feature_names, VERDICT
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its features as of ``labeled_at``, so later updates don't leak into training."""
    transactions = read_table(spark, data_dir, "card_transactions")
    updates = read_table(spark, data_dir, "feature_updates")
    changes = updates.select(
        KEY, F.col("changed_at").alias(EFFECTIVE_AT), "update_id", *FEATURES
    )
    # The original transaction row has a null update_id. Nulls sort first, so an update takes precedence on a timestamp tie.
    feature_versions = union_by_name(
        [
            transactions.select(
                KEY, F.col("occurred_at").alias(EFFECTIVE_AT), *FEATURES
            ),
            latest_per_key(changes, [KEY, EFFECTIVE_AT], ["update_id"]),
        ]
    )
    lookup = FeatureLookup(
        feature_versions,
        KEY,
        [EFFECTIVE_AT, *FEATURES],
        "labeled_at",
        [EFFECTIVE_AT, "update_id"],
    )
    labels = (
        read_table(spark, data_dir, "label_feed")
        .select("label_id", KEY, VERDICT, "labeled_at")
        .distinct()
    )
    return build_training_set(labels, [lookup], exclude=["labeled_at"])


def multi_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its transaction's features and to the card profile as of the transaction time."""
    transactions = read_table(spark, data_dir, "card_transactions")
    profiles = read_table(spark, data_dir, "card_profiles")
    profile_columns = ["profile_id", *PROFILE_ATTRIBUTES]
    lookups = [
        FeatureLookup(
            transactions, KEY, ["card_id", "occurred_at", "v1", "v2", "amount"]
        ),
        FeatureLookup(
            profiles,
            "card_id",
            profile_columns,
            at="occurred_at",
            version_order=["valid_from", "profile_id"],
        ),
    ]
    labels = (
        read_table(spark, data_dir, "label_feed")
        .select("label_id", KEY, VERDICT)
        .distinct()
    )
    return build_training_set(labels, lookups, exclude=["occurred_at"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, pseudorandom 25% of transactions to the test set."""
    split_column = preprocessing.split_name(KEY).alias("split_name")
    return read_table(spark, data_dir, "card_transactions").select(
        KEY, LABEL, split_column
    )


def mode_imputation(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Compute and save each feature's mode over the training period, then impute missing values in all transactions."""
    transactions = read_table(spark, data_dir, "card_transactions")
    train_df = ensure_parallelism(
        transactions.filter(is_before("occurred_at", training_end)).select(*FEATURES)
    )
    modes = preprocessing.fit_modes(train_df, FEATURES)
    fill_values = create_local_df(
        spark, modes.items(), "feature string, fill_value double"
    )
    saved_fill_values = _save_fitted_params(
        workspace,
        "fill_values",
        "The value that stands in for each missing feature",
        fill_values,
    )
    with_missing_count = transactions.select(
        KEY, *FEATURES, preprocessing.count_missing(FEATURES).alias("n_missing")
    )
    return preprocessing.fill_missing(
        with_missing_count, dict(saved_fill_values.collect())
    )


def constant_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in categorical columns with the string ``missing``."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return preprocessing.fill_categories(
        transactions.select(KEY, *CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
    )


def one_hot_encoding(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    training_end: str = TRAINING_END,
) -> DataFrame:
    """Fit and save a category vocabulary on the training period, then encode all transactions as sparse one-hot vectors."""
    transactions = read_table(spark, data_dir, "card_transactions")
    columns = ["entry_mode", "merchant_category"]
    categories = preprocessing.fit_vocabulary(
        transactions.filter(is_before("occurred_at", training_end)), columns
    )
    vocabulary = _save_fitted_params(
        workspace,
        "categories",
        "Each category's slot in the indicator vector",
        categories,
    )
    return preprocessing.one_hot_encode(
        transactions.select(KEY, *columns), vocabulary, columns
    ).drop(*columns)


def current_labels(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the latest verdict per transaction from the label feed, and quarantine invalid rows."""
    workspace = workspace or Workspace.scratch(spark, "labels")
    label_feed = read_table(spark, data_dir, "label_feed")
    quarantine = quarantine_table(workspace, "current_labels", label_feed.schema)
    quarantine.append_new(
        label_feed.filter(~verdicts.is_valid_verdict()).distinct(), ["label_id"]
    )
    summary = verdicts.summarize_verdicts(label_feed)
    spec = TableSpec(
        "current_labels",
        summary.schema,
        "The standing verdict on each transaction",
        [KEY],
    )
    table = KeyedTable.create_if_absent(workspace, spec)
    table.merge(summary, unique=True)
    return table.read()


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, how often a label arrived before its features and would have been scored on imputed values."""
    table_names = ("label_feed", "card_transactions", "feature_updates")
    return verdicts.feature_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def label_feature_pairing_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Join the label stream to the update stream, allowing features to arrive up to an hour after their label."""
    workspace, pace = workspace or Workspace.scratch(
        spark, "pairing"
    ), pace or Pace.backlog(spark)
    labels, updates = (
        stream_table(spark, data_dir, name, pace.options)
        for name in ("label_feed", "feature_updates")
    )
    pairs_table = start_pairing(workspace, labels, updates, pace).finish()
    return pairs_table.read([KEY, VERDICT, "update_id", "amount", "wait_s"])


def _save_fitted_params(
    workspace: Workspace | None, name: str, comment: str, params_df: DataFrame
) -> DataFrame:
    workspace = workspace or Workspace.scratch(params_df.sparkSession, name)
    table = AppendTable.create_if_absent(
        workspace, TableSpec(name, params_df.schema, comment)
    )
    table.append(params_df, _LEARNED)
    return table.read()
