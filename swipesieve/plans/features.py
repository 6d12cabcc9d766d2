"""Jobs that build and update feature tables, and audit and roll back their merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve import feature_tables
from swipesieve.feature_tables import EFFECTIVE_AT
from swipesieve.operators import audits
from swipesieve.operators.history import build_scd2_history
from swipesieve.operators.velocity import compute_card_velocity
from swipesieve.schema import FEATURES, KEY, PROFILE_ATTRIBUTES, UPDATE_ORDER
from swipesieve.sources.parquet import read_table, stream_table
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.history import read_versions, start_history
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.totals import start_card_totals

_BATCH, *_ORDER_IN_BATCH = UPDATE_ORDER


def feature_table_build(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the feature table from the initial load, merge each update batch, and return the result."""
    return _build_merged_table(spark, data_dir, workspace).read()


def timestamped_feature_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store every version of a transaction's features, keyed by ID and effective timestamp."""
    transactions = read_table(spark, data_dir, "card_transactions")
    initial_df = transactions.select(
        KEY, F.col("occurred_at").alias(EFFECTIVE_AT), *FEATURES
    )
    table = feature_tables.timestamped_table(
        workspace or Workspace.scratch(spark, "feature_versions"), initial_df.schema
    )
    table.seed(feature_tables.quarantine_null_keys(table, initial_df))
    updates = read_table(spark, data_dir, "feature_updates").withColumnRenamed(
        "changed_at", EFFECTIVE_AT
    )
    feature_tables.merge_change_feed(table, updates)
    return table.read()


def feature_partial_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply partial updates, where null keeps the existing value, and return the feature table."""
    table = _build_initial_table(spark, data_dir, workspace)
    table.patch(
        read_table(spark, data_dir, "feature_updates").filter(F.isnotnull(KEY)),
        UPDATE_ORDER,
    )
    return table.read()


def feature_log_compaction(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    batches_kept: int = 2,
) -> DataFrame:
    """Compact all but the last ``batches_kept`` batches into a snapshot and return the feature table's log."""
    table = _build_merged_table(spark, data_dir, workspace)
    last_batch = (
        read_table(spark, data_dir, "feature_updates").agg(F.max(_BATCH)).first()[0]
    )
    return feature_tables.compact_through(
        table, 0 if last_batch is None else last_batch - batches_kept
    )


def feature_table_rollback(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    batch: int = 4,
) -> DataFrame:
    """Merge all updates, roll the feature table back to its state after ``batch``, and return the reverted rows."""
    return feature_tables.roll_back(
        _build_merged_table(spark, data_dir, workspace), batch
    )


def card_velocity_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Add card velocity features as of each transaction to the feature table and return the new columns."""
    table = _build_initial_table(spark, data_dir, workspace)
    velocity = compute_card_velocity(read_table(spark, data_dir, "card_transactions"))
    table.merge_columns(velocity)
    return table.read(velocity.columns)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting feature values within a batch, and the update that takes precedence."""
    updates = read_table(spark, data_dir, "feature_updates").filter(F.isnotnull(KEY))
    conflicts = audits.find_key_conflicts(
        updates, [_BATCH, KEY], FEATURES, _ORDER_IN_BATCH
    )
    return conflicts.withColumn("winning_update_id", F.col("winner.update_id")).drop(
        "winner"
    )


def merge_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged, superseded and rejected rows in each update batch."""
    initial_df = read_table(spark, data_dir, "card_transactions")
    updates = read_table(spark, data_dir, "feature_updates")
    return audits.count_merge_outcomes(
        initial_df, updates, KEY, _BATCH, FEATURES, _ORDER_IN_BATCH
    )


def approx_daily_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts in the updates, for sizing merges."""
    daily_counts = audits.estimate_daily_distinct_keys(
        read_table(spark, data_dir, "feature_updates"), KEY, "arrived_at"
    )
    return daily_counts.withColumnRenamed("day", "arrival_date")


def card_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each card's tier, region and limit from the full change log."""
    profiles = read_table(spark, data_dir, "card_profiles")
    versions = build_scd2_history(
        profiles, ["card_id"], "valid_from", "profile_id", PROFILE_ATTRIBUTES
    )
    return versions.withColumn("version_no", F.col("version_no").cast("int"))


def feature_history_scd2_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Stream the updates into an SCD Type 2 history ordered by change time and return its versions."""
    workspace = workspace or Workspace.scratch(spark, "feature_history")
    pace = pace or Pace.backlog(spark)
    changes = stream_table(spark, data_dir, "feature_updates", pace.options)
    stream = start_history(
        workspace,
        "feature_history",
        changes,
        KEY,
        "changed_at",
        "update_id",
        FEATURES,
        pace,
    )
    return read_versions(stream.finish(), FEATURES)


def card_totals_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Stream transactions into a feature table of running totals per card and return it."""
    workspace = workspace or Workspace.scratch(spark, "card_totals")
    pace = pace or Pace.backlog(spark)
    transactions = stream_table(spark, data_dir, "card_transactions", pace.options)
    return start_card_totals(workspace, transactions, pace).finish().read()


def _build_initial_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> KeyedTable:
    initial_df = read_table(spark, data_dir, "card_transactions").select(KEY, *FEATURES)
    return feature_tables.build_feature_table(
        workspace or Workspace.scratch(spark, "features"), initial_df
    )


def _build_merged_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None
) -> KeyedTable:
    table = _build_initial_table(spark, data_dir, workspace)
    feature_tables.merge_change_feed(
        table, read_table(spark, data_dir, "feature_updates")
    )
    return table
