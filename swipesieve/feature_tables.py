"""Keyed feature tables used for feature lookups during training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.functions.sql import quote
from swipesieve.operators.audits import get_rollback_actions
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import run_concurrently
from swipesieve.schema import KEY, UPDATE_ORDER
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import TableSpec, quarantine_table
from swipesieve.storage.workspace import Workspace

FEATURE_TABLE = "feature_table"
EFFECTIVE_AT = "effective_at"


def build_feature_table(
    workspace: Workspace,
    features_df: DataFrame,
    sequence_schema: StructType = StructType(),
) -> KeyedTable:
    """Create the feature table from the schema of ``features_df`` if it doesn't exist, and insert rows with new keys.

    ``features_df`` has one row per transaction. A table updated by a stream also stores each source record's
    ``sequence_schema`` columns, so that a late-arriving record can't overwrite a newer one.
    """
    spec = TableSpec(
        FEATURE_TABLE,
        StructType([*features_df.schema, *sequence_schema]),
        "The current features of each card transaction",
        keys=[KEY],
        sequence_by=sequence_schema.fieldNames(),
    )
    table = KeyedTable.create_if_absent(workspace, spec)
    table.seed(features_df)
    return table


def timestamped_table(workspace: Workspace, schema: StructType) -> KeyedTable:
    """Get or create the table of all feature versions, keyed by transaction and ``effective_at``."""
    comment = "Every version of each card transaction's features"
    spec = TableSpec(
        "feature_versions",
        schema,
        comment,
        keys=[KEY, EFFECTIVE_AT],
        timestamp_key=EFFECTIVE_AT,
    )
    return KeyedTable.create_if_absent(workspace, spec)


def feature_names(table: KeyedTable) -> list[str]:
    """Return the table's column names, excluding key and sequence columns."""
    return [
        name
        for name in table.columns
        if name not in (*table.spec.keys, *table.spec.sequence_by)
    ]


def merge_change_feed(table: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert the change feed batch by batch, keeping the latest row per key. Rows with a null key are quarantined."""
    batch_column, *order_columns = UPDATE_ORDER
    rejected_df = updates_df.filter(~_has_key(table))
    quarantine = quarantine_table(
        table.workspace, f"{table.spec.name}_updates", rejected_df.schema
    )
    run_concurrently(
        table.spark,
        lambda: quarantine.append_new(rejected_df, ["update_id"]),
        lambda: table.merge_batches(
            updates_df.filter(_has_key(table)), batch_column, order_columns
        ),
    )


def roll_back(table: KeyedTable, batch_no: int) -> DataFrame:
    """Restore the table to its state after ``batch_no``, and return the keys deleted or changed by the rollback."""
    version = table.version_after_batch(batch_no)
    feature_columns = feature_names(table)
    reverted_df = table.read_log().filter(F.col("version") > version)
    table.restore(version)
    restored_df = table.find(reverted_df.select(KEY).distinct(), feature_columns)
    return get_rollback_actions(
        latest_per_key(reverted_df, [KEY], ["version"]),
        restored_df,
        KEY,
        feature_columns,
    )


def compact_through(table: KeyedTable, batch_no: int) -> DataFrame:
    """Compact all batches through ``batch_no`` into the snapshot, and return the remaining log with batch numbers."""
    cutoff_version = table.version_after_batch(batch_no)
    table.compact(cutoff_version)
    later_batches = {
        batch: version
        for batch, version in table.batch_versions().items()
        if version > cutoff_version
    }
    batch_exprs = (
        F.when(F.col("version") == version, batch)
        for batch, version in later_batches.items()
    )
    return table.read_log().select(
        KEY,
        F.coalesce(*batch_exprs, F.lit(batch_no)).alias("batch_no"),
        *feature_names(table),
    )


def quarantine_null_keys(
    table: KeyedTable, df: DataFrame, token: str | None = None
) -> DataFrame:
    """Quarantine rows with a null in any of the table's key columns, and return the valid rows.

    The quarantine write is idempotent per ``token``, or per transaction if no token is given.
    """
    rejected_df = df.filter(~_has_key(table))
    quarantine = quarantine_table(table.workspace, table.spec.name, rejected_df.schema)
    if token:
        quarantine.append_if_any(rejected_df, token)
    else:
        quarantine.append_new(rejected_df, [KEY])
    return df.filter(_has_key(table))


def _has_key(table: KeyedTable) -> Column:
    return F.expr(" AND ".join(f"{quote(key)} IS NOT NULL" for key in table.spec.keys))
