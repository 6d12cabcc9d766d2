"""Maintain an SCD Type 2 history table from a change stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from swipesieve.feature_tables import quarantine_null_keys
from swipesieve.operators.history import mark_versions
from swipesieve.operators.parallelism import cached
from swipesieve.operators.reshape import union_by_name
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace, Running, start_stream


def start_history(
    workspace: Workspace,
    name: str,
    changes: DataFrame,
    key_col: str,
    time_col: str,
    tie_breaker: str,
    tracked_cols: Sequence[str],
    trigger: Pace = Pace(),
) -> Running[KeyedTable]:
    """Merge each micro-batch of changes into the history table ``name``. Query it with ``read_versions``.

    No-op changes are stored too, because a late change between two identical ones makes the second a new
    version. Using a table instead of watermarked state lets changes arrive arbitrarily late. Each batch
    reads only the affected keys and writes only new or changed rows.
    """
    columns = [key_col, time_col, tie_breaker, *tracked_cols]
    source = changes.select(*columns)
    time_type = source.schema[time_col].dataType
    schema = (
        StructType([*source.schema])
        .add("opens_version", BooleanType())
        .add("end_at", time_type)
    )
    spec = TableSpec(
        name,
        schema,
        "Changes, and the versions that they open",
        keys=[key_col, time_col],
        timestamp_key=time_col,
    )
    table = KeyedTable.create_if_absent(workspace, spec)
    version_markers = F.struct("opens_version", "end_at")

    def read_affected_rows(incoming: DataFrame) -> DataFrame:
        """Read the batch's keys, skipping versions that ended before its earliest change to limit rows for hot keys."""
        ended_before_batch = F.col("end_at") < incoming.agg(F.min(time_col)).scalar()
        return table.find(incoming.select(key_col).distinct()).filter(
            F.isnull("end_at") | ~ended_before_batch
        )

    def merge_batch(batch: DataFrame, token: str) -> None:
        if table.has(token):
            return
        with cached(batch), scratch_folder(workspace.spark) as scratch:
            incoming = quarantine_null_keys(table, batch, token)
            existing = (
                materialize(read_affected_rows(incoming), scratch)
                if table.version()
                else table.read()
            )
            combined = union_by_name(
                [
                    existing.select(*columns, version_markers.alias("_stored_marks")),
                    incoming,
                ]
            )
            versioned = mark_versions(
                combined, [key_col], time_col, tie_breaker, tracked_cols, scratch
            )
            table.merge(
                versioned.filter(~version_markers.eqNullSafe(F.col("_stored_marks"))),
                token,
                unique=True,
            )

    return Running(
        start_stream(workspace, f"to_{name}", source, merge_batch, trigger), table
    )


def read_versions(history: KeyedTable, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one row per version with its key, ``start_at``, ``end_at`` (null if current) and tracked columns."""
    key_col, time_col = history.spec.keys
    return (
        history.read()
        .filter("opens_version")
        .select(key_col, F.col(time_col).alias("start_at"), "end_at", *tracked_cols)
    )
