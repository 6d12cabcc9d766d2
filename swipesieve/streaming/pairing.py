"""Streaming as-of join of each label to the latest feature update that arrived by its cutoff time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from swipesieve.functions.temporal import timestamp_ntz_literal, seconds_between
from swipesieve.operators.as_of import as_of_join
from swipesieve.operators.parallelism import cached
from swipesieve.operators.reshape import union_by_name
from swipesieve.schema import KEY, VERDICT
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace, Running, start_stream

_LABEL_COLUMNS = ("label_id", KEY, VERDICT, "labeled_at")
_UPDATE_COLUMNS = ("arrived_at", "update_id", "amount")


def start_pairing(
    workspace: Workspace,
    labels: DataFrame,
    updates: DataFrame,
    trigger: Pace = Pace(),
    lookback: timedelta = timedelta(hours=24),
    lookahead: timedelta = timedelta(hours=1),
) -> Running[KeyedTable]:
    """Maintain a table joining each label to the latest update from ``lookback`` before to ``lookahead`` after it.

    A stream-stream join would emit every label-update pair for a hot key and drop rows behind the
    watermark, so both sides are stored in tables instead. Each label is written immediately, matched or
    not, and is joined again whenever its transaction gets an update within the join window.
    """
    labels = labels.select(*_LABEL_COLUMNS)
    updates = updates.select(KEY, *_UPDATE_COLUMNS).filter(F.isnotnull(KEY))
    arrivals, pairs = _get_or_create_tables(workspace, labels.schema, updates.schema)
    labeled_at = F.col("labeled_at")
    arrived_at = F.col("arrived_at")
    null_if_stale = {
        name: F.when(arrived_at >= labeled_at - F.lit(lookback), F.col(name))
        for name in _UPDATE_COLUMNS
    }

    def join_batch(batch: DataFrame, token: str) -> None:
        if pairs.has(token):
            return
        with cached(batch), scratch_folder(workspace.spark) as scratch:
            new_updates = batch.filter(F.isnull("label_id"))
            arrivals.merge(new_updates, token)
            label_dfs = [batch.filter(F.isnotnull("label_id")).select(*_LABEL_COLUMNS)]
            if pairs.version():
                label_in_range = _within_time_range(
                    labeled_at, new_updates, "arrived_at", lookahead, lookback
                )
                label_dfs.append(
                    pairs.find(
                        new_updates.select(KEY).distinct(),
                        _LABEL_COLUMNS,
                        label_in_range,
                    )
                )
            affected_labels = materialize(union_by_name(label_dfs).distinct(), scratch)
            update_in_range = _within_time_range(
                arrived_at, affected_labels, "labeled_at", lookback, lookahead
            )
            candidates = materialize(
                arrivals.find(
                    affected_labels.select(KEY).distinct(), where=update_in_range
                ),
                scratch,
            )
            matched = as_of_join(
                affected_labels,
                candidates,
                [KEY],
                labeled_at + F.lit(lookahead),
                ["arrived_at"],
                _UPDATE_COLUMNS,
            )
            paired = matched.withColumns(null_if_stale).withColumn(
                "wait_s", seconds_between(labeled_at, arrived_at)
            )
            pairs.merge(paired, token, unique=True)

    return Running(
        start_stream(
            workspace, "pairing", union_by_name([labels, updates]), join_batch, trigger
        ),
        pairs,
    )


def _within_time_range(
    timestamp: Column, df: DataFrame, column: str, before: timedelta, after: timedelta
) -> Column:
    """Return a predicate for ``min(column) - before <= timestamp <= max(column) + after``, with bounds from ``df``."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    return (
        F.lit(False)
        if min_time is None
        else timestamp.between(
            timestamp_ntz_literal(min_time - before),
            timestamp_ntz_literal(max_time + after),
        )
    )


def _get_or_create_tables(
    workspace: Workspace, label_schema: StructType, update_schema: StructType
) -> list[KeyedTable]:
    pair_schema = StructType(
        [*label_schema, *(update_schema[name] for name in _UPDATE_COLUMNS)]
    ).add("wait_s", DoubleType())
    specs = [
        TableSpec(
            "arrivals",
            update_schema,
            "Feature updates by arrival",
            [KEY, "arrived_at"],
            sequence_by=["update_id"],
        ),
        TableSpec(
            "label_pairs",
            pair_schema,
            "Labels with their feature update, if any",
            ["label_id"],
            lookup_key=KEY,
        ),
    ]
    return [KeyedTable.create_if_absent(workspace, spec) for spec in specs]
