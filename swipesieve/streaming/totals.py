"""Streaming aggregations per hour, per card and per confusion matrix cell.

None uses a watermark, because late rows must be counted in the correct group however late they arrive.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.functions.numeric import spend_amount
from swipesieve.functions.temporal import day_of, hour_of
from swipesieve.models.ensemble import TreeEnsemble
from swipesieve.models.scoring import with_scores
from swipesieve.operators.classification import CONFUSION_CELLS, confusion_counts
from swipesieve.operators.parallelism import cached
from swipesieve.operators.preprocessing import count_missing
from swipesieve.operators.reshape import union_by_name
from swipesieve.operators.verdicts import get_latest_verdicts
from swipesieve.schema import KEY, VERDICT, VERDICT_ORDER
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace, Running, start_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_hourly_alerts(
    workspace: Workspace,
    transactions: DataFrame,
    model: TreeEnsemble,
    trigger: Pace = Pace(),
) -> Running[KeyedTable]:
    """Aggregate payments, alerts, imputed rows and the mean score by hour. The state is one row per hour."""
    hourly_stats = (
        with_scores(transactions.filter(F.isnotnull("occurred_at")), model)
        .groupBy(hour_of("occurred_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == 1.0).alias("n_alerts"),
            F.count_if(count_missing(model.inputs) > 0).alias("n_filled"),
            F.avg("prediction").alias("alert_rate"),
            F.avg("score").alias("mean_score"),
        )
    )
    spec = TableSpec(
        "hourly_alerts",
        hourly_stats.schema,
        "Scoring activity per hour of payment",
        ["hour_start"],
    )
    return _start_totals_upsert(workspace, spec, hourly_stats, trigger)


def start_card_totals(
    workspace: Workspace, transactions: DataFrame, trigger: Pace = Pace()
) -> Running[KeyedTable]:
    """Maintain a feature table of each card's payment count, total spend, first and last event time, and last amount."""
    card_totals = (
        transactions.dropna(subset=["card_id", "occurred_at"])
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(spend_amount("amount")).alias("total_spent"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.max_by("amount", F.struct("occurred_at", KEY)).alias("last_amount"),
        )
    )
    spec = TableSpec(
        "card_totals", card_totals.schema, "Running totals per card", ["card_id"]
    )
    with _use_rocksdb_state_store(workspace.spark):
        return _start_totals_upsert(workspace, spec, card_totals, trigger)


def start_confusion_counts(
    workspace: Workspace,
    label_feed: DataFrame,
    transactions: DataFrame,
    model: TreeEnsemble,
    trigger: Pace = Pace(),
) -> Running[KeyedTable]:
    """Maintain the model's confusion matrix per payment date, using each transaction's latest verdict.

    Transactions are scored once into a keyed lookup table. Each batch first upserts its new or more recent
    verdicts, each with the previous verdict to retract, then applies the resulting deltas to the counts.
    Both writes use the batch's token, so replays are idempotent.
    """
    labeled_predictions_ddl = (
        f"{KEY} bigint, labeled_at timestamp_ntz, label_id bigint, {VERDICT} int, withdrawn int, "
        "txn_date date, prediction double"
    )
    labeled_predictions = KeyedTable.create_if_absent(
        workspace,
        TableSpec(
            "judged",
            StructType.fromDDL(labeled_predictions_ddl),
            "Predictions with their verdict",
            [KEY],
        ),
    )
    counts_schema = StructType.fromDDL(
        ", ".join(["txn_date date", *(f"{cell} bigint" for cell in CONFUSION_CELLS)])
    )
    counts = KeyedTable.create_if_absent(
        workspace,
        TableSpec(
            "daily_confusion",
            counts_schema,
            "Confusion counts per day of payment",
            ["txn_date"],
        ),
    )
    valid_transactions = transactions.filter(F.isnotnull("occurred_at"))
    scored = with_scores(valid_transactions, model).select(
        KEY, day_of("occurred_at").alias("txn_date"), "prediction"
    )
    spec = TableSpec(
        "predictions",
        scored.schema,
        "The prediction and the day of each payment",
        [KEY],
    )
    predictions = KeyedTable.create_if_absent(workspace, spec)
    predictions.seed(scored)
    verdict_order = F.struct(*VERDICT_ORDER)

    def update_counts(batch: DataFrame, token: str) -> None:
        with cached(get_latest_verdicts(batch)) as verdicts:
            existing = labeled_predictions.find(verdicts.select(KEY))
            previous_verdicts = existing.select(
                KEY, verdict_order.alias("since"), F.col(VERDICT).alias("withdrawn")
            )
            joined = verdicts.join(predictions.find(verdicts.select(KEY)), KEY).join(
                previous_verdicts, KEY, "left"
            )
            labeled_predictions.merge(
                joined.filter(F.isnull("since") | (verdict_order > F.col("since"))),
                token,
                unique=True,
            )
        weighted_verdicts = labeled_predictions.read_merge(token).selectExpr(
            "txn_date",
            "prediction",
            f"stack(2, {VERDICT}, 1, withdrawn, -1) AS (verdict, weight)",
        )
        deltas = weighted_verdicts.groupBy("txn_date").agg(
            *confusion_counts("verdict", weight=F.col("weight"))
        )
        totals = (
            union_by_name([counts.read(), deltas])
            .groupBy("txn_date")
            .agg(*(F.sum(c).alias(c) for c in CONFUSION_CELLS))
        )
        counts.merge(totals, token, unique=True)

    return Running(
        start_stream(
            workspace, "to_daily_confusion", label_feed, update_counts, trigger
        ),
        counts,
    )


def _start_totals_upsert(
    workspace: Workspace, spec: TableSpec, totals: DataFrame, trigger: Pace
) -> Running[KeyedTable]:
    """Upsert the groups updated by each micro-batch.

    Update mode emits each group's full totals, so merging a replayed batch is idempotent. The batch must
    not be skipped by token, since Spark commits its state only when it is consumed.
    """
    table = KeyedTable.create_if_absent(workspace, spec)

    def merge_batch(batch: DataFrame, token: str) -> None:
        table.merge(batch, unique=True)

    return Running(
        start_stream(
            workspace,
            f"to_{spec.name}",
            totals,
            merge_batch,
            trigger,
            output_mode="update",
        ),
        table,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
