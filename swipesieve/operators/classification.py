"""Binary classification metrics. Each pre-aggregates its input to a few counts before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.numeric import safe_divide, spend_amount
from swipesieve.operators.reshape import numbers, union_by_name

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1.0), "fp": (0, 1.0), "fn": (1, 0.0), "tn": (0, 0.0)}


def confusion_counts(
    label: str, prediction: str = "prediction", weight: Column | int = 1
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. A weight of -1 retracts a row."""
    return [
        F.coalesce(
            F.sum(
                F.when((F.col(label) == actual) & (F.col(prediction) == pred), weight)
            ),
            F.lit(0),
        ).alias(cell)
        for cell, (actual, pred) in CONFUSION_CELLS.items()
    ]


def class_report(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for classes 0 and 1 from each row of confusion counts."""
    per_class_df = confusion_df.selectExpr(
        *group_cols,
        "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp) AS (class_label, support, n_predicted, n_correct)",
    )
    return per_class_df.withColumns(
        {
            "precision_score": safe_divide("n_correct", "n_predicted"),
            "recall_score": safe_divide("n_correct", "support"),
            "f1_score": safe_divide(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
            ),
        }
    )


def weighted_metrics(
    predictions_df: DataFrame, label: str, period: Column
) -> DataFrame:
    """Compute support-weighted precision, recall and F1 per period, as rows named ``<measure>_<period>``."""
    metrics = ("precision", "recall", "f1")
    confusion_df = predictions_df.groupBy(period.alias("period")).agg(
        *confusion_counts(label)
    )
    support = F.col("support")
    means = (
        safe_divide(F.sum(support * F.col(f"{name}_score")), F.sum(support)).alias(name)
        for name in metrics
    )
    weighted_df = (
        class_report(confusion_df, ["period"])
        .groupBy("period")
        .agg(F.sum(support).alias("n_rows"), *means)
    )
    return weighted_df.unpivot(
        ["period", "n_rows"], list(metrics), "measure", "metric_value"
    ).select(
        F.concat_ws("_", "measure", "period").alias("metric"), "metric_value", "n_rows"
    )


def sweep_thresholds(df: DataFrame, label: str, score: str, amount: str) -> DataFrame:
    """Compute confusion counts and the missed fraud amount at every threshold from 0 to 100 percent.

    Each row is counted once, at the highest threshold that still flags it. The running sums then
    cover at most 102 rows, regardless of input size.
    """
    score_expr = F.col(score)
    # Scaling by 100 adds floating-point error, so round to the nearest threshold and check it against the raw score.
    nearest_pct = F.rint(
        F.least(F.greatest(score_expr, F.lit(0.0)), F.lit(1.0)) * 100
    ).cast("int")
    max_flagged_pct = F.when(score_expr >= nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - 1
    )
    binned_df = df.select(max_flagged_pct.alias("threshold_pct"), label, amount)
    histogram_df = (
        union_by_name([binned_df, numbers(df.sparkSession, 101, "threshold_pct")])
        .groupBy("threshold_pct")
        .agg(
            F.count_if(F.col(label) == 1).alias("frauds"),
            F.count_if(F.col(label) == 0).alias("honest"),
            F.sum(F.when(F.col(label) == 1, spend_amount(amount))).alias("stolen"),
        )
    )
    threshold_window = Window.orderBy("threshold_pct")
    flagged_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    unflagged_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_df = histogram_df.select(
        "threshold_pct",
        F.sum("frauds").over(flagged_window).alias("tp"),
        F.sum("honest").over(flagged_window).alias("fp"),
        F.sum("frauds").over(unflagged_window).alias("fn"),
        F.sum("honest").over(unflagged_window).alias("tn"),
        F.sum("stolen").over(unflagged_window).alias("missed_amount"),
    ).fillna(0)
    return confusion_df.filter(F.col("threshold_pct") >= 0).select(
        "threshold_pct",
        *CONFUSION_CELLS,
        safe_divide("tp", F.col("tp") + F.col("fp")).alias("precision_score"),
        safe_divide("tp", F.col("tp") + F.col("fn")).alias("recall_score"),
        "missed_amount",
    )
