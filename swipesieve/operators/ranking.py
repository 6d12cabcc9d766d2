"""Ranking metrics (ROC AUC and average precision) for fraud scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.operators.reshape import create_local_df, union_by_name
from swipesieve.operators.timeline import Timeline, RunningSum
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 2000


def exact_ranking_metrics(
    df: DataFrame,
    group_by: Sequence[str],
    label_col: str,
    score_col: str,
    scratch_folder: Folder | None = None,
) -> DataFrame:
    """Compute class counts, exact ROC AUC (ties count as half) and average precision per group.

    Rows are first aggregated by score and materialized in ``scratch_folder``. A ``Timeline`` distributes each
    group's cumulative counts across tasks, so no binning is needed. Both metrics are null if a class is empty.
    """
    score_counts_df = materialize(
        df.groupBy(*group_by, score_col).agg(
            F.count_if(F.col(label_col) == 1).alias("frauds"),
            F.count_if(F.col(label_col) == 0).alias("honest"),
        ),
        scratch_folder,
    )
    positives = F.col("frauds")
    negatives = F.col("honest")
    ranked_df = Timeline(score_counts_df, group_by, [score_col]).scan(
        score_counts_df,
        after={
            "frauds_above": RunningSum(positives),
            "honest_above": RunningSum(negatives),
        },
    )
    true_positives = F.col("frauds_above") + positives
    precision = F.try_divide(
        true_positives, true_positives + F.col("honest_above") + negatives
    )
    return ranked_df.groupBy(*group_by).agg(
        F.sum(positives).alias("n_fraud"),
        F.sum(negatives).alias("n_honest"),
        _roc_auc().alias("roc_auc"),
        F.when(
            F.sum(negatives) > 0,
            F.try_divide(F.sum(positives * precision), F.sum(positives)),
        ).alias("average_precision"),
    )


def compare_scores(
    df: DataFrame,
    label_col: str,
    score_cols: Sequence[str],
    scratch_folder: Folder | None = None,
) -> DataFrame:
    """Compute ``exact_ranking_metrics`` for each score column on the same rows, with its name in ``scorer``."""
    named_scores = F.array(
        *(
            F.struct(F.lit(name).alias("scorer"), F.col(name).alias("score"))
            for name in score_cols
        )
    )
    scorers_df = create_local_df(
        df.sparkSession, [(name,) for name in score_cols], "scorer string"
    )
    return exact_ranking_metrics(
        union_by_name([df.select(label_col, F.inline(named_scores)), scorers_df]),
        ["scorer"],
        label_col,
        "score",
        scratch_folder,
    )


def approximate_roc_auc(
    df: DataFrame, group_by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute exact class counts and ROC AUC within 0.002 per group, in one pass that shuffles only sketches.

    Each class is approximated by 1000 evenly spaced quantiles. The quantile spacing and the sketch's rank
    error each shift a class's distribution by at most 0.0005, and the AUC error is bounded by their total.
    """
    midpoints = F.expr(
        f"array({', '.join(f'{(n + 0.5) / _SKETCH_POINTS}D' for n in range(_SKETCH_POINTS))})"
    )
    sketches_df = df.groupBy(*group_by, label_col).agg(
        F.count("*").alias("size"),
        F.percentile_approx(score_col, midpoints, _SKETCH_ACCURACY).alias("points"),
    )
    is_fraud = F.col(label_col) == 1
    score_counts_df = (
        sketches_df.select(
            *group_by, label_col, "size", F.explode("points").alias("point")
        )
        .repartition(*group_by)
        .groupBy(*group_by, "point")
        .agg(
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(~is_fraud).alias("honest"),
            F.max(F.when(is_fraud, F.col("size")).otherwise(0)).alias("n_fraud"),
            F.max(F.when(~is_fraud, F.col("size")).otherwise(0)).alias("n_honest"),
        )
    )
    frauds_at_or_above = F.sum("frauds").over(
        Window.partitionBy(*group_by).orderBy(F.desc("point"))
    )
    return (
        score_counts_df.withColumn("frauds_above", frauds_at_or_above - F.col("frauds"))
        .groupBy(*group_by)
        .agg(
            F.max("n_fraud").alias("n_fraud"),
            F.max("n_honest").alias("n_honest"),
            _roc_auc().alias("roc_auc"),
        )
    )


def _roc_auc() -> Column:
    """Return the fraction of correctly ranked positive-negative pairs. Expects one row per distinct score."""
    concordant_pairs = F.sum(
        F.col("honest") * (F.col("frauds_above") + F.col("frauds") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("honest")
    )
