"""Model diagnostics: explain predictions and compare models on the same payments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.numeric import exceeds
from swipesieve.functions.sql import text
from swipesieve.models import vectorized
from swipesieve.models.ensemble import TreeEnsemble
from swipesieve.models.scoring import margins, with_scores
from swipesieve.operators.classification import class_report, confusion_counts
from swipesieve.operators.reshape import (
    column_name_at,
    numbers,
    require_columns,
    union_by_name,
)


def top_contributing_features(
    df: DataFrame, model: TreeEnsemble, key: str, top_n: int
) -> DataFrame:
    """Return the features that raised each flagged row's margin most, breaking ties by name. Needs no shuffle."""
    flagged_df = with_scores(df, model).filter(F.col("prediction") == 1.0)
    names_sql = f"array({', '.join(map(text, model.inputs))})"
    candidates_sql = f"transform(credits, (credit, place) -> struct(-credit AS loss, {names_sql}[place] AS feature))"
    top_reasons_sql = f"slice(sort_array(filter({candidates_sql}, reason -> reason.loss < 0)), 1, {top_n})"
    return (
        flagged_df.select(key, vectorized.contributions(model).alias("credits"))
        .select(key, F.posexplode(F.expr(top_reasons_sql)).alias("place", "reason"))
        .select(
            key,
            F.expr("place + 1 AS reason_rank"),
            "reason.feature",
            F.expr("-reason.loss AS contribution"),
        )
    )


def loss_by_tree_count(df: DataFrame, model: TreeEnsemble, label: str) -> DataFrame:
    """Compute log loss and false positives/negatives after 0, 1, 2 ... trees, in one pass over rows labelled 0 or 1."""
    totals = _variant_totals(
        df, model, label, vectorized.after_each_tree, len(model.trees) + 1
    )
    return totals.select(F.col("variant").alias("n_trees"), "log_loss", "fp", "fn")


def ablation(df: DataFrame, model: TreeEnsemble, label: str) -> DataFrame:
    """Measure how ablating each input affects predictions, margins and log loss, in one pass. Labels must be 0 or 1."""
    totals = _variant_totals(
        df, model, label, vectorized.without_each_input, len(model.inputs)
    )
    return totals.select(
        column_name_at(model.inputs, "variant").alias("feature"),
        "n_flipped",
        "mean_abs_shift",
        "log_loss",
    )


def report_versions(
    df: DataFrame, models: Mapping[int, TreeEnsemble], label: str
) -> DataFrame:
    """Build a classification report for every model version, from one scan of rows labelled 0 or 1."""
    require_columns(
        df.columns,
        {name for model in models.values() for name in model.inputs},
        "the rows to score",
    )
    scored_df = df.select(
        label, F.posexplode(margins(list(models.values()))).alias("place", "margin")
    )
    predictions_df = scored_df.withColumn("prediction", exceeds(F.col("margin"), 0))
    confusion_df = (
        union_by_name([predictions_df, numbers(df.sparkSession, len(models), "place")])
        .groupBy("place")
        .agg(*confusion_counts(label))
        .withColumn("model_version", F.lit(list(models))[F.col("place")].cast("bigint"))
    )
    return class_report(confusion_df, ["model_version"])


def compare_models(
    df: DataFrame,
    champion: TreeEnsemble,
    challenger: TreeEnsemble,
    label: str,
    group_col: Column,
) -> DataFrame:
    """Compare two models per group: rows flagged, correct predictions where they disagree, and mean score gap."""
    scored_df = with_scores(
        with_scores(df, champion, "champion_"), challenger, "challenger_"
    )
    champion_pred = F.col("champion_prediction")
    challenger_pred = F.col("challenger_prediction")
    return scored_df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if(champion_pred + challenger_pred == 2).alias("n_both"),
        F.count_if(champion_pred > challenger_pred).alias("n_champion_only"),
        F.count_if(champion_pred < challenger_pred).alias("n_challenger_only"),
        F.count_if(
            (champion_pred != challenger_pred) & (champion_pred == F.col(label))
        ).alias("champion_right"),
        F.count_if(
            (champion_pred != challenger_pred) & (challenger_pred == F.col(label))
        ).alias("challenger_right"),
        F.avg(F.abs(F.col("champion_score") - F.col("challenger_score"))).alias(
            "mean_score_gap"
        ),
    )


def top_alerts_per_group(
    scored_df: DataFrame, group_cols: Sequence[str], key: str, top_n: int
) -> DataFrame:
    """Return the rows with the highest margins in each group, ranked in ``alert_rank``.

    Spark applies the rank filter in every task before the shuffle, so even a skewed group shuffles only
    ``top_n`` rows per task.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc("margin"), key)
    return scored_df.withColumn("alert_rank", F.row_number().over(window)).filter(
        F.col("alert_rank") <= top_n
    )


def _variant_totals(
    df: DataFrame,
    model: TreeEnsemble,
    label: str,
    variants: vectorized.Variants,
    num_variants: int,
) -> DataFrame:
    """Aggregate the per-task partial sums. Every variant gets a row, even if the input is empty."""
    require_columns(df.columns, model.inputs, "the rows to score")
    partial_sums_df = vectorized.variant_sums(df, model, label, variants)
    return (
        union_by_name(
            [partial_sums_df, numbers(df.sparkSession, num_variants, "variant")]
        )
        .groupBy(F.col("variant").cast("int").alias("variant"))
        .agg(
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
            (F.sum("shift") / F.sum("n_rows")).alias("mean_abs_shift"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("fp", "fn", "n_flipped")
            ),
        )
    )
