"""Evaluate training configurations on held-out data with cross-validation and backtesting."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_binary
from swipesieve.functions.temporal import is_before
from swipesieve.models.experiment import Experiment, new_run_id
from swipesieve.models.training import (
    Boosting,
    classify,
    fit_classifier,
    prepare_training_data,
)
from swipesieve.operators.parallelism import parallel_map
from swipesieve.operators.ranking import exact_ranking_metrics
from swipesieve.operators.reshape import union_by_name
from swipesieve.operators.verdicts import get_latest_verdicts
from swipesieve.schema import FEATURES, KEY, LABEL, VERDICT
from swipesieve.storage.scratch import materialize


def cross_validate(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    candidates: Sequence[Boosting],
    experiment: Experiment,
    n_folds: int = 3,
) -> tuple[DataFrame, int]:
    """Compute out-of-fold scores for each candidate and log its ROC AUC.

    Returns a DataFrame with the ``fold``, label and ``score`` for each ``candidate`` index and key, and
    the index of the best candidate. If the AUCs are tied or undefined, the earliest candidate is selected.
    Each fold is preprocessed once and reused for all candidates.
    """
    folds_df = df.withColumn("fold", F.pmod(key, F.lit(n_folds)).cast("int"))
    train_filters = [F.col("fold") != fold for fold in range(n_folds)]
    train_sets = prepare_training_data(
        folds_df, label, features, train_filters, candidates
    )

    def score_fold(task: tuple[int, int]) -> DataFrame:
        index, fold = task
        scored_df = classify(
            folds_df.filter(F.col("fold") == fold),
            train_sets[fold].classifier(candidates[index]),
        )
        return materialize(
            scored_df.select(
                F.lit(index).alias("candidate"), key, "fold", label, "score"
            )
        )

    indices = range(len(candidates))
    scores_df = union_by_name(
        parallel_map(
            df.sparkSession, score_fold, list(product(indices, range(n_folds)))
        )
    )
    auc_by_candidate = {}
    for row in exact_ranking_metrics(
        scores_df, ["candidate"], label, "score"
    ).collect():
        auc_by_candidate[row.candidate] = row.roc_auc
        params = {**asdict(candidates[row.candidate]), "folds": n_folds}
        experiment.log_values(
            new_run_id(), {"roc_auc": row.roc_auc}, row.n_fraud + row.n_honest, params
        )
    return scores_df, max(indices, key=lambda index: auc_by_candidate.get(index) or 0.0)


def walk_forward(
    transactions_df: DataFrame,
    label_feed_df: DataFrame,
    week_starts: Sequence[date],
    experiment: Experiment,
    config: Boosting = Boosting(),
) -> DataFrame:
    """Score each week with a model trained on the transactions and verdicts known before it, and log its metrics.

    Scores are null for any week whose training set does not contain both classes.
    """

    def score_week(start: date) -> DataFrame:
        verdicts_df = get_latest_verdicts(
            label_feed_df.filter(is_before("labeled_at", start))
        )
        is_past = is_before("occurred_at", start)
        train_df = materialize(
            transactions_df.filter(is_past)
            .join(verdicts_df, KEY)
            .select(VERDICT, *FEATURES)
        )
        n_train, n_fraud = train_df.agg(
            F.count("*"), F.count_if(F.col(VERDICT) == 1)
        ).first()
        test_df = transactions_df.filter(
            ~is_past & is_before("occurred_at", start + timedelta(weeks=1))
        )
        if 0 < n_fraud < n_train:
            scored_df = classify(
                test_df, fit_classifier(train_df, VERDICT, FEATURES, config)
            )
        else:
            scored_df = test_df.withColumn("score", F.lit(None).cast("double"))
        train_size = F.lit(n_train).cast("bigint")
        return materialize(
            scored_df.select(
                KEY,
                F.lit(start).alias("week_start"),
                train_size.alias("n_train"),
                LABEL,
                "score",
            )
        )

    scores_df = union_by_name(
        parallel_map(transactions_df.sparkSession, score_week, week_starts)
    )
    eval_df = scores_df.filter(is_binary(LABEL) & F.isnotnull("score"))
    for row in exact_ranking_metrics(eval_df, ["week_start"], LABEL, "score").collect():
        metrics = {"roc_auc": row.roc_auc, "average_precision": row.average_precision}
        params = {**asdict(config), "week_start": row.week_start}
        experiment.log_values(new_run_id(), metrics, row.n_fraud + row.n_honest, params)
    return scores_df
