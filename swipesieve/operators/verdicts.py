"""Operators for the label feed, whose verdicts can be late, duplicated or overturned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_binary
from swipesieve.functions.temporal import day_of, seconds_between
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import parallel_map
from swipesieve.operators.reshape import union_by_name
from swipesieve.schema import KEY, VERDICT, VERDICT_ORDER
from swipesieve.storage.scratch import materialize


def is_valid_verdict() -> Column:
    """Return whether a row has a transaction id and a verdict of 0 or 1. Never null."""
    return F.isnotnull(KEY) & F.isnotnull(VERDICT) & is_binary(VERDICT)


def get_latest_verdicts(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid verdict for each transaction."""
    return latest_per_key(
        feed_df.filter(is_valid_verdict()).select(KEY, VERDICT, *VERDICT_ORDER),
        [KEY],
        VERDICT_ORDER,
    )


def summarize_verdicts(feed_df: DataFrame) -> DataFrame:
    """Return each transaction's latest and first valid verdicts, verdict count and whether the first was overturned."""
    verdicts_df = (
        feed_df.filter(is_valid_verdict())
        .select(KEY, VERDICT, *VERDICT_ORDER)
        .distinct()
    )
    sortable_verdict = F.struct(*VERDICT_ORDER, VERDICT)
    first = F.min(sortable_verdict)
    latest = F.max(sortable_verdict)
    return verdicts_df.groupBy(KEY).agg(
        latest[VERDICT].alias(VERDICT),
        latest["labeled_at"].alias("labeled_at"),
        first[VERDICT].alias("first_fraud"),
        F.count("*").alias("n_verdicts"),
        (first[VERDICT] != latest[VERDICT]).alias("overturned"),
    )


def feature_coverage(
    feed_df: DataFrame, initial_load_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Count labels per day by whether their features were ready, late or missing, with wait times for late features."""
    arrivals_df = (
        union_by_name(
            [
                initial_load_df.select(KEY, F.lit(True).alias("loaded")),
                updates_df.select(KEY, "arrived_at"),
            ]
        )
        .groupBy(KEY)
        .agg(
            F.bool_or("loaded").alias("loaded"), F.min("arrived_at").alias("arrived_at")
        )
    )
    labels_df = feed_df.select("label_id", KEY, "labeled_at").distinct()
    # Materialize both sides because the join scans them again to handle hot keys.
    labels_df, arrivals_df = parallel_map(
        feed_df.sparkSession, materialize, [labels_df, arrivals_df]
    )
    labeled_at = F.col("labeled_at")
    arrived_at = F.col("arrived_at")
    status = (
        F.when(F.isnull(KEY), "keyless")
        .when(F.col("loaded") | (arrived_at <= labeled_at), "ready")
        .when(arrived_at > labeled_at, "early")
        .otherwise("orphan")
    )
    wait_seconds = F.when(status == "early", seconds_between(labeled_at, arrived_at))
    return (
        join_many_to_one(labels_df, arrivals_df, KEY)
        .groupBy(day_of("labeled_at").alias("label_date"))
        .agg(
            F.count("*").alias("n_labels"),
            *(
                F.count_if(status == name).alias(f"n_{name}")
                for name in ("keyless", "ready", "early", "orphan")
            ),
            F.avg(wait_seconds).alias("mean_wait_s"),
            F.max(wait_seconds).alias("max_wait_s"),
        )
    )
