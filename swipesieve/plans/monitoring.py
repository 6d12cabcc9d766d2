"""Jobs that monitor feature distributions, drift and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_binary
from swipesieve.functions.temporal import day_of, is_before
from swipesieve.operators import moments, profiling
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.schema import (
    FEATURES,
    KEY,
    LABEL,
    PCA_FEATURES,
    TRAINING_END,
    UPDATE_ORDER,
)
from swipesieve.sources.parquet import read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by class: missing and distinct counts, range, mean and standard deviation."""
    label_group = (
        F.when(F.col(LABEL) == 1, "fraud")
        .when(F.col(LABEL) == 0, "honest")
        .otherwise("unlabelled")
    )
    return profiling.profile_columns(
        _read_transactions(spark, data_dir).withColumn("label_group", label_group),
        "label_group",
        FEATURES,
    )


def feature_drift(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) after the training period."""
    transactions = _read_transactions(spark, data_dir)
    is_training = is_before("occurred_at", training_end)
    post_training_df = transactions.filter(~is_training).withColumn(
        "txn_date", day_of("occurred_at")
    )
    return profiling.population_stability(
        transactions.filter(is_training), post_training_df, "txn_date", FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to detect redundancy or target leakage."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return moments.correlations(
        transactions.withColumn(LABEL, F.when(is_binary(LABEL), F.col(LABEL))),
        [*FEATURES, LABEL],
    )


def out_of_distribution_distance(
    spark: SparkSession,
    data_dir: str,
    training_end: str = TRAINING_END,
    outlier_distance: float = 8.0,
) -> DataFrame:
    """Compute each transaction's Mahalanobis distance from the non-fraud training data.

    Outliers are flagged because they can't be scored reliably.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    baseline = transactions.filter(
        (F.col(LABEL) == 0) & is_before("occurred_at", training_end)
    )
    distances = transactions.select(
        KEY, moments.mahalanobis_distance(baseline, PCA_FEATURES).alias("distance")
    )
    return distances.withColumn("is_outlier", F.col("distance") > outlier_distance)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's current serving values with the values loaded for training."""
    serving_df = latest_per_key(
        read_table(spark, data_dir, "feature_updates"), [KEY], UPDATE_ORDER
    )
    return profiling.compare_values(
        read_table(spark, data_dir, "card_transactions"), serving_df, KEY, FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles for use as split candidates and monitoring bins."""
    return profiling.approximate_percentiles(
        _read_transactions(spark, data_dir), FEATURES
    )


def approx_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mode, for use when exact value counts are too expensive."""
    return profiling.approximate_modes(_read_transactions(spark, data_dir), FEATURES)


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "card_transactions"))
