"""Baselines to compare with the tree models: logistic regression, isotonic calibration and k-means."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.errors import TrainingError
from swipesieve.functions.numeric import is_finite
from swipesieve.functions.sql import double, quote
from swipesieve.models.training import column_stage, repartition_for_training
from swipesieve.operators.parallelism import cached, ensure_parallelism
from swipesieve.operators.preprocessing import SEED
from swipesieve.operators.reshape import melt, create_local_df
from swipesieve.storage.scratch import materialize, temporary_results

POOLS_PER_TASK = 200_000

_MAX_GRADIENT = 1e-7


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float,
    max_iterations: int = 500,
) -> PipelineModel | None:
    """Minimise mean log loss plus ``penalty`` times the squared weights, on standardised features.

    The model's first stage holds the means and standard deviations. Non-finite values and constant
    features are treated as 0. Returns None if a class is empty, and raises if the fit does not converge.
    """
    row_count, fraud_count = df.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    if fraud_count in (0, row_count):
        return None
    scaled_cols = [f"_standard_{name}" for name in features]
    regression = LogisticRegression(
        labelCol=label,
        regParam=2 * penalty,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-13,
    )
    with cached(
        repartition_for_training(df.select(label, *features), row_count)
    ) as train_df:
        stages = [
            column_stage(
                dict(
                    zip(
                        scaled_cols,
                        _standardisation_sql(train_df, features),
                        strict=True,
                    )
                )
            ),
            VectorAssembler(inputCols=scaled_cols, outputCol="features"),
            regression,
        ]
        model = Pipeline(stages=stages).fit(train_df)
        max_gradient = np.abs(_gradient(model, train_df, label, penalty)).max()
    if not max_gradient <= _MAX_GRADIENT:
        raise TrainingError(
            f"the logistic fit did not converge: its gradient is still {max_gradient:.1e}"
        )
    return model


def odds_ratios(
    model: PipelineModel, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return each feature's odds ratio per standard deviation, followed by the baseline odds."""
    regression = model.stages[-1]
    weights = [*regression.coefficients.toArray(), regression.intercept]
    return [
        (term, math.exp(weight))
        for term, weight in zip([*features, "intercept"], weights, strict=True)
    ]


def count_by_score(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one row per distinct score, with its ``n_rows`` and ``n_fraud``."""
    return df.groupBy(score).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_fraud")
    )


def fit_calibration(score_counts: DataFrame, score: str) -> IsotonicRegressionModel:
    """Fit an isotonic regression from score to ``probability`` on the output of ``count_by_score``.

    Spark's own fit collects the pools from all tasks in one place. To limit that, adjacent scores are first pooled
    in rounds, over score ranges that at least double each round, so Spark only receives the final round's pools.
    """
    pools = score_counts.select(
        F.col(score).alias("low"), F.col(score).alias("high"), "n_rows", "n_fraud"
    )
    pool_count = pools.count()
    num_partitions = math.ceil(pool_count / POOLS_PER_TASK)
    regression = IsotonicRegression(
        featuresCol=score,
        labelCol="rate",
        weightCol="n_rows",
        predictionCol="probability",
    )
    with temporary_results(score_counts.sparkSession):
        while num_partitions > 1:
            pools = materialize(_pool_adjacent_violators(pools, num_partitions))
            pool_count = pools.count()
            num_partitions = min(
                num_partitions // 2, math.ceil(pool_count / POOLS_PER_TASK)
            )
        rate = (F.col("n_fraud") / F.col("n_rows")).alias("rate")
        endpoints_df = pools.select(
            F.explode(F.array("low", "high")).alias(score), "n_rows", rate
        )
        return regression.fit(repartition_for_training(endpoints_df, 2 * pool_count))


def fit_kmeans(
    df: DataFrame, columns: Sequence[str], count: int, iterations: int = 30
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Group rows with finite ``columns`` into ``count`` non-empty clusters using k-means.

    Returns the rows with their ``cluster_no`` and ``distance`` to its centroid, and the centroids.
    """
    point = F.array(*columns)
    assigned = df.withColumn("cluster_no", F.lit(0))
    if not df.isEmpty():
        k_means = KMeans(
            k=count,
            maxIter=iterations,
            seed=SEED,
            featuresCol="_point",
            predictionCol="cluster_no",
        )
        vector = array_to_vector(point).alias("_point")
        model = k_means.fit(ensure_parallelism(df).select(vector))
        assigned = model.transform(df.select("*", vector)).drop("_point")
    means = _compute_centroids(assigned, columns)
    for empty_cluster in sorted(set(range(count)) - set(means)):
        # k-means can leave a cluster empty; give it one point from a cluster with several distinct points.
        bounds_df = assigned.groupBy("cluster_no").agg(
            F.min(point).alias("low"), F.max(point).alias("high")
        )
        source_cluster = (
            bounds_df.filter(F.col("low") != F.col("high"))
            .orderBy("cluster_no")
            .first()
        )
        if source_cluster is None:
            break
        new_cluster_no = F.when(
            point == F.lit(source_cluster.high), empty_cluster
        ).otherwise(F.col("cluster_no"))
        assigned = assigned.withColumn("cluster_no", new_cluster_no)
        means = _compute_centroids(assigned, columns)
    # Small enough to broadcast: one row per cluster.
    means_df = F.broadcast(centroids_to_dataframe(df.sparkSession, means))
    diffs = (
        f"{quote(name)} - get(mean, {index})" for index, name in enumerate(columns)
    )
    distance = F.expr(f"sqrt({' + '.join(f'power({diff}, 2)' for diff in diffs)})")
    return (
        assigned.join(means_df, "cluster_no", "left").select(
            *assigned.columns, distance.alias("distance")
        ),
        means,
    )


def centroids_to_dataframe(
    spark: SparkSession, means: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Convert the centroids from ``fit_kmeans`` to a DataFrame of ``cluster_no`` and ``mean``."""
    return create_local_df(spark, means.items(), "cluster_no int, mean array<double>")


def _pool_adjacent_violators(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition by score and merge adjacent pools in each partition until fraud rates strictly increase."""

    def merge_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for pool in batch.to_pylist():
                while (
                    stack
                    and stack[-1]["n_fraud"] * pool["n_rows"]
                    >= pool["n_fraud"] * stack[-1]["n_rows"]
                ):
                    prev = stack.pop()
                    pool |= {
                        "low": prev["low"],
                        **{
                            name: prev[name] + pool[name]
                            for name in ("n_rows", "n_fraud")
                        },
                    }
                stack.append(pool)
        if stack:
            yield pa.RecordBatch.from_pylist(stack, batch.schema)

    return (
        df.repartitionByRange(num_partitions, "low")
        .sortWithinPartitions("low")
        .mapInArrow(merge_pools, df.schema)
    )


def _compute_centroids(
    assigned: DataFrame, columns: Sequence[str]
) -> dict[int, list[float]]:
    return dict(
        assigned.groupBy("cluster_no").agg(F.array(*map(F.avg, columns))).collect()
    )


def _gradient(
    model: PipelineModel, train_df: DataFrame, label: str, penalty: float
) -> np.ndarray:
    """Compute the gradient of the regularised loss with respect to each weight, followed by the intercept."""
    abs_error = F.abs(vector_to_array(F.col("probability"))[1] - F.col(label))
    by_class = model.transform(train_df).groupBy(label)
    sums = by_class.agg(
        F.count("*"), Summarizer.sum(F.col("features"), abs_error), F.sum(abs_error)
    ).collect()
    gradient_sum = sum(
        (1 - 2 * y) * np.append(weighted.toArray(), error_sum)
        for y, _, weighted, error_sum in sums
    )
    weights = np.append(model.stages[-1].coefficients.toArray(), 0.0)
    return gradient_sum / sum(size for _, size, _, _ in sums) + 2 * penalty * weights


def _standardisation_sql(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Build a SQL expression for each feature's z-score, using the population standard deviation."""
    stats_df = (
        melt(df, features)
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(F.avg("value"), F.stddev_pop("value"), F.min("value") < F.max("value"))
    )
    expressions = ["0D"] * len(features)
    for position, mean, stddev, has_variance in stats_df.collect():
        name = quote(features[position])
        if has_variance:
            z_score = f"({name} - {double(mean)}) / {double(stddev)}"
            expressions[position] = f"IF(abs({name}) < double('inf'), {z_score}, 0D)"
    return expressions
