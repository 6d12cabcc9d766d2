"""Correlations, covariances and Mahalanobis distances.

Thirty columns produce 465 pairs, too many aggregates for a single codegen function. Instead, each Arrow
batch is reduced with a few matrix products, and Spark merges the partial moments from each task.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote
from swipesieve.operators.reshape import column_name_at, create_local_df, union_by_name

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The correlation matrix is treated as singular if its smallest-to-largest eigenvalue ratio is at most this value.
_SINGULARITY_TOLERANCE = 1e-12


class _Moments(NamedTuple):
    """Pairwise moments as square matrices. Entry (a, b) describes column a over rows where a and b are both finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column positions ``a <= b``, over the rows where both are finite.

    Returns the row count ``n``, the mean of ``a``, the centered sums of squares and cross-products, and
    whether both columns are non-constant. Pairs with no such rows are omitted.
    """
    partial_schema = (
        "a int, b int, n bigint, products double, mean_a double, mean_b double, squares_a double, squares_b double,"
        "low_a double, low_b double, high_a double, high_b double"
    )
    values_df = df.selectExpr(*(f"CAST({quote(name)} AS DOUBLE)" for name in columns))
    partials_df = values_df.mapInArrow(_partial_moments, partial_schema)
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    return (
        partials_df.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * mean_a) / sum(n) AS mean_a"),
            F.expr("sum(squares_a + n * offset_a * offset_a) AS squares_a"),
            F.expr("sum(squares_b + n * offset_b * offset_b) AS squares_b"),
            F.expr("sum(products + n * offset_a * offset_b) AS products"),
            F.expr(
                "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
            ),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over rows where both are finite; null if either is constant."""
    all_pairs = [(a, b, 0) for b in range(len(columns)) for a in range(b)]
    coefficient = F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b"))
    moments_df = pairwise_moments(df, columns).filter("a < b")
    return (
        union_by_name(
            [
                moments_df,
                create_local_df(df.sparkSession, all_pairs, "a int, b int, n bigint"),
            ]
        )
        .groupBy(
            column_name_at(columns, "a").alias("column_a"),
            column_name_at(columns, "b").alias("column_b"),
        )
        .agg(
            F.sum("n").alias("n_pairs"),
            F.max(F.when(F.col("both_vary"), coefficient)).alias("correlation"),
        )
    )


def mahalanobis_distance(baseline_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a Mahalanobis distance column, using the mean and sample covariance of the complete baseline rows.

    The distance is null for rows with a non-finite value, and for all rows if the covariance is singular.
    """
    n_cols = len(columns)
    complete_df = baseline_df.filter(all_finite(columns))
    moments = pairwise_moments(complete_df, columns).collect()
    if not moments or not all(pair.both_vary for pair in moments):
        return F.lit(None).cast("double")
    mean = np.zeros(n_cols)
    covariance = np.zeros((n_cols, n_cols))
    for pair in moments:
        mean[pair.a] = pair.mean_a
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.products / (
            pair.n - 1
        )
    # Decompose the correlation matrix so the rank test is independent of each column's scale.
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues[0] <= _SINGULARITY_TOLERANCE * eigenvalues[-1]:
        return F.lit(None).cast("double")
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues) / stddev[:, None]

    @F.arrow_udf("double")
    def distance(*arrays: pa.Array) -> pa.Array:
        points = _to_matrix(arrays)
        finite_mask = np.isfinite(points)
        distances = np.linalg.norm(
            np.where(finite_mask, points - mean, 0.0) @ whitening_matrix, axis=1
        )
        return pa.array(distances, mask=~finite_mask.all(axis=1))

    return distance(*columns)


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate matching rows where none of the columns is null, NaN or infinite."""
    return F.expr(
        " AND ".join(f"abs({quote(name)}) < double('inf')" for name in columns)
    )


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(_to_matrix(batch.columns))
        for batch in batches
        if batch.num_rows
    )
    if (first := next(batch_moments, None)) is None:
        return
    merged = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(merged.n))
    result = {
        "a": a.astype("int32"),
        "b": b.astype("int32"),
        "n": merged.n[a, b].astype("int64"),
    }
    result["products"] = merged.products[a, b]
    for name in ("mean", "squares", "low", "high"):
        result[f"{name}_a"], result[f"{name}_b"] = (
            getattr(merged, name)[a, b],
            getattr(merged, name)[b, a],
        )
    yield pa.record_batch(result)


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute the moments of one batch, centering values first to avoid precision loss from a large common offset."""
    finite_mask = np.isfinite(values)
    indicator = finite_mask.astype(float)
    column_means = np.where(finite_mask, values, 0.0).sum(axis=0) / np.maximum(
        indicator.sum(axis=0), 1
    )
    centered = np.where(finite_mask, values - column_means, 0.0)
    n = indicator.T @ indicator
    offset = centered.T @ indicator / np.maximum(n, 1)
    return _Moments(
        n=n,
        mean=column_means[:, None] + offset,
        squares=(centered**2).T @ indicator - n * offset**2,
        products=centered.T @ centered - n * offset * offset.T,
        low=_pairwise_min(values, finite_mask),
        high=-_pairwise_min(-values, finite_mask),
    )


def _pairwise_min(values: np.ndarray, finite_mask: np.ndarray) -> np.ndarray:
    """Compute pairwise minimums. Complete rows are reduced once; only incomplete rows are scanned per column."""
    filled = np.where(finite_mask, values, np.inf)
    is_complete = finite_mask.all(axis=1)
    incomplete_values = filled[~is_complete]
    incomplete_finite_mask = finite_mask[~is_complete]
    incomplete_mins = [
        incomplete_values[mask].min(axis=0, initial=np.inf)
        for mask in incomplete_finite_mask.T
    ]
    return np.minimum(
        filled[is_complete].min(axis=0, initial=np.inf), incomplete_mins
    ).T


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n=n,
        mean=left.mean + delta * right_weight,
        squares=left.squares + right.squares + delta**2 * left.n * right_weight,
        products=left.products
        + right.products
        + delta * delta.T * left.n * right_weight,
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
    )
