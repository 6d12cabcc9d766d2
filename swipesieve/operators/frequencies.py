"""Exact modes of many numeric columns, computed without unpivoting to one row per cell.

Each task computes partial value counts by sorting and emits them as packed binary runs. Values are hash-partitioned
into buckets, and the bucket count scales with the row count, so no task has to hold an entire column.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.matrix import as_array, as_matrix

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_CHUNK = 4_000_000
_ROWS_PER_BUCKET = 1_000_000
# Odd constant for multiplicative hashing. It mixes a value's bits so round numbers spread across all buckets.
_MIXER = 0x9E3779B97F4A7C15
_RUN_COLUMNS = (
    "part bigint, position bigint, bucket bigint, numbers binary, counts binary"
)
_MODE_COLUMNS = "part bigint, position bigint, value double, count bigint"


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[Column]
) -> DataFrame:
    """Return the mode (``value``) for each subset (``part``) and column (``position``) that has any values.

    Each predicate defines a subset. Values are compared as doubles, ignoring null and NaN. Ties go to the lowest value.
    """
    buckets = max(1, math.ceil(df.count() / _ROWS_PER_BUCKET))
    subset_flags = (
        predicate.eqNullSafe(True).alias(f"part_{i}")
        for i, predicate in enumerate(predicates)
    )
    values_df = df.select(as_array(columns).alias("numbers"), *subset_flags)
    counts_df = values_df.mapInArrow(
        partial(_partial_value_counts, len(columns), buckets), _RUN_COLUMNS
    )
    bucket_modes_df = counts_df.groupBy("part", "position", "bucket").applyInArrow(
        _bucket_mode, _MODE_COLUMNS
    )
    return bucket_modes_df.groupBy("part", "position").agg(
        F.expr("min_by(value, struct(-count, value)) AS value")
    )


def _chunk_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * width
        if n_cells >= _CELLS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if n_cells:
        yield pa.Table.from_batches(buffer)


def _partial_value_counts(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, width):
        subset_masks = [flags.to_numpy() for flags in chunk.columns[1:]]
        for position, column in enumerate(
            np.hstack([as_matrix(arrays, width) for arrays in chunk[0].chunks])
        ):
            # Adding zero normalizes -0.0 to 0.0.
            values = column + 0.0
            runs = [
                {"part": subset_index, "position": position, **run}
                for subset_index, mask in enumerate(subset_masks)
                for run in _count_values_by_bucket(
                    values[mask & ~np.isnan(values)], buckets
                )
            ]
            if runs:
                yield pa.RecordBatch.from_pylist(runs)


def _count_values_by_bucket(values: np.ndarray, buckets: int) -> Iterator[dict]:
    """Yield the packed distinct values and counts for each non-empty hash bucket."""
    uniques, counts = np.unique(values, return_counts=True)
    bits = uniques.view(np.uint64)
    bucket_ids = (((bits ^ (bits >> 32)) * _MIXER >> 32) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    sort_order = bucket_ids.argsort(kind="stable")
    for bucket, idx in enumerate(
        np.split(sort_order, np.bincount(bucket_ids).cumsum())
    ):
        if len(idx):
            yield {
                "bucket": bucket,
                "numbers": uniques[idx].tobytes(),
                "counts": np.uint32(counts[idx]).tobytes(),
            }


def _bucket_mode(runs: pa.Table) -> pa.Table:
    """Merge one bucket's partial counts and return its most frequent value."""
    uniques, inverse = np.unique(
        np.frombuffer(b"".join(runs["numbers"].to_pylist())), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.frombuffer(b"".join(runs["counts"].to_pylist()), np.uint32)
    )
    mode_index = counts.argmax()
    group_keys = {name: runs[name][:1] for name in ("part", "position")}
    return pa.table(
        {
            **group_keys,
            "value": [uniques[mode_index]],
            "count": [int(counts[mode_index])],
        }
    )
