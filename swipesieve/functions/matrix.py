"""Helpers for passing many numeric columns to Python tasks as a single array column.

Spark recomputes the size of every column in an Arrow batch after each row, which for dozens of columns takes longer
than copying the data. An array column needs only one size check per row.
"""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote

# Pickle the task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into a single ``array<double>`` column."""
    return F.expr(
        f"array({', '.join(f'double({quote(name)})' for name in columns)})"
    ).cast("array<double>")


def as_matrix(arrays: pa.Array, num_columns: int) -> np.ndarray:
    """Convert an Arrow batch of ``as_array`` values to a NumPy ``matrix[column, row]``, with nulls as NaN."""
    return np.ascontiguousarray(
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), num_columns)
        .T
    )
