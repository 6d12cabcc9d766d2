"""Shared test helpers."""

import importlib
import math
import time
from collections.abc import Callable, Iterable, Sequence
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from swipesieve.models.ensemble import Node, TreeEnsemble

INPUT_TABLES = (
    "card_transactions",
    "label_feed",
    "feature_updates",
    "csv_lines",
    "landing_lines",
    "card_profiles",
    "stage_requests",
    "model_versions",
)


class Interruption(Exception):
    """Raised to simulate a process crash."""


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL constant named after the job from its sibling `<module>_sql` module, or None if missing."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def read_pandas(data_dir: str | Path, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def run_sql(data_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. NaN equals NaN but not null; doubles are compared with a tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_order,
    )
    expected_rows = sorted(map(tuple, expected), key=_order)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve, using average ranks for tied scores."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def make_amount_threshold_model(threshold: float) -> TreeEnsemble:
    """Build a decision stump with margin 1 when amount >= `threshold`, and -1 when it is lower or missing."""
    tree = {
        1: Node("amount", threshold, 0.0),
        2: Node(None, None, -1.0),
        3: Node(None, None, 1.0),
    }
    return TreeEnsemble(0.0, {"amount": threshold - 1}, [tree])


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    """Poll until a running stream satisfies `condition`, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the stream did not get there in time"
        time.sleep(0.2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _order(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
        for value in row
    ]
