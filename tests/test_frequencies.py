"""Exact mode computation from packed value counts. All test data is synthetic."""

import math
from collections import Counter

from pyspark.sql import functions as F

from swipesieve.operators import frequencies
from swipesieve.operators.preprocessing import fit_modes, fit_modes_by_subset


def compute_expected_mode(values):
    counts = Counter(
        value for value in values if value is not None and not math.isnan(value)
    )
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def test_modes_are_exact_across_tasks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "_ROWS_PER_BUCKET", 150)
    monkeypatch.setattr(frequencies, "_CELLS_PER_CHUNK", 1)
    df = spark.range(900, numPartitions=3).selectExpr(
        "IF(id % 5 = 0, NULL, id % 2 = 0) AS chosen",
        "double(CASE id % 300 WHEN 1 THEN 5000 WHEN 4 THEN id - 2 ELSE id END) AS leads_in_no_task",
        "int(id % 9 - 4) AS tied",
        "CASE id % 4 WHEN 0 THEN double('inf') WHEN 1 THEN id ELSE double('nan') END AS odd",
        "double(NULL) AS empty",
    )
    columns, all_rows = df.columns[1:], df.collect()
    subsets = [all_rows, [row for row in all_rows if row.chosen], []]
    expected = [
        {name: compute_expected_mode(row[name] for row in subset) for name in columns}
        for subset in subsets
    ]
    assert expected[0]["leads_in_no_task"] == 5000
    assert (
        fit_modes_by_subset(df, columns, [F.lit(True), F.col("chosen"), F.lit(False)])
        == expected
    )
    assert fit_modes(df.filter("tied > 9"), columns) == dict.fromkeys(columns)
