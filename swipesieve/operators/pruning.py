"""Compute the id ranges in a batch so that scans can prune files and row groups outside them."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote
from swipesieve.operators.timeline import count_boundaries_at_most

MAX_RANGES = 16

_CELLS = 1024
_KEYS_PER_RANGE = 1000
_LARGEST_ID = 2**63 - 1

Range = tuple[int, int]


def compute_split_points(ranges: Sequence[Range]) -> list[int]:
    """Return split points at both ends of each range, plus evenly spaced interior points if there are few ranges."""
    buckets_per_range = max(1, _CELLS // max(1, len(ranges)))
    split_points = {
        low + (high + 1 - low) * i // buckets_per_range
        for low, high in ranges
        for i in range(buckets_per_range + 1)
    }
    return sorted(point for point in split_points if point <= _LARGEST_ID)


def find_occupied_ranges(
    df: DataFrame, value: Column, split_points: Sequence[int]
) -> list[Range]:
    """Return the sorted (min, max) of ``value`` per non-empty bucket, at most ``len(split_points) + 1`` ranges."""
    bucket = count_boundaries_at_most(
        F.from_json(F.lit(json.dumps(split_points)), "array<bigint>"),
        len(split_points),
        F.col("value"),
    )
    buckets = (
        df.select(value.alias("value"))
        .dropna()
        .withColumn("cell", bucket)
        .groupBy("cell")
    )
    return sorted(
        (low, high)
        for _, low, high in buckets.agg(F.min("value"), F.max("value")).collect()
    )


def overlaps(ranges: Sequence[Range], low: int, high: int) -> bool:
    """Return whether ``[low, high]`` overlaps any of ``ranges``, which must be sorted and disjoint."""
    index = bisect_left(ranges, low, key=itemgetter(1))
    return index < len(ranges) and ranges[index][0] <= high


def within_ranges(column: str, ranges: Sequence[Range]) -> Column:
    """Build a Parquet pushdown predicate that covers all ranges, excluding only the widest gaps between them."""
    if not ranges:
        return F.lit(False)
    gaps = [
        (prev_high, next_low)
        for (_, prev_high), (next_low, _) in pairwise(ranges)
        if next_low - prev_high > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], ranges[-1][1], *(bound for gap in widest_gaps for bound in gap)]
    )
    quoted_column = quote(column)
    merged_ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return F.expr(
        " OR ".join(
            f"{quoted_column} >= {low} AND {quoted_column} <= {high}"
            for low, high in merged_ranges
        )
    )


def range_partition_id(
    df: DataFrame, row_count: int, column: str, count: int
) -> Column:
    """Assign each row to one of ``count`` roughly equal range partitions, reading only the integer ``column``."""
    sample_df = df.select(F.col(quote(column)).alias("key")).sample(
        min(1.0, count * _KEYS_PER_RANGE / row_count), seed=0
    )
    quantiles = [i / count for i in range(1, count)]
    split_points = (
        sample_df.agg(
            F.percentile_approx("key", quantiles, count * _KEYS_PER_RANGE)
        ).first()[0]
        or []
    )

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({quote(column)} <= {split_points[mid]}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(split_points)))
