"""Skew-resistant window aggregates: running totals and nearest non-null values per key.

A window partitioned by key sorts all rows of a hot key in a single task, and a global window does so for
the whole dataset. A ``Timeline`` splits the ordered rows of each hot key into segments. Windows run
within a segment, and the other segments' contribution is joined in as one summary row per segment.

A row's segment is a pure function of its values, so task retries are deterministic. The split points
come from a sample, which affects load balancing but never the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote_all
from swipesieve.session import shuffle_partitions

MIN_SEGMENT_ROWS = 20_000
MAX_SEGMENT_ROWS = 2_000_000
MAX_SEGMENTS = 32_768

SEGMENT = "_segment"

_SEGMENTS_PER_TASK = 4
_POINTS_PER_SEGMENT = 32
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, eq=False)
class WindowAggregate(ABC):
    """An aggregate of ``value`` over preceding or following rows that can be merged from per-segment results."""

    value: Column

    @abstractmethod
    def running(self, value: Column) -> Column:
        """Return the window function to apply over rows or segment summaries, ordered towards the current row."""

    @abstractmethod
    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        """Return the aggregate expression that summarises a whole segment."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the result within the row's segment with the result carried over from other segments."""


class RunningSum(WindowAggregate):
    """The sum of ``value`` over the preceding or following rows; 0 if there are none."""

    def running(self, value: Column) -> Column:
        return F.sum(value)

    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local + carry, local, carry, F.lit(0))


class NearestNonNull(WindowAggregate):
    """The nearest non-null ``value`` in the preceding or following rows. Wrap it in a struct to preserve nulls."""

    def running(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def of_segment(self, sort_key: Column, descending: bool) -> Column:
        return (F.min_by if descending else F.max_by)(
            self.value, F.when(self.value.isNotNull(), sort_key)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


WindowAggregates = Mapping[str, WindowAggregate]


class Timeline:
    """A segmented window partitioned by ``keys`` in ascending ``order_by`` order; global if there are no keys.

    The constructor scans the key and sort columns of ``like`` once. The instance can then be reused for any
    DataFrame with those columns and a similar distribution. Rows that tie on all of them have no defined
    order, so end ``order_by`` with a unique id or aggregate such rows first.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order_by = list(order_by)
        points_df = like.select(*keys, *order_by)
        self.cut_count, split_points_json, hot_key_hashes = _choose_split_points(
            points_df, self._keys
        )
        split_points = F.sort_array(
            F.from_json(
                F.lit(split_points_json),
                f"array<{points_df.schema.simpleString()}>",
                _EXACT_JSON,
            )
        )
        self._is_split = (
            F.xxhash64(*keys).isin(hot_key_hashes)
            if hot_key_hashes
            else F.lit(not keys)
        )
        segment_id = count_boundaries_at_most(
            split_points, self.cut_count, F.struct(*keys, *order_by)
        )
        self._segment = F.when(self._is_split, segment_id).otherwise(-1)

    def segmented(self, df: DataFrame) -> DataFrame:
        """Add the ``SEGMENT`` column if it is missing. Successive scans of the result share one shuffle."""
        return df if SEGMENT in df.columns else df.withColumn(SEGMENT, self._segment)

    def scan(
        self,
        df: DataFrame,
        before: WindowAggregates | None = None,
        after: WindowAggregates | None = None,
    ) -> DataFrame:
        """Add a column for each aggregate, computed over the key's rows strictly ``before`` or ``after`` each row."""
        aggregates = [(name, agg, False) for name, agg in (before or {}).items()]
        aggregates += [(name, agg, True) for name, agg in (after or {}).items()]
        segmented_df = self.segmented(df)
        partition_by = (
            [*self._keys, SEGMENT] if self.cut_count or not self._keys else self._keys
        )
        windowed_df = segmented_df.withColumns(
            {
                name: agg.running(agg.value).over(
                    _exclusive_window(partition_by, self._order_by, descending)
                )
                for name, agg, descending in aggregates
            }
        )
        carries = {name: F.lit(None) for name, _, _ in aggregates}
        if self.cut_count:
            join_condition = [
                F.col(name).eqNullSafe(F.col("_carry")[name])
                for name in (*self._keys, SEGMENT)
            ]
            windowed_df = windowed_df.join(
                F.broadcast(self._carries(segmented_df, aggregates)),
                join_condition,
                "left",
            )
            carries = {name: F.col("_carry")[name] for name in carries}
        result_cols = (
            agg.combine(F.col(name), carries[name]).alias(name)
            for name, agg, _ in aggregates
        )
        return windowed_df.select(*df.columns, *result_cols)

    def _carries(
        self, segmented_df: DataFrame, folds: list[tuple[str, WindowAggregate, bool]]
    ) -> DataFrame:
        """Compute the aggregates carried into each segment of a split key; at most two rows per split point."""
        sort_key = F.struct(*self._order_by)
        summaries_df = (
            segmented_df.filter(self._is_split)
            .groupBy(*self._keys, SEGMENT)
            .agg(
                *(
                    agg.of_segment(sort_key, descending).alias(name)
                    for name, agg, descending in folds
                )
            )
        )
        carry_cols = (
            agg.running(F.col(name))
            .over(_exclusive_window(self._keys, [SEGMENT], descending))
            .alias(name)
            for name, agg, descending in folds
        )
        return summaries_df.select(*self._keys, SEGMENT, *carry_cols).select(
            F.struct("*").alias("_carry")
        )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``first`` in ``order_by`` order, computed in parallel."""
    numbered_df = Timeline(df, (), order_by).scan(
        df, before={name: RunningSum(F.lit(1))}
    )
    return numbered_df.select((F.col(name) + first).alias(name), *df.columns)


def _exclusive_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    """Build a window that ends just before the current row. Lookahead reverses the sort to keep the cost linear."""
    sort_cols = [F.desc(name) if descending else F.asc(name) for name in order_by]
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def count_boundaries_at_most(
    boundaries: Column, boundary_count: int, point: Column
) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``point``, using binary search."""
    steps = F.array(
        *(
            F.lit(1 << bit)
            for bit in reversed(range(max(1, boundary_count.bit_length())))
        )
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(boundaries, low + step - 1) <= point, low + step
        ).otherwise(low),
    )


def _choose_split_points(
    points_df: DataFrame, keys: list[str]
) -> tuple[int, str, list[int]]:
    """Choose evenly spaced split points within hot keys, and return their count, JSON and key hashes.

    The sampled points are sorted in one task, but there are only about ``_POINTS_PER_SEGMENT`` of them for
    each of at most ``MAX_SEGMENTS`` segments, regardless of input size.
    """
    sample_fraction = min(1.0, _POINTS_PER_SEGMENT / MIN_SEGMENT_ROWS)
    sample_df = points_df.sample(sample_fraction, seed=0).persist()
    try:
        sample_size = sample_df.count()
        target_segments = max(
            _SEGMENTS_PER_TASK * shuffle_partitions(points_df.sparkSession),
            sample_size / sample_fraction / MAX_SEGMENT_ROWS,
        )
        segment_count = min(
            int(target_segments), MAX_SEGMENTS, sample_size // _POINTS_PER_SEGMENT
        )
        if segment_count < 2:
            return 0, "[]", []
        is_split_point = f"i > 0 AND i % {_POINTS_PER_SEGMENT} = 0"
        key_hashes_sql = "array()"
        if keys:
            earlier_point = f"points[i - {_POINTS_PER_SEGMENT // 2}]"
            is_split_point = f"IF({is_split_point}, struct({quote_all(keys, 'point')}) = struct({quote_all(keys, earlier_point)}), false)"
            key_hashes_sql = f"array_distinct(transform(cuts, point -> xxhash64({quote_all(keys, 'point')})))"
        return tuple(
            sample_df.sample(segment_count * _POINTS_PER_SEGMENT / sample_size, seed=1)
            .selectExpr("sort_array(collect_list(struct(*))) AS points")
            .selectExpr(f"filter(points, (point, i) -> {is_split_point}) AS cuts")
            .select(
                F.size("cuts"), F.to_json("cuts", _EXACT_JSON), F.expr(key_hashes_sql)
            )
            .first()
        )
    finally:
        sample_df.unpersist()
