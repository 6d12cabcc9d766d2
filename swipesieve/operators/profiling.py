"""Per-column statistics of wide numeric tables: exact profiles, quantiles, drift and sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.numeric import is_finite
from swipesieve.functions.sql import double, quote
from swipesieve.operators.reshape import (
    melt,
    column_name_at,
    numbers,
    create_local_df,
    union_by_name,
)
from swipesieve.operators.timeline import Timeline, RunningSum
from swipesieve.storage.scratch import materialize

DRIFT_BINS = 10

# A single task merges all sketches for a column, so cap the tasks that build them, regardless of input splits.
_MAX_SKETCHES = 4096
_QUANTILE_ACCURACY = 2000
_MAX_TRACKED_ITEMS = 10_000
_BUCKETS_PER_LOG_UNIT = 512
_LOG_OF_SMALLEST_DOUBLE = -745


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile each column per group: missing counts, plus the distinct count, range and moments of finite values.

    Moments are partially aggregated before the shuffle. Only the exact distinct count has to shuffle
    values, so it runs as a separate aggregation that shuffles nothing else.
    """
    melted_df = melt(df, columns, keep=[group_col]).withColumn(
        "finite", F.when(is_finite("value"), F.col("value"))
    )
    moments_df = melted_df.groupBy(group_col, "position").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count("value")).alias("n_null"),
        (F.count("value") - F.count("finite")).alias("n_not_finite"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.avg("finite").alias("mean_value"),
        F.stddev_samp("finite").alias("stddev_value"),
    )
    distinct_counts_df = melted_df.groupBy(group_col, "position").agg(
        F.count_distinct("finite").alias("n_distinct")
    )
    return moments_df.join(distinct_counts_df, [group_col, "position"]).select(
        group_col,
        column_name_at(columns).alias("feature"),
        *(
            "n_rows",
            "n_null",
            "n_not_finite",
            "n_distinct",
            "min_value",
            "max_value",
            "mean_value",
            "stddev_value",
        ),
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return ``n_bins - 1`` exact quantiles of each column's n finite values, the k-th at rank ceil(k * n / n_bins).

    Uses two passes to avoid a full sort. The first counts values in narrow log-scale buckets and finds
    the bucket containing each target rank. The second ranks only the values in those buckets. Columns
    with no finite values are omitted.
    """
    melted_df = (
        melt(df, columns)
        .filter(is_finite("value"))
        .withColumn("band", _log_bucket(F.col("value")))
    )
    column_window = Window.partitionBy("position")
    histogram_df = melted_df.groupBy("position", "band").count()
    targets_df = materialize(
        histogram_df.withColumn("n", F.sum("count").over(column_window))
        .withColumn(
            "below", F.sum("count").over(column_window.orderBy("band")) - F.col("count")
        )
        .selectExpr(
            "*",
            f"below * {n_bins} DIV n + 1 AS first_k",
            f"least((below + count) * {n_bins} DIV n, {n_bins - 1}) AS last_k",
        )
        .filter("first_k <= last_k")
        .selectExpr(
            "position",
            "band",
            f"transform(sequence(first_k, last_k), k -> (k * n + {n_bins - 1}) DIV {n_bins} - below) AS ranks",
        )
    )
    # Safe to broadcast: at most one bucket per column and quantile.
    broadcast_df = F.broadcast(targets_df)
    join_keys = ["position", "band"]
    counts_df = materialize(
        melted_df.join(broadcast_df, join_keys, "left_semi")
        .groupBy(*join_keys, "value")
        .count()
    )
    ranked_df = Timeline(counts_df, join_keys, ["value"]).scan(
        counts_df, before={"below": RunningSum(F.col("count"))}
    )
    quantiles_df = (
        ranked_df.join(broadcast_df, join_keys)
        .withColumn("rank", F.explode("ranks"))
        .filter("rank > below AND rank <= below + count")
        .groupBy("position")
        .agg(F.sort_array(F.collect_list("value")))
    )
    return {
        columns[position]: quantiles
        for position, quantiles in sorted(quantiles_df.collect())
    }


def population_stability(
    base_df: DataFrame, new_df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) for each group in ``new_df``, against ``base_df``.

    Bins are the baseline's exact deciles plus one for non-finite values. A pseudocount of 0.5 is added
    to every bin to keep the index finite when a bin is empty. Only one row of bin edges per column is
    broadcast. Columns with no finite baseline values have no edges and are omitted.
    """
    deciles = exact_quantiles(base_df, columns, DRIFT_BINS)
    edge_cols = [f"edge_{k}" for k in range(1, DRIFT_BINS)]
    edges_df = create_local_df(
        base_df.sparkSession,
        [(columns.index(column), *edges) for column, edges in deciles.items()],
        ", ".join(["position int", *(f"{name} double" for name in edge_cols)]),
    )
    bin_index = F.when(~is_finite("value"), DRIFT_BINS)
    for i, name in enumerate(edge_cols):
        bin_index = bin_index.when(F.col("value") <= F.col(name), i)
    df = union_by_name(
        [
            new_df.select(group_col, *columns),
            base_df.select(*columns, F.lit(True).alias("is_baseline")),
        ]
    )
    counts_df = (
        melt(df, columns, keep=[group_col, "is_baseline"])
        .join(F.broadcast(edges_df), "position")
        .groupBy(
            group_col,
            "is_baseline",
            "position",
            bin_index.otherwise(len(edge_cols)).alias("bin"),
        )
        .count()
    )
    bins = range(DRIFT_BINS + 1)
    fractions_sql = ", ".join(
        f"(sum(IF(bin = {n}, count, 0)) + 0.5D) / (sum(count) + {len(bins) / 2}D)"
        for n in bins
    )
    histograms_df = (
        counts_df.repartition("position")
        .groupBy(group_col, "is_baseline", "position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr(f"array({fractions_sql})").alias("shares"),
        )
    )
    expected = F.max(F.when(F.col("is_baseline"), F.col("shares"))).over(
        Window.partitionBy("position")
    )
    psi_sql = " + ".join(
        f"(shares[{n}] - expected[{n}]) * ln(shares[{n}] / expected[{n}])" for n in bins
    )
    return (
        histograms_df.withColumn("expected", expected)
        .filter(F.col("is_baseline").isNull())
        .select(
            group_col,
            column_name_at(columns).alias("feature"),
            "n_rows",
            F.expr(psi_sql).alias("psi"),
        )
    )


def compare_values(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Summarize value changes per column for keys present in both DataFrames. Each must have one row per key."""
    pairs_sql = ", ".join(
        f"struct({position} AS position, old.{quote(name)} AS old, new.{quote(name)} AS new)"
        for position, name in enumerate(columns)
    )
    pairs_df = (
        old_df.alias("old")
        .join(new_df.alias("new"), key)
        .selectExpr(f"inline(array({pairs_sql}))")
    )
    old_is_finite = is_finite("old")
    new_is_finite = is_finite("new")
    change = F.when(
        old_is_finite & new_is_finite & (F.col("old") != F.col("new")),
        F.abs(F.col("new") - F.col("old")),
    )
    return (
        union_by_name(
            [pairs_df, numbers(old_df.sparkSession, len(columns), "position")]
        )
        .groupBy("position")
        .agg(
            column_name_at(columns).alias("feature"),
            F.count_if(old_is_finite & new_is_finite).alias("n_compared"),
            F.count(change).alias("n_changed"),
            F.count_if(old_is_finite & ~new_is_finite).alias("n_lost"),
            F.count_if(new_is_finite & ~old_is_finite).alias("n_gained"),
            F.avg(change).alias("mean_abs_change"),
            F.max(change).alias("max_abs_change"),
        )
        .drop("position")
    )


def approximate_percentiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's finite values, with a rank error of at most 0.05%."""
    probs = F.expr(f"array({', '.join(double(pct / 100) for pct in range(1, 100))})")
    estimates_df = (
        melt(df.coalesce(_MAX_SKETCHES), columns)
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probs, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    return estimates_df.select(
        "*", F.posexplode("values").alias("index", "quantile_value")
    ).select(
        column_name_at(columns).alias("feature"),
        (F.col("index") + 1).alias("pct"),
        "n_values",
        "quantile_value",
    )


def approximate_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's mode and its frequency in fixed memory, to within 0.025% of the column's value count.

    If no frequency exceeds that error bound, the frequent-items sketch may be empty, in which case the minimum is used.
    """
    estimates_df = (
        melt(df.coalesce(_MAX_SKETCHES), columns)
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("lowest"),
            # Adding zero normalizes -0.0 to 0.0, which the sketch would otherwise count separately.
            F.expr(f"get(approx_top_k(value + 0D, 1, {_MAX_TRACKED_ITEMS}), 0)").alias(
                "top"
            ),
        )
    )
    return estimates_df.select(
        column_name_at(columns).alias("feature"),
        "n_values",
        F.coalesce("top.item", "lowest").alias("mode_value"),
        F.coalesce("top.count", F.lit(1)).alias("mode_count"),
    )


def _log_bucket(value: Column) -> Column:
    """Map a finite value to a monotonic log-scale bucket index. Buckets are 0.2% wide, so their count is bounded."""
    magnitude = F.floor(
        (F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BUCKETS_PER_LOG_UNIT
    )
    return F.coalesce(F.signum(value).cast("bigint") * magnitude, F.lit(0))
