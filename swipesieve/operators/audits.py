"""Ingestion audits: ID gaps, duplicate records and merge outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote, quote_all, text
from swipesieve.functions.temporal import day_of
from swipesieve.operators.reshape import union_by_name
from swipesieve.operators.timeline import NearestNonNull, Timeline
from swipesieve.sources.json_lines import KEYLESS, MALFORMED
from swipesieve.storage.scratch import materialize

# 2^16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_BITS = 16


def find_id_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the contiguous ranges of missing integers between a column's minimum and maximum.

    IDs are packed into 64-bit bitmaps before the shuffle, so a nearly complete sequence shuffles
    1/64 of its rows. Gaps are never expanded into individual IDs, regardless of their length.
    """
    id_col = F.col(column).cast("bigint")
    bitmaps_df = materialize(
        df.filter(id_col.isNotNull())
        .select(id_col.alias("id"))
        .groupBy(F.expr("id & -64L").alias("base"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"),
            F.max("id").alias("highest"),
        )
    )
    lag_df = Timeline(bitmaps_df, (), ["base"]).scan(
        bitmaps_df, before={"previous": NearestNonNull(F.col("highest"))}
    )
    # A gap ends just before each run of set bits. It starts after the previous ID, in this bitmap or the preceding one.
    bounds_df = (
        lag_df.filter("bits != -1L OR previous + 1 < base")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(bits & ~shiftleft(bits, 1), bit) = 1")
        .selectExpr("*", "bits & ~shiftleft(-1L, bit) AS below")
        .selectExpr(
            "IF(below = 0, previous, base + length(bin(below)) - 1) AS before",
            "base + bit AS after",
        )
    )
    return bounds_df.filter("before + 1 < after").selectExpr(
        "before + 1 AS gap_start",
        "after - 1 AS gap_end",
        "after - 1 - before AS n_missing",
    )


def audit_landing_files(parsed_df: DataFrame, key: str) -> DataFrame:
    """Return line counts by parse status, the ID range and the duplicate count for each landing file.

    ``n_resent`` is the file's record count minus the number of IDs first seen in it. Grouping sets
    aggregate by file and by ID in a single pass, which avoids joining IDs back to their lines.
    """
    lines_df = parsed_df.select(
        "landed_at",
        "file_id",
        "problem",
        F.when(F.isnull("problem"), F.col(key)).alias("id"),
    )
    by_file_or_id = lines_df.withColumns(
        {"file": F.col("file_id"), "sent_id": F.col("id")}
    ).groupingSets([["file"], ["sent_id"]], "file", "sent_id")
    stats_df = by_file_or_id.agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("file_id"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("problem") == MALFORMED).alias("n_malformed"),
        F.count_if(F.col("problem") == KEYLESS).alias("n_keyless"),
        F.count("id").alias("n_records"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    file_aggs = {
        name: F.max(F.when(F.isnotnull("file"), F.col(name)))
        for name in stats_df.columns
    }
    return stats_df.groupBy("file_id").agg(
        *(
            file_aggs[name].alias(name)
            for name in ("n_lines", "n_malformed", "n_keyless", "n_records")
        ),
        (file_aggs["n_records"] - F.count("sent_id")).alias("n_resent"),
        *(file_aggs[name].alias(name) for name in ("min_id", "max_id")),
    )


def find_key_conflicts(
    changes_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return keys with conflicts in ``columns``, with the ``differing`` column names and the ``winner``'s sort key."""
    variants_df = changes_df.groupBy(*keys, *columns).agg(
        F.count("*").alias("n_rows"), F.max(F.struct(*order_by)).alias("winner")
    )
    diff_template = (
        "IF(min({0}) <=> max({0}) AND count({0}) IN (0, count(*)), NULL, {1})"
    )
    diff_sql = ", ".join(
        diff_template.format(quote(name), text(name)) for name in columns
    )
    return (
        variants_df.groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.expr(f"concat_ws(',', {diff_sql})").alias("differing"),
            F.max("winner").alias("winner"),
        )
        .filter(F.col("n_variants") > 1)
    )


def count_merge_outcomes(
    initial_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    batch: str,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Count the outcomes of upserting each batch, in order, into a table that starts as ``initial_df``.

    All batches are evaluated together. Each is first deduplicated to the latest record per key, so
    a key's window partition holds at most one row per batch, regardless of how many duplicates it has.
    """
    values = F.struct(*columns)
    latest_df = changes_df.groupBy(key, batch).agg(
        F.max_by(values, F.struct(*order_by)).alias("values"),
        F.count("*").alias("n_rows"),
    )
    states_df = union_by_name(
        [latest_df, initial_df.select(key, values.alias("values"))]
    )
    previous_values = F.lag("values").over(
        Window.partitionBy(key).orderBy(F.asc_nulls_first(batch))
    )
    outcome = (
        F.when(F.isnull(key), "rejected")
        .when(F.isnull("previous"), "inserted")
        .when(F.col("previous") == F.col("values"), "unchanged")
        .otherwise("updated")
    )
    is_rejected = F.col("outcome") == "rejected"
    counts_df = (
        states_df.withColumn("previous", previous_values)
        .withColumn("outcome", outcome)
        .groupBy(batch)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(is_rejected, F.col("n_rows")).otherwise(0)).alias(
                "n_rejected"
            ),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in ("inserted", "updated", "unchanged")
            ),
            F.sum(F.when(is_rejected, 0).otherwise(F.col("n_rows") - 1)).alias(
                "n_superseded"
            ),
        )
    )
    # The unpartitioned window has only one row per batch. The initial rows have a null batch and sort first.
    table_row_count = F.sum("n_inserted").over(Window.orderBy(F.asc_nulls_first(batch)))
    return counts_df.withColumn("table_rows", table_row_count).filter(
        F.isnotnull(batch)
    )


def get_rollback_actions(
    affected_df: DataFrame, snapshot_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ``delete`` and ``restore`` actions that roll the rows in ``affected_df`` back to ``snapshot_df``."""
    before_df = affected_df.select(key, F.struct(*columns).alias("before"))
    after_df = snapshot_df.selectExpr(
        quote(key), f"struct({quote_all(columns)}) AS after"
    )
    action = F.when(F.isnull("after"), "delete").otherwise("restore")
    changed_df = before_df.join(after_df, key, "left").filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    )
    return changed_df.select(key, action.alias("undo_action"), "after.*")


def estimate_daily_distinct_keys(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each day's row count and its approximate daily and cumulative distinct key counts.

    A single scan builds one HyperLogLog sketch per day. The cumulative count merges those sketches.
    """
    daily_df = (
        df.filter(F.isnotnull(key))
        .groupBy(day_of(time_col).alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(key, _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_df.select(
        "day",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )
