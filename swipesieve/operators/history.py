"""Slowly changing dimension (SCD) Type 2 history: validity intervals for each key's tracked values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.timeline import SEGMENT, NearestNonNull, Timeline, RunningSum
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize


def mark_versions(
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    tracked_cols: Sequence[str],
    scratch_folder: Folder | None = None,
) -> DataFrame:
    """Deduplicate changes by key and timestamp, and flag those that start a new version.

    Keeps the change with the greatest ``tie_breaker`` and adds three columns: ``opens_version`` is true
    for a key's first change or when ``tracked_cols`` differ from the previous change (null equals null
    and NaN equals NaN); ``version_no`` is the 1-based version number; and ``end_at`` is the start of
    the next version, or null for the current one. If a hot key is split into segments, intermediate
    results are materialized in ``scratch_folder``, because each is then read twice.
    """
    timeline = Timeline(changes_df, keys, [time_col])

    def maybe_materialize(df: DataFrame) -> DataFrame:
        return materialize(df, scratch_folder) if timeline.cut_count else df

    values = F.struct(*tracked_cols)
    deduped_df = maybe_materialize(
        timeline.segmented(latest_per_key(changes_df, [*keys, time_col], [tie_breaker]))
    )
    lag_df = timeline.scan(deduped_df, before={"_previous": NearestNonNull(values)})
    flagged_df = maybe_materialize(
        lag_df.withColumn("opens_version", ~values.eqNullSafe(F.col("_previous"))).drop(
            "_previous"
        )
    )
    is_new_version = F.col("opens_version")
    versioned_df = timeline.scan(
        flagged_df,
        before={"version_no": RunningSum(is_new_version.cast("int"))},
        after={"end_at": NearestNonNull(F.when(is_new_version, F.col(time_col)))},
    )
    return versioned_df.withColumn(
        "version_no", F.col("version_no") + is_new_version.cast("int")
    ).drop(SEGMENT)


def build_scd2_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row per version with the keys, ``version_no``, ``start_at``, ``end_at`` and tracked columns."""
    versions_df = mark_versions(
        changes_df, keys, time_col, tie_breaker, tracked_cols
    ).filter("opens_version")
    return versions_df.select(
        *keys, "version_no", F.col(time_col).alias("start_at"), "end_at", *tracked_cols
    )
