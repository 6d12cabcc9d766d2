"""Point-in-time (as-of) join, which the PySpark DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.operators.reshape import union_by_name
from swipesieve.operators.timeline import NearestNonNull, Timeline

# Rows with the same key and timestamp are salted with a hash of this many columns. Each additional column
# can double the time spent in Spark's optimizer.
_HASHED_COLUMNS = 6


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of_time: Column,
    version_order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join each row to the ``columns`` of the latest version of its key at or before ``as_of_time``.

    ``version_order`` lists the version timestamp column, followed by any tie-breakers. All values come
    from the matched version, including nulls. They are null if no version matches, or if the row's key
    or timestamp is null. No rows are dropped or duplicated.

    Rows and versions are unioned into one timeline instead of joined pairwise, so a key with a million
    of each costs a scan of two million rows, distributed across many tasks.
    """
    time_col, *tie_breakers = version_order
    tie_breakers_by_alias = {
        f"_tie_{index}": name for index, name in enumerate(tie_breakers)
    }
    version_events_df = versions_df.dropna(subset=[*keys, time_col]).select(
        *keys,
        F.col(time_col).alias("_at"),
        F.lit(False).alias("_asks"),
        *(F.col(name).alias(alias) for alias, name in tie_breakers_by_alias.items()),
        F.struct(*columns).alias("_version"),
    )
    salt_candidates = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda column: column[1] == "double")
    ]
    lookup_events_df = df.select(
        *keys,
        as_of_time.alias("_at"),
        F.lit(True).alias("_asks"),
        F.xxhash64(*salt_candidates[:_HASHED_COLUMNS]).alias("_spread"),
        F.struct(*df.columns).alias("_row"),
    )
    events_df = union_by_name([version_events_df, lookup_events_df])
    timeline = Timeline(
        events_df, keys, ["_at", "_asks", *tie_breakers_by_alias, "_spread"]
    )
    with_match_df = timeline.scan(
        events_df, before={"_match": NearestNonNull(F.col("_version"))}
    )
    return with_match_df.filter("_asks").select("_row.*", "_match.*")
