"""Skew-aware joins for data dominated by a few hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That isn't the
case for lookups against an aggregate or a bucketed table, so their hot keys are handled here instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 4096

_SIGHTINGS = 20


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key (``left``, ``inner``, semi or anti).

    Rows with hot keys, including null, use a broadcast join to avoid a shuffle. The broadcast side is
    bounded to one row for each of at most ``MAX_HOT_KEYS`` keys, selected by a filter that is pushed
    down to the scan. All other rows use a regular join. Sampling only determines each key's join
    strategy and does not affect the result.
    """
    hot_keys = _find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = in_hot_keys | F.isnull(key)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(in_hot_keys)), key, how
    )
    return df.filter(~is_hot).join(lookup_df, key, how).unionByName(hot_joined_df)


def _find_hot_keys(df: DataFrame, key: str) -> list:
    sample_df = df.select(key).sample(min(1.0, _SIGHTINGS / HOT_KEY_ROWS), seed=0)
    hot_keys_df = sample_df.groupBy(key).count().filter(F.col("count") >= _SIGHTINGS)
    return [
        value for value, _ in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
