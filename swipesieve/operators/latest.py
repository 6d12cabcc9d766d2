"""Deduplication by key. Every variant reduces map-side, so a hot key shuffles one row per input task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote, quote_all


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, preserving its null values. Nulls sort lowest.

    Spark optimizes the rank filter into a window group limit that each task applies before the shuffle.
    """
    return (
        df.selectExpr("*", f"{rank_sql(keys, order_by)} AS _rank")
        .filter("_rank = 1")
        .drop("_rank")
    )


def rank_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Return SQL that numbers each key's rows from 1, in descending ``order_by`` order."""
    order_sql = ", ".join(f"{quote(name)} DESC" for name in order_by)
    return f"row_number() OVER (PARTITION BY {quote_all(keys)} ORDER BY {order_sql})"


def deduplicate_strict(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates. If a key has conflicting rows, the job fails with an error naming that key."""
    values_sql = f"struct({quote_all(name for name in df.columns if name not in keys)})"
    error_sql = f"raise_error(concat('differing rows for the key ', to_json(struct({quote_all(keys)}))))"
    unique_row = F.expr(
        f"IF(min({values_sql}) = max({values_sql}), min({values_sql}), {error_sql})"
    )
    return df.groupBy(*keys).agg(unique_row.alias("_row")).select(*keys, "_row.*")


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each column per key. The values may come from different rows."""
    with_order_df = df.withColumn("_order", F.struct(*order_by))
    last_value_template = "max_by({0}, IF({0} IS NULL, NULL, _order)) AS {0}"
    return with_order_df.groupBy(*keys).agg(
        *(F.expr(last_value_template.format(quote(name))) for name in columns)
    )
