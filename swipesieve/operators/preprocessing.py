"""Feature preprocessing: train/test splitting, imputation and one-hot encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.sql import double, quote
from swipesieve.operators.frequencies import most_frequent_values
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.reshape import melt, column_name_at
from swipesieve.operators.timeline import add_row_numbers

TEST_SHARE = 0.25
SEED = 123
MISSING = "missing"

MAX_BROADCAST_VOCABULARY_BYTES = 8 << 20

_BYTES_PER_SLOT = 32
_SPLIT_STEPS = 1 << 32


def split_name(key: str, test_fraction: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Return a column that assigns a pseudorandom fraction of keys to ``test`` and the rest to ``train``.

    The assignment is a hash of the key and seed, so it needs no shuffle and is stable when rows are
    added, reordered or recomputed.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SPLIT_STEPS))
    return F.when(hash_bucket < test_fraction * _SPLIT_STEPS, "test").otherwise("train")


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mode, ignoring null and NaN, or None if it has no values. Ties go to the lowest value."""
    return fit_modes_by_subset(df, columns, [F.lit(True)])[0]


def fit_modes_by_subset(
    df: DataFrame, columns: Sequence[str], predicates: Sequence[Column]
) -> list[dict[str, float | None]]:
    """Compute ``fit_modes`` for the subset matching each predicate, reading the values only once."""
    modes = [dict.fromkeys(columns) for _ in predicates]
    for subset_index, position, mode in most_frequent_values(
        df, columns, predicates
    ).collect():
        modes[subset_index][columns[position]] = mode
    return modes


def fill_missing_sql(column: str, fill_value: float | None) -> str:
    """Return SQL that replaces null and NaN in the column with ``fill_value``."""
    return f"coalesce(nanvl({quote(column)}, NULL), {double(fill_value)})"


def fill_missing(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Impute null and NaN using the per-column values in ``fills``."""
    return df.selectExpr(
        *(
            (
                f"{fill_missing_sql(name, fills[name])} AS {quote(name)}"
                if name in fills
                else quote(name)
            )
            for name in df.columns
        )
    )


def count_missing(columns: Sequence[str]) -> Column:
    """Return the per-row count of null or NaN values in the given numeric columns."""
    return F.expr(
        " + ".join(
            [
                "0",
                *(
                    f"CAST(nanvl({quote(name)}, NULL) IS NULL AS INT)"
                    for name in columns
                ),
            ]
        )
    )


def fill_categories(
    df: DataFrame, columns: Sequence[str], fill_value: str = MISSING
) -> DataFrame:
    """Impute null categories with a constant, and record the per-row replacement count in ``n_filled``."""
    null_count = sum(F.col(name).isNull().cast("int") for name in columns)
    return df.withColumn("n_filled", null_count).fillna(
        fill_value, subset=list(columns)
    )


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Build a vocabulary mapping each category with at least ``min_count`` rows to its one-hot index (``slot``).

    Indices start at 0 and are ordered by column, then by code point. Null maps to the category ``missing``.
    """
    counts_df = (
        melt(df.fillna(MISSING, subset=list(columns)), columns)
        .groupBy("position", "value")
        .count()
    )
    categories_df = counts_df.filter(F.col("count") >= min_count).drop("count")
    return add_row_numbers(categories_df, ["position", "value"], "slot").select(
        column_name_at(columns).alias("column_name"),
        F.col("value").alias("category"),
        F.col("slot").cast("int"),
    )


def one_hot_encode(
    df: DataFrame, vocab_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a sparse one-hot vector as ``vector_size`` and the ascending indices in ``hot_positions``.

    Out-of-vocabulary categories set no index. The vocabulary's size is estimated first: a small one is
    broadcast, and a larger one uses a skew-aware join.
    """
    vector_size, vocab_bytes = vocab_df.agg(
        F.count("*"), F.sum(F.octet_length("category") + _BYTES_PER_SLOT)
    ).first()
    is_broadcastable = (vocab_bytes or 0) <= MAX_BROADCAST_VOCABULARY_BYTES
    encoded_df = df
    for name in columns:
        lookup_df = vocab_df.filter(F.col("column_name") == name).select(
            F.col("category").alias("_category"), F.col("slot").alias(f"_slot_{name}")
        )
        keyed_df = encoded_df.withColumn("_category", F.coalesce(name, F.lit(MISSING)))
        if is_broadcastable:
            encoded_df = keyed_df.join(F.broadcast(lookup_df), "_category", "left")
        else:
            encoded_df = join_many_to_one(keyed_df, lookup_df, "_category")
    hot_positions = F.sort_array(
        F.array_compact(F.array(*(f"_slot_{name}" for name in columns)))
    )
    return encoded_df.select(
        *df.columns,
        F.lit(vector_size).alias("vector_size"),
        hot_positions.alias("hot_positions"),
    )
