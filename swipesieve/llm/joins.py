"""Join helpers that broadcast where possible to avoid shuffling text, and otherwise salt hot keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote
from swipesieve.session import shuffle_partitions
from swipesieve.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
MIN_STRIPE_ROWS = 128

_ROW_OVERHEAD_BYTES = 32
_SAMPLED_ONE_IN = 16


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one with the
    greatest ``order_col`` is kept. If there are no duplicates, only the id column is scanned. If the
    duplicate ids are small enough to broadcast, only their rows are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return df

    def keep_max_per_key(candidates: DataFrame) -> DataFrame:
        row_struct = F.struct(*map(quote, df.columns))
        max_row = F.max_by(row_struct, F.struct(order_col, F.to_json(row_struct)))
        return materialize(
            candidates.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")
        )

    bitmaps = _build_id_bitmaps(
        duplicate_ids.select(F.col(key).alias("doc_id"), F.lit(1).alias("set"))
    )
    if not is_broadcastable(bitmaps):
        return keep_max_per_key(df)
    unique, duplicates = (
        _join_bitmaps(df, F.broadcast(bitmaps), how, key)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(keep_max_per_key(duplicates))


def drop_rejected_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those marked as not ``kept`` in ``filter_results``, preserving all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs), filter_results.filter("NOT kept"), "left_anti"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``, or drop them with ``left_anti``. Duplicates in ``ids`` have no effect."""
    return _join_id_sets(docs, ids.select("doc_id", F.lit(1).alias("set")), how)


def repeated(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Replicate each row by the ``repeats`` value for its ``doc_id`` in ``counts``, dropping unmatched rows."""
    repeat_number = F.explode(F.sequence(F.lit(1), "repeats")).alias("set")
    return _join_id_sets(
        docs, counts.filter("repeats > 0").select("doc_id", repeat_number), "inner"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a table's in-memory size, estimated in one scan, is at most ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast one side of a join on an id if it is small enough, to avoid shuffling the other side."""
    return F.broadcast(df) if is_broadcastable(df) else df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join on a possibly skewed key, using a broadcast join if ``right`` is small and ``salted_join`` otherwise."""
    if is_broadcastable(right):
        return left.join(F.broadcast(right), key, how)
    return salted_join(left, right, key, how, spread_by)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Join ``left`` to a table with few rows per key. Supports inner, left, semi and anti joins.

    Left rows with a hot key are salted by hashing ``spread_by``; matching right rows are replicated to every bucket.
    """
    num_buckets = salt_bucket_count(left, key)
    salted = left.withColumn(
        "_stripe", F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")
    )
    replicated = right.withColumn(
        "_stripe", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "_stripe"], how).drop("_stripe")


def salt_bucket_count(df: DataFrame, key: str) -> Column:
    """Return the number of salt buckets per key (usually 1), so that none exceeds half an average partition.

    There can be at most twice as many hot keys as shuffle partitions, which bounds what the driver collects.
    Hot keys are detected from a sample, which affects only partitioning and never the result.
    """
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    sample = df.select(F.xxhash64(key).alias("hash")).sample(
        1 / _SAMPLED_ONE_IN, seed=0
    )
    counts = sample.rollup("hash").agg((F.count("*") * _SAMPLED_ONE_IN).alias("rows"))
    top_counts = dict(counts.orderBy(F.desc("rows"), "hash").take(max_hot_keys + 1))
    bucket_size = max(MIN_STRIPE_ROWS, top_counts.pop(None, 0) / max_hot_keys)
    hot_keys = {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in top_counts.items()
        if count > bucket_size
    }
    if not hot_keys:
        return F.lit(1)
    hash_sql = f"xxhash64({quote(key)})"
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    bucket_map_sql = f"map_from_arrays(array({hot_hashes_sql}), array({', '.join(map(str, hot_keys.values()))}))"
    return F.expr(
        f"IF({hash_sql} IN ({hot_hashes_sql}), {bucket_map_sql}[{hash_sql}], 1)"
    )


def _join_id_sets(docs: DataFrame, members: DataFrame, how: str) -> DataFrame:
    """Join each row to every ``set`` containing its ``doc_id``, keeping only the columns of ``docs``."""
    return _join_bitmaps(
        docs, broadcast_if_small(_build_id_bitmaps(members)), how, "doc_id"
    )


def _build_id_bitmaps(members: DataFrame) -> DataFrame:
    """Encode the ``doc_id`` values of each ``set`` as a sparse bitmap of 64-bit words.

    For dense ids, this fits up to 64 times as many in a broadcast. For sparse ids,
    no space is wasted on empty words.
    """
    bit_mask = F.expr("shiftleft(1L, CAST(doc_id & 63 AS INT))")
    words = members.groupBy("set", F.shiftright("doc_id", 6).alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return materialize(words.drop("set"))


def _join_bitmaps(df: DataFrame, bitmaps: DataFrame, how: str, key: str) -> DataFrame:
    is_set = F.bit_get(bitmaps["bits"], df[key].bitwiseAND(63).cast("int")) == 1
    return df.join(
        bitmaps, (F.shiftright(df[key], 6) == bitmaps["word"]) & is_set, how
    ).select(df["*"])
