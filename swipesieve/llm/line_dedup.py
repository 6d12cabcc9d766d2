"""Line-level deduplication across documents, using only built-in DataFrame functions.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by document and position,
so the first occurrence of each hash identifies the document that keeps the line. The result is one
small bitmap per document, which ``apply_bitmaps`` or ``remove_duplicate_lines`` applies to the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.functions.sql import quote
from swipesieve.llm.joins import (
    broadcast_if_small,
    deduplicate_by_id,
    salt_bucket_count,
)
from swipesieve.llm.text import (
    ascii_lower,
    bind_once,
    lines,
    null_to_empty,
    strip_whitespace,
)
from swipesieve.storage.scratch import materialize

_BITS_PER_WORD = 64
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, keep_last: bool = True
) -> DataFrame:
    """Build per-document bitmaps marking which lines to keep.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars``
    code points that appears in at least ``min_documents`` documents is kept only in the one with the largest
    id, or the smallest if ``keep_last`` is false. All occurrences within that document are kept.

    Returns ``doc_id`` and ``bitmap`` for documents with at least one dropped line. Bit ``n % 64`` of
    ``bitmap[n div 64]`` is set if line ``n`` is kept; words with all bits set are omitted.

    Null or empty text counts as one empty line, and long texts and lines are never truncated. Rows with a null
    id are ignored, and duplicate ids are resolved by ``deduplicate_by_id``. Empty input gives empty output.
    Other columns are never read, so they cannot cause name conflicts.
    """
    exploded = _select_texts(docs).select(
        "doc_id", F.posexplode_outer(lines(F.col("text"))).alias("position", "line")
    )
    digest = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    occurrences = materialize(
        exploded.withColumn("line", strip_whitespace(F.col("line")))
        .filter(F.length("line") >= min_chars)
        .select(digest.alias("hash"), "doc_id", "position")
    )
    dropped = _with_owners(occurrences, keep_last).filter(
        (F.col("holders") >= min_documents) & (F.col("doc_id") != F.col("owner"))
    )
    masks = dropped.groupBy(
        "doc_id", F.expr(f"CAST(position DIV {_BITS_PER_WORD} AS INT)").alias("word")
    ).agg(F.expr(f"~bit_or(shiftleft(1L, position % {_BITS_PER_WORD}))").alias("bits"))
    bitmap = F.map_from_entries(F.sort_array(F.collect_list(F.struct("word", "bits"))))
    return materialize(masks.groupBy("doc_id").agg(bitmap.alias("bitmap")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines and return ``doc_id``, the original ``n_lines``, ``n_dropped`` and ``text``.

    The output text is empty if every line is dropped or the input text is null.
    """
    joined = _select_texts(docs).join(broadcast_if_small(bitmaps), "doc_id", "left")
    with_lines = joined.select("doc_id", "bitmap", lines(F.col("text")).alias("lines"))
    kept_lines = _kept_lines(F.col("lines"), F.col("bitmap"))
    return with_lines.select(
        "doc_id", F.size("lines").alias("n_lines"), kept_lines.alias("kept")
    ).select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        (F.col("n_lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        F.concat_ws("\n", "kept").alias("text"),
    )


def remove_duplicate_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Deduplicate documents by id and filter the lines of ``text`` by ``bitmaps``, preserving all columns.

    Text with no dropped lines, including null text, is unchanged.
    """
    deduped = deduplicate_by_id(docs)
    lookup = broadcast_if_small(bitmaps)
    kept_lines = bind_once(
        lines(deduped["text"]),
        lambda doc_lines: _kept_lines(doc_lines, lookup["bitmap"]),
    )
    text = (
        F.when(lookup["bitmap"].isNull(), deduped["text"])
        .otherwise(F.concat_ws("\n", kept_lines))
        .alias("text")
    )
    joined = deduped.join(lookup, deduped["doc_id"] == lookup["doc_id"], "left")
    return joined.select(
        [text if name == "text" else deduped[quote(name)] for name in docs.columns]
    )


def _kept_lines(doc_lines: Column, bitmap: Column) -> Column:
    """Filter lines by the bitmap, first converting it to a dense array because Spark map lookups are linear scans."""

    def filter_lines(masks: Column) -> Column:
        return F.filter(
            doc_lines,
            lambda _, i: F.bit_get(
                masks[F.floor(i / _BITS_PER_WORD)], i % _BITS_PER_WORD
            )
            == 1,
        )

    word_indices = F.sequence(
        F.lit(0), F.floor(F.size(doc_lines) / _BITS_PER_WORD).cast("int")
    )
    masks = F.transform(
        word_indices, lambda i: F.coalesce(bitmap[i], F.lit(_KEEP_ALL_MASK))
    )
    return F.when(bitmap.isNull(), doc_lines).otherwise(bind_once(masks, filter_lines))


def _select_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", null_to_empty("text")
    )


def _with_owners(occurrences: DataFrame, keep_last: bool) -> DataFrame:
    """Add the id of the document that keeps each line (``owner``) and the line's document frequency (``holders``).

    Hot hashes are salted by document so that they can span several range partitions. Their totals come from
    a separate partial aggregation, with one row for each of the few hashes that ``salt_bucket_count`` flags.
    """
    num_buckets = salt_bucket_count(occurrences, "hash")
    doc_order = F.desc("doc_id") if keep_last else F.asc("doc_id")
    window = Window.partitionBy("hash", "stripe").orderBy(doc_order)
    ranked = (
        occurrences.withColumn("stripe", F.pmod(F.xxhash64("doc_id"), num_buckets))
        .repartitionByRange("hash", "stripe")
        .sortWithinPartitions("hash", "stripe", doc_order, "position")
        .select(
            "*",
            F.first("doc_id").over(window).alias("first"),
            F.dense_rank().over(window).alias("nth_holder"),
        )
        .withColumn(
            "in_stripe", F.max("nth_holder").over(Window.partitionBy("hash", "stripe"))
        )
    )
    hot_key_totals = (
        occurrences.filter(num_buckets > 1)
        .groupBy("hash")
        .agg(
            (F.max if keep_last else F.min)("doc_id").alias("first_of_all"),
            F.countDistinct("doc_id").alias("in_all"),
        )
    )
    return ranked.join(F.broadcast(hot_key_totals), "hash", "left").select(
        "doc_id",
        "position",
        F.coalesce("first_of_all", "first").alias("owner"),
        F.coalesce("in_all", "in_stripe").alias("holders"),
    )
