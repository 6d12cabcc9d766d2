"""Weighted source mixing by Sainte-Lague apportionment of fixed-size blocks of words.

Blocks are allocated to sources by target size, then to each source's shards by word count. Within a shard,
documents form a ring in seeded random order. The shard's quota is sampled as consecutive blocks from a
seeded starting block, wrapping around to upsample. Each source's shard count scales with its document
count, so large sources are split across shards and small ones stay in one.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from swipesieve.llm.joins import (
    broadcast_if_small,
    skew_aware_join,
    deduplicate_by_id,
    repeated,
)
from swipesieve.llm.text import words
from swipesieve.operators.timeline import add_row_numbers
from swipesieve.storage.scratch import materialize, temporary_results

BLOCK_WORDS = 256
MIN_BLOCKS_PER_SHARD = 500
DOCUMENTS_PER_SHARD = 10_000

_OF_SOURCE = ("place", "source_size", "target", "block", "seats")

# Maps a source's name and zero-based index (sorted by code point, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a weight function that looks up each source by name, falling back to ``default``."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def cyclic_weights(*weights: float) -> Weights:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The budget is ``share`` of the corpus word count, divided among the values of ``source`` by weight. Each source
    is capped at ``max_epochs`` times its size, and the shortfall is reallocated to the others. A block has
    ``BLOCK_WORDS`` words, or fewer if any source would otherwise get under ``MIN_BLOCKS_PER_SHARD`` per shard.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (including repeats),
    ``source``, ``shard`` (within the source) and the sampled word ``spans``, one per repeat. At most two
    documents per shard are partially sampled. The result depends only on the input rows and ``seed``; tied
    quotients go to the earlier source or shard.

    Null or blank text has size 0, and a null source is treated as its own source. A document longer than
    its source's target is partially sampled. Rows with a null id are ignored, and duplicate ids are resolved
    by ``deduplicate_by_id``. Empty input gives empty output. Other columns are never read.
    """
    size = F.size(words(F.coalesce("text", F.lit("")))).cast("bigint").alias("size")
    doc_sizes = materialize(
        deduplicate_by_id(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", size
        )
    )
    # Structs with null fields compare equal, so wrapping the source makes the join key null-safe.
    source_key = F.struct("source").alias("origin")
    with temporary_results(docs.sparkSession) as outer_scope:
        quotas = _source_quotas(doc_sizes, weights, share, max_epochs)
        sources = materialize(
            quotas.select(source_key, "shards", *_OF_SOURCE), outer_scope
        )
        sharded = skew_aware_join(
            doc_sizes.select("*", source_key), sources, "origin", "inner"
        ).withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards"))
        )
        shard_sizes = materialize(
            sharded.groupBy(*_OF_SOURCE, "shard").agg(F.sum("size").alias("ring"))
        )
        ranges = materialize(
            _selected_ranges(shard_sizes, max_epochs, seed), outer_scope
        )

    window = Window.partitionBy("place", "shard").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    with_offsets = sharded.withColumn("before", offset).join(
        broadcast_if_small(ranges), ["place", "shard"]
    )
    with_spans = with_offsets.withColumn("spans", _document_spans(max_epochs))
    num_sampled = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span["n_words"]
    )
    return with_spans.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        num_sampled.alias("taken"),
        "source",
        "shard",
        "spans",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each whole document by its rounded ``taken / size`` ratio in ``plan``, preserving all columns."""
    repeats = F.round(F.try_divide("taken", "size")).cast("int").alias("repeats")
    return repeated(deduplicate_by_id(docs), plan.select("doc_id", repeats))


def _source_quotas(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's index (``place``), ``shards``, ``target`` and quota (``seats``) of ``block``-word blocks."""
    sources = doc_sizes.groupBy(F.isnull("source").alias("is_unnamed"), "source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / DOCUMENTS_PER_SHARD).alias("shards"),
    )
    weighted = materialize(
        add_row_numbers(
            materialize(sources), ["is_unnamed", "source"], "place"
        ).withColumns(
            {
                "weight": weights(F.col("source"), F.col("place")),
                "cap": max_epochs * F.col("source_size"),
            }
        )
    )
    targets = allocate_capped_shares(
        weighted, share * (weighted.agg(F.sum("source_size")).first()[0] or 0), "place"
    )
    budget, min_shard_target = (
        targets.filter("target > 0")
        .agg(F.sum("target"), F.min(F.col("target") / F.col("shards")))
        .first()
    )
    block_size = max(
        1, min(int((min_shard_target or 0) / MIN_BLOCKS_PER_SHARD), BLOCK_WORDS)
    )
    allocation_cols = {
        "votes": F.col("target"),
        "block": F.lit(block_size),
        "seats": F.lit(round((budget or 0) / block_size)).cast("bigint"),
    }
    return allocate_sainte_lague(
        targets.withColumns(allocation_cols), [], "place"
    ).withColumn("seats", F.col("quota"))


def _selected_ranges(shard_sizes: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute the ``start`` and ``stop`` word offsets of the sampled blocks in each shard."""
    quotas = allocate_sainte_lague(
        shard_sizes.withColumn("votes", F.col("ring")), ["place"], "shard"
    )
    num_blocks = F.greatest(F.ceil(F.col("ring") / F.col("block")), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), num_blocks) * F.col(
        "block"
    )
    stop = start + F.least(F.col("quota") * F.col("block"), max_epochs * F.col("ring"))
    return quotas.select(
        "place", "shard", "ring", start.alias("start"), stop.alias("stop")
    )


def _document_spans(max_epochs: int) -> Column:
    """Return a document's overlap with the sampled range on each pass over its shard."""

    def build_span(epoch: int) -> Column:
        offset = F.col("before") + epoch * F.col("ring")
        first_word = F.greatest(F.col("start") - offset, F.lit(0))
        return F.struct(
            first_word.alias("first_word"),
            (F.least(F.col("stop") - offset, "size") - first_word).alias("n_words"),
        )

    return F.filter(
        F.array(*map(build_span, range(max_epochs + 1))),
        lambda span: span["n_words"] > 0,
    )
