"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

No step enumerates all pairs in a bucket or discards a candidate that could match:

1. Documents with identical shingle sets are collapsed to one representative.
2. Boilerplate shared by many documents creates oversized buckets. A document is pruned from those buckets
   if it has too many unique shingles to reach the similarity threshold with any other member.
3. Each document is verified in a small *tile* (a batch of candidates) together with the *pivot* it shares
   the most buckets with. If a pivot needs multiple tiles, the step repeats with one member per resulting
   component. This connects most clusters, regardless of size, in linear work.
4. Buckets that still span multiple components are resolved exactly. Their members are split into bounded
   blocks, and a pair of blocks forms a tile only if it contains candidates that are not yet connected.
"""

import itertools
import math
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from swipesieve.llm.components import connected_components
from swipesieve.llm.joins import (
    broadcast_if_small,
    skew_aware_join,
    deduplicate_by_id,
    salted_join,
    filter_by_ids,
)
from swipesieve.llm.set_verification import find_spanning_edges
from swipesieve.llm.superminhash import (
    band_keys,
    rows_per_band,
    shingle_set,
    compute_signatures,
)
from swipesieve.llm.tasks import Rows, chunk_by_bytes, map_partitions
from swipesieve.llm.text import null_to_empty
from swipesieve.operators.reshape import create_local_df
from swipesieve.session import shuffle_partitions
from swipesieve.storage.scratch import materialize, temporary_results

CROWDED_BUCKET = 32
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 2048
PIVOT_TILES_PER_BLOCK = 32

_SIGNED_AT_ONCE_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose ``shingle_words``-word shingle sets have at least ``percent`` Jaccard similarity.

    LSH bands are sized so that the false negative rate for a pair at the threshold is at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5


def find_near_copies(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of verified near-duplicate pairs.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    cluster) and ``kept`` (whether it has that id). Text is split on ASCII whitespace and only A to Z are
    lowercased; a text shorter than a shingle yields one shingle. Shingles are compared by 64-bit hash.

    Null, empty or blank texts have no shingles and never match. Long texts are not truncated. The
    threshold is inclusive. Rows with a null id are ignored, and rows that share an id are deduplicated
    (see ``deduplicate_by_id``). Empty input returns an empty result. Other columns are never read.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", null_to_empty("text").cast("binary")
    )
    sketches = materialize(_compute_sketches(texts, config))
    duplicates = materialize(_find_identical_shingle_sets(sketches))
    originals = sketches.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    with temporary_results(docs.sparkSession) as outer_scope:
        labels = materialize(
            _assign_components(originals, texts, config).toDF(
                "original", "component_id"
            ),
            outer_scope,
        )

    all_docs = sketches.select("doc_id", "n_shingles").join(
        broadcast_if_small(duplicates), "doc_id", "left"
    )
    labelled = skew_aware_join(
        all_docs.withColumn("original", F.coalesce("original", "doc_id")),
        labels,
        "original",
    )
    component = F.coalesce("component_id", "original")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_rows = rows_per_band(config.percent / 100, config.miss_rate)

    def sketch_partition(rows: Rows) -> Rows:
        for chunk in chunk_by_bytes(rows, _SIGNED_AT_ONCE_BYTES):
            sets = [shingle_set(text, config.shingle_words) for _, text in chunk]
            for (doc_id, _), shingles, keys in zip(
                chunk, sets, band_keys(compute_signatures(sets), band_rows), strict=True
            ):
                yield doc_id, len(shingles), xxh3_128_digest(shingles), (
                    keys if len(shingles) else keys[:0]
                )

    return map_partitions(
        texts,
        sketch_partition,
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>",
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to its ``original``, the smallest id with the same shingle set."""
    digests = sketches.filter(F.col("n_shingles") > 0).select("doc_id", "set_digest")
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("size")
    )
    members = salted_join(digests, groups.filter("size > 1"), "set_digest")
    return members.filter("doc_id <> original").select("doc_id", "original")


def _assign_components(
    originals: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    weight = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    ).alias("weight")
    initial_label = F.col("doc_id").alias("component_id")
    memberships = _unresolved_bucket_members(
        originals.select(
            "doc_id", initial_label, weight, F.explode("buckets").alias("bucket")
        )
    )
    texts = materialize(filter_by_ids(texts, memberships))
    memberships = _prune_low_overlap_documents(memberships, texts, config)

    labels, previous_count = (
        create_local_df(texts.sparkSession, [], "doc_id bigint, component_id bigint"),
        math.inf,
    )

    def merge_components(seats: DataFrame) -> DataFrame:
        # Materialize first; otherwise every task would need two Python workers at once.
        return connected_components(
            materialize(_verify_candidates(seats, texts, config)).union(labels)
        )

    while not memberships.isEmpty():
        candidates = _select_pivot_candidates(memberships)
        candidate_count, max_tiles = candidates.agg(
            F.count("*"), F.max("blocks")
        ).first()
        if 2 * candidate_count > previous_count:
            break
        labels, previous_count = (
            merge_components(_assign_pivot_tiles(candidates)),
            candidate_count,
        )
        relabelled = memberships.drop("component_id").join(
            broadcast_if_small(labels), "doc_id", "left"
        )
        memberships = _unresolved_bucket_members(
            relabelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )
        if max_tiles == 1:
            break
    return (
        labels
        if memberships.isEmpty()
        else merge_components(_assign_block_pair_tiles(_assign_blocks(memberships)))
    )


def _unresolved_bucket_members(memberships: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's ``size`` and ``pivot`` (smallest component id)."""
    members = memberships.select("bucket", "doc_id", "component_id", "weight")
    buckets = members.groupBy("bucket").agg(
        F.min("component_id").alias("pivot"),
        F.max("component_id").alias("last"),
        F.count("*").alias("size"),
    )
    return materialize(
        skew_aware_join(
            members,
            materialize(buckets.filter("pivot < last").drop("last")),
            "bucket",
            "inner",
        )
    )


def _prune_low_overlap_documents(
    memberships: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune documents from oversized buckets if they share too few shingles with all other members combined."""
    is_oversized = F.col("size") > CROWDED_BUCKET
    if memberships.filter(is_oversized).isEmpty():
        return memberships

    def shingle_partition(rows: Rows) -> Rows:
        for doc_id, text in rows:
            yield doc_id, shingle_set(text, config.shingle_words).view(np.int64)

    candidate_texts = filter_by_ids(texts, memberships.filter(is_oversized))
    shingle_sets = map_partitions(
        candidate_texts, shingle_partition, "doc_id bigint, shingles array<bigint>"
    )
    pruned_ids = (
        shingle_sets.withColumn("n_shingles", F.size("shingles"))
        .select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
            F.count("*").alias("holders"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("own"))
        .filter(
            100 * F.col("own")
            > (100 - config.percent) * F.col("n_shingles").cast("bigint")
        )
        .select("doc_id")
    )
    retained = memberships.filter(is_oversized).join(
        broadcast_if_small(materialize(pruned_ids)), "doc_id", "left_anti"
    )
    return _unresolved_bucket_members(
        memberships.filter(~is_oversized).unionByName(retained)
    )


def _select_pivot_candidates(memberships: DataFrame) -> DataFrame:
    """Per component, select the member and external ``pivot`` sharing the most buckets; add the pivot's ``blocks``."""
    shared = (
        memberships.filter("component_id <> pivot")
        .groupBy("component_id", "doc_id", "weight", "pivot")
        .count()
    )
    best_pair = F.min_by(
        F.struct("doc_id", "weight", "pivot"),
        F.struct(-F.col("count"), "pivot", "doc_id"),
    )
    candidates = materialize(
        shared.groupBy("component_id")
        .agg(best_pair.alias("its"))
        .select("component_id", "its.*")
    )
    tile_counts = candidates.groupBy("pivot").agg(
        F.ceil(PIVOT_TILES_PER_BLOCK * F.sum("weight")).alias("blocks")
    )
    return materialize(salted_join(candidates, tile_counts, "pivot"))


def _assign_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Split each pivot's candidates into tiles, replicating the pivot to each. Every pair in a tile is a candidate."""
    assignments = candidates.withColumn("tile", _block("pivot")).selectExpr(
        "tile", "stack(2, doc_id, component_id, pivot, pivot) AS (doc_id, component_id)"
    )
    return assignments.distinct().withColumn("buckets", F.array("tile"))


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    """Assign each member to a ``part`` and to a ``block`` within that part.

    A family is a set of components connected by unresolved buckets. A component that outweighs the rest of
    its family, or exceeds one block, gets its own part so that its blocks are never compared with each other.
    Its blocks are sized to match the rest of the family, which is replicated to each of them. The remaining
    components of a family share one part.
    """
    edges = memberships.select(
        F.col("component_id").alias("doc_id"), F.col("pivot").alias("other_id")
    )
    families = connected_components(edges).toDF("component_id", "family")
    components = (
        memberships.select("doc_id", "component_id", "weight")
        .distinct()
        .groupBy("component_id")
        .agg(F.sum("weight").alias("weight"))
        .join(broadcast_if_small(families), "component_id", "left")
    )
    components = materialize(
        components.withColumn("family", F.coalesce("family", "component_id"))
    )
    family_weights = components.groupBy("family").agg(
        F.sum("weight").alias("family_weight")
    )
    block_weight = F.least(
        F.greatest(
            F.col("family_weight") - F.col("weight"), F.lit(1 / PIVOT_TILES_PER_BLOCK)
        ),
        F.lit(1),
    )
    is_large = F.col("weight") > block_weight
    components = materialize(
        salted_join(
            components, family_weights, "family", spread_by="component_id"
        ).select(
            "component_id",
            F.when(is_large, F.col("weight") / block_weight)
            .otherwise(F.col("weight"))
            .alias("weight"),
            F.xxhash64(
                is_large,
                F.when(is_large, F.col("component_id")).otherwise(F.col("family")),
            ).alias("part"),
        )
    )
    block_counts = components.groupBy("part").agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    component_parts = salted_join(
        components, block_counts, "part", spread_by="component_id"
    )
    members = skew_aware_join(
        memberships,
        materialize(component_parts.drop("weight")),
        "component_id",
        "inner",
    )
    return materialize(
        members.select(
            "bucket", "doc_id", "component_id", "part", _block("part").alias("block")
        )
    )


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to one tile per block that may contain a same-bucket candidate from another component."""
    bucket_parts = members.groupBy("bucket", F.col("part").alias("other_part")).agg(
        F.min("component_id").alias("first"),
        F.max("component_id").alias("last"),
        F.collect_set("block").alias("others"),
    )
    candidates = salted_join(members, bucket_parts, "bucket").filter(
        "first <> component_id OR last <> component_id"
    )
    per_document = candidates.groupBy("doc_id", "component_id", "block").agg(
        F.collect_set("bucket").alias("buckets"),
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"),
    )
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    return per_document.withColumn("other", F.explode("others")).select(
        tile, "doc_id", "component_id", "buckets"
    )


def _block(group_col: str) -> Column:
    return F.xxhash64(
        group_col, F.pmod(F.xxhash64("doc_id", group_col), F.col("blocks"))
    )


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Partition texts by the tile assignments in ``seats`` and return a spanning forest of each tile's matches."""

    def verify_partition(rows: Rows) -> Rows:
        for _, tile_rows in itertools.groupby(rows, itemgetter(0)):
            _, doc_ids, components, buckets, tile_texts = zip(*tile_rows, strict=True)
            sets = [shingle_set(text, config.shingle_words) for text in tile_texts]
            for src, dst in find_spanning_edges(
                sets, buckets, components, config.percent
            ):
                yield components[src], components[dst]

    tiles = (
        seats.join(texts, "doc_id")
        .select("tile", "doc_id", "component_id", "buckets", "text")
        .repartition(shuffle_partitions(texts.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return map_partitions(tiles, verify_partition, "doc_id bigint, other_id bigint")
