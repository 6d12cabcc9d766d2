"""A distributed set of live digests, with one cuckoo filter per shard backed by the stored keys.

Screening reads only the filters, which take two to five bytes per digest. The stored keys map documents
to digests and are used to rebuild filters that overflow. The index is immutable: every update returns
a new one, so failed tasks are safe to retry.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.llm.cuckoo import CuckooFilter
from swipesieve.llm.joins import broadcast_if_small, salted_join
from swipesieve.llm.tasks import Rows, chunk_by_bytes, map_partitions
from swipesieve.operators.reshape import create_local_df
from swipesieve.session import shuffle_partitions
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

KEYS_PER_SHARD = 1_000_000

_ENTRIES = "doc_id bigint, key bigint"
_FILTERS = "shard int, filter binary"
_COMBINED_AT_ONCE_BYTES = 64 << 20

ShardFunction = Callable[[int, CuckooFilter, Iterator[tuple[int, int]]], Rows]


@dataclass(frozen=True)
class DigestIndex:
    """``entries`` holds each live document's ``doc_id`` and 64-bit ``key``; ``filters`` holds each shard's filter."""

    entries: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession) -> DigestIndex:
        return cls(
            create_local_df(spark, [], _ENTRIES),
            create_local_df(spark, [], _FILTERS),
            shuffle_partitions(spark),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by ``save``."""
        folder = Folder(spark, path)
        entries = spark.read.schema(_ENTRIES).parquet((folder / "entries").path)
        filters = spark.read.schema(_FILTERS).parquet((folder / "filters").path)
        return cls(entries, filters, int(folder.read_text("shards")))

    def save(self, path: str) -> None:
        """Write the index to a folder that does not already contain one. A partial write cannot be loaded."""
        folder = Folder(self.entries.sparkSession, path)
        self.entries.write.parquet((folder / "entries").path)
        self.filters.write.parquet((folder / "filters").path)
        folder.publish_text("shards", str(self.shards))

    def with_room_for(self, keys: int) -> DigestIndex:
        """Return this index if it has capacity for ``keys`` more keys, or else a copy rebuilt with more shards."""
        required_shards = math.ceil((self.entries.count() + keys) / KEYS_PER_SHARD)
        if required_shards <= self.shards:
            return self
        resharded = DigestIndex(
            self.entries, self.filters.limit(0), max(required_shards, 2 * self.shards)
        )
        return DigestIndex(
            self.entries,
            materialize(resharded._per_shard(self.entries, _rebuild_shard, _FILTERS)),
            resharded.shards,
        )

    def screen(self, batch: DataFrame) -> DataFrame:
        """Return duplicate candidates: each distinct ``key`` that may already be indexed or repeat within ``batch``.

        All other keys are guaranteed to be new and unique. The index is not modified.
        """
        return self._per_shard(batch, _probe_shard, "key bigint")

    def insert(self, entries: DataFrame) -> DigestIndex:
        """Return a new index with ``entries`` added. Shards that overflow are rebuilt from the stored keys."""
        new_entries = materialize(
            entries.select("doc_id", "key").subtract(self.entries)
        )
        resized = self.with_room_for(new_entries.count())
        all_entries = materialize(self.entries.unionByName(new_entries))
        new_keys = (
            new_entries.select("key")
            .distinct()
            .join(self.entries.select("key").distinct(), "key", "left_anti")
        )
        filters = materialize(
            resized._per_shard(new_keys, _insert_into_shard, _FILTERS)
        )
        overflowed = filters.filter(F.isnull("filter")).select("shard")
        if not overflowed.isEmpty():
            keys = all_entries.withColumn("shard", resized._shard()).join(
                broadcast_if_small(overflowed), "shard"
            )
            rebuilt = DigestIndex(
                all_entries, filters.limit(0), resized.shards
            )._per_shard(keys, _rebuild_shard, _FILTERS)
            filters = materialize(
                filters.filter(F.isnotnull("filter")).unionByName(rebuilt)
            )
        return DigestIndex(all_entries, filters, resized.shards)

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Return a new index without these ``doc_id``s, so their texts count as new again. Unknown ids are ignored."""
        ids = docs.select("doc_id").distinct()
        remaining = materialize(self.entries.join(ids, "doc_id", "left_anti"))
        affected_keys = materialize(
            self.entries.join(ids, "doc_id", "left_semi").select("key").distinct()
        )
        orphaned_keys = affected_keys.subtract(
            salted_join(remaining, affected_keys, "key", "left_semi")
            .select("key")
            .distinct()
        )
        return DigestIndex(
            remaining,
            materialize(self._per_shard(orphaned_keys, _remove_from_shard, _FILTERS)),
            self.shards,
        )

    def _shard(self) -> Column:
        return F.pmod(F.hash("key"), F.lit(self.shards))

    def _per_shard(
        self, df: DataFrame, shard_fn: ShardFunction, schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's filter and keys. Keys are pre-aggregated to avoid skew in the shuffle."""

        def process_partition(rows: Rows) -> Rows:
            for shard, shard_rows in itertools.groupby(rows, itemgetter(0)):
                _, filter_bytes, *first_key_count = next(shard_rows)
                keys = itertools.chain(
                    [] if filter_bytes else [first_key_count],
                    map(itemgetter(2, 3), shard_rows),
                )
                yield from shard_fn(
                    shard,
                    CuckooFilter(filter_bytes) if filter_bytes else CuckooFilter.of([]),
                    keys,
                )

        key_counts = map_partitions(
            df.select("key"), _count_keys, "key bigint, copies bigint"
        )
        partitioned = (
            self.filters.unionByName(
                key_counts.withColumn("shard", self._shard()), allowMissingColumns=True
            )
            .repartitionById(shuffle_partitions(df.sparkSession), "shard")
            .sortWithinPartitions("shard", F.isnull("filter"))
        )
        return map_partitions(partitioned, process_partition, schema)


def _count_keys(rows: Rows) -> Rows:
    for chunk in chunk_by_bytes(rows, _COMBINED_AT_ONCE_BYTES):
        yield from Counter(key for (key,) in chunk).items()


def _probe_shard(
    shard: int, live: CuckooFilter, keys: Iterator[tuple[int, int]]
) -> Rows:
    batch_filter = CuckooFilter.of([])
    batch_keys = []
    candidates = set()
    for key, count in keys:
        if count > 1 or key in live or key in batch_filter:
            candidates.add(key)
            continue
        batch_keys.append(key)
        if not batch_filter.add(key):
            batch_filter = CuckooFilter.of(
                batch_keys, room_for=2 * batch_filter.capacity
            )
    yield from zip(candidates)


def _insert_into_shard(
    shard: int, live: CuckooFilter, keys: Iterator[tuple[int, int]]
) -> Rows:
    yield shard, live.to_bytes() if all(live.add(key) for key, _ in keys) else None


def _remove_from_shard(
    shard: int, live: CuckooFilter, keys: Iterator[tuple[int, int]]
) -> Rows:
    for key, _ in keys:
        live.remove(key)
    yield shard, live.to_bytes()


def _rebuild_shard(
    shard: int, _: CuckooFilter, keys: Iterator[tuple[int, int]]
) -> Rows:
    unique_keys = sorted({key for key, _ in keys})
    yield shard, CuckooFilter.of(
        unique_keys, room_for=len(unique_keys) * 5 // 4
    ).to_bytes()
