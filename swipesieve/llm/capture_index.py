"""A two-level index that maps URLs to the locations of their records in web archives.

Entries are sorted by reversed-host key and page id, then split into compressed blocks. Each index file ends
with a sparse directory that lists the first entry of every block. A lookup binary-searches the files and
then that directory, fetches one block with a range read, and binary-searches the block.
"""

from __future__ import annotations

import functools
import gzip
import itertools
import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.llm import urls
from swipesieve.llm.files import ContentAddressedFile, open_for_random_access
from swipesieve.llm.tasks import Rows, chunk_by_bytes, map_partitions
from swipesieve.llm.text import bind_once
from swipesieve.session import shuffle_partitions
from swipesieve.storage.folders import Folder

BLOCK_BYTES = 256 << 10
ENTRIES_PER_FILE = 10_000_000

_ENTRY = "key string, page_id bigint, archive string, offset bigint, length bigint"
_FILES = "files.json"
_LAST_CHARACTER = chr(0x10FFFF)
_UNSAFE = r"\x00-\x20\x7F<>"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``. Lookups return ``key``, ``page_id``, ``archive``, ``offset`` and ``length``."""

    folder: Folder

    @classmethod
    def build(cls, captures: DataFrame, folder: Folder) -> CaptureIndex:
        """Build an index from materialized rows of ``url``, ``page_id``, ``archive``, ``offset`` and ``length``.

        The range partitioning includes the page id, so a hot host or URL is spread across many files. Only
        one row per file is collected to the driver, to write the manifest that marks the index as complete.
        """
        index_dir = folder.make().path
        block_bytes = BLOCK_BYTES

        def write_partition(entries: Rows) -> Rows:
            blocks = chunk_by_bytes(entries, block_bytes)
            if first_block := next(blocks, None):
                with ContentAddressedFile(index_dir, ".index") as file:
                    blocks = itertools.chain([first_block], blocks)
                    directory = [
                        (*block[0][:2], *file.append(_pack(block))) for block in blocks
                    ]
                    directory_range = file.append(_pack(directory))
                yield *first_block[0][:2], file.name, *directory_range

        num_files = max(
            shuffle_partitions(folder.spark),
            math.ceil(captures.count() / ENTRIES_PER_FILE),
        )
        entries = captures.select(
            _index_key().alias("key"), "page_id", "archive", "offset", "length"
        )
        ordered = entries.repartitionByRange(
            num_files, "key", "page_id"
        ).sortWithinPartitions("key", "page_id")
        folder.publish_text(
            _FILES,
            json.dumps(
                sorted(map_partitions(ordered, write_partition, _ENTRY).collect())
            ),
        )
        return cls(folder)

    def exists(self) -> bool:
        """Return whether the index has been fully built."""
        return (self.folder / _FILES).exists()

    def find_pages(self, pages: DataFrame) -> DataFrame:
        """Return the captures that match the given ``url`` and ``page_id`` pairs."""
        queries = pages.filter(F.isnotnull("page_id"))
        return self._scan(
            queries.select(
                _index_key().alias("low"), _index_key().alias("high"), "page_id"
            )
        )

    def find_urls(self, queries: DataFrame) -> DataFrame:
        """Return all captures of each ``url``, ignoring the scheme, fragment and host case."""
        return self._scan(
            queries.select(
                _index_key().alias("low"),
                _index_key().alias("high"),
                F.lit(None).alias("page_id"),
            )
        )

    def find_domains(self, queries: DataFrame) -> DataFrame:
        """Return all captures for each ``domain`` and its subdomains by scanning two key ranges."""
        host_key = F.substring_index(
            urls.reversed_host_key(F.concat(F.lit("://"), "domain")), ")", 1
        )
        prefixes = queries.filter(F.isnotnull("domain")).select(
            F.explode(
                F.array(F.concat(host_key, F.lit(")")), F.concat(host_key, F.lit(",")))
            ).alias("low")
        )
        ranges = prefixes.withColumns(
            {"high": F.concat("low", F.lit(_LAST_CHARACTER)), "page_id": F.lit(None)}
        )
        return self._scan(ranges).distinct()

    def _scan(self, ranges: DataFrame) -> DataFrame:
        """Return the entries with keys from ``low`` to ``high``. One task per file scans the ranges that overlap it."""
        spark = self.folder.spark
        index_dir = self.folder.path
        manifest = json.loads(self.folder.read_text(_FILES))
        broadcast_manifest = spark.sparkContext.broadcast(manifest)

        def route_to_files(rows: Rows) -> Rows:
            for key_range in rows:
                for file_index in _overlapping_parts(
                    broadcast_manifest.value, *_search_bounds(*key_range)
                ):
                    yield file_index, *key_range

        def search_files(rows: Rows) -> Rows:
            for file_index, file_ranges in itertools.groupby(rows, itemgetter(0)):
                _, _, filename, *directory_range = broadcast_manifest.value[file_index]
                with open_for_random_access(f"{index_dir}/{filename}") as file:
                    # The ranges are sorted, so each block is read only once.
                    read_block = functools.lru_cache(maxsize=2)(
                        functools.partial(_read_index_block, file)
                    )
                    directory = read_block(*directory_range)
                    for _, *key_range in file_ranges:
                        low, high = _search_bounds(*key_range)
                        for block_index in _overlapping_parts(directory, low, high):
                            entries = read_block(*directory[block_index][2:])
                            yield from entries[
                                bisect_left(entries, low) : bisect_left(entries, high)
                            ]

        unique_ranges = ranges.withColumn(
            "page_id", F.col("page_id").cast("bigint")
        ).distinct()
        routed = map_partitions(
            unique_ranges,
            route_to_files,
            "file int, low string, high string, page_id bigint",
        )
        partitioned = routed.repartitionById(
            max(1, len(manifest)), "file"
        ).sortWithinPartitions("file", "low", "page_id")
        return map_partitions(partitioned, search_files, _ENTRY)


def target_uri(url: Column) -> Column:
    """Return a non-empty URI for a record header, percent-encoding spaces, control characters and angle brackets."""

    def escape(part: Column) -> Column:
        return F.when(
            part.rlike(f"[{_UNSAFE}]"), F.format_string("%%%02X", F.ascii(part))
        ).otherwise(part)

    escaped = F.concat_ws(
        "",
        F.transform(
            F.regexp_extract_all(url, F.lit(f"[{_UNSAFE}]|[^{_UNSAFE}]+"), 0), escape
        ),
    )
    return (
        F.when(url.rlike(f"[{_UNSAFE}]"), escaped)
        .when(F.length(url) > 0, url)
        .otherwise("about:blank")
    )


def _index_key() -> Column:
    return bind_once(target_uri(F.col("url")), urls.reversed_host_key)


def _search_bounds(low: str, high: str, page_id: int | None) -> tuple[list, list]:
    """Return bounds that sort just before the first matching entry and just after the last."""
    return (
        ([low], [high, math.inf])
        if page_id is None
        else ([low, page_id], [high, page_id + 1])
    )


def _overlapping_parts(start_keys: Sequence[list], low: list, high: list) -> range:
    """Return the indices of the files or blocks that may overlap the bounds, given their first keys and page ids."""
    return range(
        max(0, bisect_left(start_keys, low) - 1), bisect_left(start_keys, high)
    )


def _pack(entries: Sequence[tuple]) -> bytes:
    return gzip.compress(
        json.dumps(entries, separators=(",", ":")).encode(), 6, mtime=0
    )


def _read_index_block(file: pa.NativeFile, offset: int, length: int) -> list[list]:
    return json.loads(gzip.decompress(file.read_at(length, offset)))
