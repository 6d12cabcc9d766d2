"""Storing a crawl as WARC files with a capture index, and reading records back by byte range."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.errors import TableExistsError
from swipesieve.llm.capture_index import CaptureIndex, target_uri
from swipesieve.llm.files import (
    ContentAddressedFile,
    open_for_random_access,
    open_for_streaming,
)
from swipesieve.llm.joins import broadcast_if_small, deduplicate_by_id, salted_join
from swipesieve.llm.tasks import Rows, map_partitions
from swipesieve.llm.text import null_to_empty
from swipesieve.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    CorruptRecordError,
    Record,
    decode,
    encode,
    encode_warcinfo,
    list_captures,
)
from swipesieve.session import shuffle_partitions
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize, temporary_results

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 250_000

# Records in the same byte range of this size within a WARC file are read by one task, in offset order.
_STRETCH_BYTES = 1 << 20
_CAPTURES = "url string, page_id bigint, archive string, offset bigint, length bigint"


@dataclass(frozen=True)
class WebArchive:
    """A folder with a ``CaptureIndex`` in ``index`` and WARC files in ``archives``, unless ``adopt`` indexed them in place."""

    folder: Folder

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> WebArchive:
        return cls(Folder(spark, path))

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> WebArchive:
        """Write one record per page, with its UTF-8 ``html`` as the payload, to a folder accessible to all executors.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is stored as the
        response and the rest as revisits. Each task writes its own files; the index is committed last and
        lists only files from successful tasks. Raises ``TableExistsError`` if a completed archive already exists.

        Null html becomes an empty payload, and payloads are never truncated. A null or empty URL is stored as
        ``about:blank``. Rows with a null id are dropped, and the rest are deduplicated by id (see
        ``deduplicate_by_id``). Empty input produces an empty archive. Other columns are never read.
        """
        archive = cls._unfinished(pages.sparkSession, path)
        location = (archive.folder / "archives").make().path
        limits = (ARCHIVE_BYTES, ARCHIVE_RECORDS)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with temporary_results(pages.sparkSession):
            records = _build_records(pages, min_revisit_bytes)
            captures = map_partitions(
                records,
                lambda rows: _write_archives(rows, location, date, *limits),
                _CAPTURES,
            )
            CaptureIndex.build(materialize(captures), archive.index.folder)
        return archive

    @classmethod
    def adopt(cls, spark: SparkSession, crawl: str, path: str) -> WebArchive:
        """Recursively index the ``.warc.gz`` files under ``crawl``, from any crawler, without moving or modifying them.

        Each file is streamed by one task. HTTP responses and revisits are indexed and other records are
        skipped. Third-party captures get a hash of their record id as ``page_id``. A corrupt file fails
        the job with its path in the error. If there are no files, the archive is empty.
        """
        archive = cls._unfinished(spark, path)
        files = spark.read.load(
            crawl, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
        )
        with temporary_results(spark):
            captures = map_partitions(
                files.select("path"), _list_archive_captures, _CAPTURES
            )
            CaptureIndex.build(materialize(captures), archive.index.folder)
        return archive

    @classmethod
    def _unfinished(cls, spark: SparkSession, path: str) -> WebArchive:
        archive = cls.open(spark, path)
        if archive.index.exists():
            raise TableExistsError(f"{archive.folder.path} already holds a web archive")
        return archive

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.folder / "index")

    def read(self, index_entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries, with the columns of ``Record``. A corrupt record fails the job."""
        location = (self.folder / "archives").path

        def read_partition(rows: Rows) -> Rows:
            for name, file_entries in itertools.groupby(rows, itemgetter(0)):
                # External files indexed by ``adopt`` are referenced by their full path.
                with open_for_random_access(
                    name if "/" in name else f"{location}/{name}"
                ) as file:
                    for _, offset, length in file_entries:
                        yield decode(file.read_at(length, offset))

        partitioned_df = index_entries.select(
            "archive", "offset", "length"
        ).repartition(
            shuffle_partitions(self.folder.spark),
            "archive",
            F.floor(F.col("offset") / _STRETCH_BYTES),
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("archive", "offset"),
            read_partition,
            RECORD_SCHEMA,
        )

    def read_pages(self, index_entries: DataFrame) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for the given index entries, replacing invalid UTF-8 bytes.

        A revisit resolves to the html of its original response, or null if it references no response in the archive.
        """
        records = materialize(self.read(index_entries))
        revisits = records.filter(F.col("record_type") == REVISIT).drop("payload")
        lookup_keys = revisits.select(
            F.col("refers_to_url").alias("url"), F.col("refers_to").alias("page_id")
        )
        original_entries = self.index.find_pages(lookup_keys).dropDuplicates(
            ["page_id"]
        )
        originals = self.read(original_entries).select(
            F.col("page_id").alias("refers_to"), "payload"
        )
        resolved_revisits = salted_join(
            revisits, originals, "refers_to", "left", spread_by="page_id"
        )
        pages = records.filter(F.col("record_type") == RESPONSE).unionByName(
            resolved_revisits
        )
        return pages.select(
            "page_id",
            "url",
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
        )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the ``Record`` columns for each page. Duplicate payloads are detected by digest only."""
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        target_uri(F.col("url")).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_digest": F.sha2("payload", 256),
        }
    )
    digests = materialize(
        payloads.filter(F.col("payload_bytes") >= min_revisit_bytes).select(
            "page_id", "url", "payload_digest"
        )
    )
    responses = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("refers_to_url"),
        F.count("*").alias("n"),
    )
    duplicates = salted_join(
        digests.drop("url"),
        responses.filter("n > 1"),
        "payload_digest",
        spread_by="page_id",
    )
    revisits = materialize(
        duplicates.filter("page_id <> refers_to").select(
            "page_id", "refers_to", "refers_to_url"
        )
    )
    is_response = F.isnull("refers_to")
    return (
        payloads.join(broadcast_if_small(revisits), "page_id", "left")
        .withColumn("record_type", F.when(is_response, RESPONSE).otherwise(REVISIT))
        .withColumn("payload", F.when(is_response, F.col("payload")))
        .select(*Record._fields)
    )


def _write_archives(
    rows: Rows, location: str, date: str, max_bytes: int, max_records: int
) -> Rows:
    records = map(Record._make, rows)
    for first_record in records:
        captures = []
        with ContentAddressedFile(location, ".warc.gz") as file:
            file.append(encode_warcinfo(date, first_record.page_id))
            for record in itertools.chain([first_record], records):
                captures.append(
                    (record.url, record.page_id, file.append(encode(record, date)))
                )
                if file.size >= max_bytes or len(captures) >= max_records:
                    break
        yield from (
            (url, page_id, file.name, *byte_range)
            for url, page_id, byte_range in captures
        )


def _list_archive_captures(paths: Rows) -> Rows:
    for (path,) in paths:
        with open_for_streaming(path) as file:
            try:
                yield from (
                    (url, page_id, path, *byte_range)
                    for url, page_id, *byte_range in list_captures(file)
                )
            except CorruptRecordError as error:
                raise CorruptRecordError(f"{path}: {error}") from error
