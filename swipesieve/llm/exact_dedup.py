"""Exact deduplication backed by a cuckoo filter index.

Only digests are checked against the filters. A miss guarantees that the document is new and unique. Hits
are bucketed by digest and compared by text, so false positives and hash collisions never merge different texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.llm.digest_index import DigestIndex
from swipesieve.llm.joins import (
    skew_aware_join,
    deduplicate_by_id,
    salted_join,
    filter_by_ids,
)
from swipesieve.storage.scratch import materialize, temporary_results

# Single spaces are not matched, which avoids nearly all regex replacements.
_WHITE_SPACE_TO_REPLACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class Corpus:
    """Previously ingested documents: an ``index`` of the active ones and a table containing their texts."""

    index: DigestIndex
    docs: DataFrame


def find_exact_copies(docs: DataFrame, corpus: Corpus | None = None) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of
    the normalized text. The smallest id in each group is kept. Active documents in ``corpus`` take precedence
    over those in ``docs`` and count towards the group size; a resubmitted active document is kept again.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a null id
    are ignored, and duplicate ids are resolved by ``deduplicate_by_id``. Empty input gives empty output.
    Other columns are never read, so they cannot cause name conflicts.
    """
    texts = _select_texts(docs)
    digests = materialize(_normalize_and_hash(texts).select("doc_id", "text_sha256"))
    new_entries = digests.select("doc_id", filter_key().alias("key"))
    index = corpus.index if corpus else DigestIndex.empty(docs.sparkSession)
    with temporary_results(docs.sparkSession) as outer_scope:
        hits = materialize(index.with_room_for(digests.count()).screen(new_entries))
        candidates = _candidate_texts(hits, new_entries, texts, is_new=True)
        if corpus:
            candidates = _with_indexed_documents(candidates, hits, corpus)
        duplicate_groups = materialize(
            _verify_duplicate_groups(materialize(candidates)), outer_scope
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        digests.withColumn("key", filter_key())
        .join(duplicate_groups, ["doc_id", "key"], "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def index_kept_documents(index: DigestIndex, dedup_results: DataFrame) -> DigestIndex:
    """Return the index with the documents kept by ``find_exact_copies`` inserted, ready for the next batch."""
    return index.insert(
        dedup_results.filter("kept").select("doc_id", filter_key().alias("key"))
    )


def filter_key() -> Column:
    """Return the 64-bit index key derived from ``text_sha256``."""
    return F.xxhash64("text_sha256")


def _select_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select("doc_id", "text"))


def _normalize_and_hash(texts: DataFrame) -> DataFrame:
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), _WHITE_SPACE_TO_REPLACE, " "
    )
    return texts.withColumn("text", normalized).withColumn(
        "text_sha256", F.sha2("text", 256)
    )


def _candidate_texts(
    hits: DataFrame, entries: DataFrame, texts: DataFrame, is_new: bool
) -> DataFrame:
    candidates = _normalize_and_hash(
        filter_by_ids(texts, skew_aware_join(entries, hits, "key", "left_semi"))
    )
    return candidates.select(
        "doc_id", filter_key().alias("key"), "text", F.lit(is_new).alias("is_new")
    )


def _with_indexed_documents(
    candidates: DataFrame, hits: DataFrame, corpus: Corpus
) -> DataFrame:
    """Add the indexed documents that match ``hits``. Resubmitted candidates are marked as not new."""
    indexed = _candidate_texts(
        hits, corpus.index.entries, _select_texts(corpus.docs), is_new=False
    )
    return (
        candidates.unionByName(indexed)
        .groupBy("doc_id", "key", "text")
        .agg(F.min("is_new").alias("is_new"))
    )


def _verify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Group candidates by key and full text, and return each one's ``keep_id`` and ``group_size``."""
    members = candidates.select(
        "doc_id", "is_new", F.struct("key", "text").alias("content")
    )
    keep_id = F.min(F.struct("is_new", "doc_id"))["doc_id"]
    groups = members.groupBy("content").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, "content").select(
        "doc_id", "content.key", "keep_id", "group_size"
    )
