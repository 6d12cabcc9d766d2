"""Tests for the cuckoo filter, the digest index and exact deduplication."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from swipesieve.llm import digest_index, exact_dedup
from swipesieve.llm.cuckoo import CuckooFilter
from swipesieve.llm.digest_index import DigestIndex
from swipesieve.llm.exact_dedup import Corpus, index_kept_documents, find_exact_copies
from tests.llm.support import (
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
)
from tests.support import assert_same_rows


def find_duplicates_brute_force(texts):
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        yield doc_id, min(group), len(group), doc_id == min(group), hashlib.sha256(
            text.encode()
        ).hexdigest()


def random_keys(seed, count):
    rng = random.Random(seed)
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def entries(spark, start, stop):
    return spark.range(start, stop).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("key")
    )


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_keys(1, 14_000)
    cuckoo_filter = CuckooFilter(CuckooFilter.of(keys).to_bytes())
    assert all(key in cuckoo_filter for key in keys)
    assert sum(key in cuckoo_filter for key in random_keys(2, 100_000)) < 40
    for key in keys[::2]:
        cuckoo_filter.remove(key)
    assert (
        all(key in cuckoo_filter for key in keys[1::2])
        and sum(key in cuckoo_filter for key in keys[::2]) < 5
    )
    with pytest.raises(KeyError):
        CuckooFilter.of([]).remove(1)


def test_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter.of([], room_for=3000)
    num_inserted = next(
        count
        for count, key in enumerate(random_keys(3, 10_000))
        if not cuckoo_filter.add(key)
    )
    assert 0.9 < num_inserted / cuckoo_filter.capacity <= 1


def test_index_resizes_from_stored_keys_and_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(digest_index, "KEYS_PER_SHARD", 500)
    index, sizes = DigestIndex.empty(spark), []
    for stop in (20, 1500, 3000):
        index = index.insert(entries(spark, 0, stop))
        sizes.append((index.shards, sum(map(len, column(index.filters, "filter")))))
        assert (
            index.entries.count()
            == index.screen(entries(spark, 0, stop)).count()
            == stop
        )
    assert sizes[0][0] == sizes[1][0] < sizes[2][0] and sizes[0][1] < sizes[1][1]
    index.delete(entries(spark, 1000, 9000)).save(str(tmp_path / "index"))
    loaded_index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert loaded_index.screen(entries(spark, 0, 1000)).count() == 1000
    assert loaded_index.screen(entries(spark, 1000, 3000)).count() < 3


def test_key_stays_indexed_until_last_document_is_deleted(spark):
    same_key_df = spark.range(2).selectExpr("id AS doc_id", "77L AS key")
    index = (
        DigestIndex.empty(spark)
        .insert(same_key_df)
        .delete(same_key_df.filter("doc_id = 0"))
    )
    assert column(index.screen(same_key_df.limit(1)), "key") == [77]
    assert column(index.delete(same_key_df).screen(same_key_df.limit(1)), "key") == []


def test_new_batch_is_deduplicated_against_indexed_documents(spark):
    first_batch_df = documents(spark, {10: "a b", 11: "a\tb", 12: "c", 13: "d"})
    second_batch_df = documents(spark, {1: "a  b", 2: "c", 13: "d"})
    index = index_kept_documents(
        DigestIndex.empty(spark), find_exact_copies(first_batch_df)
    ).delete(first_batch_df.filter("doc_id = 12"))
    result_df = find_exact_copies(second_batch_df, Corpus(index, first_batch_df)).drop(
        "text_sha256"
    )
    assert_same_rows(result_df, [(1, 10, 2, False), (2, 2, 1, True), (13, 13, 1, True)])


def test_hash_collisions_and_hot_key_do_not_merge_distinct_texts(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(
        exact_dedup, "filter_key", lambda: F.xxhash64(F.substring("text_sha256", 1, 1))
    )
    variants = ["a b", "a\r\n\x0b\x0cb", " a b", "\ta  b", "a b ", "A b", "a\xa0b"]
    texts = dict(
        enumerate(
            [*variants, *(["hot"] * 100), *(f"text {i % 150}" for i in range(200))]
        )
    )
    assert_same_rows(
        find_exact_copies(documents(spark, texts)), find_duplicates_brute_force(texts)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_same_rows(
        find_exact_copies(make_edge_case_documents(spark)),
        find_duplicates_brute_force(make_edge_case_texts()),
    )
    assert find_exact_copies(documents(spark, [])).collect() == []
