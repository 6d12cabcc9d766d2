"""Tests for the shared join helpers and connected components."""

import random

import pytest

from swipesieve.llm import components, joins
from swipesieve.llm.components import connected_components
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_texts,
    find_connected_components,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark, request, route):
    request.getfixturevalue(route)
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = joins.deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        row.doc_id: row.text or "" for row in deduplicated_df.collect()
    } == make_edge_case_texts()
    assert deduplicated_df.count() == len(make_edge_case_texts())


def test_deduplicate_by_id_shuffles_and_materializes_only_duplicate_ids(spark):
    docs_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    deduplicated_df = joins.deduplicate_by_id(docs_df)
    assert_same_rows(
        deduplicated_df,
        [(0, "999"), *((doc_id, str(doc_id)) for doc_id in range(3000) if doc_id % 3)],
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    materialized_df = spark.read.schema(docs_df.schema).parquet(
        *deduplicated_df.inputFiles()
    )
    assert_same_rows(materialized_df.dropna(), [(0, "999")])


def test_salted_join_salts_only_hot_keys_and_matches_plain_join(spark):
    left_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id END AS key"
    )
    right_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    bucket_counts = dict(
        right_df.select("key", joins.salt_bucket_count(left_df, "key")).collect()
    )
    assert bucket_counts.pop(0) >= 3 and set(bucket_counts.values()) == {1}
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            joins.salted_join(left_df, right_df, "key", how),
            left_df.join(right_df, "key", how).collect(),
        )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.is_broadcastable(spark.range(10)) and joins.is_broadcastable(
        spark.range(0)
    )
    assert not joins.is_broadcastable(spark.range(1).selectExpr("repeat('x', 1000)"))


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_filters_and_repeats_rows_by_id_at_bitmap_word_boundaries(
    spark, request, route
):
    request.getfixturevalue(route)
    ids = [-(2**63), *range(-70, 135), 2**63 - 1]
    rows = [(doc_id, "a", "b") for doc_id in [*ids, None]]
    docs_df = create_local_df(spark, rows, "doc_id bigint, word string, bits string")
    repeat_counts = {doc_id: (i + 1) % 4 for i, doc_id in enumerate(ids)}
    counts_df = create_local_df(
        spark,
        [*repeat_counts.items(), (None, 1), (1000, 2)],
        "doc_id bigint, repeats int",
    )
    ids_df = counts_df.union(counts_df).filter("repeats > 0")
    assert_same_rows(
        joins.filter_by_ids(docs_df, ids_df),
        [row for row in rows if repeat_counts.get(row[0])],
    )
    assert_same_rows(
        joins.filter_by_ids(docs_df, ids_df, "left_anti"),
        [row for row in rows if not repeat_counts.get(row[0])],
    )
    assert_same_rows(
        joins.repeated(docs_df, counts_df),
        [row for row in rows for _ in range(repeat_counts.get(row[0], 0))],
    )


def test_filter_by_ids_avoids_shuffle_when_raw_ids_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200_000)
    docs_df = spark.range(100_000).selectExpr("id AS doc_id", "'text' AS text")
    excluded_ids_df = docs_df.select("doc_id").filter("doc_id % 3 = 0")
    filtered_df = joins.filter_by_ids(docs_df, excluded_ids_df, "left_anti")
    assert not joins.is_broadcastable(excluded_ids_df) and joins.is_broadcastable(
        spark.read.parquet(*filtered_df.inputFiles())
    )
    assert (
        "hashpartitioning" not in get_physical_plan(filtered_df)
        and filtered_df.count() == 66_666
    )


def test_connected_components_handles_chains_stars_and_cycles_across_tasks(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)),
    ]
    rng.shuffle(edges)
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "doc_id bigint, other_id bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
