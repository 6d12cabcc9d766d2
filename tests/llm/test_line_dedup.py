"""Tests for cross-document line deduplication against a brute-force reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from swipesieve.llm.line_dedup import (
    apply_bitmaps,
    remove_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_same_rows

SHARED_LINE = "exactly twenty chars"


def deduplicate_lines_brute_force(texts, select_owner=max, min_documents=3):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_documents
    }
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    ("route", "keep_last"),
    [("spark", True), ("as_if_huge", True), ("as_if_huge", False)],
)
def test_frequent_rare_and_short_lines_match_brute_force(
    spark, request, route, keep_last
):
    request.getfixturevalue(route)
    rng = random.Random(6)
    common_lines = [
        SHARED_LINE,
        f" \t{SHARED_LINE.upper()}\r",
        SHARED_LINE[1:],
        "",
        "😀" * 19,
        "É" * 20,
        "é" * 20,
    ]

    def generate_line():
        return rng.choice(
            [
                SHARED_LINE,
                rng.choice(common_lines),
                generate_text(rng.randrange(900), 6),
            ]
        )

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(rng.randrange(200)))
        for doc_id in range(-30, 30)
    }
    docs_df = documents(spark, texts)
    cleaned_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, keep_last=keep_last)
    )
    assert_same_rows(
        cleaned_df, deduplicate_lines_brute_force(texts, max if keep_last else min)
    )


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    texts = [
        "\n" * 127 + SHARED_LINE + "\n" * 500,
        SHARED_LINE,
        f"{SHARED_LINE}\n{SHARED_LINE}",
        "in one document only, thrice\n" * 3,
    ]
    assert_same_rows(
        build_keep_bitmaps(documents(spark, texts)), [(0, {1: 2**63 - 1}), (1, {0: -2})]
    )


def test_remove_duplicate_lines_preserves_other_columns_and_null_texts(spark):
    docs_df = make_edge_case_documents(spark).withColumn("bitmap", F.lit("their own"))
    cleaned_df = remove_duplicate_lines(
        docs_df, build_keep_bitmaps(docs_df, min_documents=2)
    )
    expected_texts = {
        doc_id: text
        for doc_id, _, _, text in deduplicate_lines_brute_force(
            make_edge_case_texts(), min_documents=2
        )
    }
    assert expected_texts[5] == "" and cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), (expected_texts | {1: None}).items()
    )
    assert {
        (row.source, row.bitmap) for row in cleaned_df.filter("doc_id = 5").collect()
    } == {("web", "their own")}


def test_removes_only_duplicate_lines_from_large_document(spark):
    texts = {
        1: "\n".join(
            SHARED_LINE if line_no % 50 == 0 else str(line_no)
            for line_no in range(200_000)
        ),
        2: SHARED_LINE,
        3: SHARED_LINE,
    }
    docs_df = documents(spark, texts)
    assert_same_rows(
        apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)),
        deduplicate_lines_brute_force(texts),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    cleaned_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_documents=2))
    assert_same_rows(
        cleaned_df,
        deduplicate_lines_brute_force(make_edge_case_texts(), min_documents=2),
    )
    assert apply_bitmaps(empty_df, build_keep_bitmaps(empty_df)).collect() == []
