"""Tests for license notice detection. The edits to the notices are synthetic."""

import random
import re

import pytest

from swipesieve.llm.license_scan import find_licenses, summarize_licenses
from swipesieve.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_same_rows

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_base_metrics_brute_force(doc_id, text):
    words = extract_words(text)
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def build_license_summary(docs_df):
    return summarize_licenses(docs_df, find_licenses(docs_df))


def test_finds_all_phrase_occurrences_and_ignores_partial_matches(spark, as_if_huge):
    rng = random.Random(4)
    parts = [
        "CC BY-NC",
        "cc",
        "by",
        "nc",
        "Under the MIT",
        "the mit license",
        "license",
        "Apache_License, Version 2.0",
    ]
    texts = [
        " ".join(rng.choices([*parts, "é", "ncé", "MİT"], k=rng.randrange(25)))
        for _ in range(200)
    ]
    expected = [compute_base_metrics_brute_force(*row) for row in enumerate(texts)]
    assert_same_rows(
        build_license_summary(documents(spark, texts)).select(*BASE_COLUMNS), expected
    )


def test_edited_notice_matches_as_single_span_across_nearby_diagonals(spark):
    notice = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any natural or legal person")
        .replace("merge, ", "")
    )
    fragment = " ".join(NOTICE_TEXT_BY_LABEL["mit"].split()[:22])
    repeated_notice = " ".join([NOTICE_TEXT_BY_LABEL["mit"]] * 2)
    texts = [
        f"{generate_text(1, 50)}\n{notice}\n{generate_text(2)}",
        fragment,
        repeated_notice,
    ]
    scrambled_notice = " ".join(
        reversed(re.findall(r"(?:\S+\s+){6}", NOTICE_TEXT_BY_LABEL["mit"]))
    )
    matches = sorted(
        find_licenses(documents(spark, [*texts, scrambled_notice])).collect()
    )
    num_words = len(extract_words(NOTICE_TEXT_BY_LABEL["mit"]))
    expected_spans = [
        (0, "mit", 50, 50 + num_words + 2),
        (2, "mit", 0, num_words),
        (2, "mit", num_words, 2 * num_words),
    ]
    assert [
        (row.doc_id, row.label, row.start_word, row.end_word) for row in matches
    ] == expected_spans
    assert (
        matches[0].passage == " ".join(extract_words(notice))
        and 0.9 < matches[0].similarity < matches[1].similarity == 1
    )


def test_each_notice_matches_only_its_own_label(spark):
    summary_df = build_license_summary(
        documents(
            spark,
            [
                f"{generate_text(label, 3000)} {text}"
                for label, text in NOTICE_TEXT_BY_LABEL.items()
            ],
        )
    )
    assert_same_rows(
        summary_df.select("doc_id", "labels", "score"),
        [(*pair, 1.0) for pair in enumerate(NOTICE_TEXT_BY_LABEL)],
    )


def test_summary_combines_base_and_additional_labels(spark):
    summary = build_license_summary(
        documents(spark, ["All rights reserved, except under the MIT license."])
    ).first()
    assert (summary.base_labels, summary.labels, summary.first_word) == (
        "mit",
        "all-rights-reserved,mit",
        4,
    )


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(documents(spark, []), [Template("short", "x", "public domain")])


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        (*compute_base_metrics_brute_force(*row), "", 0.0)
        for row in make_edge_case_texts().items()
    ]
    assert_same_rows(build_license_summary(make_edge_case_documents(spark)), expected)
    assert build_license_summary(documents(spark, [])).collect() == []
