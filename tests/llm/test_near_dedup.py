"""Tests for SuperMinHash and near-duplicate clustering against a brute-force reference."""

import random

import numpy as np
import pytest

from swipesieve.llm import jobs, near_dedup, superminhash
from swipesieve.llm.near_dedup import SimilarityConfig, find_near_copies
from swipesieve.llm.superminhash import (
    SIGNATURE_LENGTH,
    rows_per_band,
    compute_signatures,
)
from tests.llm.support import (
    documents,
    find_near_duplicates_brute_force,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_same_rows, read_pandas


def random_elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_single_element_signature_contains_each_rank_once():
    assert sorted(compute_signatures([random_elements(0, 1)])[0] >> 32) == list(
        range(SIGNATURE_LENGTH)
    )


@pytest.mark.parametrize("size", [2, 40, 3000])
def test_early_termination_does_not_change_signature(monkeypatch, size):
    elements = random_elements(size, size)
    expected_signature = compute_signatures(np.split(elements, size)).min(axis=0)
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 700)
    assert (
        compute_signatures([random_elements(1, 5), random_elements(1, 0), elements])[2]
        == expected_signature
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = [random_elements(seed, 60) for seed in range(600)]
    matches = compute_signatures(
        [union[:45] for union in unions]
    ) == compute_signatures([union[15:] for union in unions])
    estimates = matches.mean(axis=1)
    assert (
        abs(estimates.mean() - 0.5) < 0.005
        and estimates.var() < 0.7 * 0.25 / SIGNATURE_LENGTH
    )


def test_rows_per_band_is_maximized_within_false_negative_rate():
    assert (
        rows_per_band(0.85, 1e-5),
        rows_per_band(0.8, 1e-5),
        rows_per_band(1.0, 1e-5),
    ) == (7, 6, SIGNATURE_LENGTH)


def test_near_dedup_job_matches_brute_force(spark, medium_tables):
    texts = dict(
        read_pandas(medium_tables, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    assert_same_rows(
        jobs.near_copies(spark, medium_tables),
        find_near_duplicates_brute_force(texts, 85),
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 89),
        numbered_words(200, 304),
        numbered_words(200, 288),
    ]
    texts += ["One two", "one\nTWO", "one two three", "Ä", "ä"]
    result_df = find_near_copies(documents(spark, texts), SimilarityConfig(85))
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]),
    )


def test_small_blocks_preserve_matches_for_hot_buckets_isolated_pairs_and_chains(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 8)
    texts = [
        *[generate_text("copied")] * 150,
        *(
            apply_random_edits(generate_text("crowd", 200), seed, 1 + seed % 5)
            for seed in range(200)
        ),
        *(
            f"{generate_text('passage', 100)} {generate_text(seed // 2, 20)} {seed}"
            for seed in range(60)
        ),
        *(
            f"{generate_text('passage', 100)} {generate_text(-seed, 40)}"
            for seed in range(1, 40)
        ),
        *(numbered_words(start, start + 104) for start in range(0, 400, 10)),
    ]
    random.Random(0).shuffle(texts)
    expected = find_near_duplicates_brute_force(dict(enumerate(texts)), 80)
    assert_same_rows(find_near_copies(documents(spark, texts)), expected)


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        find_near_copies(make_edge_case_documents(spark)),
        find_near_duplicates_brute_force(make_edge_case_texts(), 80),
    )
    assert find_near_copies(documents(spark, [])).collect() == []
