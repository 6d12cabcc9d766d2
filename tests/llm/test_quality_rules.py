"""Tests for text metrics and cutoffs with a bounded false rejection rate. Low-quality documents are synthetic."""

import math
import random
from collections import Counter
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from swipesieve.llm import jobs
from swipesieve.llm.quality_rules import evaluate_quality, measure
from swipesieve.llm.risk_control import binomial_tolerance_rank, select_cutoffs
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    LABEL_COLUMNS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, read_pandas

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics_brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "a ", "b\t", "\n", "😀#\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    text_at_repeat_threshold = " ".join(
        [
            generate_text("twice", 9),
            generate_text("once", 42),
            generate_text("twice", 9),
        ]
    )
    metrics_df = measure(documents(spark, [*texts, text_at_repeat_threshold]))
    expected = [
        compute_base_metrics_brute_force(*row)
        for row in enumerate([*texts, text_at_repeat_threshold])
    ]
    assert_same_rows(metrics_df.select(*BASE_COLUMNS), expected)
    assert expected[-1][-2:] == (18, False)
    assert not any(
        operator in get_physical_plan(metrics_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize("n", [0, 1, 28, 29, 300, 9000])
def test_tolerance_rank_matches_exact_binomial_tail(spark, n):
    tail, expected_rank = Fraction(0), 0
    while (
        tail := tail
        + Fraction(math.comb(n, expected_rank) * 9 ** (n - expected_rank), 10**n)
    ) <= Fraction(1, 20):
        expected_rank += 1
    assert (
        spark.range(n, n + 1)
        .select(binomial_tolerance_rank(F.col("id"), 0.1, 0.05))
        .first()[0]
        == expected_rank
    )


def test_tolerance_rank_matches_normal_approximation_for_billions_of_labels(spark):
    n = 30 * 10**9
    rank = (
        spark.range(n, n + 1)
        .select(binomial_tolerance_rank(F.col("id"), 0.1, 0.05))
        .first()[0]
    )
    assert rank == pytest.approx(
        NormalDist(0.1 * n, math.sqrt(0.09 * n)).inv_cdf(0.05), abs=2
    )


def test_risk_bound_holds_in_all_strata_with_zero_false_rejection_cost(spark):
    holdout_df = spark.range(160_000).selectExpr(
        "id % 100 AS stratum",
        "id < 80000 AS good",
        "pow(rand(1), IF(good, 1, 0.2)) AS x",
        "pow(rand(2000), IF(good, 1, 0.2)) AS y",
    )
    cutoffs = select_cutoffs(
        holdout_df, ["x", "y"], risk=0.1, false_rejection_cost=0
    ).toPandas()
    # Both signals are uniformly distributed for good documents, so the true risk is known.
    risks = 1 - cutoffs.groupby("stratum").cutoff.prod()
    assert len(risks) == 100 and risks.max() <= 0.1 and risks.mean() > 0.04
    single_stratum_cutoffs = select_cutoffs(
        holdout_df.where("stratum = 0"), ["x", "y"], risk=0.1, false_rejection_cost=0
    ).toPandas()
    assert 1 - single_stratum_cutoffs.cutoff.prod() > risks[0]


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_selects_cutoffs_per_stratum_only_with_enough_labels(spark, request, route):
    request.getfixturevalue(route)
    doc_specs = [
        (None, "", 1, 150),
        (None, "#", 0, 30),
        ("code", "#", 1, 150),
        ("code", "####", 0, 30),
    ]
    doc_specs += [("rare", "", 1, 10), ("rare", "####", 0, 10)]
    rows = [
        (lang, suffix, quality)
        for lang, suffix, quality, count in doc_specs
        for _ in range(count)
    ]
    docs = [
        (doc_id, generate_text(doc_id).replace(" ", f"{suffix} "), lang, "web")
        for doc_id, (lang, suffix, _) in enumerate(rows)
    ]
    labels_df = create_local_df(
        spark,
        [(doc_id, quality) for doc_id, (_, _, quality) in enumerate(rows)],
        LABEL_COLUMNS,
    )
    report = evaluate_quality(create_local_df(spark, docs, DOCUMENT_COLUMNS), labels_df)
    expected = [
        (doc_id, quality == 1 or lang == "rare")
        for doc_id, (lang, _, quality) in enumerate(rows)
    ]
    assert_same_rows(report.verdicts.select("doc_id", "kept"), expected)
    assert_same_rows(
        report.cutoffs.select("stratum", "rule"),
        [(None, "symbol_share"), ("code", "symbol_share")],
    )


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark):
    labels_df = create_local_df(
        spark, [(None, 1), (5, None), (6, 7), (7, 1), (7, 0), (99, 1)], LABEL_COLUMNS
    )
    verdicts_df = evaluate_quality(make_edge_case_documents(spark), labels_df).verdicts
    expected = [
        compute_base_metrics_brute_force(*row[:2]) for row in make_edge_case_rows()
    ]
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert (
        evaluate_quality(documents(spark, []), labels_df.limit(0)).verdicts.collect()
        == []
    )


def test_quality_job_drops_low_quality_and_keeps_good_documents(spark, large_tables):
    verdicts_pdf = jobs.quality_rule_verdicts(spark, large_tables).toPandas()
    texts = read_pandas(large_tables, "documents")[["doc_id", "text"]].itertuples(
        index=False
    )
    assert_same_rows(
        verdicts_pdf[list(BASE_COLUMNS)].itertuples(index=False),
        [compute_base_metrics_brute_force(*row) for row in texts],
    )
    retention_rates = (
        verdicts_pdf[~verdicts_pdf.base_failed]
        .merge(read_pandas(large_tables, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
