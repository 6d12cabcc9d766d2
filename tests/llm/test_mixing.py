"""Tests for apportionment and source mixing against iterative reference implementations."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from swipesieve.llm import jobs, mixing
from swipesieve.llm.apportionment import allocate_sainte_lague
from swipesieve.llm.mixing import apply_mix_plan, named_weights, plan_mix
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    column,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, read_pandas


def allocate_seats_sequentially(votes, seats):
    quotas = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        quotas[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * quotas[party] + 1),
            )
        ] += 1
    return quotas


def compute_targets_by_redistribution(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(plan_df, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_targets_by_redistribution(sizes)
    plan_rows = plan_df.collect()
    sampled_words = Counter()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    for row in plan_rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max(1, 0.01 * target)
        for source, target in targets.items()
    )


@pytest.fixture
def skewed(monkeypatch):
    """Return multi-shard rows with a dominant source, sources too small for their share, and an empty source."""
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SHARD", 100)
    counts = {
        "hot": 400,
        "Z": 90,
        "a": 3,
        "\N{FULLWIDTH TILDE}": 40,
        "😀": 60,
        None: 25,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 170), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, "en", "empty")]


@pytest.mark.parametrize("within", [[], ["house"]])
def test_quotas_match_reference_when_group_spans_many_tasks(
    spark, tiny_hot_keys, as_if_huge, within
):
    rng = random.Random(3)
    votes = [rng.choice([0, 1, 3, 15, rng.randrange(200)]) for _ in range(300)]
    rows = [(7, party, party_votes, 1000) for party, party_votes in enumerate(votes)]
    quotas_df = allocate_sainte_lague(
        create_local_df(
            spark, rows, "house int, party int, votes bigint, seats bigint"
        ),
        within,
        "party",
    )
    assert_same_rows(
        quotas_df.select("party", "quota"),
        enumerate(allocate_seats_sequentially(votes, 1000)),
    )


def test_quotas_match_sequential_allocation(spark):
    rng, rows, expected = random.Random(8), [], []
    for house in range(150):
        votes = [
            rng.choice([0, 1, 3, 5, 15, rng.randrange(2000)])
            for _ in range(rng.randint(1, 12))
        ]
        seats = rng.choice([0, 1, 2, 7, 300])
        for party, quota in enumerate(allocate_seats_sequentially(votes, seats)):
            rows.append((house, party, votes[party], seats))
            expected.append((*rows[-1], quota))
    votes_df = create_local_df(
        spark, rows, "house int, party int, votes bigint, seats bigint"
    )
    assert_same_rows(allocate_sainte_lague(votes_df, ["house"], "party"), expected)


def test_source_mix_job_meets_targets(spark, medium_tables):
    rows = list(
        read_pandas(medium_tables, "documents")[
            ["doc_id", "text", "source"]
        ].itertuples(index=False)
    )
    assert_meets_targets(jobs.source_mix(spark, medium_tables), rows)


def test_redistributes_excess_from_capped_sources_and_splits_few_documents(
    spark, skewed, as_if_huge
):
    plan_df = plan_mix(
        create_local_df(spark, skewed, DOCUMENT_COLUMNS), jobs.SOURCE_WEIGHTS
    )
    assert_meets_targets(
        plan_df, [(doc_id, text, source) for doc_id, text, _, source in skewed]
    )
    rows = plan_df.collect()
    assert all(
        0 <= start < start + count <= row.size
        for row in rows
        for start, count in row.spans
    )
    assert (
        max(
            Counter(
                (row.source, row.shard)
                for row in rows
                if row.size and row.taken % row.size
            ).values()
        )
        <= 2
    )


def test_source_with_short_documents_reaches_cap_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SHARD", 4)
    rows = [
        (
            doc_id,
            *(
                ("word", "thin")
                if doc_id % 4 == 0
                else (generate_text(doc_id, 9), "bulk")
            ),
        )
        for doc_id in range(8000)
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    assert_meets_targets(plan_mix(docs_df, jobs.SOURCE_WEIGHTS), rows)


def test_meets_targets_when_source_count_exceeds_single_task_limit(
    spark, tiny_hot_keys
):
    rng = random.Random(5)
    sources = [None, "", *(f"site-{i}" for i in range(400))]
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.choice([0, 2, 30, 200])),
            rng.choice(sources),
        )
        for doc_id in range(1200)
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    assert_meets_targets(plan_mix(docs_df, jobs.SOURCE_WEIGHTS), rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, skewed):
    docs_df = create_local_df(spark, skewed, DOCUMENT_COLUMNS)
    weights = named_weights({"hot": 3, None: 1})
    baseline = plan_mix(docs_df, weights, share=0.2).collect()
    assert {row.source for row in baseline if row.taken} == {"hot", None}
    assert_same_rows(plan_mix(docs_df.repartition(7), weights, share=0.2), baseline)
    assert sorted(plan_mix(docs_df, weights, share=0.2, seed=1).collect()) != sorted(
        baseline
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    plan_df = plan_mix(docs_df, jobs.SOURCE_WEIGHTS)
    sources = dict(docs_df.select("doc_id", "source").collect())
    assert_meets_targets(
        plan_df,
        [
            (doc_id, text, sources[doc_id])
            for doc_id, text in make_edge_case_texts().items()
        ],
    )
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(column(mixed_df, "doc_id")) == {
        4: 1,
        **dict.fromkeys([5, 6, 7, 8, -(2**63)], 3),
    }
    assert (
        apply_mix_plan(empty_df, plan_mix(empty_df, jobs.SOURCE_WEIGHTS)).collect()
        == []
    )
