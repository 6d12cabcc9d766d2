"""Per-stage and end-to-end tests for the corpus pipeline. Low-quality documents and duplicates are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from swipesieve.operators.reshape import create_local_df
from swipesieve.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    LABEL_COLUMNS,
    column,
    junk,
    make_edge_case_documents,
    make_edge_case_rows,
    make_edge_case_texts,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 150) if doc_id < 200 else junk(doc_id, 150)
        for doc_id in range(300)
    }
    texts |= {
        300: texts[0].replace(" ", "\n"),
        301: texts[1] + " and more",
        302: texts[200],
    }
    rows = [
        (doc_id, text, "en", "big" if doc_id % 4 else "small")
        for doc_id, text in texts.items()
    ]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id < 200)) for doc_id in range(0, 300, 2)],
        LABEL_COLUMNS,
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    results = [create_local_df(spark, rows, DOCUMENT_COLUMNS)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    _, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = results
    assert all(set(result_df.collect()) <= set(rows) for result_df in results[:-1])
    assert sorted(column(filtered_df, "doc_id")) == [*range(200), 300, 301]
    assert sorted(column(exact_deduped_df, "doc_id")) == [*range(200), 301]
    assert sorted(column(near_deduped_df, "doc_id")) == [*range(200)]
    assert Counter(column(mixed_df, "source")) == pytest.approx(
        {"big": 67, "small": 133}, abs=1
    )
    assert Counter(column(packed_df.filter("piece = 0"), "doc_id")) == Counter(
        column(mixed_df, "doc_id")
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", set()),
        ("exact_dedup", {2, 6}),
        ("near_dedup", {6}),
        ("source_mixing", {1, 2, 3}),
    ],
)
def test_standalone_stage_handles_edge_cases_and_preserves_schema(
    spark, tmp_path, name, dropped
):
    create_local_df(spark, [], LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = make_edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    output_rows = result_df.collect()
    input_rows = docs_df.collect()
    assert result_df.dtypes == docs_df.dtypes and all(
        row in input_rows for row in output_rows
    )
    assert {
        row.doc_id for row in output_rows
    } == make_edge_case_texts().keys() - dropped


def test_standalone_packing_stage_packs_all_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), str(tmp_path)
    )
    assert Counter(column(packed_df.filter("piece = 0"), "doc_id")) == Counter(
        row[0] for row in make_edge_case_rows()
    )


@pytest.mark.parametrize(
    ("condition", "packed_ids"), [("true", {4, 5, 7, 8, -(2**63)}), ("false", set())]
)
def test_full_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, condition, packed_ids
):
    make_edge_case_documents(spark).filter(condition).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [], LABEL_COLUMNS).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df, resumed_df = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        for _ in range(2)
    )
    assert (
        set(column(packed_df, "doc_id")) == packed_ids
        and resumed_df.inputFiles() == packed_df.inputFiles()
    )
