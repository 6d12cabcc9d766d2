"""Tests for compression-based quality scoring. The low-quality text is synthetic."""

import zlib

import pytest

from swipesieve.errors import TableExistsError
from swipesieve.llm import jobs
from swipesieve.llm.compression_classifier import CompressionClassifier
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    LABEL_COLUMNS,
    column,
    documents,
    junk,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, read_pandas, roc_auc


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(
        spark,
        [
            generate_text(doc_id) if doc_id % 3 else junk(doc_id)
            for doc_id in range(300)
        ],
    )
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], LABEL_COLUMNS
    )
    return CompressionClassifier.fit(docs_df, labels_df, max_examples=200)


def test_holdout_scores_are_accurate_and_calibrated(spark, large_tables):
    scores_pdf = jobs.quality_scores(spark, large_tables).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(
        read_pandas(large_tables, "documents").doc_id
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas(large_tables, "labels")
    )
    assert (
        roc_auc(holdout_pdf.quality, holdout_pdf.gap) > 0.97
        and roc_auc(holdout_pdf.quality, holdout_pdf.score) > 0.98
    )
    assert (holdout_pdf.predicted == holdout_pdf.quality).mean() > 0.97
    errors = holdout_pdf.score - holdout_pdf.quality
    assert abs(errors.mean()) < 0.02 and (errors**2).mean() < 0.02


def test_scores_are_independent_of_holdout_labels_language_and_source(
    spark, medium_tables, tmp_path
):
    labels_pdf = read_pandas(medium_tables, "labels")
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels_pdf.loc[is_held_out, "quality"] = 1 - labels_pdf.quality
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    read_pandas(medium_tables, "documents").assign(lang="xx", source="yy").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(
        jobs.quality_scores(spark, str(tmp_path)),
        jobs.quality_scores(spark, medium_tables).collect(),
    )


def test_scoring_uses_full_text_without_shuffle(spark, classifier):
    scored_df = classifier.score(
        documents(
            spark,
            [
                generate_text("a", 20_000),
                f"{generate_text('a', 1000)} {junk('b', 19_000)}",
            ],
        )
    )
    clean_score, noisy_score = column(scored_df, "score")
    assert (
        clean_score > 0.7 > 0.3 > noisy_score
        and "Exchange" not in get_physical_plan(scored_df)
    )


def test_saved_classifier_round_trips_and_cannot_be_overwritten(
    spark, classifier, tmp_path
):
    classifier.save(spark, str(tmp_path))
    with pytest.raises(TableExistsError):
        CompressionClassifier(b"", b"", (0.0,) * 4).save(spark, str(tmp_path))
    assert CompressionClassifier.load(spark, str(tmp_path)) == classifier


def test_scores_all_edge_case_rows_and_identical_texts_equally(spark, classifier):
    rows = classifier.score(make_edge_case_documents(spark)).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[1] == scores[2] and scores[5] == scores[6]
    assert classifier.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_expected"),
    [
        ([], lambda score: score == 0.5),
        ([(None, 1), (5, None), (6, 3), (99, 0)], lambda score: score == 0.5),
        ([(doc_id, 1) for doc_id in range(1, 9)], lambda score: score > 0.5),
        (
            [(doc_id, quality) for doc_id in range(1, 9) for quality in (0, 1)],
            lambda score: score < 0.5,
        ),
    ],
)
def test_fit_handles_missing_single_class_and_conflicting_labels(
    spark, labels, is_expected
):
    docs_df = make_edge_case_documents(spark)
    model = CompressionClassifier.fit(
        docs_df, create_local_df(spark, labels, LABEL_COLUMNS)
    )
    assert all(map(is_expected, column(model.score(docs_df), "score")))
