"""Check that results stay correct when tasks fail after producing output and are retried. The pages are synthetic."""

import gzip

import pytest
from pyspark import TaskContext

from swipesieve.llm import jobs
from swipesieve.llm.exact_dedup import find_exact_copies
from swipesieve.llm.near_dedup import find_near_copies
from swipesieve.llm.packing import tokenize_and_split, pack_pieces
from swipesieve.llm.web_archive import WebArchive
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    PAGE_COLUMNS,
    documents,
    find_near_duplicates_brute_force,
    generate_text,
)
from tests.support import assert_same_rows

TEXTS = [
    generate_text(0),
    generate_text(1),
    generate_text(0),
    generate_text(1) + " and more",
    generate_text(2),
]


@pytest.fixture
def lost_first_attempts(spark, monkeypatch, tmp_path):
    """Fail the first attempt of every ``mapInArrow`` task after it has written its files and emitted its rows."""
    dataframe_cls = type(spark.range(0))
    failure_marker = tmp_path / "a-task-was-lost"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def run_and_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise ConnectionError("the task was lost")

        return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_failure)
    yield
    assert failure_marker.exists()


def test_exact_dedup_does_not_self_match_after_task_retry(spark, lost_first_attempts):
    result_df = find_exact_copies(documents(spark, TEXTS)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(result_df, [(0, 0, 2), (1, 1, 1), (2, 0, 2), (3, 3, 1), (4, 4, 1)])


def test_near_dedup_preserves_all_edges_after_task_retry(spark, lost_first_attempts):
    assert_same_rows(
        find_near_copies(documents(spark, TEXTS)),
        find_near_duplicates_brute_force(dict(enumerate(TEXTS)), 80),
    )


def test_packing_is_deterministic_after_task_retry(spark, request):
    def pack_documents():
        return pack_pieces(
            tokenize_and_split(documents(spark, TEXTS), jobs.tokenizer_file(), 2, 64),
            64,
        )

    expected = pack_documents().collect()
    request.getfixturevalue("lost_first_attempts")
    assert_same_rows(pack_documents(), expected)


def test_archive_stores_each_page_exactly_once_after_task_retry(
    spark, tmp_path, lost_first_attempts
):
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(TEXTS)
    ]
    archive = WebArchive.write(
        create_local_df(spark, rows, PAGE_COLUMNS), str(tmp_path / "crawl")
    )
    domain_df = spark.sql("SELECT 'example.org' AS domain")
    assert_same_rows(archive.read_pages(archive.index.find_domains(domain_df)), rows)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert warc_bytes.count(b"WARC-Target-URI: ") == len(rows)
