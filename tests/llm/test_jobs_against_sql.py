"""Check that corpus jobs expressible in SQL match their reference queries."""

import pytest

from swipesieve.llm import jobs, jobs_sql
from tests.llm.support import assert_matches_corpus_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES),
        (jobs.deduplicated_lines, jobs_sql.DEDUPLICATED_LINES),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
        (jobs.license_summary, jobs_sql.BASE_LICENSE_PHRASES),
        (jobs.url_verdicts, jobs_sql.MATCHING_URL_RULES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, medium_tables, job, statement):
    assert_matches_corpus_sql(job(spark, medium_tables), medium_tables, statement)
