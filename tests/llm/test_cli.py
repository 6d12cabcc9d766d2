"""Tests for the corpus job CLI."""

import pytest

from swipesieve.llm import cli
from swipesieve.storage.scratch import get_checkpoint_folder
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows


def test_job_applies_options_and_cleans_up_intermediate_results(spark, tmp_path):
    def list_intermediate_results():
        return [
            name
            for name in get_checkpoint_folder(spark).names()
            if name.startswith(("rows", "scratch"))
        ]

    texts = [
        generate_text("shared", 100),
        f"{generate_text('shared', 100)} {generate_text('more', 50)}",
        generate_text("other"),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    before = list_intermediate_results()
    cli.main(
        [
            "near_copies",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--percent",
            "60",
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "component_id"),
        enumerate([0, 0, 2]),
    )
    assert list_intermediate_results() == before


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {job.__name__ for job in cli.JOBS} <= set(capsys.readouterr().out.split())
