"""Tests for type casting of CSV exports. All records, including the malformed ones, are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.csv_project import CsvProject
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.sources import typed_csv
from swipesieve.storage.tables import AppendTable
from tests.support import assert_same_rows


def test_each_record_is_cast_once_for_bronze_and_quarantine(
    spark, workspace, tmp_path, monkeypatch
):
    (tmp_path / "export.csv").write_text("ref,sum,bad\n1,2.5,0\n2,NaN,1\n,3,0\n4\n")
    row_count = spark.sparkContext.accumulator(0)
    original_typed = typed_csv.typed
    count_udf = F.udf(lambda: row_count.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        typed_csv, "typed", lambda *args: original_typed(*args).filter(count_udf())
    )
    project = CsvProject(workspace, ModelLifecycle(workspace, "shops"), "ref", "bad")
    project.load(str(tmp_path / "export.csv"), "history")
    assert row_count.value == 4
    assert_same_rows(
        AppendTable.open(workspace, "bronze").read().select("ref"), [(1,), (2,)]
    )
    assert AppendTable.open(workspace, "csv_quarantine").read().count() == 2


def test_double_cast_accepts_only_well_formed_numbers_nan_and_infinity(spark, tmp_path):
    valid_values = [
        "1",
        "-1.",
        "+.5",
        "1.5e-3",
        "2E7",
        "NaN",
        "nan",
        "inf",
        "-INFINITY",
        "+Inf",
    ]
    invalid_values = [
        ".",
        "1e",
        "1d",
        " 1",
        "1.2.3",
        "-nan",
        "infinit",
        "0x10",
        "--1",
        "١",
    ]
    lines = [
        "ref,sum",
        *(
            f"{index},{value}"
            for index, value in enumerate([*valid_values, *invalid_values])
        ),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")
    raw_df = typed_csv.read_raw_csv(spark, str(tmp_path / "export.csv"))
    records = typed_csv.typed(
        raw_df, StructType.fromDDL("ref bigint, sum double"), "ref"
    ).collect()
    assert sorted(
        row.ref for row in records if row[typed_csv.REJECTED] is None
    ) == list(range(len(valid_values)))
