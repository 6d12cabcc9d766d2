"""Tests for reading CSV exports, JSON lines and text files. All input lines, including corrupt ones, are synthetic."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from swipesieve.errors import SchemaMismatchError, TableNotFoundError
from swipesieve.operators.reshape import create_local_df
from swipesieve.sources import csv_exports, json_schema
from swipesieve.sources.json_folders import LandingFolder, max_records_per_file
from swipesieve.sources.json_lines import (
    KEYLESS,
    MALFORMED,
    RecordFormat,
    get_valid_records,
)
from swipesieve.sources.text_files import read_lines
from swipesieve.storage import folders
from swipesieve.storage.scratch import materialize
from swipesieve.streaming.ingest import (
    get_or_infer_format,
    get_or_create_landing_fields,
)
from tests.support import assert_same_rows, get_physical_plan

FIELDS = (
    StructType().add("Time", "double").add("Amount", "double").add("Class", "integer")
)
FORMAT = RecordFormat(FIELDS[1:].add("id", "long"), "id", {"Amount": "amount"})


def make_lines_df(spark, *lines):
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return create_local_df(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )


def test_valid_csv_lines_are_cast_to_schema_types(spark):
    lines_df = make_lines_df(
        spark, "Time,Amount,Class", '1e+05,"-2.50","1"', ',"",', "+007,0,-2147483648"
    )
    valid_df = csv_exports.good_lines(csv_exports.parse_lines(lines_df, FIELDS)).drop(
        "file_id"
    )
    assert_same_rows(
        valid_df,
        [(2, 100_000.0, -2.5, 1), (3, None, None, None), (4, 7.0, 0.0, -(2**31))],
    )


def test_invalid_csv_lines_report_first_error(spark):
    expected = [
        ("blank", None, ""),
        ("cell_count", None, "Time,Amount"),
        ("cell_count", None, '"1,5",2,0'),
        ("header", None, '"Time",Amount,Class'),
        ("bad_number", 1, " 1,NaN,0"),
        ("bad_number", 2, "1,NaN,x"),
        ("bad_number", 2, '1,"2,0'),
        ("bad_number", 3, "1,2,1.0"),
        ("bad_number", 3, "1,2,2147483648"),
    ]
    lines_df = make_lines_df(
        spark, "Time,Amount,Class", *(text for _, _, text in expected)
    )
    invalid_df = csv_exports.get_invalid_lines(
        csv_exports.parse_lines(lines_df, FIELDS)
    )
    assert_same_rows(invalid_df.select(*csv_exports.ERROR_COLUMNS), expected)


def test_schema_is_derived_from_csv_header(spark):
    lines_df = make_lines_df(spark, '\N{BYTE ORDER MARK}"km/h","CLASS"', "1,0").union(
        make_lines_df(spark, "km/h,CLASS")
    )
    assert csv_exports.header_schema(lines_df, FIELDS) == StructType.fromDDL(
        "km_h double, Class int"
    )
    with pytest.raises(SchemaMismatchError, match="one header"):
        csv_exports.header_schema(
            lines_df.union(make_lines_df(spark, "CLASS,km/h")), FIELDS
        )


def test_valid_record_requires_well_formed_json_object_with_integer_key(spark):
    malformed = [
        "",
        "[]",
        "7",
        '{"id":1',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},2',
        '{"id":1,"Amount":NaN}',
    ]
    keyless = [
        "{}",
        '{"id":"1"}',
        '{"id":1.0}',
        '{"ID":1}',
        '{"inner":{"id":1}}',
        '{"id":9223372036854775808}',
    ]
    expected_errors = {
        **dict.fromkeys(malformed, MALFORMED),
        **dict.fromkeys(keyless, KEYLESS),
        ' {"id":1,"a":"}"} ': None,
    }
    assert_same_rows(
        FORMAT.parse(make_lines_df(spark, *expected_errors)).select(
            "line_text", "problem"
        ),
        expected_errors.items(),
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines_df = make_lines_df(
        spark,
        '{"Amount":"NaN","Class":1,"id":1}',
        '{"Amount":{"id":9},"id":2,"Class":2147483648}',
        '{"id":9007199254740993,"Amount":3,"class":1}',
    )
    parsed_df = get_valid_records(FORMAT.parse(lines_df)).select(
        "id", "amount", "Class"
    )
    assert_same_rows(parsed_df, [(1, None, 1), (2, None, None), (2**53 + 1, 3.0, None)])
    assert math.isnan(
        replace(FORMAT, quoted_non_finite=True)
        .parse(lines_df)
        .filter("id = 1")
        .first()
        .amount
    )


def test_inferred_schema_applies_hints_and_does_not_evolve(spark, workspace):
    initial_df = make_lines_df(
        spark,
        '{"transaction_id":1,"V1":2,"Class":0}',
        '{"transaction_id":2,"V1":2.5,"tags":[1]}',
    )
    drifted_df = make_lines_df(
        spark, '{"transaction_id":3,"V1":"text","Class":1,"new":1}'
    )
    assert (
        get_or_infer_format(
            workspace, json_schema.infer_fields(make_lines_df(spark))
        ).schema
        == StructType()
    )
    stored_format = get_or_infer_format(
        workspace, json_schema.infer_fields(initial_df, "CLASS INT")
    )
    assert stored_format.schema == StructType.fromDDL(
        "Class int, V1 double, tags string, transaction_id bigint"
    )
    assert (
        get_or_infer_format(workspace, json_schema.infer_fields(drifted_df))
        == stored_format
    )
    assert_same_rows(
        get_valid_records(stored_format.parse(drifted_df)), [(1, 1, 1, None, None, 3)]
    )


def test_case_variants_and_conflicting_field_names_get_distinct_columns(
    spark, workspace
):
    field_names = ["transaction_id", "Amount", "amount", "AMOUNT", "Transaction_ID"]
    field_names += ["file_id", "problem", "_unread0", "a.b", ""]
    lines_df = make_lines_df(
        spark, json.dumps({name: i for i, name in enumerate(field_names)})
    )
    inferred_format = get_or_infer_format(workspace, json_schema.infer_fields(lines_df))
    (record,) = get_valid_records(inferred_format.parse(lines_df)).collect()
    assert [record[inferred_format.columns[name]] for name in field_names] == list(
        range(len(field_names))
    )
    assert (record.transaction_id, record.amount, record.file_id, record.file_id_2) == (
        0,
        1,
        1,
        5,
    )


def test_wide_schema_is_stored_without_truncation(spark, workspace):
    lines_df = spark.range(100_500).selectExpr(
        """concat('{"name', id, '":1}') AS line_text"""
    )
    assert (
        get_or_create_landing_fields(
            workspace, json_schema.infer_fields(lines_df)
        ).count()
        == 100_500
    )
    assert (
        get_or_create_landing_fields(
            workspace, json_schema.infer_fields(lines_df.limit(1))
        ).count()
        == 100_500
    )


def test_sequential_ids_are_assigned_without_shuffle(spark):
    positions_df = (
        spark.range(9000)
        .selectExpr("id DIV 4000 AS file_id", "id % 4000 AS line_no")
        .filter("hash(id) % 7 != 0")
    )
    numbered_df, count = csv_exports.assign_sequential_ids(
        materialize(positions_df.repartition(3)), "number", 10
    )
    assert_same_rows(
        numbered_df,
        [(row_id, *row) for row_id, row in enumerate(positions_df.collect(), start=10)],
    )
    assert (
        count == positions_df.count()
        and "Exchange hashpartitioning" not in get_physical_plan(numbered_df)
    )


def test_export_replaces_previous_export_and_limits_records_per_file(spark, workspace):
    landing = LandingFolder(workspace.feeds / "landing", spark.range(0).schema)
    with pytest.raises(TableNotFoundError):
        landing.read()
    landing.replace(spark.range(500, 750, numPartitions=1))
    assert max_records_per_file(landing.current()) == 100
    landing.replace(spark.range(20, numPartitions=1), records_per_file=7, verify=True)
    assert max_records_per_file(landing.current()) == 7
    assert_same_rows(landing.read(), [(i,) for i in range(20)])


def test_external_reader_sees_only_latest_export_after_replace_by_new_process(
    spark, workspace, monkeypatch
):
    landing = LandingFolder(workspace.feeds / "landing", spark.range(0).schema)
    landing.replace(spark.range(30))
    landing.replace(spark.range(20))
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    landing.replace(spark.range(10))
    assert spark.read.text(landing.folder.path, recursiveFileLookup=True).count() == 10
    assert [name for name in landing.folder.names() if "export" in name] == [
        "_export-2",
        "export-3",
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "b.csv": [
            f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)
        ],
        "a.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{text}\r\n" for text in lines).encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (file_id, line_no, text)
        for file_id, name in enumerate(sorted(files), start=1)
        for line_no, text in enumerate(files[name], start=1)
    ]
    assert_same_rows(
        read_lines(small_split_session, str(tmp_path)).drop("file_name"), expected
    )
