"""Read CSV files with a header and arbitrary columns, including text, inferring types from all values."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from swipesieve.functions.sql import without_whole_stage_codegen

# Metadata columns: a record's position in the source files, and the raw text of a rejected record.
PLACE = ("_file", "_block", "_serial")
REJECTED = "_rejected"

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf))|(?i:nan))\z"


def column_name(header: str) -> str:
    """Sanitize a header name: replace spaces and punctuation with underscores, then strip leading underscores."""
    return re.sub(r"\W", "_", header).lstrip("_") or "column"


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the records under ``path`` as strings, with the ``PLACE`` position columns. Empty cells become null.

    Records with the wrong column count have their raw text in ``REJECTED``. With ``multi_line``, quoted
    cells may contain line breaks, but each file is then read by a single task.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "recursiveFileLookup": True,
    }
    headers = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*headers, REJECTED]]
    )
    cells = spark.read.options(**options).csv(
        path, schema, enforceSchema=False, columnNameOfCorruptRecord=REJECTED
    )
    with_position_df = cells.select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_position_df.toDF(*map(column_name, headers), REJECTED, *PLACE)


def get_header_columns(cells: DataFrame) -> list[str]:
    """Return the columns from the CSV header, excluding metadata columns."""
    return [name for name in cells.columns if not name.startswith("_")]


def infer_schema(cells: DataFrame, exact_columns: Collection[str] = ()) -> StructType:
    """Infer double for columns whose values are all numeric (including NaN and infinity), and string otherwise.

    Columns in ``exact_columns``, such as IDs, are inferred as bigint if all their values fit that type.
    """
    columns = get_header_columns(cells)
    type_exprs = [
        F.when(
            F.lit(name in exact_columns) & F.bool_and(_matches_type(name, LongType())),
            "bigint",
        )
        .when(F.bool_and(_matches_type(name, DoubleType())), "double")
        .otherwise("string")
        for name in columns
    ]
    inferred_types = cells.filter(F.isnull(REJECTED)).agg(*type_exprs).first()
    return StructType(
        [
            StructField(name, DataType.fromDDL(type_name))
            for name, type_name in zip(columns, inferred_types, strict=True)
        ]
    )


def typed(cells: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Cast columns to ``schema``. Records with a null ``key`` or a type mismatch are captured as JSON in ``REJECTED``."""
    present_fields = [field for field in schema if field.name in cells.columns]
    violations = F.array(
        F.isnull(key),
        *(~_matches_type(field.name, field.dataType) for field in present_fields)
    )
    rejected_json = F.when(
        F.array_contains(violations, True),
        F.to_json(F.struct(*get_header_columns(cells))),
    )
    cast_columns = (
        F.col(field.name).try_cast(field.dataType).alias(field.name)
        for field in present_fields
    )
    return cells.select(
        *cast_columns,
        F.coalesce(F.expr(without_whole_stage_codegen(REJECTED)), rejected_json).alias(
            REJECTED
        ),
        *PLACE
    )


def _matches_type(name: str, kind: DataType) -> Column:
    """Check whether each value is valid for the type ``kind``. Numeric checks return null for empty cells."""
    cell = F.col(name)
    if isinstance(kind, LongType):
        return F.when(
            cell.isNotNull(), cell.rlike(_INTEGER) & cell.try_cast(kind).isNotNull()
        )
    return cell.rlike(_NUMBER) if isinstance(kind, DoubleType) else F.lit(True)
