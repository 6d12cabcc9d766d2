"""Strict parsing and type inference for numeric CSV exports with a header row.

Spark's CSV reader accepts ``NaN``, ``1d`` and padded cells as numbers and can't report the line number of
a malformed row. These exports contain monetary amounts, so they are read as text and validated strictly:
every comma is a delimiter, one pair of enclosing quotes is stripped per cell, and whitespace is not trimmed.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from swipesieve.errors import SchemaMismatchError
from swipesieve.functions.sql import quote
from swipesieve.operators.reshape import column_name_at, numbers, union_by_name
from swipesieve.operators.timeline import Timeline, RunningSum
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BYTE_ORDER_MARK = "\ufeff"
_BLOCK_LINES = 1024

POSITION_COLUMNS = ("file_id", "line_no")
ERROR_COLUMNS = ("reason", "column_no", "line_text")


def header_schema(lines: DataFrame, known_schema: StructType) -> StructType:
    """Build a schema from the header shared by all files.

    Spaces and punctuation in a name become underscores. Names are matched case-insensitively
    against ``known_schema``, and unknown fields default to double.
    """
    cleaned_line = F.replace(F.btrim("line_text", F.lit(_BYTE_ORDER_MARK)), F.lit('"'))
    headers = [
        header
        for (header,) in lines.filter(F.col("line_no") == 1)
        .select(cleaned_line)
        .distinct()
        .take(2)
    ]
    if len(headers) != 1:
        raise SchemaMismatchError(
            f"the CSV files must share one header, but they have {headers or 'none'}"
        )
    names = [re.sub(r"\W", "_", name) for name in headers[0].split(",")]
    fields_by_name = {field.name.lower(): field for field in known_schema}
    return StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, DoubleType()))
            for name in names
        ]
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse every line after the header using ``schema``, whose fields must be numeric.

    A valid line has a null ``reason`` and one value per field; empty cells are null. An invalid line keeps
    its ``line_text`` and gets the first reason that applies: ``blank``, ``cell_count``, ``header``
    or ``bad_number``. For ``bad_number``, ``column_no`` identifies the first invalid cell.
    """
    line = F.col("line_text")
    cell_patterns = [
        _cell_pattern(isinstance(field.dataType, IntegralType)) for field in schema
    ]
    unquoted_cells = F.split(F.replace(line, F.lit('"')), ",")
    validated_df = lines.filter(F.col("line_no") > 1).select(
        *POSITION_COLUMNS,
        line,
        unquoted_cells.alias("_cells"),
        line.rlike(rf"\A{','.join(cell_patterns)}\z").alias("_grammatical"),
    )
    overflow_column_no = _first_overflow(line, schema)
    is_valid = F.col("_grammatical") & overflow_column_no.isNull()
    reason = (
        F.when(is_valid, F.lit(None))
        .when(line == "", "blank")
        .when(F.size("_cells") != len(schema), "cell_count")
        .when(_is_header(line, schema[0].name), "header")
        .otherwise("bad_number")
    )
    cell_matches = F.zip_with(
        F.split(line, ","),
        F.lit([rf"\A{pattern}\z" for pattern in cell_patterns]),
        F.rlike,
    )
    invalid_column_no = F.least(
        F.nullif(F.array_position(cell_matches, False), F.lit(0)), overflow_column_no
    )
    typed_df = validated_df.withColumn("reason", reason).selectExpr(
        "*",
        *(
            f"CAST(IF(reason IS NULL AND _cells[{index}] != '', _cells[{index}], NULL) "
            f"AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for index, field in enumerate(schema)
        ),
    )
    return typed_df.select(
        *POSITION_COLUMNS,
        "reason",
        F.when(F.col("reason") == "bad_number", invalid_column_no.cast("int")).alias(
            "column_no"
        ),
        F.when(F.col("reason").isNotNull(), line).alias("line_text"),
        *map(quote, schema.fieldNames()),
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the position and typed values of each valid line."""
    return parsed_df.filter(F.col("reason").isNull()).drop(*ERROR_COLUMNS)


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the position, error details and raw text of each invalid line."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, *ERROR_COLUMNS
    )


def assign_sequential_ids(
    valid_df: DataFrame,
    id_column: str,
    start_id: int,
    scratch_dir: Folder | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from ``start_id`` in file and line order, and return the rows and their count.

    ``valid_df`` should already be materialized. Only line positions are shuffled, into one row per block of
    lines. Each ID is derived from the row count of earlier blocks and the invalid lines skipped within its block.
    """
    with_block = valid_df.withColumn("_block", F.expr(f"line_no DIV {_BLOCK_LINES}"))
    block_keys = ["file_id", "_block"]
    skipped_lines = F.array_except(
        F.sequence(F.min("line_no"), F.max("line_no")), F.collect_list("line_no")
    )
    aggregations = (
        F.count("*").alias("_size"),
        F.min("line_no").alias("_first"),
        skipped_lines.alias("_skipped"),
    )
    block_stats = materialize(
        with_block.groupBy(*block_keys).agg(*aggregations), scratch_dir
    )
    # Materialize the offsets so Spark knows their size and can broadcast them if small, avoiding a shuffle of the lines.
    offsets = materialize(
        Timeline(block_stats, (), block_keys).scan(
            block_stats, before={"_before": RunningSum(F.col("_size"))}
        ),
        scratch_dir,
    )
    line_no = F.col("line_no")
    index_in_block = (
        line_no
        - F.col("_first")
        - F.size(F.filter("_skipped", lambda skipped_no: skipped_no < line_no))
    )
    with_ids = with_block.join(offsets, block_keys).select(
        (start_id + F.col("_before") + index_in_block).alias(id_column),
        *valid_df.columns,
    )
    return with_ids, block_stats.agg(F.sum("_size")).first()[0] or 0


def infer_types(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all cells of each column, and count the cells of each kind.

    Repeated headers and lines with the wrong number of cells carry no type information and are ignored.
    """
    line, cell = F.col("line_text"), F.col("cell")
    data_rows = lines.filter(
        (F.col("line_no") > 1) & ~_is_header(line, header[0])
    ).select(F.split(line, ",").alias("cells"))
    cells = data_rows.select(
        F.posexplode(F.when(F.size("cells") == len(header), F.col("cells"))).alias(
            "position", "cell"
        )
    )
    unquoted_cell = F.btrim(cell, F.lit('"'))
    integer_kind = (
        F.when(unquoted_cell.try_cast("int").isNotNull(), "int")
        .when(unquoted_cell.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("huge")
    )
    kind = (
        F.when(cell.isin("", '""'), "empty")
        .when(~cell.rlike(rf"\A{_cell_pattern(integral=False)}\z"), "text")
        .when(cell.contains(".") | cell.contains("e") | cell.contains("E"), "decimal")
        .otherwise(integer_kind)
    )
    kind_counts = cells.groupBy("position", kind.alias("kind")).count()

    def count_cells(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0))

    inferred_type = (
        F.when(count_cells("text") > 0, "string")
        .when(count_cells("decimal", "huge") > 0, "double")
        .when(count_cells("bigint") > 0, "bigint")
        .when(count_cells("int") > 0, "int")
        .otherwise("string")
    )
    return (
        union_by_name(
            [kind_counts, numbers(lines.sparkSession, len(header), "position")]
        )
        .groupBy(
            (F.col("position") + 1).alias("column_no"),
            column_name_at(header).alias("column_name"),
        )
        .agg(
            inferred_type.alias("inferred_type"),
            count_cells("empty").alias("n_empty"),
            count_cells("int", "bigint", "huge").alias("n_integer"),
            count_cells("decimal").alias("n_decimal"),
            count_cells("text").alias("n_text"),
        )
    )


def _cell_pattern(integral: bool) -> str:
    value_pattern = f"(?:{_INTEGER if integral else _NUMBER})?+"
    return f'(?>"{value_pattern}"|{value_pattern})'


def _is_header(line: Column, first_column_name: str) -> Column:
    return F.substring_index(line, ",", 1).isin(
        first_column_name, f'"{first_column_name}"'
    )


def _first_overflow(line: Column, schema: StructType) -> Column:
    """Return the 1-based position of the first non-empty integer cell that doesn't fit its field's type, or null.

    Only integer cells are extracted, so the check doesn't need to split the whole line.
    """
    overflows = []
    for index, field in enumerate(schema):
        if isinstance(field.dataType, IntegralType):
            cell = F.btrim(
                F.substring_index(
                    F.substring_index(line, ",", index - len(schema)), ",", 1
                ),
                F.lit('"'),
            )
            overflows.append(
                F.when((cell != "") & cell.try_cast(field.dataType).isNull(), index + 1)
            )
    return F.coalesce(*overflows, F.lit(None).cast("int"))
