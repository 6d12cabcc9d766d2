"""Shuffle-free reshaping operations and builders for small DataFrames of settings and results."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipesieve.errors import SchemaMismatchError
from swipesieve.functions.sql import quote, quote_all, text


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaMismatchError`` listing any missing columns. Matching is case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise SchemaMismatchError(f"no column {', '.join(missing)} in {source_name}")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    fill_absent: bool = False,
) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``.

    Extra columns are dropped unless listed in ``keep``. Missing columns raise an error, or are filled
    with nulls if ``fill_absent`` is set.
    """
    available = {name.lower() for name in df.columns}
    if not fill_absent:
        require_columns(available, schema.fieldNames(), "the incoming rows")
    cast_exprs = [
        f"CAST({quote(field.name) if field.name.lower() in available else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in schema
    ]
    return df.selectExpr(
        *cast_exprs, *(quote(name) for name in keep if name not in schema.fieldNames())
    )


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns according to ``new_names``. Matching is case-sensitive."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of ``position`` (the index in ``columns``) and ``value``.

    Positions are much cheaper grouping keys than names; use ``column_name_at`` to map them back afterwards.
    """
    return df.selectExpr(
        *map(quote, keep),
        f"posexplode(array({quote_all(columns)})) AS (position, value)",
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Look up the name in ``columns`` at the index held in ``position_col``."""
    return F.expr(f"array({', '.join(map(text, columns))})[{quote(position_col)}]")


def numbers(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return the integers in ``[0, count)``, used to give a report a row for each value even without data."""
    return spark.range(count, numPartitions=1).select(
        F.col("id").cast("int").alias(name)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow keeps Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
