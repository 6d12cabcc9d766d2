"""Schema inference, persistence and drift detection for JSON Lines."""

import json
import string
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from swipesieve.functions.sql import quote, text
from swipesieve.functions.temporal import day_of
from swipesieve.sources.json_lines import RecordFormat, parse_json_object
from swipesieve.storage.folders import Folder

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def infer_fields(lines_df: DataFrame, hints: str = "") -> DataFrame:
    """Return one row per top-level field of the valid JSON objects, with its non-null count and type.

    ``inferred_type`` is the narrowest type that fits every value. ``final_type`` applies overrides from the
    DDL in ``hints``, ignoring ASCII case in field names. Quoted values are always inferred as strings.
    """
    objects_df = lines_df.select(parse_json_object(F.col("line_text")).alias("object"))
    fields_df = objects_df.lateralJoin(
        lines_df.sparkSession.tvf.variant_explode(F.col("object").outer())
    )
    value_type = F.substring_index(
        F.substring_index(F.schema_of_variant("value"), "<", 1), "(", 1
    )
    type_counts_df = fields_df.groupBy(
        F.col("key").alias("field_name"), value_type.alias("kind")
    ).count()
    non_null_count = F.sum(F.when(F.col("kind") != "VOID", F.col("count")).otherwise(0))

    def has_only_types(*type_names: str) -> Column:
        return (
            F.sum(F.when(F.col("kind").isin(*type_names), F.col("count")))
            == non_null_count
        )

    inferred_type = (
        F.when(has_only_types("BIGINT"), "bigint")
        .when(has_only_types("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(has_only_types("BOOLEAN"), "boolean")
        .when(has_only_types("ARRAY"), "array")
        .when(has_only_types("OBJECT"), "struct")
        .otherwise("string")
    )
    type_overrides = [
        F.when(_ascii_lower(F.col("field_name")) == name, data_type.simpleString())
        for name, data_type in _parse_hints(hints).items()
    ]
    return (
        type_counts_df.groupBy("field_name")
        .agg(non_null_count.alias("n_values"), inferred_type.alias("inferred_type"))
        .withColumn("final_type", F.coalesce(*type_overrides, "inferred_type"))
    )


def get_or_create_fields(folder: Folder, name: str, fields_df: DataFrame) -> DataFrame:
    """Return the ``infer_fields`` result stored as a table under ``name``.

    ``fields_df`` is only computed and saved if that table is missing. An empty result is not saved,
    because it means no data has landed yet.
    """
    reader = folder.spark.read.schema(fields_df.schema)
    if not (folder / name).exists():
        staging_dir = folder.staging_place()
        fields_df.write.parquet(staging_dir.path)
        if reader.parquet(staging_dir.path).isEmpty():
            return fields_df
        folder.reveal(staging_dir, name)
    return reader.parquet((folder / name).path)


def schema_from_fields(fields_df: DataFrame, first: Collection[str] = ()) -> StructType:
    """Build a streaming read schema from the result of ``infer_fields``.

    Fields are sorted by name, with those in ``first`` at the front. Arrays and objects are read as JSON text.
    """
    field_rows = sorted(
        fields_df.select("field_name", "final_type").collect(),
        key=lambda row: (row[0] not in first, row),
    )
    data_types = {
        type_name: (
            StringType()
            if type_name in ("array", "struct")
            else DataType.fromDDL(type_name)
        )
        for type_name in {row.final_type for row in field_rows}
    }
    return StructType(
        [StructField(row.field_name, data_types[row.final_type]) for row in field_rows]
    )


def apply_hints(schema: StructType, hints: str) -> StructType:
    """Override field types with the DDL in ``hints``, ignoring ASCII case in field names."""
    type_overrides = _parse_hints(hints)
    return StructType(
        [
            StructField(
                field.name,
                type_overrides.get(field.name.translate(_ASCII_LOWER), field.dataType),
            )
            for field in schema
        ]
    )


def get_or_create_schema(
    folder: Folder, name: str, schema_factory: Callable[[], StructType]
) -> StructType:
    """Return the latest schema stored under ``name``. If none exists, call ``schema_factory`` and save the result.

    An empty schema is not saved, because it only means no data has landed yet.
    """
    if versions := _versions(folder / name):
        return StructType.fromJson(json.loads((folder / name).read_text(versions[-1])))
    schema = schema_factory()
    if schema.fields:
        store_schema(folder, name, schema)
    return schema


def store_schema(folder: Folder, name: str, schema: StructType) -> None:
    """Save ``schema`` as the version that ``get_or_create_schema`` returns. Earlier versions are retained."""
    (folder / name).publish_text(
        f"{len(_versions(folder / name)):06d}.json", schema.json()
    )


def detect_schema_drift(lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Count the values nulled or dropped by the fixed schema, per landing date, field and issue.

    Declared fields are reported as ``missing`` or ``wrong_type``, undeclared ones as ``wrong_case`` or
    ``unknown``. Most records have exactly the declared fields and skip the second parse.
    """
    declared_names = record_format.schema.fieldNames()
    null_fields_sql = ", ".join(
        f"IF({quote(record_format.columns[name])} IS NULL, {text(name)}, NULL)"
        for name in declared_names
    )
    line = F.col("line_text")
    colon_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(":")))
    raw_fields = F.from_json(line, "map<string,string>").alias("sent")
    candidates_df = (
        record_format.parse(lines_df)
        .withColumn("nulled", F.expr(f"array_compact(array({null_fields_sql}))"))
        .filter(
            F.col("problem").isNull()
            & ((F.size("nulled") > 0) | (colon_count > len(declared_names)))
        )
        .select(day_of("landed_at").alias("landed_date"), "nulled", raw_fields)
    )
    undeclared_names = F.array_except(F.map_keys("sent"), F.lit(declared_names))
    drifted_fields_df = candidates_df.withColumn(
        "field_name", F.explode(F.concat("nulled", undeclared_names))
    )
    name = F.col("field_name")
    issue = (
        F.when(
            name.isin(declared_names),
            F.when(F.col("sent")[name].isNull(), "missing").otherwise("wrong_type"),
        )
        .when(
            _ascii_lower(name).isin(
                [
                    declared_name.translate(_ASCII_LOWER)
                    for declared_name in declared_names
                ]
            ),
            "wrong_case",
        )
        .otherwise("unknown")
    )
    return drifted_fields_df.groupBy(
        "landed_date", "field_name", issue.alias("issue")
    ).agg(F.count("*").alias("n_records"))


def _versions(folder: Folder) -> list[str]:
    return [file_name for file_name in folder.names() if file_name.endswith(".json")]


def _parse_hints(hints: str) -> dict[str, DataType]:
    return (
        {
            field.name.translate(_ASCII_LOWER): field.dataType
            for field in StructType.fromDDL(hints)
        }
        if hints
        else {}
    )


def _ascii_lower(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
