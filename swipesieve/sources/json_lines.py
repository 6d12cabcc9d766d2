"""Strict JSON Lines parsing against a fixed schema, for batch and streaming."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from swipesieve.functions.sql import quote
from swipesieve.schema import FIELD_TO_COLUMN, KEY, LANDING_ORDER, LANDING_SCHEMA
from swipesieve.sources.text_files import BLOCK

MALFORMED, KEYLESS = "malformed", "keyless"

_CORRUPT_RECORD = "_unread"
_ONLY_STRINGS = "only_strings"
_LINE_COLUMNS = (*LANDING_ORDER, "line_text", "problem")
_FLAT_OBJECT = r"\A\{[^}]*+\}\z"


@dataclass(frozen=True)
class RecordFormat:
    """Parsing rules for JSON lines. A valid record is a single JSON object whose ``key`` has its declared type.

    Field names must match exactly. Missing or wrongly typed fields become null, and undeclared fields are
    dropped. A string field accepts any value as JSON text, unless it is marked by ``with_strict_type``.
    ``quoted_non_finite`` accepts ``"NaN"`` and ``"Infinity"`` as numbers, as Spark writes them.
    """

    schema: StructType
    key: str
    column_names: Mapping[str, str] = field(default_factory=dict)
    quoted_non_finite: bool = False

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line, adding a ``problem`` column (null for valid records) and one column per declared field."""
        line = F.col("line_text")
        parsed = F.col("_parsed")
        corrupt_column = next(
            name
            for name in (f"{_CORRUPT_RECORD}{suffix}" for suffix in count())
            if name not in self.columns
        )
        options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(self.quoted_non_finite).lower(),
            "columnNameOfCorruptRecord": corrupt_column,
        }
        strict_columns = {
            self.columns[f.name] for f in self.schema if _ONLY_STRINGS in f.metadata
        }
        data_types = [
            VariantType() if f.name in strict_columns else f.dataType
            for f in self.table_schema
        ]
        # Field names may differ only by case, so rename them by position before selecting any by name.
        source_schema, target_schema = (
            StructType(list(map(StructField, names, [*data_types, StringType()])))
            for names in (
                [*self.columns, corrupt_column],
                [*self.columns.values(), _CORRUPT_RECORD],
            )
        )
        parse_expr = F.from_json(line, source_schema, options).cast(target_schema)
        # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
        parsed_df = lines_df.select(
            "*", F.explode(F.array(parse_expr)).alias("_parsed")
        )
        # Only lines with nesting or a parse error need the slower, exact check.
        is_valid_flat_object = parsed[_CORRUPT_RECORD].isNull() & line.rlike(
            _FLAT_OBJECT
        )
        is_object = F.when(is_valid_flat_object, True).otherwise(
            parse_json_object(line).isNotNull()
        )
        reject_reason = F.when(~is_object, MALFORMED).when(
            parsed[self.columns[self.key]].isNull(), KEYLESS
        )
        strict_template = "IF(schema_of_variant(_parsed.{0}) = 'STRING', CAST(_parsed.{0} AS STRING), NULL) AS {0}"
        templates = {
            name: strict_template if name in strict_columns else "_parsed.{0}"
            for name in self.columns.values()
        }
        field_exprs = (
            template.format(quote(name)) for name, template in templates.items()
        )
        return parsed_df.withColumn("problem", reject_reason).selectExpr(
            *map(quote, lines_df.columns), "problem", *field_exprs
        )

    @cached_property
    def columns(self) -> dict[str, str]:
        """Map each field to its ``column_names`` entry, or to its name with punctuation replaced by underscores.

        Case-insensitive collisions with the key, an earlier field or a line metadata column get a numeric suffix.
        """
        key_column = self.column_names.get(self.key, self.key)
        columns = {}
        used_names = {key_column.lower(), *_LINE_COLUMNS}
        for name in self.schema.fieldNames():
            base_name = (
                self.column_names.get(name)
                or re.sub(r"\W", "_", name).lstrip("_")
                or "field"
            )
            candidates = (
                f"{base_name}_{suffix}" if suffix > 1 else base_name
                for suffix in count(1)
            )
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            columns[name] = key_column if name == self.key else unique_name
            used_names.add(columns[name].lower())
        return columns

    def with_values(self, fields: StructType) -> Self:
        """Return a copy of this format with its non-key fields replaced by ``fields``."""
        return replace(self, schema=StructType([self.schema[self.key], *fields]))

    @property
    def value_fields(self) -> StructType:
        """The declared fields other than the key."""
        return StructType([f for f in self.schema if f.name != self.key])

    @property
    def table_schema(self) -> StructType:
        """The declared schema with fields renamed to their column names."""
        return StructType(
            [StructField(self.columns[f.name], f.dataType) for f in self.schema]
        )


LANDING_FORMAT = RecordFormat(LANDING_SCHEMA, KEY, FIELD_TO_COLUMN)


def with_strict_type(struct_field: StructField) -> StructField:
    """Return a copy of the field. A string field is marked so that non-string JSON values parse as null."""
    metadata = {_ONLY_STRINGS: True} if struct_field.dataType == StringType() else {}
    return StructField(struct_field.name, struct_field.dataType, metadata=metadata)


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid records."""
    return parsed_df.filter(F.col("problem").isNull()).drop(
        "problem", "line_text", BLOCK
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the position, rejection reason and raw text of each invalid line."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        *LANDING_ORDER, "problem", "line_text"
    )


def parse_json_object(line: Column) -> Column:
    """Parse the line as a variant, returning null unless it is exactly one JSON object.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect this, the line
    is parsed as the first element of an array, followed by its own hash as a sentinel. Finding the
    sentinel at index 1 confirms that the line had no trailing content.
    """
    sentinel = F.xxhash64(line)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.transform(
        F.array(parsed_array),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.variant_get(pair, "$[0]", "variant"),
        ),
    )
    return F.when(line.rlike(r"\A[ \t\r\n]*\{"), validated[0])
