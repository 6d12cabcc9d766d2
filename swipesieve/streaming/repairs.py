"""Recover data that a stream dropped: backfill fields outside its schema and replay quarantined lines.

Both operations rewrite tables that the stream writes to, so stop the stream before running them.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import SchemaMismatchError
from swipesieve.medallion import Medallion, silver_features
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.reshape import require_columns, union_by_name
from swipesieve.schema import LANDING_ORDER
from swipesieve.sources.json_lines import (
    KEYLESS,
    RecordFormat,
    get_valid_records,
    get_rejected_lines,
    with_strict_type,
    parse_json_object,
)
from swipesieve.sources.json_schema import store_schema
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming import ingest
from swipesieve.streaming.runner import Pace, await_all

_PLACE = ["file_id", "line_no"]

# Maps a rejected key value (a variant) to a valid key, or to null if it cannot be repaired.
KeyRepair = Callable[[Column], Column]


def evolve_schema(
    tables: Medallion, landing_lines: DataFrame, fields_ddl: str
) -> RecordFormat:
    """Add the fields in ``fields_ddl`` to the stored landing schema, bronze and the silver features table.

    Streamed records are backfilled from their source line in ``landing_lines``; batch-loaded rows get null.
    The stored schema is updated last. If interrupted, the tables stay readable and a retry completes the
    migration; further calls are no-ops. Restart the streams with the returned format.
    """
    bronze = tables.bronze
    current_format = ingest.get_or_create_format(tables.bronze.workspace)
    require_columns(bronze.columns, _PLACE, bronze.qualified_name)
    requested_fields = StructType.fromDDL(fields_ddl)
    existing_types = {field.name: field.dataType for field in current_format.schema}
    if type_conflicts := [
        field.name
        for field in requested_fields
        if existing_types.get(field.name, field.dataType) != field.dataType
    ]:
        raise SchemaMismatchError(
            f"the schema already has {', '.join(type_conflicts)} with another type"
        )
    new_fields = [
        with_strict_type(field)
        for field in requested_fields
        if field.name not in existing_types
    ]
    if not new_fields:
        return current_format
    evolved_format = replace(
        current_format, schema=StructType([*current_format.schema, *new_fields])
    )
    new_columns = [evolved_format.columns[field.name] for field in new_fields]
    backfill_format = RecordFormat(
        StructType([current_format.schema[current_format.key], *new_fields]),
        current_format.key,
        evolved_format.columns,
    )

    # Let silver catch up first: streams read bronze's original files, which lack the backfilled values.
    await_all(ingest.start_silver(tables, Pace.backlog(bronze.spark)))
    existing = bronze.read().drop(*new_columns)
    new_values = get_valid_records(backfill_format.parse(landing_lines)).select(
        *_PLACE, *new_columns
    )
    backfilled = existing.filter(F.isnotnull("file_id")).join(
        new_values, _PLACE, "left"
    )
    bronze.replace(union_by_name([existing.filter(F.isnull("file_id")), backfilled]))
    tables.features.replace(silver_features(bronze.read()))
    store_schema(bronze.workspace.schemas, ingest.LANDING, evolved_format.schema)
    return evolved_format


def quoted_integer(value: Column) -> Column:
    """A ``KeyRepair`` that parses string IDs: digits with an optional leading minus, within the bigint range."""
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def replay_quarantine(
    table: KeyedTable, record_format: RecordFormat, repair: KeyRepair = quoted_integer
) -> None:
    """Upsert the lines that ``start_upserts`` rejected for an invalid key, where ``repair`` can recover it.

    Repaired lines keep their landing position, so they never overwrite newer records. They are logged in
    ``<name>_repairs`` and removed from quarantine last, so an interrupted replay is safe to retry.
    """
    quarantine = _quarantine(table)
    key_col = record_format.columns[record_format.key]
    raw_key = F.try_variant_get(
        parse_json_object(F.col("line_text")), f"$['{record_format.key}']", "variant"
    )
    parsed = record_format.parse(quarantine.read().drop("problem"))
    with scratch_folder(table.spark) as scratch:
        lines = materialize(
            parsed.withColumn(
                key_col, F.when(F.col("problem") == KEYLESS, repair(raw_key))
            ),
            scratch,
        )
        repaired = lines.filter(F.isnotnull(key_col))
        if not repaired.isEmpty():
            _repairs(table).append_new(repaired, _PLACE)
            table.merge(repaired)
            quarantine.replace(get_rejected_lines(lines.filter(F.isnull(key_col))))


def replay_outcomes(table: KeyedTable) -> DataFrame:
    """Return the ``outcome`` of every line ever quarantined and, for repaired lines, the key's current row.

    The outcome is ``applied`` if the line is the latest for its key, ``superseded`` if a later line
    exists, or ``still_bad`` if it is still quarantined.
    """
    (key_col,), repairs = table.spec.keys, _repairs(table).read()
    current = (
        table.find(repairs.select(key_col).distinct())
        .withColumn("_last", F.struct(*_PLACE))
        .drop(*LANDING_ORDER)
    )
    outcome = F.when(F.struct(*_PLACE) == F.col("_last"), "applied").otherwise(
        "superseded"
    )
    repaired = (
        join_many_to_one(repairs, current, key_col)
        .withColumn("outcome", outcome)
        .drop("_last")
    )
    return union_by_name(
        [
            repaired,
            _quarantine(table)
            .read()
            .select(*LANDING_ORDER, F.lit("still_bad").alias("outcome")),
        ]
    )


def _quarantine(table: KeyedTable) -> AppendTable:
    return AppendTable.open(
        table.workspace, f"{ingest.upsert_stream_name(table)}_quarantine"
    )


def _repairs(table: KeyedTable) -> AppendTable:
    schema = StructType(
        [table.spec.schema[name] for name in (*LANDING_ORDER, *table.spec.keys)]
    )
    spec = TableSpec(
        f"{table.spec.name}_repairs",
        schema,
        "Quarantined lines that were repaired and merged",
    )
    return AppendTable.create_if_absent(table.workspace, spec)
