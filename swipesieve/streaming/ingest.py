"""Streaming ingestion of landing records into the JSON feeds and the bronze, silver and feature tables.

The input is a stream of parsed lines from either ``RecordFormat.parse`` or ``JsonFeed.stream``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.functions.temporal import timestamp_ntz_literal
from swipesieve.medallion import Medallion
from swipesieve.operators.parallelism import parallel_map
from swipesieve.schema import COLUMN_TO_FIELD, LANDING_HINTS
from swipesieve.sources.json_folders import JsonFeed
from swipesieve.sources.json_lines import (
    LANDING_FORMAT,
    RecordFormat,
    get_valid_records,
)
from swipesieve.sources.json_schema import (
    apply_hints,
    get_or_create_fields,
    get_or_create_schema,
    schema_from_fields,
)
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import (
    Pace,
    Running,
    parse_batch_id,
    run_stream_stages,
    start_record_stream,
    start_stream,
)

BRONZE_FEED, FEATURE_FEED = "bronze_feed", "feature_feed"

# The name under which a workspace stores its landing schema.
LANDING = "landing"

_BRONZE_STREAM = "to_bronze"


def get_or_create_format(
    workspace: Workspace,
    base_format: RecordFormat = LANDING_FORMAT,
    hints: str = LANDING_HINTS,
) -> RecordFormat:
    """Return the workspace's landing format. Its schema is stored on the first call and reused afterwards."""
    schema = get_or_create_schema(
        workspace.schemas, LANDING, lambda: apply_hints(base_format.schema, hints)
    )
    return replace(base_format, schema=schema)


def get_or_infer_format(workspace: Workspace, fields: DataFrame) -> RecordFormat:
    """Build a landing format from the output of ``infer_fields``, for files with no declared schema.

    The first call stores the schema. Later calls reuse it without evaluating ``fields``.
    """
    schema = schema_from_fields(
        get_or_create_landing_fields(workspace, fields),
        first=LANDING_FORMAT.column_names,
    )
    return replace(LANDING_FORMAT, schema=schema)


def get_or_create_landing_fields(workspace: Workspace, fields: DataFrame) -> DataFrame:
    """Return the workspace's inferred fields, storing ``fields`` on the first call and reusing them afterwards."""
    return get_or_create_fields(workspace.schemas, "inferred", fields)


def start_fan_out(
    workspace: Workspace,
    parsed: DataFrame,
    trigger: Pace = Pace(),
    feed_names: Sequence[str] = (BRONZE_FEED, FEATURE_FEED),
) -> Running[dict[str, JsonFeed]]:
    """Append every record to several JSON feeds.

    Each feed tracks its own committed batches, so a batch replayed after a partial write goes only to the
    feeds that missed it. Records keep their landing position, which downstream merges use for ordering.
    """
    feeds = {
        name: JsonFeed(
            workspace.feeds / name, get_valid_records(parsed).schema, COLUMN_TO_FIELD
        )
        for name in feed_names
    }

    def write_batch(batch: DataFrame, token: str) -> None:
        parallel_map(
            workspace.spark,
            lambda feed: feed.append(batch, token),
            list(feeds.values()),
        )

    return Running(
        start_record_stream(
            workspace, "fan_out", parsed, write_batch, trigger, list(feeds.values())
        ),
        feeds,
    )


def start_bronze(
    tables: Medallion,
    parsed: DataFrame,
    trigger: Pace = Pace(),
    features: KeyedTable | None = None,
) -> Running[AppendTable]:
    """Append every record to the bronze table, alongside the batch-loaded rows.

    If ``features`` is given, each batch is upserted there first, so that consumers of bronze can look up
    the features for every key they read.
    """
    bronze = tables.bronze

    def write_batch(batch: DataFrame, token: str) -> None:
        if features:
            features.merge(batch, token)
        bronze.append(batch, token)

    return Running(
        start_record_stream(
            bronze.workspace, _BRONZE_STREAM, parsed, write_batch, trigger, [bronze]
        ),
        bronze,
    )


def start_silver(
    tables: Medallion, trigger: Pace = Pace()
) -> list[Running[AppendTable]]:
    """Start one stream from bronze per silver table, skipping the batch-loaded rows that silver already has."""
    streams = []
    for table, transform in tables.silver:
        source = transform(
            tables.bronze.stream(trigger.options, written_by=_BRONZE_STREAM)
        )
        query = start_stream(
            table.workspace,
            f"to_{table.spec.name}",
            source,
            table.append,
            trigger,
            [table],
        )
        streams.append(Running(query, table))
    return streams


def run_bronze_and_silver(
    tables: Medallion, parsed: DataFrame, trigger: Pace = Pace()
) -> None:
    """Stream records into bronze using ``trigger``, and from there into silver in backlog-sized batches."""

    def start_stages() -> Iterator[list[Running]]:
        yield [start_bronze(tables, parsed, trigger)]
        yield start_silver(tables, Pace.backlog(tables.bronze.spark, trigger.every))

    run_stream_stages(start_stages(), side_by_side=bool(trigger.every))


def upsert_stream_name(table: KeyedTable) -> str:
    return f"to_{table.spec.name}"


def start_upserts(
    table: KeyedTable, parsed: DataFrame, trigger: Pace = Pace()
) -> Running[KeyedTable]:
    """Upsert every record into a keyed table. Fields outside the table schema, such as the label, are dropped."""
    return Running(
        start_record_stream(
            table.workspace, upsert_stream_name(table), parsed, table.merge, trigger
        ),
        table,
    )


def start_timestamped_ingest(
    workspace: Workspace,
    parsed: DataFrame,
    trigger: Pace = Pace(),
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> Running[AppendTable]:
    """Append every record to a bronze table with its ``ingest_batch`` and that batch's UTC ``ingested_at``.

    Ingestion timestamps never decrease, even if the stream restarts on a machine whose clock is behind.
    """
    audit_fields = StructType.fromDDL("ingest_batch bigint, ingested_at timestamp_ntz")
    schema = StructType([*get_valid_records(parsed).schema, *audit_fields])
    spec = TableSpec(
        "stamped_bronze",
        schema,
        "Payments with their time of intake",
        properties={"quality": "bronze"},
    )
    table = AppendTable.create_if_absent(workspace, spec)
    last_ingested_at = table.read().agg(F.max("ingested_at")).first()[0] or datetime.min

    def write_batch(batch: DataFrame, token: str) -> None:
        nonlocal last_ingested_at
        last_ingested_at = max(
            last_ingested_at, clock().astimezone(UTC).replace(tzinfo=None)
        )
        table.append(
            batch.withColumns(
                {
                    "ingest_batch": F.lit(parse_batch_id(token)),
                    "ingested_at": timestamp_ntz_literal(last_ingested_at),
                }
            ),
            token,
        )

    return Running(
        start_record_stream(
            workspace, "stamping", parsed, write_batch, trigger, [table]
        ),
        table,
    )
