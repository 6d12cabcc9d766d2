"""Jobs that ingest and audit CSV exports and JSON landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.medallion import LOAD, append_csv, load_csv
from swipesieve.operators.audits import audit_landing_files, find_id_gaps
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.reshape import union_by_name
from swipesieve.schema import (
    CSV_SCHEMA,
    FEATURES,
    KEY,
    LABEL,
    LANDING_HINTS,
    LANDING_SCHEMA,
    VERDICT,
)
from swipesieve.sources import csv_exports, json_schema
from swipesieve.sources.json_folders import RECORDS_PER_FILE, LandingFolder
from swipesieve.sources.json_lines import (
    LANDING_FORMAT,
    RecordFormat,
    get_valid_records,
)
from swipesieve.sources.parquet import read_table
from swipesieve.storage.tables import AppendTable, TableSpec, quarantine_table
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.ingest import get_or_create_landing_fields

# A key-only schema lets the parser skip the other fields when only IDs are checked.
_KEY_FORMAT = RecordFormat(LANDING_SCHEMA[:1], KEY)


def csv_to_bronze_silver_landing(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Assign IDs to valid CSV lines, load the first half into bronze and silver, and export the rest as JSON.

    Returns every transaction as stored, with its ``destination``.
    """
    workspace = workspace or Workspace.scratch(spark, "csv_load")
    result = load_csv(
        ensure_parallelism(read_table(spark, data_dir, "csv_lines")),
        workspace,
        workspace.feeds / "landing",
    )
    outputs = {
        "bronze": result.tables.features.read().join(result.tables.labels.read(), KEY),
        "landing": result.landing.read().withColumnRenamed(LABEL, VERDICT),
    }
    tagged_dfs = (
        df.withColumn("destination", F.lit(name)) for name, df in outputs.items()
    )
    return union_by_name(tagged_dfs).select(KEY, "destination", *FEATURES, VERDICT)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all lines and report its cell counts by type."""
    return csv_exports.infer_types(
        ensure_parallelism(read_table(spark, data_dir, "csv_lines")),
        CSV_SCHEMA.fieldNames(),
    )


def csv_quarantine_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate the CSV exports, quarantine invalid lines, and return them with their position and rejection reason."""
    lines = ensure_parallelism(read_table(spark, data_dir, "csv_lines"))
    rejected = csv_exports.get_invalid_lines(csv_exports.parse_lines(lines, CSV_SCHEMA))
    quarantine = quarantine_table(
        workspace or Workspace.scratch(spark, "csv_check"), "csv", rejected.schema
    )
    quarantine.append_new(rejected, csv_exports.POSITION_COLUMNS)
    return quarantine.read()


def csv_append_next_ids(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append the CSV exports to bronze after the initial load and return the new rows with their assigned IDs."""
    null_positions = {
        name: F.lit(None).cast("bigint") for name in csv_exports.POSITION_COLUMNS
    }
    initial_df = read_table(spark, data_dir, "card_transactions").withColumns(
        null_positions
    )
    spec = TableSpec(
        "bronze",
        initial_df.schema,
        "Payments, with the CSV line that each came from, if any",
    )
    bronze = AppendTable.create_if_absent(
        workspace or Workspace.scratch(spark, "csv_append"), spec
    )
    bronze.append(initial_df, LOAD)
    append_csv(ensure_parallelism(read_table(spark, data_dir, "csv_lines")), bronze)
    return (
        bronze.read()
        .filter(F.isnotnull("file_id"))
        .select(KEY, *csv_exports.POSITION_COLUMNS, "amount", LABEL)
    )


def json_landing_round_trip(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Export all transactions to a JSON landing folder for replay and read them back unchanged."""
    transactions = read_table(spark, data_dir, "card_transactions")
    landing = LandingFolder(
        (workspace or Workspace.scratch(spark, "export")).feeds / "replay",
        transactions.schema,
    )
    landing.replace(ensure_parallelism(transactions), records_per_file, verify=True)
    return landing.read()


def json_schema_with_hints(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    hints: str = LANDING_HINTS,
) -> DataFrame:
    """Infer the landing schema, apply the hints and persist it. An existing schema is returned unchanged."""
    workspace = workspace or Workspace.scratch(spark, "schema")
    lines = ensure_parallelism(read_table(spark, data_dir, "landing_lines"))
    return get_or_create_landing_fields(
        workspace, json_schema.infer_fields(lines, hints)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, malformed, missing-key and duplicate-ID lines in each landing file."""
    return audit_landing_files(
        _KEY_FORMAT.parse(
            ensure_parallelism(read_table(spark, data_dir, "landing_lines"))
        ),
        KEY,
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: fields that the fixed landing schema drops or parses as null."""
    return json_schema.detect_schema_drift(
        ensure_parallelism(read_table(spark, data_dir, "landing_lines")), LANDING_FORMAT
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID ranges missing from both the batch load and the landing files."""
    landing_df = get_valid_records(
        _KEY_FORMAT.parse(
            ensure_parallelism(read_table(spark, data_dir, "landing_lines"))
        )
    )
    return find_id_gaps(
        read_table(spark, data_dir, "card_transactions")
        .select(KEY)
        .union(landing_df.select(KEY)),
        KEY,
    )
