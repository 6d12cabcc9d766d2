"""Jobs that read the JSON landing files as a stream.

Each job processes the available files and stops. Unless ``pace`` is given, the fan-out and bronze
ingestion read one file per micro-batch, and the others use micro-batches sized to the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.feature_tables import build_feature_table
from swipesieve.medallion import Medallion
from swipesieve.models.registry import load_model
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.operators.reshape import union_by_name
from swipesieve.schema import (
    FEATURES,
    FRAUD_MODEL,
    KEY,
    LABEL,
    LANDING_HINTS,
    LANDING_ORDER_SCHEMA,
    VERDICT,
)
from swipesieve.sources.json_schema import infer_fields
from swipesieve.sources.parquet import read_table, stream_table
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming import ingest, repairs
from swipesieve.streaming.runner import Pace
from swipesieve.streaming.scoring import start_stateless_scoring


def landing_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Fan out every landing record to the bronze and feature feeds and return the contents of both."""
    workspace = workspace or Workspace.scratch(spark, "fan_out")
    feeds = ingest.start_fan_out(
        workspace, _parse_landing_stream(workspace, data_dir, pace), pace
    ).finish()
    return union_by_name(
        feed.read().select(F.lit(name).alias("sink"), KEY, *FEATURES, LABEL)
        for name, feed in feeds.items()
    )


def feature_table_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Upsert the latest landing record per key, by arrival order, and return the feature table."""
    return _build_upserted_table(spark, data_dir, workspace, pace).read(FEATURES)


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
    repair: repairs.KeyRepair = repairs.quoted_integer,
) -> DataFrame:
    """Upsert the landing records, replay quarantined lines with repairable IDs, and return the replay outcomes."""
    table = _build_upserted_table(spark, data_dir, workspace, pace)
    repairs.replay_quarantine(
        table, ingest.get_or_create_format(table.workspace), repair
    )
    return repairs.replay_outcomes(table).select(
        "file_id", "line_no", "outcome", KEY, "amount"
    )


def bronze_silver_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run the batch load, stream the landing records through bronze into silver, and return all three tables."""
    workspace = workspace or Workspace.scratch(spark, "medallion")
    tables = Medallion.declare(workspace)
    tables.load(read_table(spark, data_dir, "card_transactions"))
    ingest.run_bronze_and_silver(
        tables, _parse_landing_stream(workspace, data_dir, pace), pace
    )
    tagged_dfs = (
        table.read()
        .withColumnRenamed(LABEL, VERDICT)
        .withColumn("table_name", F.lit(table.spec.name))
        for table in (tables.bronze, tables.features, tables.labels)
    )
    return union_by_name(tagged_dfs).select("table_name", KEY, *FEATURES, VERDICT)


def bronze_inferred_schema_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
    hints: str = f"{KEY} BIGINT, {LANDING_HINTS}",
) -> DataFrame:
    """Stream the landing records into bronze and silver using a schema inferred on the first run.

    Unlike the declared schema, this preserves unknown fields and stores mixed-type fields as strings.
    Fields with colliding names get numbered columns. Returns the bronze table.
    """
    workspace = workspace or Workspace.scratch(spark, "inferred_bronze")
    pace = pace or Pace.backlog(spark)
    fields = infer_fields(
        ensure_parallelism(read_table(spark, data_dir, "landing_lines")), hints
    )
    record_format = ingest.get_or_infer_format(workspace, fields)
    tables = Medallion.declare(workspace, record_format.table_schema)
    ingest.run_bronze_and_silver(
        tables, record_format.parse(_landing(spark, data_dir, pace)), pace
    )
    return tables.bronze.read()


def ingest_timestamp_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Stream the landing records into bronze, tagging each with its micro-batch's ID and processing time."""
    workspace = workspace or Workspace.scratch(spark, "stamping")
    pace = pace or Pace.backlog(spark)
    bronze = ingest.start_timestamped_ingest(
        workspace, _parse_landing_stream(workspace, data_dir, pace), pace
    ).finish()
    return bronze.read().select(
        "file_id", "line_no", "landed_at", KEY, "ingest_batch", "ingested_at"
    )


def landing_direct_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Score each landing record on arrival with the Production model, without a feature table lookup."""
    model = load_model(read_table(spark, data_dir, "model_versions"), FRAUD_MODEL)
    workspace = workspace or Workspace.scratch(spark, "direct_scoring")
    pace = pace or Pace.backlog(spark)
    gold = start_stateless_scoring(
        workspace, _parse_landing_stream(workspace, data_dir, pace), model, pace
    ).finish()
    return gold.read().select("file_id", "line_no", KEY, "score", "prediction")


def _build_upserted_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, pace: Pace | None
) -> KeyedTable:
    workspace = workspace or Workspace.scratch(spark, "upserts")
    pace = pace or Pace.backlog(spark)
    initial_df = read_table(spark, data_dir, "card_transactions").select(KEY, *FEATURES)
    table = build_feature_table(workspace, initial_df, LANDING_ORDER_SCHEMA)
    return ingest.start_upserts(
        table, _parse_landing_stream(workspace, data_dir, pace), pace
    ).finish()


def _landing(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    lines = stream_table(spark, data_dir, "landing_lines", pace.options)
    return ensure_parallelism(lines, like=read_table(spark, data_dir, "landing_lines"))


def _parse_landing_stream(workspace: Workspace, data_dir: str, pace: Pace) -> DataFrame:
    return ingest.get_or_create_format(workspace).parse(
        _landing(workspace.spark, data_dir, pace)
    )
