"""Model registry jobs."""

from pyspark.sql import DataFrame, SparkSession

from swipesieve.models.registry import (
    PRODUCTION,
    VERSION_KEY,
    ModelVersion,
    apply_stage_requests,
    latest_per_stage,
    load_model,
)
from swipesieve.schema import FRAUD_MODEL
from swipesieve.sources.parquet import read_table
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace


def fraud_model(
    spark: SparkSession, data_dir: str, stage: str = PRODUCTION
) -> ModelVersion:
    """Load the latest fraud model version in ``stage``, raising an error if there is none."""
    return load_model(read_table(spark, data_dir, "model_versions"), FRAUD_MODEL, stage)


def latest_version_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and the version count for each model and stage."""
    return latest_per_stage(read_table(spark, data_dir, "model_versions"))


def promote_and_archive(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the stage transition requests in a single write and return each version's final stage."""
    stages = apply_stage_requests(read_table(spark, data_dir, "stage_requests"))
    spec = TableSpec(
        "model_stages",
        stages.schema,
        "The stage of each requested model version",
        VERSION_KEY,
    )
    table = KeyedTable.create_if_absent(
        workspace or Workspace.scratch(spark, "stages"), spec
    )
    table.merge(stages, unique=True)
    return table.read()
