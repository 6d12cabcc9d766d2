"""Model registry backed by a table of model versions and stages, with query helpers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import ModelNotFoundError
from swipesieve.functions.temporal import timestamp_ntz_literal
from swipesieve.models.ensemble import TreeEnsemble
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.reshape import conform_to_schema, create_local_df
from swipesieve.operators.timeline import NearestNonNull, Timeline
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace

NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (NO_STAGE, STAGING, PRODUCTION, ARCHIVED)
ACTIVE_STAGES = (STAGING, PRODUCTION)
VERSION_KEY = ("model_name", "model_version")

# Loaded models are shipped with every task, so versions are loaded in groups of about this many nodes.
NODES_PER_GROUP = 2_000_000

_VERSION_COLUMNS = """
    run_id string, model_name string, model_version bigint, stage string, promoted_at timestamp_ntz, source string,
    base_margin double, inputs array<struct<feature string, fill_value double>>,
    nodes array<struct<tree_no int, node_no int, feature string, threshold double, node_value double>>
"""


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version, loaded for scoring."""

    version: int
    run_id: str
    promoted_at: datetime | None
    ensemble: TreeEnsemble

    @classmethod
    def from_row(cls, row: Row) -> ModelVersion:
        ensemble = TreeEnsemble.from_columns(row.base_margin, row.inputs, row.nodes)
        return cls(row.model_version, row.run_id, row.promoted_at, ensemble)


VersionLoader = Callable[[], list[ModelVersion]]


def load_model(versions: DataFrame, name: str, stage: str = PRODUCTION) -> ModelVersion:
    """Load the highest version of a model in the given stage."""
    stage_versions_df = versions.filter(
        (F.col("model_name") == name) & (F.col("stage") == stage)
    )
    row = stage_versions_df.orderBy(F.desc("model_version")).first()
    if row is None:
        raise ModelNotFoundError(f"model {name!r} has no version in stage {stage}")
    return ModelVersion.from_row(row)


def version_groups(
    versions: DataFrame, name: str, promoted_only: bool = False
) -> list[VersionLoader]:
    """Split a model's versions into groups that fit in memory and return a loader for each group.

    Versions are grouped in order of most recent promotion. There is usually only one group.
    """
    model_versions_df = versions.filter(F.col("model_name") == name)
    sorted_df = model_versions_df.orderBy(
        F.desc("promoted_at"), F.desc("model_version")
    )
    version_rows = sorted_df.select(
        "model_version", "promoted_at", F.size("nodes")
    ).collect()
    if not version_rows:
        raise ModelNotFoundError(f"model {name!r} is not registered")
    groups, remaining_capacity = [[]], NODES_PER_GROUP
    for version, _, node_count in (
        row for row in version_rows if row.promoted_at or not promoted_only
    ):
        if node_count > remaining_capacity and groups[-1]:
            groups, remaining_capacity = [*groups, []], NODES_PER_GROUP
        groups[-1].append(version)
        remaining_capacity -= node_count

    def load_group(group: list[int]) -> list[ModelVersion]:
        return list(
            map(
                ModelVersion.from_row,
                model_versions_df.filter(F.col("model_version").isin(group)).collect(),
            )
        )

    return [partial(load_group, group) for group in groups]


def latest_per_stage(versions: DataFrame) -> DataFrame:
    """Return the highest version and the version count for each model and stage."""
    latest = F.max(F.struct("model_version", "run_id", "promoted_at"))
    grouped_df = versions.groupBy("model_name", "stage").agg(
        latest.alias("newest"), F.count("*").alias("n_versions")
    )
    return grouped_df.select("model_name", "stage", "newest.*", "n_versions")


def apply_stage_requests(requests_df: DataFrame) -> DataFrame:
    """Return each version's final stage, in lowercase, from a log of stage transition requests.

    No sequential replay is needed. A version keeps the stage from its latest request unless a later
    request for the same model and active stage sets ``archive_existing``. The first such request
    archives it.
    """
    order_by = ["requested_at", "request_id"]
    log_df = requests_df.withColumn("stage", F.lower("stage"))
    archives_existing = F.col("archive_existing") & F.col("stage").isin(
        [stage.lower() for stage in ACTIVE_STAGES]
    )
    successor = NearestNonNull(
        F.when(archives_existing, F.struct("requested_at", "model_version"))
    )
    with_successor_df = Timeline(log_df, ["model_name", "stage"], order_by).scan(
        log_df, after={"successor": successor}
    )
    return latest_per_key(with_successor_df, VERSION_KEY, order_by).select(
        *VERSION_KEY,
        F.when(F.isnull("successor"), F.col("stage"))
        .otherwise(ARCHIVED.lower())
        .alias("stage"),
        F.coalesce("successor.requested_at", "requested_at").alias("set_at"),
        F.col("successor.model_version").alias("replaced_by"),
    )


class ModelRegistry:
    """Registered models and their versions, stored in two keyed tables in a workspace."""

    def __init__(self, workspace: Workspace) -> None:
        self._spark = workspace.spark
        models_schema = StructType.fromDDL(
            "model_name string, created_at timestamp_ntz"
        )
        self._models = KeyedTable.create_if_absent(
            workspace,
            TableSpec(
                "registered_models",
                models_schema,
                "The names of registered models",
                keys=["model_name"],
            ),
        )
        versions_schema = StructType.fromDDL(_VERSION_COLUMNS)
        self._versions = KeyedTable.create_if_absent(
            workspace,
            TableSpec(
                "model_versions",
                versions_schema,
                "Model versions and their stages",
                keys=VERSION_KEY,
            ),
        )

    def models(self) -> DataFrame:
        return self._models.read()

    def versions(self, name: str | None = None) -> DataFrame:
        """Return all model versions, optionally filtered by model name."""
        versions_df = self._versions.read()
        return versions_df.filter(F.col("model_name") == name) if name else versions_df

    def load(self, name: str, stage: str = PRODUCTION) -> ModelVersion:
        """Load the highest version of a model currently in the given stage."""
        return load_model(self.versions(), name, stage)

    def import_versions(self, versions: DataFrame) -> ModelRegistry:
        """Import versions from another registry. The import is applied only once."""
        models_df = versions.select("model_name").withColumn(
            "created_at", timestamp_ntz_literal(_utc_now())
        )
        self._models.merge(models_df, token="import")
        self._versions.merge(
            conform_to_schema(versions, self._versions.spec.schema, fill_absent=True),
            "import",
            unique=True,
        )
        return self

    def create_model(self, name: str) -> None:
        """Register the model name if it does not already exist."""
        if self.models().filter(F.col("model_name") == name).isEmpty():
            self._models.merge(
                create_local_df(
                    self._spark, [(name, _utc_now())], self._models.spec.schema
                ),
                unique=True,
            )

    def register(
        self, name: str, run_id: str, ensemble: TreeEnsemble, source: str
    ) -> int:
        """Register a run's model as the next version, with no stage. Idempotent per model and run."""
        self.create_model(name)
        run_version = F.when(F.col("run_id") == run_id, F.col("model_version"))
        max_version, existing_version = (
            self.versions(name).agg(F.max("model_version"), F.max(run_version)).first()
        )
        if existing_version is not None:
            return existing_version
        next_version = (max_version or 0) + 1
        row = (
            run_id,
            name,
            next_version,
            NO_STAGE,
            None,
            source,
            *ensemble.to_columns(),
        )
        self._versions.merge(
            create_local_df(self._spark, [row], self._versions.spec.schema), unique=True
        )
        return next_version

    def transition(
        self, name: str, version: int, stage: str, archive_existing: bool = False
    ) -> None:
        """Transition a version to a stage, optionally archiving the stage's other versions in the same write."""
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}; use one of {', '.join(STAGES)}")
        is_target = F.col("model_version") == version
        should_archive = (F.col("stage") == stage) & F.lit(
            archive_existing and stage in ACTIVE_STAGES
        )
        affected_df = self.versions(name).filter(is_target | should_archive)
        if affected_df.filter(is_target).isEmpty():
            raise ModelNotFoundError(f"model {name!r} has no version {version}")
        is_promotion = (
            is_target & F.lit(stage == PRODUCTION) & (F.col("stage") != PRODUCTION)
        )
        updates = {
            "promoted_at": F.when(
                is_promotion, timestamp_ntz_literal(_utc_now())
            ).otherwise(F.col("promoted_at")),
            "stage": F.when(is_target, stage).otherwise(ARCHIVED),
        }
        self._versions.merge(affected_df.withColumns(updates), unique=True)

    def remove(self, name: str) -> None:
        """Archive a model's versions, then delete the versions and the model from the registry."""
        model_df = self.models().filter(F.col("model_name") == name)
        if model_df.isEmpty():
            return
        versions_df = self.versions(name)
        self._versions.merge(
            versions_df.withColumn("stage", F.lit(ARCHIVED)), unique=True
        )
        self._versions.delete(versions_df)
        self._models.delete(model_df)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
