"""Experiment tracking: metrics and model artifacts of training runs."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import ModelNotFoundError
from swipesieve.models.ensemble import TreeEnsemble
from swipesieve.models.lineage import Lineage
from swipesieve.operators.reshape import create_local_df
from swipesieve.storage.folders import Folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.storage.workspace import Workspace

METRIC_DECIMALS = 2

_METRICS_SCHEMA = "run_id string, metric string, metric_value double, rounded_value double, n_rows bigint, settings string"


class Experiment:
    """A metrics table and a folder of model artifacts, both created if absent."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._workspace = workspace
        self._artifacts = workspace.artifacts / name
        self._spec = TableSpec(
            f"{name}_metrics",
            StructType.fromDDL(_METRICS_SCHEMA),
            f"Metrics of the runs of {name}",
        )
        self._table: AppendTable | None = None

    def log(
        self,
        run_id: str,
        metrics_df: DataFrame,
        settings: Mapping[str, object] | None = None,
    ) -> bool:
        """Append a run's ``metric``, ``metric_value`` and ``n_rows``. Logging the same run again is a no-op."""
        extra_cols = {
            "run_id": F.lit(run_id),
            "rounded_value": F.bround("metric_value", METRIC_DECIMALS),
            "settings": F.lit(json.dumps(settings or {}, default=str)),
        }
        return self._metrics_table().append(
            metrics_df.withColumns(extra_cols), _run_filename(run_id)
        )

    def log_values(
        self,
        run_id: str,
        values: Mapping[str, float | None],
        n_rows: int,
        settings: Mapping[str, object],
    ) -> bool:
        """Like ``log``, but for metric values that are already on the driver."""
        rows = [(metric, value, n_rows) for metric, value in values.items()]
        metrics_df = create_local_df(
            self._workspace.spark,
            rows,
            "metric string, metric_value double, n_rows bigint",
        )
        return self.log(run_id, metrics_df, settings)

    def metrics(self) -> DataFrame:
        """Return one row per logged run and metric."""
        return self._metrics_table().read()

    def save_model(self, run_id: str, ensemble: TreeEnsemble, lineage: Lineage) -> str:
        """Save a run's model with its lineage and return the path. An existing model is never overwritten."""

        def write_artifacts(folder: Folder) -> None:
            folder.publish_text("model.json", ensemble.to_json())
            folder.publish_text("lineage.json", lineage.to_json())

        self._artifacts.publish(_run_filename(run_id), write_artifacts)
        return (self._artifacts / _run_filename(run_id)).path

    def load_model(self, run_id: str) -> tuple[TreeEnsemble, Lineage]:
        """Load a run's saved model and its lineage."""
        run_folder = self._artifacts / _run_filename(run_id)
        if not run_folder.exists():
            raise ModelNotFoundError(
                f"run {run_id!r} saved no model in {self._artifacts.path}"
            )
        lineage = Lineage.from_json(run_folder.read_text("lineage.json"))
        return TreeEnsemble.from_json(run_folder.read_text("model.json")), lineage

    def remove(self) -> None:
        """Drop the metrics table and delete the saved models."""
        self._workspace.drop_table(self._spec.name)
        self._workspace.discard(self._artifacts)
        self._table = None

    def _metrics_table(self) -> AppendTable:
        self._table = self._table or AppendTable.create_if_absent(
            self._workspace, self._spec
        )
        return self._table


def new_run_id() -> str:
    return uuid.uuid4().hex


def _run_filename(run_id: str) -> str:
    """Return a safe file name for an arbitrary run ID."""
    return f"run_{uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex}"
