"""The model lifecycle from labelled data to production: train, evaluate, register, promote."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.models.ensemble import TreeEnsemble
from swipesieve.models.experiment import Experiment, new_run_id
from swipesieve.models.lineage import Lineage, FeatureLookups
from swipesieve.models.registry import (
    NO_STAGE,
    PRODUCTION,
    STAGING,
    ModelRegistry,
    ModelVersion,
)
from swipesieve.models.scoring import with_scores
from swipesieve.models.training import Boosting, fit_ensemble, prepare_training_data
from swipesieve.operators.classification import weighted_metrics
from swipesieve.operators.parallelism import parallel_map
from swipesieve.operators.preprocessing import split_name
from swipesieve.operators.ranking import compare_scores
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize
from swipesieve.storage.workspace import Workspace


@dataclass(frozen=True)
class TrainingRun:
    """``evaluated`` is the model that the logged metrics describe; ``final`` is the one promoted to Production."""

    version: int
    evaluated: TreeEnsemble
    final: TreeEnsemble


@dataclass(frozen=True)
class ChallengerResult:
    """The new version, its assigned stage, and the holdout rows with ``old_score`` and ``new_score``."""

    version: int
    stage: str
    scored: DataFrame


class ModelLifecycle:
    """Manages a named model through the registry and its experiment in a workspace."""

    def __init__(
        self, workspace: Workspace, name: str, method: Boosting = Boosting()
    ) -> None:
        self.workspace = workspace
        self.name = name
        self.method = method
        self.registry = ModelRegistry(workspace)
        self.experiment = Experiment(workspace, name)

    def train_and_promote(
        self, df: DataFrame, lineage: Lineage, run_id: str | None = None
    ) -> TrainingRun:
        """Evaluate a model on a random 75/25 train/test split, and promote a model fitted on all rows to Production.

        The two fits are independent, so they run in parallel. ``df`` is read several times.
        """
        run_id = run_id or new_run_id()
        is_training = split_name(lineage.key) == "train"
        filters = [is_training, F.lit(True)]
        datasets = prepare_training_data(
            df, lineage.label, lineage.features, filters, [self.method]
        )
        evaluated, refitted = parallel_map(
            df.sparkSession, lambda dataset: dataset.ensemble(self.method), datasets
        )
        split = F.when(is_training, "training").otherwise("testing")
        metrics_df = weighted_metrics(with_scores(df, evaluated), lineage.label, split)
        self.experiment.log(run_id, metrics_df, asdict(self.method))
        version, final = self._release(run_id, refitted, lineage, PRODUCTION)
        return TrainingRun(version, evaluated, final)

    def challenge(
        self,
        train_df: DataFrame,
        holdout_df: DataFrame,
        lineage: Lineage,
        run_id: str | None = None,
        scratch: Folder | None = None,
    ) -> ChallengerResult:
        """Fit a new version and promote it to Production if it improves holdout ROC AUC, else move it to Staging.

        The scored rows are materialised in ``scratch``. Rerunning the current champion's run keeps it in Production.
        """
        run_id = run_id or new_run_id()
        champion = self.registry.load(self.name)
        challenger = fit_ensemble(
            train_df, lineage.label, lineage.features, self.method
        )
        predictions_df = with_scores(
            with_scores(holdout_df, champion.ensemble, "old_"), challenger, "new_"
        )
        scored_df = materialize(
            predictions_df.select(lineage.key, lineage.label, "old_score", "new_score"),
            scratch,
        )
        comparison_df = compare_scores(
            scored_df, lineage.label, ["old_score", "new_score"], scratch
        )
        metrics_by_scorer = {row.scorer: row for row in comparison_df.collect()}
        old = metrics_by_scorer["old_score"]
        new = metrics_by_scorer["new_score"]
        auc_metrics = {"roc_auc_old": old.roc_auc, "roc_auc_new": new.roc_auc}
        settings = {**asdict(self.method), "champion_version": champion.version}
        self.experiment.log_values(
            run_id, auc_metrics, new.n_fraud + new.n_honest, settings
        )
        is_better = new.roc_auc is not None and new.roc_auc > old.roc_auc
        stage = PRODUCTION if is_better or champion.run_id == run_id else STAGING
        version, _ = self._release(run_id, challenger, lineage, stage)
        return ChallengerResult(version, stage, scored_df)

    def load(self, stage: str = PRODUCTION) -> tuple[ModelVersion, Lineage]:
        """Load the version in a stage and its feature lineage. It must have been trained in this experiment."""
        model = self.registry.load(self.name, stage)
        return model, self.experiment.load_model(model.run_id)[1]

    def score(self, requests_df: DataFrame, stage: str = PRODUCTION) -> DataFrame:
        """Score lookup keys (plus timestamps for point-in-time lookups), fetching features via the model's lineage."""
        model, lineage = self.load(stage)
        return with_scores(
            FeatureLookups(self.workspace, lineage).for_all(requests_df), model.ensemble
        )

    def has_released(self, run_id: str) -> bool:
        """Return whether a run's version has been assigned a stage, so that a rerun can skip it."""
        staged_df = self.registry.versions(self.name).filter(F.col("stage") != NO_STAGE)
        return not staged_df.filter(F.col("run_id") == run_id).isEmpty()

    def remove(self) -> None:
        """Drop the experiment's records, then archive and unregister the model. Other models are unaffected."""
        self.experiment.remove()
        self.registry.remove(self.name)

    def _release(
        self, run_id: str, model: TreeEnsemble, lineage: Lineage, stage: str
    ) -> tuple[int, TreeEnsemble]:
        """Save the model and register the reloaded copy, so the registry never holds an unreadable model."""
        artifact_path = self.experiment.save_model(run_id, model, lineage)
        reloaded, _ = self.experiment.load_model(run_id)
        version = self.registry.register(self.name, run_id, reloaded, artifact_path)
        self.registry.transition(
            self.name, version, stage, archive_existing=stage == PRODUCTION
        )
        return version, reloaded
