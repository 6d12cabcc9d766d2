"""Retrain the model from a stream of verdicts, alongside the feature update and scoring streams."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.feature_tables import quarantine_null_keys
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import Lineage, FeatureSource
from swipesieve.models.registry import PRODUCTION
from swipesieve.operators.parallelism import cached
from swipesieve.operators.preprocessing import split_name
from swipesieve.operators.reshape import create_local_df
from swipesieve.operators.verdicts import is_valid_verdict
from swipesieve.schema import KEY, VERDICT, VERDICT_ORDER
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize, scratch_folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.streaming.runner import Pace, Running, await_all, start_stream
from swipesieve.streaming.scoring import start_gold_scoring

_SCORING_INTERVAL = "500 milliseconds"


def score_while_retraining(
    features: KeyedTable,
    updates: DataFrame,
    label_feed: DataFrame,
    model: ModelLifecycle,
    pace: Pace,
) -> KeyedTable:
    """Score into gold with one stream while other streams upsert ``updates`` and retrain on ``label_feed``.

    A transaction is scored whenever its features change, and after every promotion until it has a
    verdict. Updates available at startup are merged and scored first, so that the first retraining
    includes their verdicts. If ``pace.every`` is set, all three streams then run until stopped.
    """
    workspace = features.workspace
    spec = TableSpec(
        "scoring_queue",
        StructType([features.spec.schema[KEY]]),
        "Transactions that are due a new score",
    )
    queue = AppendTable.create_if_absent(workspace, spec)
    queue.append_new(features.read([KEY]), [KEY])

    def upsert_and_enqueue(batch: DataFrame, token: str) -> None:
        with cached(batch):
            valid_updates = quarantine_null_keys(features, batch, token)
            features.merge(valid_updates, token)
            queue.append(valid_updates.select(KEY).distinct(), token)

    def start_updates(trigger: Pace) -> Running[KeyedTable]:
        return Running(
            start_stream(workspace, "updates", updates, upsert_and_enqueue, trigger),
            features,
        )

    def enqueue_unlabeled(verdicts: DataFrame, token: str) -> None:
        queue.append(features.read([KEY]).join(verdicts, KEY, "left_anti"), token)

    start_updates(replace(pace, every=None)).finish()
    scoring_trigger = Pace.backlog(workspace.spark, pace.every or _SCORING_INTERVAL)
    keys = queue.stream(scoring_trigger.options)
    scoring = start_gold_scoring(
        keys, features, lambda: model.registry.load(model.name), scoring_trigger
    )
    try:
        scoring.catch_up()
        retraining = start_retraining(
            label_feed, features, model, pace, on_promotion=enqueue_unlabeled
        )
        if pace.every:
            await_all([scoring, retraining, start_updates(pace)])
        else:
            retraining.finish()
            scoring.catch_up()
    finally:
        scoring.query.stop()
    return scoring.output


def start_retraining(
    label_feed: DataFrame,
    features: KeyedTable,
    model: ModelLifecycle,
    pace: Pace = Pace(),
    growth_threshold: float = 0.2,
    on_promotion: Callable[[DataFrame, str], None] = lambda verdicts, token: None,
) -> Running[AppendTable]:
    """Upsert verdicts and train a challenger whenever their count grows by the fraction ``growth_threshold``.

    Retraining on growth keeps the total cost a constant multiple of the last fit; other batches only
    look up their own keys. The train/test split is deterministic per transaction, so no model from this
    stream is evaluated on its training data. The output is the retraining log, where ``n_examples`` counts
    the verdicts that had matching features. The rest are deferred to the next retraining.
    """
    workspace = features.workspace
    source = label_feed.filter(is_valid_verdict()).select(KEY, VERDICT, *VERDICT_ORDER)
    spec = TableSpec(
        "verdicts",
        source.schema,
        "Each transaction's latest verdict",
        [KEY],
        sequence_by=VERDICT_ORDER,
    )
    verdicts = KeyedTable.create_if_absent(workspace, spec)
    log_ddl = "run_id string, n_verdicts bigint, n_examples bigint, model_version bigint, stage string"
    log_schema = StructType.fromDDL(log_ddl)
    retraining_log = AppendTable.create_if_absent(
        workspace, TableSpec("retrainings", log_schema, "Every retraining")
    )
    lineage, is_training = (
        Lineage([FeatureSource.of(features)], VERDICT),
        split_name(KEY) == "train",
    )
    n_verdicts = verdicts.read([KEY]).count()
    n_verdicts_at_last_fit = (
        retraining_log.read().agg(F.max("n_verdicts")).first()[0] or 0
    )

    def process_batch(batch: DataFrame, token: str) -> None:
        nonlocal n_verdicts, n_verdicts_at_last_fit
        with cached(batch):
            batch_keys = batch.select(KEY).distinct()
            n_verdicts += batch_keys.join(
                verdicts.find(batch_keys, [KEY]), KEY, "left_anti"
            ).count()
            verdicts.merge(batch, token)
        if (
            retraining_log.has(token)
            or n_verdicts < (1 + growth_threshold) * n_verdicts_at_last_fit
        ):
            return
        with scratch_folder(workspace.spark) as scratch:
            labels = verdicts.read([VERDICT])
            examples = materialize(
                labels.join(features.read(lineage.features), KEY), scratch
            )
            training = examples.filter(is_training)
            if training.select(VERDICT).distinct().count() < 2:
                return
            outcome = model.challenge(
                training, examples.filter(~is_training), lineage, token, scratch
            )
            if outcome.stage == PRODUCTION:
                on_promotion(labels, token)
            log_entry = (
                token,
                n_verdicts,
                examples.count(),
                outcome.version,
                outcome.stage,
            )
            retraining_log.append(
                create_local_df(workspace.spark, [log_entry], log_schema), token
            )
            n_verdicts_at_last_fit = n_verdicts

    return Running(
        start_stream(workspace, "retraining", source, process_batch, pace),
        retraining_log,
    )
