"""Streams that write predictions to gold tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.gold import (
    GOLD,
    GOLD_PROPERTIES,
    get_or_create_gold_table,
    score_as_of_by_group,
)
from swipesieve.models.lifecycle import ModelLifecycle
from swipesieve.models.lineage import FeatureLookups
from swipesieve.models.registry import ModelVersion, VersionLoader
from swipesieve.models.scoring import score_prefetched_keys, with_scores
from swipesieve.operators.parallelism import cached
from swipesieve.operators.reshape import require_columns, create_local_df
from swipesieve.schema import KEY
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import scratch_folder
from swipesieve.storage.tables import AppendTable, TableSpec
from swipesieve.storage.workspace import Workspace
from swipesieve.streaming.runner import Pace, Running, start_record_stream, start_stream

_PREDICTION_COLUMNS = (
    f"{KEY} bigint, model_version bigint, score double, prediction double"
)


def start_gold_scoring(
    keys: DataFrame,
    features: KeyedTable,
    load_model: Callable[[], ModelVersion],
    trigger: Pace = Pace(),
    output_features: Sequence[str] = (),
    rescan: bool = False,
) -> Running[KeyedTable]:
    """Score a stream of transaction keys into the gold table. Only the key is read, never a label.

    Each batch reads the current feature table and calls ``load_model``, so feature updates and model
    promotions take effect without a restart. Gold is upserted by key, so a ``rescan`` replaces its rows.
    """
    require_columns(
        features.columns, load_model().ensemble.columns, features.qualified_name
    )
    gold = get_or_create_gold_table(
        features.workspace, [features.spec.schema[name] for name in output_features]
    )

    def score_batch(batch: DataFrame, token: str) -> None:
        model = load_model()
        with cached(batch.distinct()) as batch_keys:
            batch_features = features.find(
                batch_keys, [*model.ensemble.columns, *output_features]
            )
            scored = score_prefetched_keys(
                batch_keys, batch_features, model.ensemble, KEY
            )
            gold.merge(
                scored.withColumn("model_version", F.lit(model.version)),
                token,
                unique=True,
            )

    source = keys.select(KEY).filter(F.isnotnull(KEY))
    return Running(
        start_stream(
            features.workspace, "to_gold", source, score_batch, trigger, rescan=rescan
        ),
        gold,
    )


def start_lineage_scoring(
    workspace: Workspace,
    model_name: str,
    requests: DataFrame,
    trigger: Pace = Pace(),
    shown: Sequence[str] = (),
) -> Running[KeyedTable]:
    """Score a stream of keys and timestamps into gold, looking up features from the Production model's lineage.

    Each batch uses the current model and feature tables. Gold stores the request, the looked-up ``shown``
    columns and the prediction. Requests with the same key are deduplicated regardless of arrival order,
    keeping the one that sorts last by timestamp columns and then by the remaining columns.
    """
    lifecycle = ModelLifecycle(workspace, model_name)
    _, lineage = lifecycle.load()
    lookups, time_cols = FeatureLookups(workspace, lineage), [
        source.at for source in lineage.sources if source.at
    ]
    required_cols = [*(source.key for source in lineage.sources), *time_cols]
    require_columns(
        [*requests.columns, *lineage.features], required_cols, "the requests"
    )
    with scratch_folder(workspace.spark) as scratch:
        empty_requests = create_local_df(workspace.spark, [], requests.schema)
        enriched = lookups.for_batch(empty_requests, scratch).select(
            *requests.columns, *shown
        )
    schema = StructType(
        [*enriched.schema.toNullable(), *StructType.fromDDL(_PREDICTION_COLUMNS)[1:]]
    )
    sequence_cols = sorted(
        requests.drop(lineage.key).columns, key=lambda name: name not in time_cols
    )
    comment = "The fraud prediction for each request"
    spec = TableSpec(
        GOLD,
        schema,
        comment,
        [lineage.key],
        sequence_by=sequence_cols,
        properties=GOLD_PROPERTIES,
    )
    gold = KeyedTable.create_if_absent(workspace, spec)

    def score_batch(batch: DataFrame, token: str) -> None:
        nonlocal lineage, lookups
        model, current_lineage = lifecycle.load()
        if current_lineage != lineage:
            lineage, lookups = current_lineage, FeatureLookups(
                workspace, current_lineage
            )
        with scratch_folder(workspace.spark) as scratch:
            scored = with_scores(
                lookups.for_batch(batch.distinct(), scratch), model.ensemble
            )
            gold.merge(scored.withColumn("model_version", F.lit(model.version)), token)

    source = requests.filter(F.isnotnull(lineage.key))
    return Running(
        start_stream(workspace, "to_gold", source, score_batch, trigger), gold
    )


def start_stateless_scoring(
    workspace: Workspace, parsed: DataFrame, model: ModelVersion, trigger: Pace = Pace()
) -> Running[AppendTable]:
    """Score every landing record using its own feature columns, with no lookup or shuffle."""
    schema = StructType.fromDDL(
        f"file_id bigint, line_no bigint, {_PREDICTION_COLUMNS}"
    )
    spec = TableSpec(
        "landing_gold",
        schema,
        "The fraud prediction for each landing record",
        properties=GOLD_PROPERTIES,
    )
    gold = AppendTable.create_if_absent(workspace, spec)

    def score_batch(batch: DataFrame, token: str) -> None:
        gold.append(
            with_scores(batch, model.ensemble).withColumn(
                "model_version", F.lit(model.version)
            ),
            token,
        )

    return Running(
        start_record_stream(
            workspace, "to_landing_gold", parsed, score_batch, trigger, [gold]
        ),
        gold,
    )


def start_point_in_time_scoring(
    workspace: Workspace,
    transactions: DataFrame,
    get_version_loaders: Callable[[], Sequence[VersionLoader]],
    trigger: Pace = Pace(),
) -> Running[AppendTable]:
    """Score every payment with the model version that was active at its event time, however late it arrives."""
    comment = "The prediction of the model in service at each payment"
    spec = TableSpec(
        "handover_gold",
        StructType.fromDDL(_PREDICTION_COLUMNS),
        comment,
        properties=GOLD_PROPERTIES,
    )
    gold = AppendTable.create_if_absent(workspace, spec)

    def score_batch(batch: DataFrame, token: str) -> None:
        with scratch_folder(workspace.spark) as scratch:
            gold.append(
                score_as_of_by_group(
                    batch, get_version_loaders(), "occurred_at", scratch
                ),
                token,
            )

    return Running(
        start_stream(
            workspace, "to_handover_gold", transactions, score_batch, trigger, [gold]
        ),
        gold,
    )
