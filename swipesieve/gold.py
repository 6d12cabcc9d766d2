"""The gold table, which holds the current prediction for each transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from swipesieve.functions.temporal import is_before
from swipesieve.models.registry import ModelVersion, VersionLoader
from swipesieve.models.scoring import (
    selected_model_margin,
    score_keys,
    with_margin,
    with_scores,
)
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.latest import latest_per_key
from swipesieve.operators.parallelism import cached
from swipesieve.operators.reshape import require_columns, union_by_name
from swipesieve.schema import KEY, UPDATE_ORDER
from swipesieve.storage.folders import Folder
from swipesieve.storage.keyed_table import KeyedTable
from swipesieve.storage.scratch import materialize
from swipesieve.storage.tables import TableSpec
from swipesieve.storage.workspace import Workspace

GOLD = "gold"
GOLD_PROPERTIES = {"quality": "gold"}

_GOLD_SCHEMA = f"{KEY} bigint, model_version bigint, features_found boolean, score double, prediction double"


def get_or_create_gold_table(
    workspace: Workspace, feature_fields: Sequence[StructField] = ()
) -> KeyedTable:
    """Return the gold table, creating it if needed. ``feature_fields`` are stored with each prediction."""
    schema = StructType([*StructType.fromDDL(_GOLD_SCHEMA), *feature_fields])
    spec = TableSpec(
        GOLD,
        schema,
        "The fraud prediction for each transaction",
        [KEY],
        properties=GOLD_PROPERTIES,
    )
    return KeyedTable.create_if_absent(workspace, spec)


def score_into_gold(
    gold: KeyedTable,
    keys: DataFrame,
    features: DataFrame,
    model: ModelVersion,
    token: str | None = None,
) -> None:
    """Score ``keys``, which must be distinct, using their ``features`` and upsert the predictions into gold."""
    scored = score_keys(keys, features, model.ensemble, KEY, unique=True)
    gold.merge(
        scored.withColumn("model_version", F.lit(model.version)), token, unique=True
    )


def rescore(
    gold: KeyedTable, changed_features: DataFrame, model: ModelVersion, token: str
) -> DataFrame:
    """Rescore the gold rows whose features changed and return their old and new predictions.

    ``changed_features`` must have one row per key; keys missing from gold are ignored. The call is
    idempotent: retrying with the same ``token`` leaves gold unchanged and returns the same result.
    """
    if not gold.has(token):
        matched_features = changed_features.join(gold.read([KEY]), KEY, "left_semi")
        gold.merge(_score_matched_features(matched_features, model), token, unique=True)
    old = gold.read(version=gold.version_of(token) - 1).selectExpr(
        KEY,
        "features_found AS was_found",
        "score AS old_score",
        "prediction AS old_prediction",
    )
    return old.join(
        gold.read_merge(token).selectExpr(
            KEY, "score AS new_score", "prediction AS new_prediction"
        ),
        KEY,
    )


def rescore_late_arrivals(
    gold: KeyedTable, features: KeyedTable, model: ModelVersion
) -> DataFrame:
    """Rescore the gold rows that were scored only on imputed values and whose features have since arrived.

    Returns their old and new predictions. Nothing is written to gold if there are no such rows.
    """
    start_version = gold.version()
    with cached(
        gold.read(["features_found"]).filter("NOT features_found").select(KEY)
    ) as pending_keys:
        late_features = features.find(pending_keys)
        if not late_features.isEmpty():
            gold.merge(_score_matched_features(late_features, model), unique=True)
    return backfilled_predictions_since(gold, start_version)


def backfilled_predictions_since(gold: KeyedTable, version: int) -> DataFrame:
    """Return the old and new predictions of rows whose features were missing at ``version`` and are now present."""
    old = gold.read(version=version).filter("NOT features_found")
    new = gold.read().filter("features_found")
    return old.selectExpr(
        KEY, "score AS old_score", "prediction AS old_prediction"
    ).join(
        new.selectExpr(KEY, "score AS new_score", "prediction AS new_prediction"), KEY
    )


def features_as_of_scoring(
    keys: DataFrame, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the point-in-time features, if any, for each of the distinct ``keys`` as of its ``scored_at``."""
    prior_updates = join_many_to_one(updates, keys, KEY, "inner").filter(
        F.col("arrived_at") <= F.col("scored_at")
    )
    history = union_by_name([snapshot.join(keys, KEY, "left_semi"), prior_updates])
    return latest_per_key(history, [KEY], UPDATE_ORDER).select(*snapshot.columns)


def score_as_of_by_group(
    df: DataFrame, loaders: Sequence[VersionLoader], time_col: str, scratch: Folder
) -> DataFrame:
    """Apply ``score_as_of`` across the promoted ``version_groups``, loading only one group at a time."""
    *newer_loaders, load_oldest = loaders
    scored_dfs = []
    for load_versions in newer_loaders:
        versions = load_versions()
        in_group = F.coalesce(
            ~is_before(time_col, min(model.promoted_at for model in versions)),
            F.lit(False),
        )
        scored_dfs.append(
            materialize(score_as_of(df.filter(in_group), versions, time_col), scratch)
        )
        df = df.filter(~in_group)
    return union_by_name([*scored_dfs, score_as_of(df, load_oldest(), time_col)])


def score_as_of(
    df: DataFrame, versions: Sequence[ModelVersion], time_col: str
) -> DataFrame:
    """Score each row with the latest model promoted as of ``time_col``, breaking ties by highest version.

    Rows whose timestamp is null or precedes the first promotion get a null version and score.
    """
    promoted = [model for model in versions if model.promoted_at]
    newest_first = sorted(
        promoted, key=lambda model: (model.promoted_at, model.version), reverse=True
    )
    require_columns(
        df.columns,
        {name for model in promoted for name in model.ensemble.inputs},
        "the rows to score",
    )
    cases = (
        F.when(~is_before(time_col, model.promoted_at), index)
        for index, model in enumerate(newest_first)
    )
    model_index = F.coalesce(*cases, F.lit(None).cast("int"))
    version = F.lit([model.version for model in newest_first]).cast("array<bigint>")[
        model_index
    ]
    log_odds = selected_model_margin(
        [model.ensemble for model in newest_first], model_index
    )
    return with_margin(df.withColumn("model_version", version), log_odds)


def _score_matched_features(features: DataFrame, model: ModelVersion) -> DataFrame:
    metadata_columns = {
        "model_version": F.lit(model.version),
        "features_found": F.lit(True),
    }
    return with_scores(features, model.ensemble).withColumns(metadata_columns)
