"""Score data with a stored model through column expressions, feature lookups or a SQL function."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.functions.numeric import exceeds, logistic
from swipesieve.functions.sql import without_whole_stage_codegen, double, quote
from swipesieve.models import vectorized
from swipesieve.models.ensemble import Tree, TreeEnsemble
from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.operators.preprocessing import MISSING
from swipesieve.operators.reshape import require_columns

# Above this node count, code generation for the trees takes longer than scoring with an Arrow UDF.
MAX_COMPILED_NODES = 4000

_TERMS_PER_BRACKET = 64


def margin(model: TreeEnsemble) -> Column:
    """Return the model's log-odds for each row.

    Uses a native SQL expression, which needs no shuffle or Python worker. Models with more than
    ``MAX_COMPILED_NODES`` nodes fall back to an Arrow UDF.
    """
    if model.node_count > MAX_COMPILED_NODES:
        return vectorized.margin(model)
    return F.expr(_margin_sql(model))


def margins(models: Sequence[TreeEnsemble]) -> Column:
    """Return an array column with each model's log-odds."""
    if sum(model.node_count for model in models) > MAX_COMPILED_NODES:
        return vectorized.margins(models)
    return F.array(*map(margin, models))


def selected_model_margin(models: Sequence[TreeEnsemble], position: Column) -> Column:
    """Return each row's log-odds, evaluating only the model at index ``position``. A null index returns null."""
    if sum(model.node_count for model in models) > MAX_COMPILED_NODES:
        return vectorized.chosen_margin(models, position)
    cases = (
        F.when(position == index, margin(model)) for index, model in enumerate(models)
    )
    return F.coalesce(*cases, F.lit(None).cast("double"))


def with_scores(df: DataFrame, model: TreeEnsemble, prefix: str = "") -> DataFrame:
    """Add ``margin``, ``score`` and ``prediction`` to a batch or streaming DataFrame containing the model's inputs."""
    require_columns(df.columns, model.columns, "the rows to score")
    indicators = {
        name: (F.coalesce(F.col(quote(column)), F.lit(MISSING)) == category).cast(
            "double"
        )
        for name, (column, category) in model.indicators.items()
    }
    return with_margin(df.withColumns(indicators), margin(model), prefix).drop(
        *indicators
    )


def with_margin(df: DataFrame, log_odds: Column, prefix: str = "") -> DataFrame:
    """Add a ``margin`` column and derive ``score`` and ``prediction`` from it."""
    margin_col = f"{prefix}margin"
    return df.withColumn(margin_col, log_odds).withColumns(
        {
            f"{prefix}score": logistic(F.col(margin_col)),
            f"{prefix}prediction": exceeds(F.col(margin_col), 0),
        }
    )


def score_keys(
    keys: DataFrame,
    features: DataFrame,
    model: TreeEnsemble,
    key: str,
    unique: bool = False,
) -> DataFrame:
    """Left-join keys to a feature table and score the result.

    Features are returned as stored. Null or unmatched keys are scored using only the fill values and
    have ``features_found`` set to false. Set ``unique`` for distinct keys, which need no skew handling.
    """
    require_columns(features.columns, [key, *model.columns], "the feature table")
    lookup_df = features.withColumn("features_found", F.lit(True))
    joined_df = (
        keys.join(lookup_df, key, "left")
        if unique
        else join_many_to_one(keys, lookup_df, key)
    )
    return with_scores(
        joined_df.withColumn("features_found", F.isnotnull("features_found")), model
    )


def score_prefetched_keys(
    keys: DataFrame, features: DataFrame, model: TreeEnsemble, key: str
) -> DataFrame:
    """Score distinct keys like ``score_keys``, using ``features`` already fetched from the feature table.

    Rows are scored before the join, so only the margin and the features used downstream are shuffled.
    """
    require_columns(features.columns, [key, *model.columns], "the feature table")
    scored_df = with_scores(features, model).select(
        *map(quote, features.columns), F.lit(True).alias("features_found"), "margin"
    )
    joined_df = keys.join(scored_df, key, "left").withColumn(
        "features_found", F.isnotnull("features_found")
    )
    return with_margin(joined_df, F.coalesce("margin", F.lit(_all_null_margin(model))))


def register_function(
    spark: SparkSession,
    name: str,
    model: TreeEnsemble,
    arguments: Sequence[str],
    arrow: bool = False,
) -> None:
    """Register a session-scoped function ``name(arguments...)`` that returns the model's prediction.

    By default this is a SQL function, which Spark inlines into the calling query. An Arrow UDF is
    registered instead if ``arrow`` is set or the model is very large.
    """
    require_columns(arguments, model.inputs, f"the arguments of {name}")
    if arrow or model.node_count > MAX_COMPILED_NODES:
        spark.udf.register(
            name, vectorized.model_udf(model, list(arguments), as_prediction=True)
        )
        return
    parameters = ", ".join(f"{quote(argument)} DOUBLE" for argument in arguments)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote(name)}({parameters}) RETURNS DOUBLE "
        f"RETURN CAST({_margin_sql(model)} > 0 AS DOUBLE)"
    )


def _all_null_margin(model: TreeEnsemble) -> float:
    """Compute the margin for a row in which every column is null."""
    inputs = {
        **model.fills,
        **{
            name: float(category == MISSING)
            for name, (_, category) in model.indicators.items()
        },
    }
    total = float(model.base_margin)
    for tree in model.trees:
        node_no = 1
        while (node := tree[node_no]).feature is not None:
            node_no = (
                2 * node_no
                if inputs[node.feature] < node.threshold
                else 2 * node_no + 1
            )
        total += node.value
    return total


def _margin_sql(model: TreeEnsemble) -> str:
    base_margin_sql = without_whole_stage_codegen(double(model.base_margin))
    return _sum_sql(
        [base_margin_sql, *(_tree_sql(model, tree, 1) for tree in model.trees)]
    )


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum with a shallow expression tree, using few parentheses because they are slow to parse."""
    if len(terms) <= _TERMS_PER_BRACKET:
        return " + ".join(terms)
    midpoint = len(terms) // 2
    return f"({_sum_sql(terms[:midpoint])}) + ({_sum_sql(terms[midpoint:])})"


def _tree_sql(model: TreeEnsemble, tree: Tree, number: int) -> str:
    """Compile the subtree rooted at node ``number`` to SQL.

    Split conditions are written so that null and NaN fail them and take the same branch as the fill value.
    """
    feature, threshold, value = tree[number]
    if feature is None:
        return double(value)
    left = _tree_sql(model, tree, 2 * number)
    right = _tree_sql(model, tree, 2 * number + 1)
    fill = model.fills[feature]
    if fill < threshold:
        return f"IF(nanvl({quote(feature)}, {double(fill)}) >= {double(threshold)}, {right}, {left})"
    return f"IF({quote(feature)} < {double(threshold)}, {left}, {right})"
