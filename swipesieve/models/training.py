"""Train tree classifiers. Every pass over the training data runs on the cluster."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from swipesieve.errors import TrainingError
from swipesieve.functions.numeric import exceeds
from swipesieve.functions.sql import without_whole_stage_codegen, double, quote, text
from swipesieve.models.binned_boosting import LARGEST_INPUT, BinnedRows, BinnedTree
from swipesieve.models.ensemble import Node, Tree, TreeEnsemble, indicator_name
from swipesieve.models.scoring import with_scores
from swipesieve.operators.parallelism import parallel_map
from swipesieve.operators.preprocessing import (
    MISSING,
    SEED,
    fill_missing_sql,
    fit_vocabulary,
    fit_modes_by_subset,
)
from swipesieve.storage.scratch import scratch_folder, get_checkpoint_folder

# Spark ML's boosting keeps several objects per row and shuffles at every tree level, so it only suits small datasets.
MIN_BINNED_ROWS = 50_000

_MIN_ROWS_PER_TASK = 15_000
_MAX_SMALL_TASKS = 32
_MAX_ROWS_PER_TASK = 1_000_000
# Stored node values are quantized to multiples of this step, so their sums are exact in any order.
_VALUE_STEP = 1 / 65536


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree hyperparameters. Training takes one pass over the data per level of each tree."""

    trees: int = 50
    max_depth: int = 6
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    seed: int = SEED

    def estimator(self) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Trees are trained in parallel, which takes far fewer passes than boosting."""

    trees: int = 50
    max_depth: int = 8
    min_leaf_rows: int = 5
    seed: int = SEED

    def estimator(self) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            impurity="entropy",
            seed=self.seed,
        )


@dataclass(frozen=True)
class PreparedVectors:
    """Training data stored as feature ``vectors``, reusable across model fits.

    ``stages`` holds the preprocessing stages that built the vectors from raw columns. ``fills`` maps
    feature names to fill values, in vector order.
    """

    vectors: DataFrame
    label: str
    stages: list
    fills: Mapping[str, float]

    def classifier(self, config: Boosting | Forest) -> PipelineModel:
        """Fit a tree classifier and return it with the preprocessing stages as a ``PipelineModel``."""
        return PipelineModel(
            [*self.stages, config.estimator().setLabelCol(self.label).fit(self.vectors)]
        )

    def ensemble(self, config: Boosting) -> TreeEnsemble:
        """Fit boosted trees and return them in the registry format, dropping unused one-hot indicators."""
        trees = _export_trees(
            self.vectors.sparkSession,
            self.classifier(config).stages[-1],
            list(self.fills),
        )
        return _build_ensemble(self.fills, trees)


@dataclass(frozen=True)
class PreparedBins:
    """Counterpart of ``PreparedVectors`` that stores binned features, for boosting on large datasets."""

    rows: BinnedRows
    stages: list
    fills: Mapping[str, float]

    def classifier(self, config: Boosting) -> PipelineModel:
        return PipelineModel([*self.stages, EnsembleStage.of(self.ensemble(config))])

    def ensemble(self, config: Boosting) -> TreeEnsemble:
        if (
            min(config.trees, config.max_depth + 1, config.min_leaf_rows) < 1
            or not 0 < config.learning_rate <= 1
        ):
            raise TrainingError(f"a setting is out of range in {config}")
        trees = self.rows.boost(
            config.trees, config.max_depth, config.learning_rate, config.min_leaf_rows
        )
        return _build_ensemble(self.fills, [self._exported(tree) for tree in trees])

    def _exported(self, tree: BinnedTree) -> Tree:
        feature_names = list(self.fills)
        nodes = {
            node_no: Node(None, None, _quantize(2 * value))
            for node_no, value in tree.values.items()
        }
        for node_no, split in tree.splits.items():
            feature_index, threshold = self.rows.test_of(split)
            nodes[node_no] = Node(
                feature_names[feature_index], threshold, nodes[node_no].value
            )
        return nodes


class EnsembleStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that wraps a ``TreeEnsemble`` and adds a two-class ``probability`` vector."""

    ensemble = Param(Params._dummy(), "ensemble", "the fill values and trees, as JSON")

    @classmethod
    def of(cls, ensemble: TreeEnsemble) -> "EnsembleStage":
        stage = cls()
        stage.set(stage.ensemble, ensemble.to_json())
        return stage

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability as ``_score``. The ensemble imputes and encodes the raw columns itself."""
        return with_scores(
            df, TreeEnsemble.from_json(self.getOrDefault(self.ensemble)), "_"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = array_to_vector(F.array(1 - F.col("_score"), "_score"))
        return self.scored(dataset).select(
            *map(quote, dataset.columns), probability.alias("probability")
        )


def prepare_training_data(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    subsets: Sequence[Column],
    configs: Sequence[Boosting | Forest],
) -> list[PreparedVectors | PreparedBins]:
    """Fit preprocessing on each subset of ``df`` and materialize the result for training with ``configs``.

    ``subsets`` holds one filter condition per subset. Labels must be 0 or 1.

    Numeric nulls and NaNs are imputed with the mode, with values counted once for all subsets. String
    nulls are replaced with ``missing`` before one-hot encoding, and unseen categories encode as all zeros.
    Categories with fewer than ``min_leaf_rows`` rows get no indicator, since no tree could split on it.
    """
    # Ensure the shared checkpoint directory is set before checkpointing.
    get_checkpoint_folder(df.sparkSession)
    categorical = [
        name
        for name, dtype in df.select(*map(quote, features)).dtypes
        if dtype == "string"
    ]
    numeric = [name for name in features if name not in categorical]
    row_counts = df.agg(*map(F.count_if, subsets)).first()
    if not all(row_counts):
        raise TrainingError("there are no labelled rows to train on")
    modes = (
        fit_modes_by_subset(df, numeric, subsets) if numeric else [{} for _ in subsets]
    )
    min_leaf_rows = min(config.min_leaf_rows for config in configs)

    def prepare_subset(index: int) -> PreparedVectors | PreparedBins:
        train_df = df.filter(subsets[index]).select(label, *map(quote, features))
        fills = {
            name: max(-LARGEST_INPUT, min(LARGEST_INPUT, mode or 0.0))
            for name, mode in modes[index].items()
        }
        categories = defaultdict(list)
        for row in (
            fit_vocabulary(train_df, categorical, min_leaf_rows).sort("slot").collect()
            if categorical
            else ()
        ):
            categories[row.column_name].append(row.category)
        if not fills and not categories:
            raise TrainingError("no feature has values to learn from")
        preprocessor = Pipeline(stages=_preprocessing_stages(fills, categories)).fit(
            train_df
        )
        indicators = {
            indicator_name(name, category): 0.0
            for name in categories
            for category in categories[name]
        }
        if row_counts[index] >= MIN_BINNED_ROWS and all(
            isinstance(config, Boosting) for config in configs
        ):
            raw_df = train_df.select(*map(quote, [label, *fills, *categories])).fillna(
                MISSING
            )
            cores = math.ceil(
                df.sparkSession.sparkContext.defaultParallelism / len(subsets)
            )
            vocabularies = list(categories.values())
            binned = BinnedRows.of(
                raw_df,
                row_counts[index],
                list(fills.values()),
                vocabularies,
                configs[0].seed,
                cores,
            )
            return PreparedBins(binned, preprocessor.stages, fills | indicators)
        # Training takes hundreds of passes. Checkpoint to avoid repeating preprocessing per pass or on executor loss.
        repartitioned_df = repartition_for_training(train_df, row_counts[index])
        vectors_df = (
            preprocessor.transform(repartitioned_df)
            .select(label, "features")
            .checkpoint()
        )
        return PreparedVectors(
            vectors_df, label, preprocessor.stages, fills | indicators
        )

    return parallel_map(df.sparkSession, prepare_subset, range(len(subsets)))


def fit_classifier(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    config: Boosting | Forest,
    categorical: Sequence[str] = (),
) -> PipelineModel:
    """Preprocess all rows and fit a Spark ML model. Only the label and feature columns are used."""
    return prepare_training_data(
        df, label, [*numeric, *categorical], [F.lit(True)], [config]
    )[0].classifier(config)


def fit_ensemble(
    df: DataFrame, label: str, features: Sequence[str], config: Boosting = Boosting()
) -> TreeEnsemble:
    """Preprocess all rows, fit boosted trees and return them in the registry format."""
    return prepare_training_data(df, label, features, [F.lit(True)], [config])[
        0
    ].ensemble(config)


def classify(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score`` (the fraud probability) and ``prediction`` using a model from ``fit_classifier``."""
    if isinstance(final_stage := model.stages[-1], EnsembleStage):
        scored_df = final_stage.scored(df)
        score = F.col("_score")
    else:
        scored_df = model.transform(df)
        # A forest trained without fraud examples outputs a probability for only one class.
        score = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    return scored_df.select(*df.columns, score.alias("score")).withColumn(
        "prediction", exceeds(F.col("score"), 0.5)
    )


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition evenly for iterative training, balancing memory use against task launch overhead.

    The partition count depends only on the row count, so the same data yields the same model on any cluster.
    """
    min_partitions = min(_MAX_SMALL_TASKS, row_count // _MIN_ROWS_PER_TASK)
    return df.repartition(max(1, min_partitions, row_count // _MAX_ROWS_PER_TASK))


def column_stage(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so their constants are saved with the model."""
    (first_name, first_sql), *rest = expressions.items()
    columns = ", ".join(
        f"{sql} AS {quote(name)}"
        for name, sql in [(first_name, without_whole_stage_codegen(first_sql)), *rest]
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _preprocessing_stages(
    fills: Mapping[str, float], categories: Mapping[str, Sequence[str]]
) -> list:
    """Build the stages that transform raw columns into the ``features`` vector."""
    limit = double(LARGEST_INPUT)
    numeric_exprs = {
        f"_number_{index}": f"greatest(-{limit}, least({limit}, {fill_missing_sql(name, fill)}))"
        for index, (name, fill) in enumerate(fills.items())
    }
    # OneHotEncoder rejects the empty string as a category, so prefix every value.
    string_exprs = {
        f"_text_{name}": f"concat('=', coalesce({quote(name)}, {text(MISSING)}))"
        for name in categories
    }
    stages = [column_stage(numeric_exprs | string_exprs)]
    index_cols, indicator_cols = (
        [f"_{prefix}_{name}" for name in categories]
        for prefix in ("index", "indicators")
    )
    # Use one indexer per column: a multi-column indexer pads shorter label lists with nulls, which the encoder rejects.
    for labels, input_col, index_col in zip(
        categories.values(), string_exprs, index_cols, strict=True
    ):
        stages.append(
            StringIndexerModel.from_labels(
                [f"={label}" for label in labels], input_col, index_col, "keep"
            )
        )
    if categories:
        # Unseen categories get the last index, so dropLast encodes them as all zeros.
        stages.append(
            OneHotEncoder(
                inputCols=index_cols, outputCols=indicator_cols, dropLast=True
            )
        )
    return [
        *stages,
        VectorAssembler(
            inputCols=[*numeric_exprs, *indicator_cols], outputCol="features"
        ),
    ]


def _build_ensemble(fills: Mapping[str, float], trees: Sequence[Tree]) -> TreeEnsemble:
    full_ensemble = TreeEnsemble(0.0, fills, trees)
    unused_indicators = full_ensemble.indicators.keys() - {
        node.feature for tree in trees for node in tree.values()
    }
    return TreeEnsemble(
        0.0,
        {name: fill for name, fill in fills.items() if name not in unused_indicators},
        trees,
    )


def _quantize(value: float) -> float:
    return round(value / _VALUE_STEP) * _VALUE_STEP


def _export_trees(
    spark: SparkSession, fitted: GBTClassificationModel, features: Sequence[str]
) -> list[Tree]:
    """Extract the trees from Spark ML's saved model format, the only public source of internal node values."""
    nodes_by_tree = defaultdict(dict)
    with scratch_folder(spark) as scratch:
        fitted.save(f"{scratch.path}/trees")
        for tree_id, node in (
            spark.read.parquet(f"{scratch.path}/trees/data")
            .select("treeID", "nodeData")
            .collect()
        ):
            nodes_by_tree[tree_id][node.id] = node
    # Spark's weighted tree outputs sum to half the log-odds, so double the weights.
    weights = [2 * weight for weight in fitted.treeWeights]
    return [
        _subtree(nodes_by_tree[tree_id], 0, 1, weight, features)
        for tree_id, weight in enumerate(weights)
    ]


def _subtree(
    saved_nodes: Mapping[int, Row],
    saved_id: int,
    number: int,
    weight: float,
    features: Sequence[str],
) -> Tree:
    node = saved_nodes[saved_id]
    value = _quantize(weight * node.prediction)
    if node.leftChild < 0:
        return {number: Node(None, None, value)}
    split_value = node.split.leftCategoriesOrThreshold[0]
    child_ids = [node.leftChild, node.rightChild]
    if node.split.numCategories > 0:
        # For a one-hot indicator, Spark stores the left branch's category, which can be 0 or 1.
        threshold, (left_id, right_id) = 0.5, (
            child_ids if split_value == 0 else child_ids[::-1]
        )
    else:
        # Spark branches left on x <= threshold, which is equivalent to x < the next representable double.
        threshold, (left_id, right_id) = (
            math.nextafter(split_value, math.inf),
            child_ids,
        )
    return {
        number: Node(features[node.split.featureIndex], threshold, value),
        **_subtree(saved_nodes, left_id, 2 * number, weight, features),
        **_subtree(saved_nodes, right_id, 2 * number + 1, weight, features),
    }
