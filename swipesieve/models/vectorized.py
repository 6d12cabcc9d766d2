"""Vectorized tree scoring on Arrow batches, for when a SQL expression would be too large to compile.

Used for very large models and for diagnostics that evaluate a model dozens of times per row.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.functions.matrix import as_array, as_matrix
from swipesieve.functions.sql import quote
from swipesieve.models.ensemble import Tree, TreeEnsemble

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Inputs = Mapping[str, np.ndarray]
Variants = Callable[
    [TreeEnsemble, Inputs, list[np.ndarray], np.ndarray], Iterable[np.ndarray]
]


def model_udf(
    model: TreeEnsemble, arguments: list[str], as_prediction: bool = False
) -> Callable[..., Column]:
    """Build an Arrow UDF that takes the ``arguments`` columns and returns the model's margin or prediction."""

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            margin = _margin(
                model, dict(zip(arguments, columns, strict=True)), len(columns[0])
            )
            yield pa.array((margin > 0).astype(float) if as_prediction else margin)

    return score_batches


def margin(model: TreeEnsemble) -> Column:
    """Return the model's margin, passing its inputs to the Python worker as a single array column."""
    input_names = model.inputs

    @F.arrow_udf("double")
    def score_batch(arrays: pa.Array) -> pa.Array:
        columns = map(pa.array, as_matrix(arrays, len(input_names)))
        return pa.array(
            _margin(model, dict(zip(input_names, columns, strict=True)), len(arrays))
        )

    return score_batch(as_array(input_names))


def margins(models: Sequence[TreeEnsemble]) -> Column:
    """Return an array of each model's margin, passing the inputs to the Python worker once for all models."""
    input_names = sorted({name for model in models for name in model.inputs})

    @F.arrow_udf("array<double>")
    def score_batch(*columns: pa.Array) -> pa.Array:
        inputs = dict(zip(input_names, columns, strict=True))
        return _to_list_array(
            np.column_stack(
                [_margin(model, inputs, len(columns[0])) for model in models]
            )
        )

    return score_batch(*map(quote, input_names))


def chosen_margin(models: Sequence[TreeEnsemble], position: Column) -> Column:
    """Return each row's margin, evaluating only the model at index ``position``. A null index returns null."""
    input_names = sorted({name for model in models for name in model.inputs})

    @F.arrow_udf("double")
    def score_batch(*columns: pa.Array) -> pa.Array:
        model_indices = columns[0].fill_null(-1).to_numpy()
        inputs = dict(zip(input_names, columns[1:], strict=True))
        margin = np.zeros(len(model_indices))
        for index in np.unique(model_indices[model_indices >= 0]):
            model, rows = models[index], np.flatnonzero(model_indices == index)
            margin[rows] = _margin(
                model,
                {name: inputs[name].take(rows) for name in model.fills},
                len(rows),
            )
        return pa.array(margin, mask=model_indices < 0)

    return score_batch(position, *map(quote, input_names))


def contributions(model: TreeEnsemble) -> Column:
    """Return an array of per-feature contributions to the margin along each row's decision paths."""
    input_names = model.inputs

    def build_contribution_table(tree: Tree) -> np.ndarray:
        node_contribs = {1: np.zeros(len(input_names))}
        for node_no in sorted(tree)[1:]:
            parent = tree[node_no // 2]
            node_contribs[node_no] = node_contribs[node_no // 2].copy()
            node_contribs[node_no][input_names.index(parent.feature)] += (
                tree[node_no].value - parent.value
            )
        return np.array([node_contribs[node_no] for node_no in tree])

    @F.arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        inputs = _fill_missing(model, dict(zip(input_names, columns, strict=True)))
        total = np.zeros((len(columns[0]), len(input_names)))
        for tree in model.trees:
            total += build_contribution_table(tree)[_leaf_indices(tree, inputs)]
        return _to_list_array(total)

    return compute_contributions(*map(quote, input_names))


def variant_sums(
    df: DataFrame, model: TreeEnsemble, label: str, variants: Variants
) -> DataFrame:
    """Compute partial sums of log loss, errors and deviation from the full model, per batch and ``variant`` index."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, is_fraud = _fill_missing(model, batch), batch[label].to_numpy() == 1
            leaves = [_leaf_values(tree, inputs) for tree in model.trees]
            full_margin = sum(leaves, _base_margins(model, batch.num_rows))
            loss_sign = np.where(is_fraud, -1.0, 1.0)
            partial_sums = []
            for index, margin in enumerate(
                variants(model, inputs, leaves, full_margin)
            ):
                predicted_fraud = margin > 0
                partial_sums.append(
                    {
                        "variant": index,
                        "n_rows": batch.num_rows,
                        "loss": np.maximum(loss_sign * margin, 0).sum()
                        + np.log1p(np.exp(-np.abs(margin))).sum(),
                        "fp": np.count_nonzero(predicted_fraud & ~is_fraud),
                        "fn": np.count_nonzero(~predicted_fraud & is_fraud),
                        "n_flipped": np.count_nonzero(
                            predicted_fraud != (full_margin > 0)
                        ),
                        "shift": np.abs(margin - full_margin).sum(),
                    }
                )
            if partial_sums:
                yield pa.RecordBatch.from_pylist(partial_sums)

    schema = "variant bigint, n_rows bigint, loss double, fp bigint, fn bigint, n_flipped bigint, shift double"
    return df.select(label, *map(quote, model.inputs)).mapInArrow(
        evaluate_batches, schema
    )


def after_each_tree(
    model: TreeEnsemble, inputs: Inputs, leaves: list[np.ndarray], whole: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the base margins, then the cumulative margins after each tree."""
    margin = _base_margins(model, len(whole))
    yield margin
    for leaf in leaves:
        margin = margin + leaf
        yield margin


def without_each_input(
    model: TreeEnsemble, inputs: Inputs, leaves: list[np.ndarray], whole: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield feature ablation margins, replacing one input at a time with its fill value.

    Only trees that split on that input are re-evaluated.
    """
    for name, fill in model.fills.items():
        ablated_inputs = {**inputs, name: np.float64(fill)}
        affected = (
            pair
            for pair in zip(model.trees, leaves)
            if any(node.feature == name for node in pair[0].values())
        )
        yield sum(
            (_leaf_values(tree, ablated_inputs) - leaf for tree, leaf in affected),
            whole,
        )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _margin(
    model: TreeEnsemble, columns: Mapping[str, pa.Array], n_rows: int
) -> np.ndarray:
    inputs = _fill_missing(model, columns)
    return sum(
        (_leaf_values(tree, inputs) for tree in model.trees),
        _base_margins(model, n_rows),
    )


def _base_margins(model: TreeEnsemble, n_rows: int) -> np.ndarray:
    return np.full(n_rows, float(model.base_margin))


def _fill_missing(
    model: TreeEnsemble, columns: Mapping[str, pa.Array] | pa.RecordBatch
) -> Inputs:
    values = {
        name: np.asarray(columns[name].to_numpy(zero_copy_only=False), dtype=float)
        for name in model.fills
    }
    return {
        name: np.where(np.isnan(values[name]), fill, values[name])
        for name, fill in model.fills.items()
    }


def _leaf_values(tree: Tree, inputs: Inputs) -> np.ndarray:
    return np.array([node.value for node in tree.values()]).take(
        _leaf_indices(tree, inputs)
    )


def _leaf_indices(tree: Tree, inputs: Inputs) -> np.ndarray:
    """Return each row's leaf index in the tree's iteration order. Splits are evaluated on whole columns."""
    index_dtype = np.min_scalar_type(-len(tree)).type
    node_indices = {node_no: index_dtype(index) for index, node_no in enumerate(tree)}

    def traverse(node_no: int) -> np.ndarray:
        feature, threshold, _ = tree[node_no]
        if feature is None:
            return node_indices[node_no]
        left = traverse(2 * node_no)
        right = traverse(2 * node_no + 1)
        return right + (inputs[feature] < threshold) * (left - right)

    return traverse(1)
