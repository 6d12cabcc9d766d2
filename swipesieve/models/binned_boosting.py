"""Gradient boosting for millions of rows, over cached blocks that hold about one byte per cell.

The algorithm follows Spark ML's ``GBTClassifier``: 32 quantile bins, log loss, and splits that maximise variance
reduction. Rows are not subsampled. Tasks aggregate their blocks into histograms, and only those reach the driver.
Only the smaller of two sibling nodes is aggregated; the other's histogram is derived by subtraction from the parent.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from swipesieve.functions.matrix import as_array, as_matrix
from swipesieve.functions.sql import quote

# Ship the task functions with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark ML rejects infinite inputs. Trees only compare values, so inputs can be clipped to this magnitude.
LARGEST_INPUT = 1e300

# As in Spark ML, bin edges are quantiles of a sample of this many rows.
_EDGE_ROWS = 10_000
_BINS = 32
_BLOCK_ROWS = 60_000
_MIN_ROWS_PER_TASK = 400_000
_MAX_ROWS_PER_TASK = 3_000_000
# Residuals are rounded to multiples of this step, so their sums are exact regardless of partitioning.
_RESIDUAL_STEP = 2.0**-24
# Above this many tasks, histograms are merged on the executors before they are collected.
_MAX_COLLECTED_TASKS = 64
# Recompute margins from the checkpointed blocks after this many trees, to keep the RDD lineage short.
_TREES_PER_LINEAGE = 10

Categories = Sequence[Sequence[str]]


class Block(NamedTuple):
    """Rows stored as ``bins[column, row]``, with labels of -1 or 1 and the current margins (half the log-odds)."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | None


class Split(NamedTuple):
    """Rows go right if their bin in ``column`` is greater than ``bin``, or equal to it for a categorical split."""

    column: int
    bin: int
    is_category: bool


class BinnedTree(NamedTuple):
    """A tree in which node n has children 2n and 2n + 1. ``values`` are half the log-odds."""

    splits: dict[int, Split]
    values: dict[int, float]


@dataclass(frozen=True)
class BinnedRows:
    """Checkpointed blocks: numeric columns binned by ``edges``, then columns with ``categories`` plus an "other" bin."""

    blocks: RDD
    edges: Sequence[np.ndarray]
    categories: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        row_count: int,
        fills: Sequence[float],
        categories: Categories,
        seed: int,
        cores: int,
    ) -> BinnedRows:
        """Bin a DataFrame of a label, one numeric column per fill value, and one string column per category list.

        The blocks are partitioned into the fewest full waves of tasks on ``cores`` cores that keep each task small.
        """
        label, *inputs = df.columns
        numeric_array = as_array(inputs[: len(fills)]).alias("_numbers")
        edges = []
        if fills:
            sample = (
                df.sample(min(1.0, _EDGE_ROWS / row_count), seed)
                .select(numeric_array)
                .collect()
            )
            edges = list(
                map(
                    _bin_edges,
                    _fill_missing(
                        np.array([row[0] for row in sample], dtype=float).T, fills
                    ),
                )
            )
        cardinalities = list(map(len, categories))
        dtype = np.min_scalar_type(max([_BINS, *cardinalities]))
        num_inputs = len(inputs)

        def unpack(row: Sequence[bytes]) -> Block:
            return Block(
                np.frombuffer(row[0], dtype).reshape(num_inputs, -1),
                np.frombuffer(row[1], np.int8),
                None,
            )

        input_df = df.select(
            quote(label), numeric_array, *map(quote, inputs[len(fills) :])
        )
        packed_df = input_df.mapInArrow(
            partial(_pack, fills, edges, categories, dtype), "bins binary, signs binary"
        )
        waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
        num_partitions = max(1, min(waves * cores, row_count // _MIN_ROWS_PER_TASK))
        return cls(
            packed_df.repartition(num_partitions).checkpoint().rdd.map(unpack),
            edges,
            cardinalities,
        )

    @cached_property
    def widths(self) -> list[int]:
        """The number of bins in each column."""
        return [splits + 1 for splits in [*map(len, self.edges), *self.categories]]

    def boost(
        self, rounds: int, max_depth: int, learning_rate: float, min_leaf_rows: int
    ) -> list[BinnedTree]:
        """Fit the first tree to the labels, and each later tree to the residuals of the previous ones."""
        trees, cached = [], []
        try:
            for index in range(rounds):
                source, pending = (
                    (cached[-1], trees[-1:])
                    if index % _TREES_PER_LINEAGE
                    else (self.blocks, trees[:])
                )
                cached.append(
                    source.map(partial(_update_margins, pending)).persist(
                        StorageLevel.MEMORY_AND_DISK_DESER
                    )
                )
                trees.append(
                    self._grow(
                        cached[-1],
                        max_depth,
                        learning_rate if index else 1.0,
                        min_leaf_rows,
                    )
                )
                if index:
                    cached.pop(0).unpersist()
        finally:
            for blocks in cached:
                blocks.unpersist()
        return trees

    def test_of(self, split: Split) -> tuple[int, float]:
        """Return the input index (numeric inputs, then indicators) and the threshold below which rows go left."""
        if split.is_category:
            return (
                len(self.edges)
                + sum(self.categories[: split.column - len(self.edges)])
                + split.bin,
                0.5,
            )
        return split.column, math.nextafter(
            self.edges[split.column][split.bin], math.inf
        )

    @cached_property
    def _root_counts(self) -> np.ndarray:
        return self._histograms(self.blocks, {}, [1])[0, 0]

    def _grow(
        self, blocks: RDD, max_depth: int, weight: float, min_leaf_rows: int
    ) -> BinnedTree:
        level = {
            1: np.stack(
                [
                    self._root_counts,
                    _reduce_sums(blocks.map(partial(_root_sums, self.widths))),
                ]
            )
        }
        count, total = level[1][:, : self.widths[0]].sum(axis=1)
        tree = BinnedTree({}, {1: float(weight * total / count)})
        for depth in range(1, max_depth + 1):
            smaller_nodes = []
            for node, histogram in level.items():
                if best := self._best_split(histogram, min_leaf_rows):
                    tree.splits[node], left, right = best
                    for child, (count, total) in enumerate(
                        (left, right), start=2 * node
                    ):
                        tree.values[child] = float(weight * total / count)
                    smaller_nodes.append(2 * node + int(right[0] < left[0]))
            if depth == max_depth or not smaller_nodes:
                break
            histograms = dict(
                zip(
                    smaller_nodes,
                    self._histograms(blocks, tree.splits, smaller_nodes),
                    strict=True,
                )
            )
            level = histograms | {
                node ^ 1: level[node // 2] - histogram
                for node, histogram in histograms.items()
            }
        return tree

    def _histograms(
        self, blocks: RDD, splits: Mapping[int, Split], nodes: Sequence[int]
    ) -> np.ndarray:
        return _reduce_sums(blocks.map(partial(_histogram, self.widths, splits, nodes)))

    def _best_split(
        self, histogram: np.ndarray, min_leaf_rows: int
    ) -> tuple[Split, np.ndarray, np.ndarray] | None:
        """Return the first split with the largest variance reduction, and each side's row count and residual sum."""
        columns = np.split(histogram, np.cumsum(self.widths)[:-1], axis=1)
        parent = columns[0].sum(axis=1, keepdims=True)
        n_numeric = len(self.edges)
        lefts = [
            bins.cumsum(axis=1) if index < n_numeric else parent - bins
            for index, bins in enumerate(columns)
        ]
        left = np.hstack([stats[:, :-1] for stats in lefts])
        right = parent - left
        valid = np.flatnonzero(np.minimum(left[0], right[0]) >= min_leaf_rows)
        left, right = left[:, valid], right[:, valid]
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / parent[0]) ** 2
        )
        if not gains.any():
            return None
        best = gains.argmax()
        offsets = np.cumsum([0, *(width - 1 for width in self.widths)])
        column = int(offsets.searchsorted(valid[best], "right")) - 1
        return (
            Split(column, int(valid[best] - offsets[column]), column >= n_numeric),
            left[:, best],
            right[:, best],
        )


def _reduce_sums(sums: RDD) -> np.ndarray:
    return (
        sums.treeReduce(add)
        if sums.getNumPartitions() > _MAX_COLLECTED_TASKS
        else sums.reduce(add)
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values that split a column into roughly equal-frequency bins."""
    values, counts = np.unique(
        column.clip(-LARGEST_INPUT, LARGEST_INPUT), return_counts=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _BINS:
        return midpoints
    edge_indices = []
    cumulative_counts = counts.cumsum().tolist()
    for index in range(len(midpoints)):
        target = (len(edge_indices) + 1) * len(column) / _BINS
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            edge_indices.append(index)
    return midpoints[edge_indices]


def _fill_missing(columns: np.ndarray, fills: Sequence[float]) -> np.ndarray:
    return np.where(np.isnan(columns), np.array(fills)[:, None], columns)


def _pack(
    fills: Sequence[float],
    edges: Sequence[np.ndarray],
    categories: Categories,
    kind: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: Sequence[np.ndarray]) -> pa.RecordBatch:
        matrix = np.hstack(chunks)
        signs = 2 * matrix[0].astype(np.int8) - 1
        return pa.record_batch(
            {"bins": [matrix[1:].tobytes()], "signs": [signs.tobytes()]}
        )

    chunks, buffered_rows = [], 0
    for batch in batches:
        columns = [batch[0].to_numpy(zero_copy_only=False)]
        if not np.isin(columns[0], (0, 1)).all():
            raise ValueError("labels must be 0 or 1")
        for values, column_edges in zip(
            _fill_missing(as_matrix(batch[1], len(fills)), fills), edges, strict=True
        ):
            columns.append((values > column_edges[:, None]).sum(axis=0, dtype=kind))
        for strings, vocab in zip(batch.columns[2:], categories, strict=True):
            columns.append(
                pc.index_in(strings, pa.array(vocab, strings.type))
                .fill_null(len(vocab))
                .to_numpy()
            )
        chunks.append(np.array(columns, dtype=kind))
        buffered_rows += batch.num_rows
        if buffered_rows >= _BLOCK_ROWS:
            yield serialize_block(chunks)
            chunks, buffered_rows = [], 0
    if buffered_rows:
        yield serialize_block(chunks)


def _leaf_masks(
    bins: np.ndarray, splits: Mapping[int, Split]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with a boolean mask of the rows that reach it."""
    stack = [(1, np.ones(bins.shape[1], dtype=bool))]
    while stack:
        node, mask = stack.pop()
        if split := splits.get(node):
            right_mask = mask & (np.equal if split.is_category else np.greater)(
                bins[split.column], split.bin
            )
            stack += [(2 * node, mask ^ right_mask), (2 * node + 1, right_mask)]
        else:
            yield node, mask


def _update_margins(trees: Sequence[BinnedTree], block: Block) -> Block:
    if not trees:
        return block
    margins = (
        np.zeros(len(block.signs)) if block.margins is None else block.margins.copy()
    )
    for tree in trees:
        leaf_indices = np.zeros(len(margins), np.min_scalar_type(len(tree.splits)))
        leaf_values = []
        for index, (leaf, mask) in enumerate(_leaf_masks(block.bins, tree.splits)):
            leaf_indices += mask * leaf_indices.dtype.type(index)
            leaf_values.append(tree.values[leaf])
        margins += np.take(leaf_values, leaf_indices)
    return Block(block.bins, block.signs, margins)


def _residuals(block: Block, row_ids: np.ndarray | slice) -> np.ndarray:
    signs = block.signs[row_ids].astype(float)
    if block.margins is None:
        return signs
    with np.errstate(over="ignore"):
        return (
            np.rint(
                4
                / _RESIDUAL_STEP
                * signs
                / (1 + np.exp(2 * signs * block.margins[row_ids]))
            )
            * _RESIDUAL_STEP
        )


def _root_sums(widths: Sequence[int], block: Block) -> np.ndarray:
    """Sum the residuals of all rows per column and bin. Columns with few bins are processed in pairs."""
    residuals = _residuals(block, slice(None))
    sums = []
    for start in range(0, len(widths), 2):
        columns, shape = block.bins[start : start + 2], widths[start : start + 2]
        if len(shape) == 2 and max(shape) <= _BINS:
            bin_ids = columns[0] * np.uint16(shape[1]) + columns[1]
            joint_histogram = np.bincount(bin_ids, residuals, math.prod(shape)).reshape(
                shape
            )
            sums += [joint_histogram.sum(axis=1), joint_histogram.sum(axis=0)]
        else:
            sums += [
                np.bincount(column, residuals, width)
                for column, width in zip(columns, shape, strict=True)
            ]
    return np.concatenate(sums)


def _histogram(
    widths: Sequence[int],
    splits: Mapping[int, Split],
    nodes: Sequence[int],
    block: Block,
) -> np.ndarray:
    """Compute the row count and residual sum per column and bin for each of the ``nodes``."""
    node_rows = {
        node: np.flatnonzero(mask)
        for node, mask in _leaf_masks(block.bins, splits)
        if node in nodes
    }
    row_ids = np.concatenate([node_rows[node] for node in nodes])
    node_indices = np.repeat(
        np.arange(len(nodes)), [len(node_rows[node]) for node in nodes]
    )
    residuals = _residuals(block, row_ids)
    offsets = {width: node_indices * width for width in set(widths)}
    sums = np.empty((len(nodes), 2, sum(widths)))
    start = 0
    for column, width in zip(block.bins, widths, strict=True):
        bin_ids = offsets[width] + column.take(row_ids)
        for stat, weights in enumerate((None, residuals)):
            sums[:, stat, start : start + width] = np.bincount(
                bin_ids, weights, len(nodes) * width
            ).reshape(-1, width)
        start += width
    return sums
