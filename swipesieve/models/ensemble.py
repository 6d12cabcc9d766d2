"""A plain-data representation of a boosted-tree model, stored in the registry and used by every scoring job."""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark import cloudpickle

# Models are serialised in task closures; pickle the classes by value so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A split node, or a leaf if it has no feature."""

    feature: str | None
    threshold: float | None
    value: float


Tree = Mapping[int, Node]


def indicator_name(column: str, category: str) -> str:
    """Return the name of the one-hot indicator input for a category of a string column.

    Uppercase letters are escaped along with punctuation, because Spark column names are case-insensitive.
    """
    return f"{column}=" + re.sub(
        r"[^a-z0-9_]+", lambda match: "%" + match[0].encode().hex("%"), category
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to a log-odds margin.

    ``fills`` maps each input name to its fill value for null and NaN. The root of a tree is
    node 1, and node n leads to 2n if its feature is below its threshold, else to 2n + 1. An input is a
    numeric column or a one-hot indicator (see ``indicator_name``).
    """

    base_margin: float
    fills: Mapping[str, float]
    trees: Sequence[Tree]

    @classmethod
    def from_columns(
        cls, base_margin: float, inputs: Sequence[Sequence], nodes: Sequence[Sequence]
    ) -> TreeEnsemble:
        """Build a model from the registry columns ``base_margin``, ``inputs`` and ``nodes``."""
        trees = defaultdict(dict)
        for tree_no, node_no, feature, threshold, value in nodes:
            trees[tree_no][node_no] = Node(feature, threshold, value)
        return cls(
            base_margin,
            {feature: fill for feature, fill in inputs},
            [trees[i] for i in sorted(trees)],
        )

    def to_columns(self) -> tuple[float, list[tuple], list[tuple]]:
        """Return the values of the registry columns ``base_margin``, ``inputs`` and ``nodes``."""
        nodes = [
            (tree_no, node_no, *tree[node_no])
            for tree_no, tree in enumerate(self.trees, start=1)
            for node_no in sorted(tree)
        ]
        return self.base_margin, list(self.fills.items()), nodes

    @classmethod
    def from_json(cls, content: str) -> TreeEnsemble:
        return cls.from_columns(**json.loads(content))

    def to_json(self) -> str:
        return json.dumps(
            dict(
                zip(("base_margin", "inputs", "nodes"), self.to_columns(), strict=True)
            )
        )

    @property
    def inputs(self) -> list[str]:
        return list(self.fills)

    @property
    def indicators(self) -> dict[str, tuple[str, str]]:
        """The source column and category of each one-hot indicator input."""
        parts = {name: name.partition("=") for name in self.fills}
        return {
            name: (column, unquote(category))
            for name, (column, separator, category) in parts.items()
            if separator
        }

    @property
    def columns(self) -> list[str]:
        """The columns required for scoring."""
        return list(dict.fromkeys(name.partition("=")[0] for name in self.fills))

    @property
    def node_count(self) -> int:
        return sum(map(len, self.trees))
