"""Connected components using distributed union-find."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.llm.joins import salted_join
from swipesieve.llm.tasks import Rows, chunk_by_bytes, map_partitions
from swipesieve.storage.scratch import materialize

LINKS_PER_TASK = 200_000

_UNITED_AT_ONCE_BYTES = 64 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the edge list ``links`` (``doc_id``, ``other_id``) with the minimum id in its component.

    Returns ``doc_id`` and ``component_id`` for every node except the component roots. In each iteration,
    every task contracts its edges to stars with union-find. Each node then points to its parent's smallest
    parent (pointer jumping), and its remaining parents are shuffled to the same task in the next iteration.
    Path lengths halve per iteration. Each iteration is materialized, so losing an executor only reruns
    that iteration's tasks.
    """
    forest = materialize(
        map_partitions(
            links.select("doc_id", "other_id"),
            _contract_to_stars,
            "doc_id bigint, parent bigint",
        )
    )
    while True:
        num_partitions = max(1, math.ceil(forest.count() / LINKS_PER_TASK))
        forest = materialize(
            map_partitions(
                forest.repartition(num_partitions, "doc_id"),
                _contract_to_stars,
                forest.schema.toDDL(),
            )
        )
        if _has_converged(forest):
            return forest.withColumnRenamed("parent", "component_id")
        grandparents = forest.groupBy(F.col("doc_id").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        joined = salted_join(
            forest.withColumnRenamed("parent", "via"), grandparents, "via", "left"
        )
        forest = materialize(
            joined.select("doc_id", F.coalesce("grandparent", "via").alias("parent"))
        )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = forest.selectExpr("stack(2, doc_id, 1, parent, 0) AS (node, is_child)")
    nodes = roles.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("roles")
    )
    return nodes.filter("is_child = 1 AND roles > 1").isEmpty()


def _contract_to_stars(links: Rows) -> Rows:
    """Replace each chunk of edges with one edge from every non-root node to the minimum node in its set."""
    for chunk in chunk_by_bytes(links, _UNITED_AT_ONCE_BYTES):
        nodes, endpoints = np.unique(np.array(chunk, np.int64), return_inverse=True)
        union_find = UnionFind(len(nodes))
        for left, right in endpoints.reshape(-1, 2).tolist():
            union_find.unite(left, right)
        roots = nodes[[union_find.find(node) for node in range(len(nodes))]]
        yield from zip(
            nodes[nodes != roots].tolist(), roots[nodes != roots].tolist(), strict=True
        )


class UnionFind:
    """Disjoint sets over ``range(size)``, each represented by its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = list(range(size))

    def find(self, node: int) -> int:
        parents = self._parents
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def unite(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        self._parents[max_root] = min_root
