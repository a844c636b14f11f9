"""Connected components by iterative graph contraction.

Each iteration assigns every node a pseudo-random priority and merges it into the connected node
with the lowest known priority value. Using only direct neighbours already shrinks the graph by a
constant fraction per iteration, so long chains take a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Each task also runs union-find
over its whole edge chunk, which collapses the final iterations into one. Edges are chunked in input
order rather than by node, so high-degree nodes don't cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import checkpointed

CHUNK_EDGES = 1_000_000


def _make_root_finder(chunk_edges: int):
    """Build the ``mapInPandas`` function as a closure so executors don't need this package."""

    def find_roots(edges: pd.DataFrame) -> pd.DataFrame:
        priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
        priority_order = np.argsort(priorities, kind="stable")
        codes, nodes = pd.factorize(
            np.concatenate([edges["a"], edges["b"]])[priority_order]
        )
        endpoints = np.empty_like(codes)
        endpoints[priority_order] = codes
        a, b = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch])
            while len(buffer) >= chunk_edges:
                yield find_roots(buffer[:chunk_edges])
                buffer = buffer[chunk_edges:]
        if buffer is not None and len(buffer):
            yield find_roots(buffer)

    return process_partition


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(column, "_root"), column)
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column, undirected edge list.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = checkpointed(edges.toDF("a", "b").dropna())
    node_type = edges.schema["a"].dataType.simpleString()
    root_mappings: list[DataFrame] = []
    while (edge_count := edges.count()) or not root_mappings:
        priority = partial(F.xxhash64, F.lit(len(root_mappings)))
        roots = checkpointed(
            edges.coalesce(edge_count // chunk_edges + 1)
            .withColumns({"a_priority": priority("a"), "b_priority": priority("b")})
            .mapInPandas(
                _make_root_finder(chunk_edges), f"node {node_type}, root {node_type}"
            )
            .groupBy("node")
            .agg(F.min_by("root", priority("root")).alias("root"))
        )
        root_mappings.append(roots)
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).where("a <> b")
        canonical_edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpointed(canonical_edges.distinct())

    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        components = _relabel(roots, "root", components)
    return components.toDF("node", "component")
