"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.batches import map_batches
from crosstally.storage.scratch import materialize

_EDGE_SCHEMA = pa.schema({"child": pa.int64(), "parent": pa.int64()})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``child, parent`` rows mapping every non-root node to its root, the smallest node in its component.

    ``edges`` has the same columns, with the smaller endpoint as the parent. Each iteration contracts the edges within
    each batch, then repoints children to their grandparents. Edges are grouped by child, so the edges of a high-degree
    root are spread across all tasks.
    """
    while True:
        parents = edges.groupBy("child").agg(F.collect_set("parent").alias("parents"))
        edges = materialize(map_batches(parents, _contract_edges, _EDGE_SCHEMA))
        endpoints = edges.union(edges.select("parent", F.lit(None))).toDF(
            "node", "above"
        )
        unresolved_nodes = materialize(
            endpoints.groupBy("node")
            .agg(F.min("above").alias("above"), F.count("*").alias("degree"))
            .filter("above IS NOT NULL AND degree > 1")
        )
        if unresolved_nodes.isEmpty():
            return edges
        with_grandparents = edges.join(
            unresolved_nodes, F.col("parent") == F.col("node"), "left"
        )
        edges = with_grandparents.select(
            "child", F.coalesce("above", "parent").alias("parent")
        )


def find_local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = batch["parents"]
        children = np.repeat(
            batch["child"].to_numpy(), parents.value_lengths().to_numpy()
        )
        nodes, endpoints = np.unique(
            np.concatenate([children, parents.flatten().to_numpy()]),
            return_inverse=True,
        )
        roots = nodes[find_local_component_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], _EDGE_SCHEMA
        )
