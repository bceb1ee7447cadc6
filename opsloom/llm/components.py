"""Connected components of an edge list with integer node ids."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from opsloom.operators.joins import lookup_join
from opsloom.sources.files import create_empty_df
from opsloom.sources.scratch import materialize

PASSES_IN_ID_ORDER = 3
EDGE_BATCH_SIZE = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node in ``edges`` (two columns) to the ``root`` of its component.

    Each pass contracts every node into the lowest-ranked of itself and its neighbours, then drops self-loops.
    The first passes rank by id, which resolves star graphs quickly. Each later pass uses a new pseudorandom order,
    so even a long chain needs only a logarithmic number of passes (Bögeholz, Brand and Todor 2020).
    """
    merges = []
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    while not edges.isEmpty():
        merges.append(materialize(_find_min_neighbours(edges, len(merges)), "merges"))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabelled_df = lookup_join(
                edges, merges[-1].toDF(endpoint, "root"), [endpoint], "inner"
            )
            edges = relabelled_df.select(other_endpoint, col("root").alias(endpoint))
        edges = _deduplicate_edges(edges)
    if not merges:
        return create_empty_df(edges.sparkSession, "node bigint, root bigint")
    roots = later_merge = merges.pop()
    for merge in reversed(merges):
        joined_df = lookup_join(
            merge, roots.toDF("root", "final"), ["root"], made_from=[later_merge]
        )
        roots = joined_df.select("node", coalesce("final", "root").alias("root"))
        later_merge = merge
    return materialize(roots, "roots")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "links")


def _find_min_neighbours(edges: DataFrame, pass_index: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return (
            col(node_col)
            if pass_index < PASSES_IN_ID_ORDER
            else xxhash64(lit(pass_index), node_col)
        )

    min_node = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("root")
    )
    return endpoints.groupBy("node").agg(min_by("root", rank("root")).alias("root"))


def reduce_to_star_edges(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce a task's edges before the shuffle by linking each node only to the smallest node in its component."""
    buffer = [np.empty((0, 2), np.int64)]
    n_pending = 0
    for batch in batches:
        buffer.append(batch)
        n_pending += len(batch)
        if n_pending > max(EDGE_BATCH_SIZE, len(buffer[0])):
            buffer = [_contract_edges(np.concatenate(buffer))]
            n_pending = 0
    return _contract_edges(np.concatenate(buffer))


def _contract_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes[parent], nodes])[parent != np.arange(len(nodes))]
