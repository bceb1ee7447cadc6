"""An approximate k-nearest-neighbour graph by inner product, built with NN-descent (Dong, Charikar and Li 2011).

Every node starts with random edges. Each pass runs a local join that compares a node's adjacent nodes pairwise, and
every node keeps its top neighbours so far. Nodes are partitioned into blocks: a join fetches each required vector once
per block, however many of its nodes link to it. A task never holds more than one block and its adjacent vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import FloatType

from opsloom.functions.draws import DEFAULT_SEED
from opsloom.operators.joins import lookup_join
from opsloom.operators.offsets import with_offsets
from opsloom.operators.ranking import top_per_group
from opsloom.sources.scratch import materialize
from opsloom.sources.warehouse import VersionedOutput

NODES_PER_BLOCK = 8_192
PIVOT_BATCH_SIZE = 64
LOCAL_JOIN_TOP_K = 6
NEIGHBOUR_LISTS_SCHEMA = "node bigint, neighbours array<bigint>, scores array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index for approximate nearest-neighbour search.

    ``nodes`` has one row per distinct vector: ``node`` (0 to ``size`` - 1, in random order), ``digest``, ``vector``,
    its top ``neighbours`` with their ``scores``, and ``links``, which also includes its top reverse neighbours.
    ``members`` maps each ``vec_id`` to its ``node``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    block_nodes: int

    def save(self, output: VersionedOutput) -> None:
        """Save the graph, replacing any previous version. An unsaved graph is lost when the application ends."""

        def write(directory: str) -> None:
            self.nodes.write.parquet(f"{directory}/nodes")
            self.members.write.parquet(f"{directory}/members")

        output.publish(write, {"size": self.size, "block_nodes": self.block_nodes})

    @classmethod
    def load(cls, output: VersionedOutput) -> "NeighbourGraph":
        directory = output.current()
        nodes_df, members_df = (
            output.spark.read.parquet(f"{directory}/{name}")
            for name in ("nodes", "members")
        )
        return cls(nodes_df, members_df, **output.details(directory))


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id_col``, ``vector`` and its ``digest`` from rows with a non-null id and a finite, non-zero vector."""
    is_float = isinstance(df.schema[vector_col].dataType.elementType, FloatType)
    vector = col(vector_col).cast("array<float>" if is_float else "array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_df = df.filter(
        col(id_col).isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    return valid_df.select(
        col(id_col).cast("long").alias(id_col),
        vector.alias("vector"),
        digest.alias("digest"),
    )


def node_block_id(node_col: str, block_nodes: int) -> Column:
    return call_function("div", col(node_col), lit(block_nodes)).alias("block")


def group_by_block(df: DataFrame, num_blocks: int):
    """Group rows by ``block``. Blocks are small but compute-heavy, so partitions must not be coalesced by size."""
    return df.repartitionById(num_blocks, col("block").cast("int")).groupBy("block")


def to_padded_matrix(
    lists: pa.ChunkedArray, filler: float = 0, width: int = 0
) -> np.ndarray:
    """Convert numeric lists to a matrix of at least ``width`` columns, right-padding short rows with ``filler``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    result = np.full((len(lists), lengths.max(initial=width)), filler, values.dtype)
    result[np.arange(result.shape[1]) < lengths[:, None]] = values
    return result


def build_graph(
    vectors_df: DataFrame,
    vector_col: str = "embedding",
    degree: int = 32,
    max_passes: int = 12,
    convergence_threshold: float = 0.1,
    seed: int = DEFAULT_SEED,
    block_nodes: int = NODES_PER_BLOCK,
) -> NeighbourGraph:
    """Build a graph index over ``vectors_df`` (``vec_id`` and ``vector_col``), with ``degree`` neighbours per node.

    Iteration stops once the fraction of new edges is at most ``convergence_threshold``. Rows are dropped if their id
    is null, or their vector is null, empty or zero or has a null or non-finite component. Duplicate vectors share one
    node, and shorter vectors are treated as zero-padded. Other columns are ignored. Empty input gives an empty graph.
    """
    valid_df = select_valid_vectors(vectors_df, "vec_id", vector_col)
    distinct_df = materialize(
        valid_df.drop("vec_id").dropDuplicates(["digest"]), "vectors"
    )
    points_df = materialize(
        with_offsets(distinct_df, ["digest"], {"node": lit(1)}), "nodes"
    )
    members_df = lookup_join(
        valid_df.select("vec_id", "digest"),
        points_df.select("digest", "node"),
        ["digest"],
        "inner",
    )
    num_nodes = points_df.count()
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    # Each extra block fetches its own copy of the vectors, so use the nearest block count that keeps all cores busy.
    num_blocks = num_cores * max(round(num_nodes / (num_cores * block_nodes)), 1)
    block_nodes = max(math.ceil(num_nodes / num_blocks), 1)

    def sample_node(sample_index: Column) -> Column:
        return pmod(xxhash64(lit(seed), "node", sample_index), lit(max(num_nodes, 1)))

    random_links = array_except(
        transform(sequence(lit(1), lit(2 * degree)), sample_node), array("node")
    )
    empty_lists = {
        "neighbours": array().cast("array<bigint>"),
        "scores": array().cast("array<double>"),
    }
    graph_df = points_df.select("node").withColumns(
        {**empty_lists, "links": random_links, "fresh": random_links}
    )
    for _ in range(max_passes if num_nodes > 1 else 0):
        neighbours_df = materialize(
            _refine_neighbours(graph_df, points_df, degree, num_nodes, block_nodes),
            "neighbours",
        )
        graph_df = materialize(_rebuild_edges(graph_df, neighbours_df, degree), "graph")
        num_new_links, num_links = graph_df.agg(
            F.sum(F.size("fresh")), F.sum(F.size("links"))
        ).first()
        if num_new_links <= convergence_threshold * num_links:
            break
    nodes_df = materialize(points_df.join(graph_df.drop("fresh"), "node"), "graph")
    return NeighbourGraph(
        nodes_df, members_df.select("node", "vec_id").distinct(), num_nodes, block_nodes
    )


def _refine_neighbours(
    graph_df: DataFrame,
    points_df: DataFrame,
    degree: int,
    num_nodes: int,
    block_nodes: int,
) -> DataFrame:
    """Return each node's top neighbours among its current neighbours and their neighbours."""
    block_id = node_block_id("node", block_nodes)
    num_blocks = math.ceil(num_nodes / block_nodes)
    pool = concat("fresh", array_except("links", "fresh"), array("node"))
    pools_df = graph_df.filter(F.size("fresh") > 0).select(
        block_id, pool.alias("pool"), F.size("fresh").alias("n_fresh")
    )
    thresholds_df = graph_df.select(
        "node", coalesce(get("scores", degree - 1), lit(-float("inf"))).alias("floor")
    )
    required_nodes_df = pools_df.select(
        col("block").alias("block"), explode("pool").alias("node")
    ).distinct()
    block_vectors_df = required_nodes_df.join(
        points_df.select("node", "vector").join(thresholds_df, "node"), "node"
    )

    def generate_candidates(pools: pa.Table, block_vectors: pa.Table) -> pa.Table:
        block_vectors = block_vectors.sort_by("node")
        nodes = block_vectors["node"].to_numpy()
        src, dst, scores = map(np.concatenate, zip(*_local_joins(pools, block_vectors)))
        return _select_top_neighbours(nodes, src, dst, scores, degree)

    def merge_candidates(candidates: pa.Table) -> pa.Table:
        neighbours = candidates["neighbours"].combine_chunks()
        scores = candidates["scores"].combine_chunks()
        src_nodes = candidates["node"].to_numpy()
        nodes, indices = np.unique(
            np.concatenate([src_nodes, neighbours.flatten().to_numpy()]),
            return_inverse=True,
        )
        src = np.repeat(
            indices[: len(src_nodes)], neighbours.value_lengths().to_numpy()
        )
        return _select_top_neighbours(
            nodes, src, indices[len(src_nodes) :], scores.flatten().to_numpy(), degree
        )

    candidates_df = (
        group_by_block(pools_df, num_blocks)
        .cogroup(group_by_block(block_vectors_df, num_blocks))
        .applyInArrow(generate_candidates, NEIGHBOUR_LISTS_SCHEMA)
    )
    combined_df = candidates_df.unionByName(
        graph_df.select("node", "neighbours", "scores")
    )
    return group_by_block(combined_df.select("*", block_id), num_blocks).applyInArrow(
        merge_candidates, NEIGHBOUR_LISTS_SCHEMA
    )


def _local_joins(
    pools: pa.Table, block_vectors: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate edges as source and destination row indices into ``block_vectors``, with their scores.

    Each pool member is paired with its top matches in the pool that score at least as high as its worst neighbour.
    Pairs where neither member is new are skipped, since they were compared in an earlier pass.
    """
    members = to_padded_matrix(pools["pool"], filler=-1)
    num_new = pools["n_fresh"].to_numpy()
    row_indices = np.searchsorted(block_vectors["node"].to_numpy(), members)
    vectors = to_padded_matrix(block_vectors["vector"])
    thresholds = block_vectors["floor"].to_numpy()
    positions = np.arange(members.shape[1])
    kth = max(len(positions) - LOCAL_JOIN_TOP_K, 0)
    for start in range(0, len(members), PIVOT_BATCH_SIZE):
        batch = slice(start, start + PIVOT_BATCH_SIZE)
        pool = row_indices[batch]
        is_present = members[batch] >= 0
        is_new = positions < num_new[batch, None]
        pool_vectors = vectors[pool].astype(np.float64)
        scores = pool_vectors @ pool_vectors.transpose(0, 2, 1)
        pair_mask = (
            (is_new[:, :, None] | is_new[:, None, :])
            & is_present[:, :, None]
            & is_present[:, None, :]
        )
        pair_mask[:, positions, positions] = False
        is_candidate = pair_mask & (scores >= thresholds[pool][:, :, None])
        exceeds_top_k = is_candidate.sum(axis=2) > LOCAL_JOIN_TOP_K
        candidate_scores = np.where(
            is_candidate[exceeds_top_k], scores[exceeds_top_k], -np.inf
        )
        is_candidate[exceeds_top_k] &= (
            candidate_scores
            >= np.partition(candidate_scores, kth, axis=1)[:, kth, None]
        )
        flat_indices = np.flatnonzero(is_candidate)
        pivot, src, dst = np.unravel_index(flat_indices, is_candidate.shape)
        yield pool[pivot, src], pool[pivot, dst], scores.ravel()[flat_indices]


def _select_top_neighbours(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray, scores: np.ndarray, degree: int
) -> pa.Table:
    """Deduplicate edges and keep the top ``degree`` per source. ``src`` and ``dst`` index the sorted ``nodes``."""
    edge_keys = src * len(nodes) + dst
    order = np.argsort(edge_keys)
    order = order[np.diff(edge_keys[order], prepend=-1) > 0]
    # Complex numbers act as a composite sort key (real part, then imaginary part); ties stay in neighbour order.
    sort_keys = (
        np.column_stack([src[order], -scores[order]]).view(np.complex128).ravel()
    )
    order = order[np.argsort(sort_keys, kind="stable")]
    starts = np.flatnonzero(np.diff(src[order], prepend=-1))
    lengths = np.diff(starts, append=len(order))
    top_edges = order[np.arange(len(order)) - np.repeat(starts, lengths) < degree]
    offsets = np.concatenate([[0], np.cumsum(np.minimum(lengths, degree))])
    columns = {
        "node": nodes[src[order[starts]]],
        "neighbours": pa.ListArray.from_arrays(offsets, nodes[dst[top_edges]]),
        "scores": pa.ListArray.from_arrays(offsets, scores[top_edges]),
    }
    return pa.table(columns)


def _rebuild_edges(
    graph_df: DataFrame, neighbours_df: DataFrame, degree: int
) -> DataFrame:
    """Link each node to its neighbours and top reverse neighbours, and record the new links in ``fresh``."""
    edges_df = neighbours_df.select(
        col("node").alias("chooser"), inline(arrays_zip("neighbours", "scores"))
    )
    top_incoming_df = top_per_group(
        edges_df.toDF("chooser", "node", "score"),
        ["node"],
        [desc("score"), "chooser"],
        degree,
        "rank",
    )
    reverse_df = top_incoming_df.groupBy("node").agg(
        sort_array(collect_list("chooser")).alias("choosers")
    )
    previous_df = graph_df.select("node", col("links").alias("earlier"))
    joined_df = previous_df.join(neighbours_df, "node", "left").join(
        reverse_df, "node", "left"
    )
    joined_df = joined_df.withColumns(
        {name: coalesce(name, array()) for name in ("neighbours", "scores", "choosers")}
    )
    linked_df = joined_df.withColumn("links", array_union("neighbours", "choosers"))
    return linked_df.select(
        "node",
        "neighbours",
        "scores",
        "links",
        array_except("links", "earlier").alias("fresh"),
    )
