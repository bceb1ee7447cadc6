"""Batch approximate nearest-neighbour search using beam search over a neighbour graph.

Each query keeps a beam of the best nodes found so far. Every iteration expands the nodes newly added to the beam and
shuffles the query to the blocks that store their neighbours' vectors for scoring. Neither the graph nor the queries
have to fit on one machine.

The beam width needed for a given recall depends on the number and distribution of the vectors. A sample of the queries
is therefore also searched by brute force, and all beams are widened until that sample reaches the target recall.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stddev_pop,
    transform,
    try_element_at,
)

from opsloom.llm.neighbour_graph import (
    NeighbourGraph,
    node_block_id,
    group_by_block,
    to_padded_matrix,
    select_valid_vectors,
)
from opsloom.operators.joins import lookup_join
from opsloom.operators.offsets import with_offsets
from opsloom.operators.ranking import top_per_group
from opsloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

BEAM_WIDTH = 160
MIN_RECALL = 0.92
RECALL_SAMPLE_SIZE = 512
RECALL_Z_SCORE = 3
# A hit's cost is its negated score, so that hits sort best first, with ties broken by the smaller node id.
HITS_SCHEMA = "array<struct<cost: double, node: bigint>>"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    column: str = "embedding",
    beam_width: int = BEAM_WIDTH,
    skip_own_id: bool = False,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query (``query_id`` and ``column``).

    The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision. Ties
    go to the smaller ``vec_id``. With ``skip_own_id``, the row with the same id as the query is excluded.

    The beam starts at ``beam_width`` and doubles until the recall at ``k``, minus ``RECALL_Z_SCORE`` standard errors,
    reaches ``min_recall``. Recall is measured against brute force on at most ``RECALL_SAMPLE_SIZE`` distinct queries,
    sampled by hash, and counts distinct vectors other than the query's own. It is a mean, not a per-query guarantee.
    The beam width has no fixed limit: a beam as wide as the graph gives an exact search.

    Queries that :func:`~opsloom.llm.neighbour_graph.build_graph` would filter out return no rows, and an empty graph
    gives an empty result. Duplicate vectors are searched once. An id with several vectors, on either side, counts once,
    with its best score.
    """
    if not 0 < k < beam_width:
        raise ValueError(
            f"k must be positive and below the beam width of {beam_width}, got {k}"
        )
    if not 0 <= min_recall <= 1:
        raise ValueError(f"min_recall must be between 0 and 1, got {min_recall}")
    valid_queries = select_valid_vectors(queries, "query_id", column)
    distinct_vectors = materialize(
        valid_queries.drop("query_id").dropDuplicates(["digest"]), "queries"
    )
    query_vectors = materialize(
        with_offsets(distinct_vectors, ["digest"], {"walker": lit(1)}), "queries"
    )
    beams = _search_to_target_recall(
        graph,
        query_vectors.limit(0) if graph.size == 0 else query_vectors,
        k,
        beam_width,
        min_recall,
    )

    # Keep k + 1 hits, since a query's self-match may be excluded.
    cutoff_cost = try_element_at(F.slice("beam", 1, k + 1), lit(-1))["cost"]
    hits = (
        beams.withColumn("last", cutoff_cost)
        .select("walker", "last", inline("beam"))
        .filter("cost <= last")
    )
    smallest_ids = top_per_group(
        graph.members, ["node"], ["vec_id"], k + 1, "place"
    ).drop("place")
    ids_by_node = materialize(
        smallest_ids.groupBy("node").agg(collect_list("vec_id").alias("vec_ids")),
        "members",
    )
    vector_hits = lookup_join(hits, ids_by_node, ["node"], "inner").select(
        "walker", "cost", explode("vec_ids").alias("vec_id")
    )
    query_ids = lookup_join(
        valid_queries.drop("vector"),
        query_vectors.select("digest", "walker"),
        ["digest"],
        "inner",
    )
    matches = query_ids.join(vector_hits, "walker").filter(
        lit(not skip_own_id) | (col("vec_id") != col("query_id"))
    )
    scored = matches.groupBy("query_id", "vec_id").agg(
        (0.0 - F.min("cost")).alias("score")
    )
    ranked = top_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_to_target_recall(
    graph: NeighbourGraph, queries: DataFrame, k: int, width: int, min_recall: float
) -> DataFrame:
    """Return each query's ``beam`` at the first width reaching ``min_recall``. Each pass resumes from the last."""
    # A query vector that is already in the graph starts from its own node and that node's neighbours.
    entry_points = graph.nodes.select(
        "digest", concat(array("node"), "links").alias("next")
    )
    beams = _beam_search(
        graph,
        queries.join(entry_points, "digest", "left").withColumn(
            "beam", array().cast(HITS_SCHEMA)
        ),
        k,
        width,
    )
    if width >= graph.size:
        return beams
    # Queries are numbered in hash order, so the first ones form an unbiased sample.
    ground_truth = materialize(
        _compute_ground_truth(
            graph, queries.filter(col("walker") < RECALL_SAMPLE_SIZE), k
        ),
        "truth",
    )
    while width < graph.size:
        recall, std_error = _estimate_recall(beams, ground_truth)
        logger.info(
            "Recall at %d with a beam of %d: %.4f, standard error %.4f",
            k,
            width,
            recall,
            std_error,
        )
        if recall - RECALL_Z_SCORE * std_error >= min_recall:
            break
        width = min(2 * width, graph.size)
        initial_state = queries.join(beams, "walker").join(
            _expand_frontier(graph, beams, "beam.node"), "walker", "left"
        )
        beams = _beam_search(graph, initial_state, k, width)
    return beams


def _compute_ground_truth(
    graph: NeighbourGraph, sample: DataFrame, k: int
) -> DataFrame:
    """Return the size (``wanted``) and max cost (``last``) of each query's exact top k, excluding any ``own`` node."""
    own_nodes = graph.nodes.select("digest", col("node").alias("own"))
    sample = materialize(sample.join(own_nodes, "digest", "left"), "sample")
    block_start = col("block") * graph.block_nodes
    nodes = array_except(
        sequence(
            block_start, least(block_start + graph.block_nodes, lit(graph.size)) - 1
        ),
        array("own"),
    )
    pairs = (
        sample.sparkSession.range(_count_blocks(graph))
        .toDF("block")
        .crossJoin(broadcast(sample))
    )
    candidates = pairs.select(
        "walker",
        "vector",
        lit(float("inf")).alias("ceiling"),
        nodes.alias("nodes"),
        "block",
    )
    hits = _score_candidates(graph, candidates, k).select("walker", inline("hits"))
    top_k = top_per_group(hits, ["walker"], ["cost", "node"], k, "rank").groupBy(
        "walker"
    )
    return top_k.agg(count("*").alias("wanted"), F.max("cost").alias("last")).join(
        sample["walker", "own"], "walker"
    )


def _estimate_recall(beams: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return the sample's mean recall and its standard error. A node tied with a true neighbour counts as correct."""
    true_positives = F.filter(
        "beam", lambda hit: (hit.cost <= col("last")) & ~hit.node.eqNullSafe(col("own"))
    )
    recall = least(size(true_positives), col("wanted")) / col("wanted")
    mean, stddev, n = (
        beams.join(ground_truth, "walker")
        .agg(avg(recall), stddev_pop(recall), count("*"))
        .first()
    )
    return (mean, stddev / math.sqrt(n)) if n else (1.0, 0.0)


def _beam_search(
    graph: NeighbourGraph, initial_state: DataFrame, k: int, width: int
) -> DataFrame:
    """Search from each query's initial ``beam`` and ``next`` nodes, and return its final ``beam``.

    A query converges when an iteration neither grows its beam nor adds a new node to the top half.
    """
    # Node ids are assigned at random, so any id range gives unbiased entry points, including nodes with no in-edges.
    graph_size = lit(max(graph.size, 1))
    random_nodes = transform(
        sequence(lit(1), lit(width)),
        lambda offset: (pmod("digest.low", graph_size) + offset) % graph_size,
    )
    entry_points = array_union(random_nodes, coalesce("next", array()))
    expanded = active = initial_state.select(
        "walker", "vector", "beam", entry_points.alias("next")
    )
    converged = []
    while True:
        scored = _score_candidates(
            graph, _group_candidates_by_block(graph, expanded, width), width
        )
        new_hits = scored.groupBy("walker").agg(
            flatten(collect_list("hits")).alias("hits")
        )
        merged = F.slice(
            sort_array(concat("beam", coalesce("hits", array()))), 1, width
        )
        updated = (
            active.select("walker", "vector", "beam")
            .join(new_hits, "walker", "left")
            .withColumn("merged", merged)
        )
        top_nodes = F.slice("merged.node", 1, max(width // 2, k + 1))
        beam_grew = size("merged") > size("beam")
        state = updated.select(
            "walker",
            "vector",
            col("merged").alias("beam"),
            array_except("merged.node", "beam.node").alias("frontier"),
            (beam_grew | (size(array_except(top_nodes, "beam.node")) > 0)).alias(
                "improved"
            ),
        )
        state = materialize(state, "beams")
        converged.append(state.filter("not improved").select("walker", "beam"))
        active = state.filter("improved")
        if active.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        expanded = active.join(_expand_frontier(graph, active, "frontier"), "walker")


def _expand_frontier(
    graph: NeighbourGraph, queries: DataFrame, nodes_column: str
) -> DataFrame:
    """Collect the neighbours of the nodes in ``nodes_column`` into a ``next`` array for each query."""
    frontier = queries.select("walker", explode(nodes_column).alias("node"))
    links_by_query = frontier.join(graph.nodes.select("node", "links"), "node").groupBy(
        "walker"
    )
    return links_by_query.agg(flatten(collect_list("links")).alias("next"))


def _count_blocks(graph: NeighbourGraph) -> int:
    return max(-(-graph.size // graph.block_nodes), 1)


def _group_candidates_by_block(
    graph: NeighbourGraph, queries: DataFrame, width: int
) -> DataFrame:
    """Return the ``nodes`` to score per query and ``block``, with the maximum cost (``ceiling``) to enter the beam."""
    block_nodes = graph.block_nodes
    max_cost = coalesce(get("beam", width - 1)["cost"], lit(float("inf")))
    new_nodes = sort_array(array_except("next", "beam.node"))
    candidates = queries.select(
        "walker", "vector", max_cost.alias("ceiling"), new_nodes.alias("nodes")
    )

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["nodes"].flatten()
            row_indices = batch["nodes"].value_parent_indices().to_numpy()
            blocks = nodes.to_numpy() // block_nodes
            starts = np.flatnonzero(
                (np.diff(row_indices, prepend=-1) != 0)
                | (np.diff(blocks, prepend=-1) != 0)
            )
            block_rows = batch.drop_columns("nodes").take(row_indices[starts])
            block_rows = block_rows.append_column(
                "nodes", pa.ListArray.from_arrays(np.append(starts, len(nodes)), nodes)
            )
            yield block_rows.append_column("block", pa.array(blocks[starts]))

    return candidates.mapInArrow(
        split_by_block, candidates.schema.toNullable().add("block", "long")
    )


def _score_candidates(
    graph: NeighbourGraph, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the top ``width`` ``hits`` per query and block, among nodes whose cost is at most ``ceiling``."""
    block_nodes = graph.block_nodes

    def score_block(block_candidates: pa.Table, block_vectors: pa.Table) -> pa.Table:
        vectors = to_padded_matrix(block_vectors.sort_by("node")["vector"]).astype(
            np.float64
        )
        queries = to_padded_matrix(block_candidates["vector"], width=vectors.shape[1])[
            :, : vectors.shape[1]
        ].astype(np.float64)
        nodes = [np.empty(0, np.int64)]
        costs = [np.empty(0)]
        for query, max_cost, node_ids in zip(
            queries, block_candidates["ceiling"].to_numpy(), block_candidates["nodes"]
        ):
            node_ids = node_ids.values.to_numpy()
            cost = -np.einsum(
                "ij,j->i", vectors.take(node_ids % block_nodes, axis=0), query
            )
            top_indices = np.flatnonzero(cost <= max_cost)
            top_indices = top_indices[
                np.argsort(cost[top_indices], kind="stable")[:width]
            ]
            nodes.append(node_ids[top_indices])
            costs.append(cost[top_indices])
        hits = pa.StructArray.from_arrays(
            [np.concatenate(costs), np.concatenate(nodes)], ["cost", "node"]
        )
        offsets = np.cumsum([len(hit_nodes) for hit_nodes in nodes])
        return pa.table(
            {
                "walker": block_candidates["walker"],
                "hits": pa.ListArray.from_arrays(offsets, hits),
            }
        )

    # A wider beam means more nodes to score per block, so salt the block key to use proportionally more tasks.
    num_salts = math.ceil(width / BEAM_WIDTH)
    candidates = candidates.withColumn(
        "block", col("block") * num_salts + col("walker") % num_salts
    )
    base_key = node_block_id("node", block_nodes) * num_salts
    node_vectors = graph.nodes.select(
        explode(sequence(base_key, base_key + num_salts - 1)).alias("block"),
        "node",
        "vector",
    )
    num_blocks = _count_blocks(graph) * num_salts
    cogrouped = group_by_block(candidates, num_blocks).cogroup(
        group_by_block(node_vectors, num_blocks)
    )
    return cogrouped.applyInArrow(score_block, f"walker bigint, hits {HITS_SCHEMA}")
