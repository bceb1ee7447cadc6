"""Test NN-descent and graph search against brute-force nearest neighbours."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from opsloom.llm import queries
from opsloom.llm.graph_search import search_graph
from opsloom.llm.neighbour_graph import NeighbourGraph, build_graph
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, fetch_sql_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(rows, query_ids, k):
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-sum(vectors[query_id] * vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        neighbours += [
            (query_id, rank, vec_id, -float(neg_score))
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def compute_recall(results, exact):
    return len(
        {(row[0], row[2]) for row in results} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_recall_and_exact_scores_on_sample_embeddings(spark, sf_dir):
    rows = fetch_sql_rows(sf_dir, "SELECT vec_id, embedding FROM embeddings")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    results = queries.graph_neighbours(spark, sf_dir).collect()
    exact = find_exact_neighbours(rows, query_ids, len(rows))
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in exact}
    assert (
        len(results) == 20 * len(query_ids)
        and compute_recall(results, [row for row in exact if row[1] <= 20]) >= 0.95
    )
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-14)
        for row in results
    )


def test_sparse_graph_converges_and_supports_out_of_sample_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_050, 10))
    points *= rng.uniform(0.9, 1.1, (len(points), 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    index_points = points[:4_000]
    query_points = points[4_000:]
    vectors = spark.createDataFrame(
        list(enumerate(index_points.tolist())), "vec_id bigint, embedding array<double>"
    )
    graph = build_graph(vectors, degree=12, block_nodes=700)

    nodes = graph.nodes.toArrow().sort_by("node")
    matrix = np.array(nodes["vector"].to_pylist())
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    nearest = np.argsort(-similarities, axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(top_k, neighbours)
                for top_k, neighbours in zip(nearest, nodes["neighbours"].to_pylist())
            ]
        )
        > 0.95
    )

    query_df = spark.createDataFrame(
        list(enumerate(query_points.tolist())),
        "query_id bigint, embedding array<double>",
    )
    results = search_graph(graph, query_df, k=5, beam_width=24).collect()
    exact = [
        (query_id, 0, vec_id)
        for query_id, top_k in enumerate(
            np.argsort(-query_points @ index_points.T)[:, :5]
        )
        for vec_id in top_k
    ]
    assert compute_recall(results, exact) > 0.95


@pytest.mark.parametrize("size, asked, linked", [(3_000, 700, True), (400, 20, False)])
def test_beam_width_grows_until_recall_target_is_met(spark, size, asked, linked):
    points = np.random.default_rng(1).normal(size=(size, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>"
    )
    # A low degree makes a small graph as hard to search as a large one. With no edges, only the widest beam works.
    graph = build_graph(vectors, degree=4, max_passes=1)
    if not linked:
        graph = replace(
            graph, nodes=graph.nodes.withColumn("links", F.slice("links", 1, 0))
        )
    query_df = vectors.toDF("query_id", "embedding").filter(col("query_id") < asked)
    results = search_graph(graph, query_df, 20, skip_own_id=True).collect()

    similarities = points[:asked] @ points.T
    np.fill_diagonal(similarities, -np.inf)
    exact = [
        (query_id, 0, vec_id)
        for query_id, top_k in enumerate(np.argsort(-similarities)[:, :20])
        for vec_id in top_k
    ]
    assert len(results) == len(exact)
    assert compute_recall(results, exact) >= (0.92 if linked else 1)


def test_excludes_invalid_vectors_and_breaks_duplicate_ties_by_id(spark):
    valid = [(n, [1.0, 1.0]) for n in range(10, 70)]
    valid += [(1, [3.0, 0.0]), (2, [-1.0, 0.5]), (3, [0.0, 2.0]), (-4, [3e30, 1.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid, valid[0], (5, [2.0]), (None, [9.0, 9.0]), *enumerate(invalid, 100)]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "node",
        "vector",
        "digest",
        "score",
    )
    results = search_graph(
        build_graph(vectors),
        vectors.withColumn("query_id", col("vec_id")),
        6,
        skip_own_id=True,
    )
    valid.append((5, [2.0, 0.0]))
    assert_same_rows(
        results, find_exact_neighbours(valid, [vec_id for vec_id, _ in valid], 6)
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [-1.0, 3.0])]]
)
def test_saved_graph_is_searchable_without_rebuilding(spark, warehouse, rows):
    vectors = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    build_graph(vectors, max_passes=1).save(warehouse.output("graph"))
    graph = NeighbourGraph.load(warehouse.output("graph"))
    assert all(
        warehouse.output("graph").path in path
        for path in graph.nodes.inputFiles() + graph.members.inputFiles()
    )
    results = search_graph(
        graph, vectors.toDF("query_id", "embedding"), 2, skip_own_id=True
    )
    assert_same_rows(results, find_exact_neighbours(rows, range(len(rows)), 2))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-2.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    results = search_graph(
        build_graph(vectors),
        vectors.toDF("query_id", "embedding"),
        20,
        skip_own_id=True,
    )
    assert_same_rows(results, find_exact_neighbours(rows, range(len(rows)), 20))
