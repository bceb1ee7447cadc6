"""Tests for nearest-neighbour search against a brute-force reference."""

import struct
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from opsloom.operators.neighbours import (
    GRAPH_PROBES,
    CellIndex,
    approximate_neighbours,
    nearest_neighbours,
    build_knn_graph,
)
from opsloom.operators.vector_blocks import find_nearest_neighbours
from opsloom.operators.vector_formats import (
    pack_vector,
    to_bytes,
    to_compact,
    to_lists,
    to_matrix,
    unpack_vector,
    restore_nulls,
)
from opsloom.plans.comments.queries import nearest_vectors_approx
from opsloom.sources.scratch import materialize
from tests.support import (
    force_large_input_plans,
    assert_same_rows,
    get_physical_plan,
    shuffle_rows,
    fetch_sql_rows,
)


def random_vectors(count: int, seed: int, dimensions: int = 16) -> np.ndarray:
    return (
        np.random.default_rng(seed).normal(size=(count, dimensions)).astype(np.float32)
    )


def with_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return a copy with every third vector replaced by the first vector."""
    return np.where(np.arange(len(vectors))[:, None] % 3 == 0, vectors[0], vectors)


def pairwise_distances(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.sqrt(np.square(items.astype(float) - query).sum(axis=1))
            for query in queries
        ]
    )


def brute_force_knn(queries: np.ndarray, items: np.ndarray, k: int) -> list[tuple]:
    return [
        (query_id, int(item_id), float(distances[item_id]), rank)
        for query_id, distances in enumerate(pairwise_distances(queries, items))
        for rank, item_id in enumerate(np.argsort(distances, kind="stable")[:k], 1)
    ]


@pytest.fixture
def frame(spark):
    def create_vector_df(vectors, id_column):
        columns = {
            id_column: np.arange(len(vectors)),
            "vector": pa.array(list(vectors), pa.list_(pa.float32())),
        }
        return shuffle_rows(spark.createDataFrame(pa.table(columns)))

    return create_vector_df


@pytest.mark.parametrize("vectors", [[[1.5, -2.0], None, [0.0, 3.0]], [None, None]])
def test_packed_vectors_are_little_endian_floats_and_round_trip(spark, vectors):
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    ).coalesce(1)
    results = df.select(
        pack_vector(df.vector), unpack_vector(pack_vector(df.vector))
    ).collect()
    assert results == [
        (vector and struct.pack("<2f", *vector), vector) for vector in vectors
    ]


@pytest.mark.parametrize("convert", [to_bytes, to_lists])
def test_batch_conversion_with_nulls_is_zero_copy(convert):
    matrix = random_vectors(6, 0)
    valid_mask = np.arange(9) % 3 > 0
    vectors = restore_nulls(convert(matrix), valid_mask)
    vectors.validate(full=True)
    assert (
        vectors.is_valid().to_pylist() == valid_mask.tolist()
        and vectors.drop_null() == convert(matrix)
    )
    assert vectors.buffers()[-1].address == matrix.ctypes.data
    restored_matrix = to_matrix(pa.chunked_array([vectors[2:8]]))
    assert np.array_equal(restored_matrix, matrix[1:5]) and np.shares_memory(
        restored_matrix, matrix
    )


@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-30, 0), (1e30, 0), (1e-3, 1e3)])
def test_block_search_is_exact_across_magnitudes(scale, offset):
    queries, items = (
        (random_vectors(n, n) * scale + offset).astype(np.float32) for n in (40, 300)
    )
    query_indices, item_indices, distances = find_nearest_neighbours(queries, items, 3)
    assert list(zip(query_indices, item_indices, distances)) == [
        hit[:3] for hit in brute_force_knn(queries, items, 3)
    ]


@pytest.mark.parametrize("broadcast_limit", [5, 100])
def test_exact_search_breaks_ties_by_id_with_or_without_broadcast(
    spark, frame, broadcast_limit
):
    items = with_duplicates(random_vectors(300, 0))
    queries = np.vstack([items[:4], random_vectors(50, 1)])
    with force_large_input_plans(spark, 40):
        hits_df = nearest_neighbours(
            frame(queries, "query_id"), frame(items, "item_id"), 3, broadcast_limit
        )
        assert_same_rows(hits_df, brute_force_knn(queries, items, 3))


@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("query_count, item_count", [(0, 5), (5, 0), (2, 2), (0, 400)])
def test_search_handles_empty_inputs_and_fewer_than_k_items(
    frame, search, query_count, item_count
):
    queries = random_vectors(query_count, 0)
    items = random_vectors(item_count, 1)
    assert_same_rows(
        search(frame(queries, "query_id"), frame(items, "item_id"), 3),
        brute_force_knn(queries, items, 3),
    )


def test_search_rejects_dimension_mismatch(frame):
    queries_df = frame(random_vectors(1, 0, 8), "query_id")
    items_df = frame(random_vectors(9, 0), "item_id")
    with pytest.raises(Exception, match="dimensions"):
        nearest_neighbours(queries_df, items_df, 1).collect()


@pytest.mark.parametrize(
    "probes, cell_items, block", [(8, 50, 10_000), (30, 8, 10_000), (8, 50, 60)]
)
def test_approximate_search_is_within_tolerance_and_finds_exact_matches(
    spark, frame, probes, cell_items, block
):
    items = with_duplicates(random_vectors(3_000, 0))
    queries = np.vstack([items[:50], random_vectors(250, 1)])
    input_dfs = frame(queries, "query_id"), frame(items, "item_id")
    with force_large_input_plans(spark, block):
        hits = approximate_neighbours(
            *input_dfs, k=2, probes=probes, cell_items=cell_items
        ).collect()
    exact_distances = pairwise_distances(queries, items)
    sorted_distances = np.sort(exact_distances, axis=1)
    assert sorted((hit.query_id, hit.hit_rank) for hit in hits) == [
        (q, rank) for q in range(300) for rank in (1, 2)
    ]
    assert all(
        hit.distance == pytest.approx(exact_distances[hit.query_id, hit.item_id])
        for hit in hits
    )
    assert all(
        hit.distance == 0 for hit in hits if hit.query_id < 50 and hit.hit_rank == 1
    )
    assert (
        np.mean(
            [
                hit.distance <= 1.1 * sorted_distances[hit.query_id, hit.hit_rank - 1]
                for hit in hits
            ]
        )
        >= 0.9
    )


def test_approximate_results_are_unaffected_by_broadcast_limit_or_outlier(frame):
    items = random_vectors(1_800, 0)
    queries_df = frame(random_vectors(200, 1), "query_id")

    def run_search(vectors, **options):
        return approximate_neighbours(
            queries_df, frame(vectors, "item_id"), 1, 3, cell_items=40, **options
        ).collect()

    baseline_hits = run_search(items)
    assert sorted(map(tuple, baseline_hits)) != brute_force_knn(
        random_vectors(200, 1), items, 1
    )
    assert_same_rows(run_search(items, broadcast_limit=5), baseline_hits)
    assert_same_rows(run_search(np.vstack([items, items[:1] + 100])), baseline_hits)


def sparsify(vectors: np.ndarray) -> np.ndarray:
    return np.where(np.abs(vectors) > 1.7, np.round(vectors), 0)


def test_compact_vectors_omit_zeros_and_round_trip_losslessly():
    matrix = sparsify(random_vectors(50, 0, 301))
    matrix[3], matrix[4], matrix[5] = 0, -0.0, 1e-45
    vectors = to_compact(matrix)
    assert vectors.nbytes < matrix.nbytes / 4
    for row_slice in (slice(None), slice(2, 9), slice(3, 4)):
        assert to_matrix(vectors[row_slice]).tobytes() == matrix[row_slice].tobytes()


def test_multilevel_index_routing_avoids_shuffle_and_matches_non_broadcast_results(
    frame,
):
    items_df = frame(sparsify(random_vectors(900, 0, 30)), "item_id").localCheckpoint()
    queries_df = frame(
        sparsify(random_vectors(200, 1, 30)), "query_id"
    ).localCheckpoint()
    with patch(
        "opsloom.operators.neighbours.materialize", wraps=materialize
    ) as materialize_spy:
        index = CellIndex.build(items_df, probes=3, cell_items=10)
        hits = index.search(queries_df, 2).collect()
    assert materialize_spy.call_count == len(index.levels) >= 3 and len(hits) == 400
    assert not any(
        "Exchange" in get_physical_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )
    assert_same_rows(
        CellIndex.build(items_df, probes=3, cell_items=10, broadcast_limit=1).search(
            queries_df, 2
        ),
        hits,
    )


def test_embedding_index_settings_are_within_tolerance_at_200000_vectors(spark):
    items = random_vectors(200_000, 0, 64)
    queries = random_vectors(100, 1, 64)
    items_df, queries_df = (
        spark.createDataFrame(
            pa.table({id_column: np.arange(len(vectors)), "vector": to_bytes(vectors)})
        )
        for id_column, vectors in (("item_id", items), ("query_id", queries))
    )
    hits = sorted(
        CellIndex.build(items_df, GRAPH_PROBES).search(queries_df, 3).collect(),
        key=lambda hit: (hit[0], hit[-1]),
    )
    *_, exact_distances = find_nearest_neighbours(queries, items, 3)
    assert np.mean([hit.distance for hit in hits] <= 1.1 * exact_distances) >= 0.9


def test_knn_graph_links_duplicates_and_excludes_self_matches(both_plans, frame):
    hits = build_knn_graph(
        frame(with_duplicates(random_vectors(900, 0)), "item_id"), 3
    ).collect()
    neighbours = {}
    for hit in sorted(hits, key=lambda hit: hit.hit_rank):
        neighbours.setdefault(hit.query_id, []).append(hit.item_id)
    assert len(neighbours) == 900 and all(
        len(set(item_ids) - {query_id}) == 3
        for query_id, item_ids in neighbours.items()
    )
    assert (neighbours[0], neighbours[6], neighbours[897]) == (
        [3, 6, 9],
        [0, 3, 9],
        [0, 3, 6],
    )


def test_every_valid_embedding_gets_approximate_neighbours(spark, any_dir):
    embeddings = fetch_sql_rows(
        any_dir, "SELECT vec_id, embedding FROM embeddings WHERE len(embedding) = 64"
    )
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in embeddings
        if None not in vector and np.isfinite(vector).all()
    }
    index_by_id = {vec_id: index for index, vec_id in enumerate(valid_vectors)}
    exact_distances = pairwise_distances(
        np.array(list(valid_vectors.values())), np.array(list(valid_vectors.values()))
    )
    hits = nearest_vectors_approx(spark, any_dir).collect()
    assert sorted(hit[:2] for hit in hits) == [
        (vec_id, rank) for vec_id in sorted(valid_vectors) for rank in (1, 2, 3)
    ]
    assert all(
        h.distance_score
        == pytest.approx(
            exact_distances[index_by_id[h.vec_id], index_by_id[h.neighbor_id]]
        )
        for h in hits
    )
    within_tolerance = [
        hit.distance_score
        <= 1.1 * np.sort(exact_distances[index_by_id[hit.vec_id]])[hit.hit_rank]
        for hit in hits
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)
