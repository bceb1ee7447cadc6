"""In-memory nearest neighbour search over a single task's block of vectors."""

from collections import Counter

import numpy as np
import pyarrow as pa

from opsloom.operators.vector_formats import to_matrix

# Size limit for intermediate matrices, chosen so they fit in the CPU cache.
MAX_ELEMENTS_PER_CHUNK = 1 << 20


def find_nearest_neighbours(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, item indices and distances for each query's ``k`` nearest items, nearest first.

    A matrix multiplication selects candidates, whose distances are then computed directly in double
    precision. Identical items therefore tie exactly, and ties are broken by lower index.
    """
    k = min(k, len(items))
    if k == 0 or len(queries) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    if queries.shape[1] != items.shape[1]:
        raise ValueError(
            f"Queries have {queries.shape[1]} dimensions but items have {items.shape[1]}"
        )
    item_sq_norms = np.einsum("ij,ij->i", items, items, dtype=np.float64)
    chunk_size = max(1, MAX_ELEMENTS_PER_CHUNK // len(items))
    results = []
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries[start : start + chunk_size]
        query_indices, item_indices = _find_candidate_pairs(
            query_chunk, items, item_sq_norms, k
        )
        distances = _compute_pair_distances(
            query_chunk, query_indices, items, item_indices
        )
        order = np.lexsort((item_indices, distances, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        results.append(
            (query_indices[top_k] + start, item_indices[top_k], distances[top_k])
        )
    query_indices, item_indices, distances = map(np.concatenate, zip(*results))
    return query_indices, item_indices, distances


def find_nearest_in_cells(
    queries: np.ndarray,
    query_indices: np.ndarray,
    cells: np.ndarray,
    items: pa.Table,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query indices and item ids for the ``k`` nearest items in each query's cells, by distance and then id.

    The query at ``query_indices[n]`` searches ``cells[n]``. ``items`` must be sorted by ``_cell`` and ``item_id``.
    """
    item_ids = items["item_id"].to_numpy().astype(np.int64)
    item_cells = items["_cell"].to_numpy()
    cell_order = np.argsort(cells, kind="stable")
    probed_cells, cell_starts = np.unique(cells[cell_order], return_index=True)
    results = [(query_indices[:0], item_ids[:0], np.empty(0))]
    for cell, cell_query_indices in zip(
        probed_cells, np.split(query_indices[cell_order], cell_starts[1:])
    ):
        start, end = (
            np.searchsorted(item_cells, cell, side) for side in ("left", "right")
        )
        local_indices, neighbours, distances = find_nearest_neighbours(
            queries[cell_query_indices], to_matrix(items["vector"][start:end]), k
        )
        results.append(
            (cell_query_indices[local_indices], item_ids[start + neighbours], distances)
        )
    query_indices, neighbours, distances = map(np.concatenate, zip(*results))
    order = np.lexsort((neighbours, distances, query_indices))
    query_indices = query_indices[order]
    neighbours = neighbours[order]
    top_k_mask = (
        np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
    )
    return query_indices[top_k_mask], neighbours[top_k_mask]


def _find_candidate_pairs(
    queries: np.ndarray, items: np.ndarray, item_sq_norms: np.ndarray, k: int
):
    """Return query-item index pairs among the ``k`` nearest or within rounding error of them, ordered by query."""
    query_sq_norms = np.einsum("ij,ij->i", queries, queries, dtype=np.float64)
    dtype = (
        np.float32
        if max(query_sq_norms.max(), item_sq_norms.max()) < 1e36
        else np.float64
    )
    approx_scores = (-2 * queries.astype(dtype)) @ items.T
    approx_scores += item_sq_norms.astype(dtype)
    kth_scores = (
        approx_scores.min(axis=1)
        if k == 1
        else np.partition(approx_scores, k - 1, axis=1)[:, k - 1]
    )
    float_info = np.finfo(dtype)
    tolerance = (
        4
        * (items.shape[1] + 2)
        * (float_info.eps * (2 * query_sq_norms + np.abs(kth_scores)) + float_info.tiny)
    )
    query_indices, item_indices = np.nonzero(
        approx_scores <= (kth_scores + tolerance).astype(dtype)[:, None]
    )

    # Only the first k duplicates of a vector can be in the top k, so skip computing distances for the rest.
    duplicate_counts = Counter()
    keep_mask = np.ones(len(items), bool)
    if len(item_indices) > 2 * k * len(queries):
        for item_index in np.unique(item_indices):
            vector_bytes = items[item_index].tobytes()
            duplicate_counts[vector_bytes] += 1
            keep_mask[item_index] = duplicate_counts[vector_bytes] <= k
    return query_indices[keep_mask[item_indices]], item_indices[keep_mask[item_indices]]


def _compute_pair_distances(
    queries: np.ndarray,
    query_indices: np.ndarray,
    items: np.ndarray,
    item_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_indices))
    chunk_size = max(1, MAX_ELEMENTS_PER_CHUNK // 16 // items.shape[1])
    for start in range(0, len(query_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        diffs = np.subtract(
            queries[query_indices[chunk]], items[item_indices[chunk]], dtype=np.float64
        )
        distances[chunk] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
    return distances
