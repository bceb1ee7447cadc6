"""Vantage-point trees (Yianilos 1993) over distinct 64-bit fingerprints, using Hamming distance.

A tree is a leaf id or a tuple ``(vantage, radius, inner, outer)``. The upper levels partition a table into
shards, and each shard builds its own lower levels.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

LEAF_SIZE = 128
VANTAGE_TRIALS = 8
TRIAL_SAMPLE_SIZE = 256
QUERY_BATCH_SIZE = 8_192

Tree = int | tuple
EMPTY_POINTS = np.empty(0, np.int64)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def grow(points: np.ndarray, leaf_size: int) -> Tree:
    """Build a tree by bisecting points on distance to a vantage point until each leaf has at most ``leaf_size``."""
    leaf_ids, rng = count(), np.random.default_rng(0)

    def build_subtree(subset: np.ndarray) -> Tree:
        if len(subset) <= leaf_size:
            return next(leaf_ids)
        # Pick the candidate with the highest distance variance, so fewer points lie near the boundary.
        candidates = rng.choice(subset, VANTAGE_TRIALS)
        sample = rng.choice(subset, TRIAL_SAMPLE_SIZE)
        vantage = candidates[
            hamming_distances(candidates[:, None], sample).var(axis=1).argmax()
        ]
        distances = hamming_distances(subset, vantage)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        radius = int(np.abs(cumulative_counts - len(subset) / 2).argmin())
        return (
            vantage,
            radius,
            build_subtree(subset[distances <= radius]),
            build_subtree(subset[distances > radius]),
        )

    return build_subtree(points)


def route_to_leaves(
    tree: Tree, points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf reached, with the indexed points assigned to it and the queries that must search it.

    By the triangle inequality, the distances from two matching points to a vantage point differ by at most
    ``max_distance``. Queries prune the branches this rules out. Indexed points just outside a boundary also query the
    inner subtree; those inside do not query the outer one, so every matching pair is compared in exactly one leaf.
    """
    if not len(points) + len(queries):
        return
    if isinstance(tree, int):
        yield tree, points, queries
        return
    vantage, radius, inner, outer = tree
    point_dists = hamming_distances(points, vantage)
    query_dists = hamming_distances(queries, vantage)
    boundary_points = points[
        (point_dists > radius) & (point_dists <= radius + max_distance)
    ]
    inner_queries = np.concatenate(
        [queries[query_dists <= radius + max_distance], boundary_points]
    )
    yield from route_to_leaves(
        inner, points[point_dists <= radius], inner_queries, max_distance
    )
    yield from route_to_leaves(
        outer,
        points[point_dists > radius],
        queries[query_dists > radius - max_distance],
        max_distance,
    )


def find_pairs_within_radius(
    points: np.ndarray, query_batches: Iterable[np.ndarray], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield two-column batches of all pairs within ``max_distance`` that include at least one of ``points``.

    Only ``points`` are held in memory. ``query_batches`` is streamed, so it can be arbitrarily long.
    """
    tree, points_by_leaf = grow(points, LEAF_SIZE), {}
    for leaf, leaf_points, queries in route_to_leaves(
        tree, points, EMPTY_POINTS, max_distance
    ):
        points_by_leaf[leaf] = leaf_points
        rows, columns = np.nonzero(
            np.triu(
                hamming_distances(leaf_points[:, None], leaf_points) <= max_distance, 1
            )
        )
        yield np.column_stack([leaf_points[rows], leaf_points[columns]])
        yield from _search_leaf(leaf_points, queries, max_distance)
    for batch in query_batches:
        for leaf, _, queries in route_to_leaves(
            tree, EMPTY_POINTS, batch, max_distance
        ):
            yield from _search_leaf(
                points_by_leaf.get(leaf, EMPTY_POINTS), queries, max_distance
            )


def _search_leaf(
    leaf_points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        rows, columns = np.nonzero(
            hamming_distances(batch[:, None], leaf_points) <= max_distance
        )
        if len(rows):
            yield np.column_stack([batch[rows], leaf_points[columns]])
