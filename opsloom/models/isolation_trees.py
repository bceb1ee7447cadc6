"""Per-task isolation forest routines for building a tree from a sample and scoring a batch of rows."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The root is node 1, and node i has children 2i (value <= split_value) and 2i + 1.
NODE_COLUMNS = "tree_id int, node_id int, parent_id int, depth int, feature string, split_value double, n_rows int"
NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "parent_id": pa.int32(),
        "depth": pa.int32(),
        "feature": pa.string(),
        "split_value": pa.float64(),
        "n_rows": pa.int32(),
    }
)

# Keep batches small enough that their node indices across all trees fit in the CPU cache.
ROWS_PER_STEP = 64


def grow_tree(
    tree_id: int, sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> pa.Table:
    """Build a tree with uniform splits on random non-constant features, up to depth ceil(log2(sample size))."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, stack = [], [(1, sample)]
    while stack:
        node_id, node_rows = stack.pop()
        depth = node_id.bit_length() - 1
        node = {
            "tree_id": tree_id,
            "node_id": node_id,
            "parent_id": node_id // 2 or None,
            "depth": depth,
        }
        if depth < max_depth and len(node_rows) > 1:
            mins = node_rows.min(axis=0)
            maxs = node_rows.max(axis=0)
            [splittable_features] = (mins < maxs).nonzero()
            if len(splittable_features):
                feature_idx = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                split = min(
                    rng.uniform(mins[feature_idx], maxs[feature_idx]),
                    math.nextafter(maxs[feature_idx], -math.inf),
                )
                right_mask = node_rows[:, feature_idx] > split
                stack += [
                    (2 * node_id, node_rows[~right_mask]),
                    (2 * node_id + 1, node_rows[right_mask]),
                ]
                node |= {"feature": features[feature_idx], "split_value": split}
        nodes.append(node | {"n_rows": len(node_rows)})
    return pa.Table.from_pylist(nodes, NODE_SCHEMA)


def expected_depth(sizes: np.ndarray) -> np.ndarray:
    """Return the average path length needed to isolate a row in a node of each given size."""
    clipped_sizes = np.maximum(sizes, 3)
    return np.where(
        sizes > 2,
        2
        * (
            np.log(clipped_sizes - 1)
            + np.euler_gamma
            - (clipped_sizes - 1) / clipped_sizes
        ),
        sizes - 1.0,
    )


class TreeScorer:
    """Vectorized scorer that traverses all trees for a batch of rows, one level at a time.

    Every tree is padded to full depth, so index ``i`` at one level has children ``2i`` and ``2i + 1`` at
    the next. Split values from a leaf downward are infinite, so its rows always branch left and reach
    the index that stores the leaf's path length.
    """

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        tree_ids, node_ids, depths, sizes = (
            nodes[name].to_numpy() for name in ("tree_id", "node_id", "depth", "n_rows")
        )
        feature_indices = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(0).to_numpy()
        )
        split_values = nodes["split_value"].fill_null(math.inf).to_numpy()
        node_indices = (tree_ids << depths) + node_ids - (1 << depths)
        self._trees = tree_ids.max() + 1
        max_depth = depths.max()

        self._levels = []
        for level in range(max_depth):
            mask = depths == level
            columns = np.zeros(self._trees << level, np.intp)
            splits = np.full(self._trees << level, np.inf)
            columns[node_indices[mask]], splits[node_indices[mask]] = (
                feature_indices[mask],
                split_values[mask],
            )
            self._levels.append((columns, splits))

        # A forest fitted on a single row has an expected path length of 0 and scores every row as 0.5.
        expected_length = expected_depth(sizes.max())
        is_leaf = nodes["feature"].is_null().to_numpy()
        path_lengths = (
            (depths + expected_depth(sizes)) / expected_length
            if expected_length
            else np.ones(len(sizes))
        )
        self._lengths = np.zeros(self._trees << max_depth)
        self._lengths[(node_indices << (max_depth - depths))[is_leaf]] = path_lengths[
            is_leaf
        ]

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        """Return the isolation score for each row of a matrix with one column per feature."""
        mean_lengths = np.empty(len(matrix))
        for start in range(0, len(matrix), ROWS_PER_STEP):
            batch = matrix[start : start + ROWS_PER_STEP]
            row_offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
            node_indices = np.tile(np.arange(self._trees), (len(batch), 1))
            for columns, splits in self._levels:
                right_mask = batch.take(
                    columns.take(node_indices) + row_offsets
                ) > splits.take(node_indices)
                node_indices += node_indices
                node_indices += right_mask
            mean_lengths[start : start + len(batch)] = self._lengths.take(
                node_indices
            ).mean(axis=1)
        return np.exp2(-mean_lengths)
