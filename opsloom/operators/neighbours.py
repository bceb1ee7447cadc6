"""Exact and approximate nearest neighbour search by Euclidean distance.

``queries`` has a unique ``query_id`` and a ``vector``. ``items`` has an ``item_id``, a ``vector`` and any
payload columns to return with a hit. Vectors are arrays or packed bytes, and must be non-null, finite and of
equal length. Results have ``query_id``, the item's columns, ``distance`` and ``hit_rank``, a 1-based rank by
distance with ties broken by lower ``item_id``.

Spark partitions the vectors into blocks and merges the per-block results. Each task compares a block of queries
with a block of items in one matrix multiplication and emits only the top ``k`` hits per query.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from opsloom.functions.draws import KeyedRandom
from opsloom.functions.vectors import l2_distance
from opsloom.operators.joins import lookup_join
from opsloom.operators.ranking import top_per_group
from opsloom.operators.sizing import get_hot_key_threshold
from opsloom.operators.vector_blocks import (
    find_nearest_neighbours,
    find_nearest_in_cells,
)
from opsloom.operators.vector_formats import (
    COMPACT_VECTOR_SCHEMA,
    FLOAT_DTYPE,
    compact,
    to_compact,
    to_matrix,
)
from opsloom.sources.scratch import materialize
from opsloom.sources.warehouse import VersionedOutput

# At 768 dimensions, these limits amount to 25 MB per broadcast and 50 MB for each side of a block.
MAX_BROADCAST_VECTORS = 8_192
MAX_BLOCK_VECTORS = 16_384

ITEMS_PER_CELL = 256
GRAPH_PROBES = 16


def find_exact_neighbours(query_vector: Column, items: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest items to a single vector, given as a literal or a scalar subquery."""
    distance = l2_distance(col("vector"), col("_query")).alias("distance")
    distances_df = items.withColumn("_query", query_vector).select(
        distance, "item_id", *items.drop("item_id", "vector").columns
    )
    top_k_df = distances_df.orderBy("distance", "item_id").limit(k)
    sorted_hits_df = top_k_df.agg(sort_array(collect_list(struct("*"))).alias("hits"))
    return sorted_hits_df.select(posexplode("hits")).select(
        "col.*", (col("pos") + 1).alias("hit_rank")
    )


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    broadcast_limit: int = MAX_BROADCAST_VECTORS,
) -> DataFrame:
    """Return the exact ``k`` nearest items for each query.

    Up to ``broadcast_limit`` queries are broadcast, so the items are scanned once and never
    shuffled. Larger query sets are shuffled and compared with the items block by block.

    Queries with an ``as_of`` timestamp match only items whose ``since`` is null or no later than ``as_of``.
    """
    queries = queries.select("query_id", "vector", *({"as_of"} & set(queries.columns)))
    if queries.limit(broadcast_limit + 1).count() > broadcast_limit:
        return _search_cells(
            queries.withColumn("_cell", lit(0)), items.withColumn("_cell", lit(0)), k
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_blocks(
                broadcast_queries.value, pa.table(batch), k
            ).to_batches()

    return _select_top_k(
        items.mapInArrow(search_partition, _hit_schema(queries, items)), k
    )


@dataclass(frozen=True)
class CellIndex:
    """Approximate nearest neighbour index based on recursive cluster pruning (Chierichetti et al., 2007).

    Leaders are sampled from the items using only a hash of their id. Each item is assigned to its nearest leader's
    cell, and a query exhaustively searches the cells of its ``probes`` nearest leaders. Leaders are indexed the same
    way, recursively. Adding an item therefore affects only nearby results, and ``broadcast_limit`` affects none.

    ``levels`` holds the items, their leaders and so on, each with its ``_cell``, up to the ``top_count`` top leaders.

    Leader levels no larger than ``broadcast_limit`` packed vectors are broadcast, and rows are routed through all of
    those levels in one pass. Only larger levels require shuffling the rows.
    """

    levels: Sequence[DataFrame]
    top_count: int
    probes: int
    broadcast_limit: int = MAX_BROADCAST_VECTORS

    @classmethod
    def build(
        cls,
        items: DataFrame,
        probes: int = 8,
        cell_items: int = ITEMS_PER_CELL,
        broadcast_limit: int = MAX_BROADCAST_VECTORS,
    ) -> "CellIndex":
        """Build an index with about one leader per ``cell_items`` items. ``item_id`` must be a unique integer.

        More probes or larger cells improve recall at a higher cost. The ids of ``items`` are scanned several times.
        """
        if cell_items < 2 or probes < 1:
            raise ValueError(
                f"An index needs cells of two items and one probe at least, got {cell_items} and {probes}"
            )
        item_level = floor(
            -log(float(cell_items), 1 - KeyedRandom("item_id").uniform("leader"))
        )
        level_counts = dict(items.groupBy(item_level).count().collect())

        def get_level_size(level: int) -> int:
            return sum(
                item_count
                for max_level, item_count in level_counts.items()
                if max_level >= level
            )

        # Stop once the probes would cover every cell: partitioning that level would not change any result.
        top_level = next(
            level for level in count() if get_level_size(level + 1) <= probes
        )
        index = cls([], get_level_size(top_level), probes, broadcast_limit)
        for level in range(top_level, -1, -1):
            level_df = (
                items.filter(item_level >= level).select("item_id", "vector")
                if level
                else items
            )
            if level < top_level:
                assigned_df = (
                    index._route(level_df, "item_id", 1)
                    .withColumn("_cell", col("_cells")[0])
                    .drop("_cells")
                )
                level_df = materialize(assigned_df, "cells")
            index = replace(index, levels=[level_df, *index.levels])
        return index

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``k`` approximate neighbours per query, with exact distances. An exact match is always found."""
        # Every leader is itself an item, so k probes are guaranteed to reach k items.
        if k > self.probes:
            raise ValueError(
                f"Finding {k} items takes an index with as many probes, but this one has {self.probes}"
            )
        items, *leader_levels = self.levels
        if not leader_levels:
            return nearest_neighbours(queries, items, k, self.broadcast_limit)
        routed_df = replace(self, levels=leader_levels)._route(
            queries.select("query_id", "vector"), "query_id", self.probes
        )
        probes_df = materialize(routed_df, "probes").select(
            "query_id", "vector", explode("_cells").alias("_cell")
        )
        return _search_cells(probes_df, items, k)

    def save(self, output: VersionedOutput) -> None:
        """Save the index, replacing any previous version, so later searches only need to route their queries."""

        def write_levels(path: str) -> None:
            for level, level_df in enumerate(self.levels):
                level_df.write.parquet(f"{path}/{level}")

        output.publish(
            write_levels,
            {
                "levels": len(self.levels),
                "top_count": self.top_count,
                "probes": self.probes,
            },
        )

    @classmethod
    def load(cls, output: VersionedOutput) -> "CellIndex":
        path = output.current()
        metadata = output.details(path)
        levels = [
            output.spark.read.parquet(f"{path}/{level}")
            for level in range(metadata.pop("levels"))
        ]
        return cls(levels, **metadata)

    def _fits_broadcast(self) -> bool:
        if len(self.levels) == 1:
            return self.top_count <= self.broadcast_limit
        largest_level = self.levels[0]
        size_ratio = lit(1)
        if isinstance(largest_level.schema["vector"].dataType, StructType):
            size_ratio = (length("vector.bits") + length("vector.values")) / (
                col("vector.size") * FLOAT_DTYPE.itemsize
            )
        return largest_level.agg(F.sum(size_ratio)).first()[0] <= self.broadcast_limit

    def _route(self, df: DataFrame, key: str, k: int) -> DataFrame:
        """Add ``_cells``, the ids of each row's ``k`` hits in this index, nearest first, and compact the vectors."""
        if self._fits_broadcast():
            return _route_by_broadcast(
                df, [level_df.toArrow() for level_df in self.levels], self.probes, k
            )
        df = materialize(df.withColumn("vector", compact(col("vector"))), "vectors")
        hits_df = self.search(df.select(col(key).alias("query_id"), "vector"), k)
        sorted_ids = sort_array(collect_list(struct("hit_rank", "item_id")))["item_id"]
        return df.join(
            hits_df.groupBy(col("query_id").alias(key)).agg(sorted_ids.alias("_cells")),
            key,
        )


def approximate_neighbours(
    queries: DataFrame, items: DataFrame, k: int, probes: int = 8, **options: int
) -> DataFrame:
    """Build a single-use :class:`CellIndex` with the given ``options`` and search it."""
    return CellIndex.build(items, max(probes, k), **options).search(queries, k)


def build_knn_graph(items: DataFrame, k: int, probes: int = GRAPH_PROBES) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each item (as ``query_id``), excluding the item itself.

    Query vectors are deduplicated, and only the ``k + 1`` lowest ids among identical vectors can appear in a
    result, so the search cost does not grow with the number of duplicates.
    """
    items = items.select("item_id", "vector")
    candidates_df = materialize(
        top_per_group(items, ["vector"], ["item_id"], k + 1, "_copy"), "vectors"
    )
    distinct_df = candidates_df.filter(col("_copy") == 1).select(
        col("item_id").alias("query_id"), "vector"
    )
    hits_df = approximate_neighbours(
        distinct_df, candidates_df.drop("_copy"), k + 1, probes
    )
    sorted_hits_df = hits_df.groupBy("query_id").agg(
        sort_array(collect_list(struct("distance", "item_id"))).alias("hits")
    )
    hits_by_vector_df = distinct_df.join(sorted_hits_df, "query_id").select(
        "vector", "hits"
    )

    non_self_hits = F.slice(
        F.filter("hits", lambda hit: hit["item_id"] != col("item_id")), 1, k
    )
    edges_df = lookup_join(items, hits_by_vector_df, ["vector"], "inner").select(
        col("item_id").alias("query_id"),
        posexplode(non_self_hits).alias("place", "hit"),
    )
    return edges_df.select(
        "query_id", "hit.item_id", "hit.distance", (col("place") + 1).alias("hit_rank")
    )


def _route_by_broadcast(
    df: DataFrame, levels: Sequence[pa.Table], probes: int, k: int
) -> DataFrame:
    """Add ``_cells``: the ``k`` nearest leaders in ``levels[0]``, found by traversing the levels top-down."""
    *lower_levels, top_level = levels
    top_level = top_level.append_column(
        "_cell", pa.array(np.zeros(len(top_level), np.int64))
    )
    top_down_levels = [
        level.sort_by([("_cell", "ascending"), ("item_id", "ascending")])
        for level in (top_level, *lower_levels[::-1])
    ]
    broadcast_levels = df.sparkSession.sparkContext.broadcast(
        list(zip(top_down_levels, [probes] * len(lower_levels) + [k]))
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            query_indices = np.arange(len(batch))
            cell_ids = np.zeros(len(batch), np.int64)
            for leaders, level_k in broadcast_levels.value:
                query_indices, cell_ids = find_nearest_in_cells(
                    vectors, query_indices, cell_ids, leaders, level_k
                )
            cells = pa.ListArray.from_arrays(
                np.searchsorted(query_indices, np.arange(len(batch) + 1)), cell_ids
            )
            payload = batch.drop_columns("vector")
            yield payload.append_column("vector", to_compact(vectors)).append_column(
                "_cells", cells
            )

    schema = (
        StructType(list(df.drop("vector").schema))
        .add("vector", COMPACT_VECTOR_SCHEMA)
        .add("_cells", ArrayType(LongType()))
    )
    return df.mapInArrow(route_partition, schema)


def _search_cells(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search each query's ``_cell`` exhaustively, splitting oversized cells into a grid of blocks."""
    schema = _hit_schema(queries, items.drop("_cell"))
    block_size = min(MAX_BLOCK_VECTORS, get_hot_key_threshold(items.sparkSession))
    cell_members_df = queries.select("_cell", lit(True).alias("asks")).union(
        items.select("_cell", lit(False))
    )
    grid_sizes_df = cell_members_df.groupBy("_cell").agg(
        ceil(count_if("asks") / block_size).alias("_query_blocks"),
        ceil(count_if(~col("asks")) / block_size).alias("_item_blocks"),
    )
    oversized_df = grid_sizes_df.filter(greatest("_query_blocks", "_item_blocks") > 1)
    group_keys = ["_cell"]
    if not oversized_df.isEmpty():
        oversized_df = materialize(oversized_df, "cells")
        queries = _replicate_across_grid(
            queries, oversized_df, own="query", other="item"
        )
        items = _replicate_across_grid(items, oversized_df, own="item", other="query")
        group_keys += ["_query_block", "_item_block"]

    def search_group(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, item_block.drop_columns(group_keys), k)

    # Both sides may come from one table; toDF gives each distinct column references, as cogroup requires.
    query_groups, item_groups = (
        df.toDF(*df.columns).groupBy(*group_keys) for df in (queries, items)
    )
    return _select_top_k(
        query_groups.cogroup(item_groups).applyInArrow(search_group, schema), k
    )


def _replicate_across_grid(
    df: DataFrame, grid_sizes_df: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it for every block on the other side."""
    joined_df = lookup_join(df, grid_sizes_df, ["_cell"]).fillna(
        1, ["_query_blocks", "_item_blocks"]
    )
    return joined_df.filter(col(f"_{other}_blocks") > 0).select(
        *df.columns,
        pmod(xxhash64(spark_partition_id(), *df.columns), f"_{own}_blocks").alias(
            f"_{own}_block"
        ),
        explode(sequence(lit(0), col(f"_{other}_blocks") - 1)).alias(f"_{other}_block"),
    )


def _hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    fields = [
        queries.schema["query_id"],
        *items.drop("vector").schema,
        StructField("distance", DoubleType()),
    ]
    return StructType([StructField(field.name, field.dataType) for field in fields])


def _search_blocks(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    if "as_of" not in queries.column_names:
        return _nearest_in_block(queries, items, k)
    # Queries between consecutive `since` values see the same items. Most blocks are fully visible or not at all.
    since, as_of = (
        timestamps.cast(pa.int64()).fill_null(-(2**63)).to_numpy()
        for timestamps in (items["since"], queries["as_of"])
    )
    since_order = np.argsort(since)
    visible_counts = np.searchsorted(since[since_order], as_of, side="right")
    groups = (
        (queries.filter(visible_counts == n), items.take(since_order[:n]))
        for n in np.union1d(visible_counts, [0])
    )
    return pa.concat_tables(
        _nearest_in_block(query_block, item_block, k)
        for query_block, item_block in groups
    )


def _nearest_in_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    tiebreak_cols = [
        "item_id",
        *(name for name in items.column_names if name not in ("item_id", "vector")),
    ]
    order = pc.sort_indices(
        items, [(name, "ascending") for name in tiebreak_cols]
    ).to_numpy()
    item_matrix = to_matrix(items["vector"])
    if (order[1:] < order[:-1]).any():
        item_matrix = item_matrix[order]
    query_indices, item_indices, distances = find_nearest_neighbours(
        to_matrix(queries["vector"]), item_matrix, k
    )
    hits = (
        items.drop_columns("vector")
        .take(order[item_indices])
        .append_column("distance", pa.array(distances))
    )
    return hits.add_column(0, "query_id", queries["query_id"].take(query_indices))


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    payload_cols = [
        name
        for name in candidates_df.columns
        if name not in ("query_id", "distance", "item_id")
    ]
    order_by = [asc_nulls_last(name) for name in ("distance", "item_id", *payload_cols)]
    return top_per_group(candidates_df, ["query_id"], order_by, k, "hit_rank")
