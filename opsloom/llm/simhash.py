"""Detect near duplicates with SimHash (Charikar 2002) and an exact Hamming search in a sharded vantage-point tree.

Only distinct fingerprints are searched, so a group of exact duplicates counts once regardless of its size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from opsloom.llm import vantage_tree
from opsloom.llm.components import connected_components, reduce_to_star_edges
from opsloom.llm.documents import pack_rows_with_key, document_key
from opsloom.operators.joins import lookup_join
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15

FINGERPRINTS_PER_SHARD = 500_000
FINGERPRINT_BATCH_SIZE = 2**17
SAMPLE_PER_SHARD = 64
# The sample only determines the shard boundaries. It has no effect on which pairs are found.
MAX_SAMPLE = 4_000_000
MAX_SAMPLED_SHARE = 0.25


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Shingles are weighted by frequency. A text with too
    few words is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                _simhash((value or b"").lower().split(), shingle_words)
                for value in encoded
            ],
            pa.int64(),
        )

    return simhash(text)


def _simhash(words: list[bytes], shingle_words: int) -> int:
    length = min(shingle_words, len(words))
    if not length:
        return 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(words) - length + 1,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` of ``fingerprint`` values within Hamming distance ``max_distance``."""
    distinct = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    return _search_shards(distinct, max_distance, shard_size, lambda batches: batches)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts all have fingerprint 0 and therefore share a group. Texts are never truncated.
    Duplicate rows are preserved. Rows with null ids still contribute edges but never label a group, so
    ``component_id`` is null only if every id in the group is. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    component_ids = groups.groupBy("root").agg(
        F.min("first.identity.doc_id").alias("component_id")
    )
    labeled = lookup_join(groups, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    joined = lookup_join(
        fingerprints, materialize(labeled, "groups"), ["fingerprint"], "inner"
    )
    return joined.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Keep exactly one full row per group from :func:`find_near_duplicate_groups`, choosing the smallest id."""
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance, shard_size)
    canonical_keys = (
        groups.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.identity")
    )
    return (
        pack_rows_with_key(docs)
        .dropDuplicates(["identity"])
        .join(canonical_keys, "identity")
        .select("row.*")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and each distinct fingerprint's ``first`` document and component ``root``."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "Shingles need at least one word, and the distance must lie between 0 and 64 bits"
        )
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        repartition_for_parallelism(docs.select("doc_id", "text")).select(
            document_key(), simhash
        ),
        "fingerprints",
    )
    nulls_last = struct(col("identity.doc_id").isNull().alias("unnamed"), "identity")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")),
        "fingerprints",
    )
    edges = _search_shards(
        distinct.select("fingerprint"),
        max_distance,
        shard_size,
        lambda batches: [reduce_to_star_edges(batches)],
    )
    groups = lookup_join(
        distinct,
        connected_components(edges).toDF("fingerprint", "root"),
        ["fingerprint"],
    )
    return fingerprints, materialize(
        groups.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )


def _build_partition_tree(distinct: DataFrame, shard_size: int) -> vantage_tree.Tree:
    num_fingerprints = max(distinct.count(), 1)
    num_shards = max(
        num_fingerprints / shard_size,
        4 * distinct.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(
        min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE) / num_fingerprints,
        MAX_SAMPLED_SHARE,
    )
    sample = (
        distinct.sample(fraction=fraction, seed=0).toArrow()["fingerprint"].to_numpy()
    )
    return vantage_tree.grow(sample, SAMPLE_PER_SHARD)


def _search_shards(
    distinct: DataFrame,
    max_distance: int,
    shard_size: int,
    reduce_pairs: Callable[[Iterator[np.ndarray]], Iterable[np.ndarray]],
) -> DataFrame:
    """Index each fingerprint in its own shard, send it as a query to shards within range, and search every shard.

    The number of indexed points per shard is bounded, but the number of queries grows with the table. Indexed points
    are therefore loaded first, and the queries are streamed against them.
    """
    tree = distinct.sparkSession.sparkContext.broadcast(
        _build_partition_tree(distinct, shard_size)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _rebatch(batch["fingerprint"].to_numpy() for batch in batches):
            leaves = vantage_tree.route_to_leaves(
                tree.value, values, vantage_tree.EMPTY_POINTS, max_distance
            )
            rows = (
                (shard, *tagged)
                for shard, *point_sets in leaves
                for tagged in zip((False, True), point_sets)
                if len(tagged[1])
            )
            shards, is_query, points = zip(*rows)
            points = pa.array(points, pa.list_(pa.int64()))
            yield pa.record_batch(
                {"shard": shards, "visiting": is_query, "points": points}
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for indexed_points, query_batches in _iter_shards(batches):
            for pairs in reduce_pairs(
                vantage_tree.find_pairs_within_radius(
                    indexed_points, query_batches, max_distance
                )
            ):
                if len(pairs):
                    yield pa.record_batch(
                        {"a": pairs.min(axis=1), "b": pairs.max(axis=1)}
                    )

    routed = distinct.mapInArrow(
        route_to_shards, "shard bigint, visiting boolean, points array<bigint>"
    )
    ordered = routed.repartition("shard").sortWithinPartitions("shard", "visiting")
    return ordered.mapInArrow(search_partition, "a bigint, b bigint")


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
    """Yield each shard's indexed points and query stream from sorted rows. Consume the stream before advancing."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, shard_rows in groupby(rows, lambda row: row[0].as_py()):
        indexed_points = [vantage_tree.EMPTY_POINTS]
        first_queries = []
        for _, is_query, points in shard_rows:
            (first_queries if is_query.as_py() else indexed_points).append(
                points.values.to_numpy()
            )
            if first_queries:
                break
        remaining_queries = (points.values.to_numpy() for *_, points in shard_rows)
        yield np.concatenate(indexed_points), _rebatch(
            chain(first_queries, remaining_queries)
        )


def _rebatch(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine arrays into batches large enough to amortize the cost of a tree traversal."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= FINGERPRINT_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
