"""Partition a table into size-limited shards with extendible hashing, using only DataFrame functions.

A bucket holds the rows whose key hash starts with its prefix. A bucket over the size limit splits on the next bit,
leaving the others unchanged. Adding data therefore only subdivides shards: no row moves to an unrelated shard.

The directory maps hash prefixes to buckets (Fagin et al. 1979). It is stored in pages, where a later page covers only
the buckets that were still too large, so a few deep buckets do not repeatedly double the whole directory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from opsloom.functions.draws import KeyedRandom
from opsloom.sources.scratch import materialize

DEFAULT_SHARD_BYTES = 32 * 2**20
HASH_BITS = 63
MIN_PAGE_BITS, MAX_PAGE_BITS = 6, 20
BUCKET_SCHEMA = (
    "struct<shard: string, local_depth: int, shard_bytes: bigint, oversized: boolean>"
)
BUCKET_COLUMNS = ("shard", "local_depth", "shard_bytes", "oversized")


@dataclass(frozen=True)
class Directory:
    """A paged hash directory. Each page pairs a prefix length in bits with an ``entry`` to ``bucket`` lookup table."""

    key: str
    max_bytes: int
    pages: Sequence[tuple[int, DataFrame]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``shard`` (``b`` plus its prefix bits), ``local_depth``, ``shard_bytes`` and ``oversized``.

        Existing columns with those names are replaced. An unseen key whose bucket was empty gets nulls.
        """
        assigned = df.drop(*BUCKET_COLUMNS).select(
            struct("*").alias("row"),
            _hash(self.key).alias("hash"),
            lit(None).cast(BUCKET_SCHEMA).alias("found"),
        )
        for bits, page in self.pages:
            assigned = assigned.join(
                page, _hash_prefix("hash", bits) == col("entry"), "left"
            )
            assigned = assigned.select(
                "row", "hash", coalesce("found", "bucket").alias("found")
            )
        return assigned.select("row.*", "found.*")

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write a new Parquet dataset partitioned by shard and sorted by key, and return the written rows.

        Each shard is one file, except that oversized shards are split across tasks and files.
        """
        assigned = self.assign(df)
        num_files = greatest(ceil(col("shard_bytes") / self.max_bytes), lit(1))
        salted = assigned.select(
            struct("*").alias("row"),
            pmod(spark_partition_id(), num_files).alias("file"),
        )
        ordered = (
            salted.repartition("row.shard", "file")
            .select("row.*")
            .sortWithinPartitions("shard", self.key)
        )
        ordered.write.partitionBy("shard").parquet(path, compression="zstd")
        return (
            df.sparkSession.read.schema(assigned.schema)
            .parquet(path)
            .to(assigned.schema.toNullable())
        )


def build_directory(
    df: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> Directory:
    """Split buckets until each holds at most ``max_bytes``; ``size`` defaults to the UTF-8 byte length of ``text``.

    Rows with the same key, including duplicate rows and null keys, share a shard. If a single key exceeds the limit,
    for example with a very long text, it gets its own shard, marked ``oversized``. Duplicate texts with different
    keys are distributed like any other rows. Null and empty texts count as zero bytes, other columns are ignored, and
    empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, got {max_bytes}")
    size = coalesce(octet_length("text") if size is None else size, lit(0)).cast("long")
    pending = materialize(
        df.select(_hash(key).alias("hash"), size.alias("bytes")), "row-sizes"
    )
    largest_bucket_bytes = pending.agg(F.sum("bytes")).first()[0]
    pages, min_depth = [], 0
    while largest_bucket_bytes is not None:
        extra_bits = math.ceil(math.log2(max(largest_bucket_bytes / max_bytes, 1))) + 2
        bits = min(
            min_depth + min(max(extra_bits, MIN_PAGE_BITS), MAX_PAGE_BITS), HASH_BITS
        )
        buckets = materialize(
            _split_buckets(pending, min_depth, bits, max_bytes), "buckets"
        )
        pages.append(
            (
                bits,
                materialize(
                    _entries(buckets.filter("not splits"), bits, max_bytes), "directory"
                ),
            )
        )
        to_split = buckets.filter("splits")
        largest_bucket_bytes = to_split.agg(F.max("bytes")).first()[0]
        min_depth = bits + 1
        if largest_bucket_bytes is not None:
            remaining = pending.join(
                to_split.select("prefix"),
                _hash_prefix("hash", bits) == col("prefix"),
                "left_semi",
            )
            pending = materialize(remaining, "row-sizes")
    return Directory(key, max_bytes, pages)


def _hash(key: str) -> Column:
    return KeyedRandom(key).ticket("shard")


def _hash_prefix(hash_col: str, depth: Column | int) -> Column:
    return call_function("shiftright", col(hash_col), HASH_BITS - lit(depth))


def _split_buckets(
    row_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets left after splitting bit by bit up to ``max_depth``; ``splits`` flags those still too large.

    Rows are aggregated once, by longest prefix. Those totals are then rolled up to get the bucket sizes at each depth.
    """

    def needs_split(total_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (total_bytes > max_bytes) & (min_hash != max_hash)

    prefix_stats = row_sizes.groupBy(_hash_prefix("hash", max_depth)).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    aggs = {"bytes": F.sum("bytes"), "low": F.min("low"), "high": F.max("high")}
    buckets = (
        prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy("depth", _hash_prefix("low", col("depth")).alias("prefix"))
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = needs_split(*(expr.over(sibling_window) for expr in aggs.values()))
    return (
        buckets.withColumns(
            {
                "splits": needs_split(*map(col, aggs)),
                "exists": parent_splits | (col("depth") == 0),
            }
        )
        .filter(col("exists") & (~col("splits") | (col("depth") == max_depth)))
        .select("depth", "prefix", "bytes", "splits")
    )


def _entries(buckets: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Expand buckets into directory entries: ``2 ** n`` consecutive ones if ``n`` bits shallower than the page."""
    num_entries = call_function("shiftleft", lit(1).cast("long"), bits - col("depth"))
    start = col("prefix") * num_entries
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), "0"))
    bucket = struct(shard_name, "depth", "bytes", col("bytes") > max_bytes).cast(
        BUCKET_SCHEMA
    )
    return buckets.select(
        explode(sequence(start, start + (num_entries - 1))).alias("entry"),
        bucket.alias("bucket"),
    )
