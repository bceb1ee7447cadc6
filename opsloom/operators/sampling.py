"""Exact-size random samples that are deterministic regardless of row order and partitioning.

Each row's key is hashed to a 63-bit random key, and a sample of size ``k`` takes the ``k`` lowest random keys.
The cutoff is found from histograms of the random keys, which avoids a global sort.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    sequence,
    when,
)

from opsloom.functions.draws import DEFAULT_SEED, MAX_RANDOM_KEY, KeyedRandom
from opsloom.operators.quantiles import Distribution
from opsloom.operators.sizing import get_hot_key_threshold
from opsloom.sources.scratch import materialize

MIN_BUCKETS = 256
MAX_BUCKETS = 65_536


def exact_share(fraction: float, count: int) -> Fraction:
    """Return ``fraction * count`` without floating-point error (with doubles, 0.07 * 100 exceeds 7)."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie from 0 to 1, got {fraction}")
    return Fraction(str(fraction)) * count


def is_in_bottom_n(distribution: Distribution, random_key: Column, n: int) -> Column:
    """Return a predicate matching the ``n`` rows with the lowest ``random_key``, given its ``distribution``."""
    if n <= 0 or n >= distribution.count:
        return lit(n > 0)
    [cutoff] = distribution.at_ranks([n])
    return random_key <= cutoff


def random_sample(
    df: DataFrame,
    keys: Sequence[str],
    size: int | float,
    seed: int = DEFAULT_SEED,
    rank_col: str = "rn",
) -> DataFrame:
    """Return a uniform sample, numbered from 1 in random order. A smaller sample is a prefix of a larger one.

    ``size`` is a row count or, as a float, a fraction of the rows, rounded down. ``keys`` must be unique.
    Only rows in buckets up to the cutoff are shuffled, and each bucket is numbered independently.
    """
    row_count = df.count()
    sample_size = (
        math.floor(exact_share(size, row_count)) if isinstance(size, float) else size
    )
    num_buckets = min(
        MAX_BUCKETS,
        max(MIN_BUCKETS, row_count // get_hot_key_threshold(df.sparkSession)),
    )
    random_key = KeyedRandom(*keys, seed=seed).uniform("sample")
    bucketed_df = df.withColumns(
        {"_ticket": random_key, "_bucket": floor(random_key * num_buckets).cast("int")}
    )

    bucket_counts = dict(bucketed_df.groupBy("_bucket").count().collect())
    bucket_offsets = list(
        accumulate(
            (bucket_counts.get(bucket, 0) for bucket in range(num_buckets)), initial=0
        )
    )
    selected_offsets = bucket_offsets[: bisect_left(bucket_offsets, sample_size)]
    offset = get(
        from_json(lit(json.dumps(selected_offsets)), "array<bigint>"), col("_bucket")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_ticket", *keys)
    )
    numbered_df = bucketed_df.filter(col("_bucket") < len(selected_offsets)).withColumn(
        rank_col, offset + row_number
    )
    return numbered_df.filter(col(rank_col) <= sample_size).select(
        rank_col, *df.columns
    )


def exceeds_class_cap(
    df: DataFrame,
    keys: Sequence[str],
    in_class: Column,
    max_fraction: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Flag the randomly chosen rows to drop to downsample a class to ``floor(max_fraction * total rows)``.

    ``keys`` must be unique. If the class is within the cap, the result is false for every row.
    """
    cap = math.floor(exact_share(max_fraction, df.count()))
    random_key = KeyedRandom(*keys, seed=seed).ticket("cap")
    within_cap = is_in_bottom_n(
        Distribution(df.filter(in_class), random_key, 0, MAX_RANDOM_KEY),
        random_key,
        cap,
    )
    return coalesce(in_class, lit(False)) & ~within_cap


def number_duplicates(df: DataFrame, occurrence_col: str, hash_col: str) -> DataFrame:
    """Add a composite key: a hash of all values in ``hash_col`` and a 1-based duplicate number in ``occurrence_col``.

    Duplicates are counted before the shuffle, and the distinct rows are materialized. They are then exploded
    in bounded chunks distributed across tasks, so even a row that makes up most of the table causes
    no skew, and reading the result twice does not recompute ``df``.
    """
    chunk_size = get_hot_key_threshold(df.sparkSession)
    occurrences = col("_copies")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    distinct_df = materialize(
        counts_df.withColumn(hash_col, KeyedRandom(*df.columns).ticket("row")),
        "distinct-rows",
    )
    chunks_df = distinct_df.filter(occurrences <= chunk_size).withColumn(
        "_first", lit(1).cast("bigint")
    )
    skewed_df = distinct_df.filter(occurrences > chunk_size)
    if not skewed_df.isEmpty():
        skewed_chunks_df = skewed_df.withColumn(
            "_first", explode(sequence(lit(1), occurrences, lit(chunk_size)))
        )
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        chunks_df = chunks_df.unionByName(
            skewed_chunks_df.repartition(num_partitions, "_first", hash_col)
        )
    occurrence_numbers = sequence(
        "_first", least(col("_first") + (chunk_size - 1), occurrences)
    )
    return chunks_df.select(
        *df.columns, hash_col, explode(occurrence_numbers).alias(occurrence_col)
    )


def holdout_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    split_col: str = "subset",
) -> DataFrame:
    """Label exactly ``ceil(test_fraction * n)`` random rows as ``test`` and the rest as ``train``.

    No key is required, and duplicate rows are assigned independently. ``df`` is computed once, no matter
    how often the splits are read.
    """
    numbered_df = number_duplicates(df, "_copy", "_row")
    random_key = KeyedRandom("_row", "_copy", seed=seed).ticket("holdout")
    distribution = Distribution(numbered_df, random_key, 0, MAX_RANDOM_KEY)
    is_test = is_in_bottom_n(
        distribution,
        random_key,
        math.ceil(exact_share(test_fraction, distribution.count)),
    )
    return numbered_df.select(
        *df.columns, when(is_test, "test").otherwise("train").alias(split_col)
    )
