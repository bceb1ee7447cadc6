"""Mitigate data skew by detecting keys with too many rows for one task and salting them across shards.

Hot key detection affects only how work is partitioned, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from opsloom.operators.sizing import fits_broadcast, get_hot_key_threshold
from opsloom.sources.scratch import materialize

SAMPLED_ROWS_PER_HOT_KEY = 100
# Shards are hash-partitioned across tasks, so an even load requires several shards per task.
SHARDS_PER_TASK = 8

FINGERPRINT = "_fingerprint"
SAMPLED = "_sampled"
SHARDS = "_shards"


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys).alias(FINGERPRINT)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``keys`` columns, stored as a materialized ``table`` of key hashes and shard counts."""

    keys: Sequence[str]
    table: DataFrame

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the hot key table to ``df``. The added columns are null for keys that are not hot.

        If the table is too large to broadcast, both sides use plain shuffles, so AQE can split skewed partitions.
        """
        hot_keys_df = (
            broadcast(self.table) if fits_broadcast(self.table) else self.table
        )
        return df.select("*", _hash_keys(self.keys)).join(hot_keys_df, FINGERPRINT, how)

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Salt each hot key row with one of its key's shard IDs. All other rows get shard 0.

        The salt includes the input partition ID so that even exact duplicates are distributed. It excludes the
        row's position within the partition, so a retried task assigns each row to the same shard.
        """
        hashed_df = self.attach(
            df.withColumn(salt_col, F.hash(spark_partition_id(), *df.columns))
        )
        return hashed_df.select(
            *df.columns, pmod(salt_col, coalesce(SHARDS, lit(1))).alias(salt_col)
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot key row across all its shards, for joining with rows salted by :meth:`scatter`."""
        shard_ids = sequence(lit(0), coalesce(SHARDS, lit(1)) - 1)
        return self.attach(df).select(*df.columns, explode(shard_ids).alias(salt_col))


class KeySample:
    """A DataFrame sample whose sampling fraction is just large enough to detect hot keys."""

    def __init__(self, df: DataFrame):
        self._limit = get_hot_key_threshold(df.sparkSession)
        self._fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / self._limit)
        self.rows = df.sample(fraction=self._fraction, seed=0)

    def hot_keys(self, keys: Sequence[str]) -> HotKeys | None:
        """Return the hot values of ``keys``, including null keys, or None if there are none.

        A key's shard count scales with the number of tasks its rows would fill, up to the shuffle partition count.
        """
        shuffle_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        estimated_tasks = col(SAMPLED) / (self._fraction * self._limit)
        num_shards = (
            SHARDS_PER_TASK * least(ceil(estimated_tasks), lit(shuffle_partitions))
        ).cast("int")
        key_counts_df = self.rows.groupBy(_hash_keys(keys)).agg(
            count("*").alias(SAMPLED)
        )
        hot_keys_df = materialize(
            key_counts_df.filter(estimated_tasks >= 1).withColumn(SHARDS, num_shards),
            "hot-keys",
        )
        return None if hot_keys_df.isEmpty() else HotKeys(tuple(keys), hot_keys_df)
