"""Tests for global cumulative offsets and index permutations computed per row."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from opsloom.functions.permutation import permute_index
from opsloom.operators.offsets import with_offsets
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("count", [0, 500])
def test_offsets_accumulate_across_range_partitions(spark, count):
    df = spark.range(count).select(
        (-col("id")).alias("key"), (col("id") % 7).alias("size")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = with_offsets(
            df, [desc("key")], {"number": lit(1), "start": col("size")}
        )
    expected_offsets = accumulate((n % 7 for n in range(count)), initial=0)
    assert_same_rows(
        result_df,
        [(-n, n % 7, n, offset) for n, offset in zip(range(count), expected_offsets)],
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1_000])
def test_permutation_is_bijective_and_depends_on_key(spark, size):
    rows = (
        spark.range(size)
        .select(*(permute_index(col("id"), lit(size), lit(key)) for key in "ab"))
        .collect()
    )
    permutation_a, permutation_b = zip(*rows)
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    assert (
        sum(a == b for a, b in rows) < 8
        and sum(index == value for index, value in enumerate(permutation_a)) < 8
    )
