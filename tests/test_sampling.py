"""Tests for exact quantiles and exact-size random sampling."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from opsloom.operators.quantiles import Distribution
from opsloom.operators.sampling import holdout_split, random_sample, exceeds_class_cap
from tests.support import assert_same_rows, get_physical_plan, shuffle_rows

VALUES_BY_DISTRIBUTION = {
    "spread": np.random.default_rng(0).random(20_000),
    "clustered": 0.5 + np.random.default_rng(1).random(20_000) * 1e-13,
    "tied": np.repeat([0.0, 0.25, 1.0], [10, 5_000, 10]),
    "single": np.array([0.3]),
}


@pytest.mark.parametrize("name", VALUES_BY_DISTRIBUTION)
def test_quantiles_match_numpy(spark, name):
    df = spark.createDataFrame(pa.table({"x": [*VALUES_BY_DISTRIBUTION[name], None]}))
    distribution = Distribution(df, col("x"), 0.0, 1.0)
    probabilities = [0, 0.001, 0.5, 0.9, 1]
    assert distribution.count == len(VALUES_BY_DISTRIBUTION[name])
    assert distribution.quantiles(probabilities) == pytest.approx(
        np.quantile(VALUES_BY_DISTRIBUTION[name], probabilities), rel=1e-15, abs=1e-16
    )
    with pytest.raises(ValueError, match="Ranks"):
        distribution.at_ranks([0])


def test_random_sample_has_contiguous_ranks_and_stable_prefix(spark):
    df = spark.range(20_009)
    sample_df = random_sample(df, ["id"], 0.1)
    ranked_ids = [row_id for _, row_id in sorted(sample_df.collect())]
    assert (
        sorted(rank for rank, _ in sample_df.collect()) == list(range(1, 2_001))
        and len(set(ranked_ids)) == 2_000
    )
    assert sorted(random_sample(shuffle_rows(df), ["id"], 37).collect()) == list(
        enumerate(ranked_ids[:37], 1)
    )
    assert abs(sum(row_id < 10_000 for row_id in ranked_ids[:1_000]) - 500) < 60
    assert sorted(random_sample(df, ["id"], 37, seed=1).collect()) != list(
        enumerate(ranked_ids[:37], 1)
    )
    assert "SinglePartition" not in get_physical_plan(sample_df)


@pytest.mark.parametrize(
    "rows, size, expected",
    [(0, 0.1, 0), (9, 0.1, 0), (100, 0.29, 29), (5, 9, 5), (5, 1.0, 5)],
)
def test_random_sample_size_edge_cases(spark, rows, size, expected):
    assert random_sample(spark.range(rows), ["id"], size).count() == expected


@pytest.mark.parametrize("members, surplus", [(12, 10), (2, 0), (1, 0), (0, 0)])
def test_class_cap_flags_only_excess_class_members(spark, members, surplus):
    df = spark.range(25)
    in_class = when(col("id") < 20, col("id") < members)
    over_cap = exceeds_class_cap(df, ["id"], in_class, 0.1)
    flagged_rows = df.select(
        in_class.alias("member"), over_cap.alias("surplus")
    ).collect()
    assert Counter(row.surplus for row in flagged_rows) == Counter(
        {True: surplus, False: 25 - surplus}
    )
    assert all(row.member for row in flagged_rows if row.surplus)


def test_holdout_split_has_exact_size_and_assigns_duplicates_independently(
    spark, both_plans
):
    duplicate_rows = [("same", None)] * 3_000 + [(None, "same")] * 3_000
    df = spark.createDataFrame(
        duplicate_rows + [(str(n), "x") for n in range(3_001)], "a string, b string"
    )
    split_df = holdout_split(df)
    assert_same_rows(split_df.drop("subset"), df)
    holdout_counts = Counter(
        row.b for row in split_df.filter("subset = 'test'").collect()
    )
    assert holdout_counts.total() == math.ceil(9_001 / 5)
    assert all(abs(count - 600) < 90 for count in holdout_counts.values())
    assert_same_rows(holdout_split(shuffle_rows(df)), split_df)


@pytest.mark.parametrize(
    "rows, share, expected", [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (10, 0.0, 0)]
)
def test_holdout_split_size_edge_cases(spark, rows, share, expected):
    assert (
        holdout_split(spark.range(rows), share).filter("subset = 'test'").count()
        == expected
    )
