"""Tests for result correctness when executor loss drops all shuffle output and cached data mid-job."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    java_method,
    lit,
    monotonically_increasing_id,
)
from opsloom.operators.sampling import holdout_split
from tests.support import force_large_input_plans, settings


def collect_with_executor_loss(df: DataFrame) -> list:
    """Collect half of the partitions, simulate executor loss, then recompute and collect the rest."""
    spark, rdd = df.sparkSession, df.rdd
    partitions = list(range(rdd.getNumPartitions()))
    assert len(partitions) > 1
    rows_before_loss = spark.sparkContext.runJob(rdd, list, partitions[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
    return rows_before_loss + spark.sparkContext.runJob(rdd, list, partitions[1::2])


@pytest.fixture
def facts(spark):
    """Yield a skewed DataFrame whose row order changes on every read, simulating remote shuffle fetches."""
    df = spark.range(3_000, numPartitions=4).select(
        greatest(col("id") % 150 - 49, lit(0)).alias("key"), "id"
    )
    random_sort_key = java_method(lit("java.lang.Math"), lit("random"))
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
    }
    with force_large_input_plans(spark, 100), settings(spark, conf_overrides):
        yield df.sortWithinPartitions(random_sort_key)


def names(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(100).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )


def test_salting_by_row_position_corrupts_results_after_executor_loss(facts):
    salted_df = (
        facts.withColumn("salt", monotonically_increasing_id())
        .repartition(4, "salt")
        .drop("salt")
    )
    assert sorted(collect_with_executor_loss(salted_df)) != sorted(facts.collect())
