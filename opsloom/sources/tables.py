"""Read input tables from ``<folder>/<name>.parquet`` (a single file or a folder) and register views."""

from pyspark.sql import DataFrame, SparkSession

from opsloom.sources.filesystem import SharedPath
from opsloom.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 2**40
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive.

    ``bytes_per_batch`` splits a large backlog into micro-batches, so only one is replayed after a failure.
    """
    path = f"{folder}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The file stream source accepts a single file only through a glob pattern.
        path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
