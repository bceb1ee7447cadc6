"""Size checks that let an operator choose between a simple plan and one that splits the work across tasks."""

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_THRESHOLD_CONF = "spark.opsloom.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000

# Approximate size of a narrow row in a compressed file.
STORED_BYTES_PER_ROW = 20


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a single key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the table's estimated size is within the hot key threshold, making skew detection unnecessary."""
    return (
        estimated_bytes(rows)
        <= get_hot_key_threshold(rows.sparkSession) * STORED_BYTES_PER_ROW
    )


def fits_broadcast(*tables: DataFrame) -> bool:
    """Whether the tables together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        sum(map(estimated_bytes, tables))
        <= _get_sql_conf(tables[0]).autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as model inference.

    A few files with one row group each would use only a few cores. Inputs that already saturate the
    cores are returned unchanged, so large tables are never shuffled.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(rows)
        >= num_cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    ):
        return rows
    return rows if len(rows.inputFiles()) >= num_cores else rows.repartition(num_cores)
