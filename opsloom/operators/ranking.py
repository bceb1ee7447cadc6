"""Top-N and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``. Null keys are grouped like any other.

    Skewed groups are safe: for a filter on ``row_number``, Spark keeps only ``n`` rows per group in
    each input partition before the shuffle. This optimization applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order_by`` values. Nulls sort lowest."""
    descending_order = [desc_nulls_last(name) for name in order_by]
    return top_per_group(df, keys, descending_order, 1, "_recency").drop("_recency")
