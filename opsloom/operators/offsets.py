"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from opsloom.sources.scratch import materialize

RANGE_COLUMN = "_range"
CARRY_COLUMN = "_carried"


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in ``amounts``: its total over all preceding rows, starting at 0.

    An amount of ``lit(1)`` gives 0-based row numbers. Ties in ``order_by`` are ordered arbitrarily. ``df`` is
    evaluated twice, to sample the range boundaries and to repartition; materialize it first if that is expensive.
    """

    def sum_preceding(amount: Column, window) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_COLUMN, spark_partition_id()),
        "ranges",
    )
    # One row per shuffle partition, regardless of table size.
    totals_df = partitioned_df.groupBy(RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_totals = (
        sum_preceding(col(name), Window.orderBy(RANGE_COLUMN)).alias(name)
        for name in amounts
    )
    partition_offsets_df = totals_df.select(
        RANGE_COLUMN, struct(*preceding_totals).alias(CARRY_COLUMN)
    )
    partition_window = Window.partitionBy(RANGE_COLUMN).orderBy(*order_by)
    offsets = {
        name: col(CARRY_COLUMN)[name] + sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(broadcast(partition_offsets_df), RANGE_COLUMN)
        .withColumns(offsets)
        .drop(RANGE_COLUMN, CARRY_COLUMN)
    )
