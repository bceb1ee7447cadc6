"""Class distributions: the row count and percentage for each value of a column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from opsloom.functions.numeric import percentage


def compute_class_distribution(df: DataFrame, class_col: str) -> DataFrame:
    """Return ``rows_count`` and ``pct`` of all rows for each class, including null."""
    counts_df = df.groupBy(class_col).agg(count("*").alias("rows_count"))
    total = counts_df.agg(F.sum("rows_count")).scalar()
    return counts_df.withColumn("pct", percentage(col("rows_count"), total))


def compute_class_distribution_by_group(
    df: DataFrame, group_col: str, class_col: str
) -> DataFrame:
    """Return ``rows_count`` per group and class, the group total ``group_rows``, and the class's ``pct`` of it."""
    counts_df = df.groupBy(group_col, class_col).agg(count("*").alias("rows_count"))
    with_totals_df = counts_df.withColumn(
        "group_rows", F.sum("rows_count").over(Window.partitionBy(group_col))
    )
    return with_totals_df.withColumn(
        "pct", percentage(col("rows_count"), col("group_rows"))
    )
