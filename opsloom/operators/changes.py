"""Change data capture (CDC) feeds, where each row has a ``change_action`` and an ``is_update`` flag.

An update is represented as a DELETE of the old row and an INSERT of the new row, both with ``is_update`` set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

INSERT = "INSERT"
DELETE = "DELETE"


def is_new_row() -> Column:
    """Return a predicate matching inserts that are not part of an update."""
    return (col("change_action") == INSERT) & ~col("is_update")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Compute the change feed between two table snapshots. ``key`` must be unique and non-null in both.

    Values are compared using exact, null-safe equality.
    """
    value_cols = [name for name in new_df.columns if name != key]
    before, after = col("before"), col("after")
    joined_df = old_df.select(key, struct(*value_cols).alias("before")).join(
        new_df.select(key, struct(*value_cols).alias("after")), key, "full"
    )
    changed_df = joined_df.filter(~before.eqNullSafe(after)).select(
        key,
        (before.isNotNull() & after.isNotNull()).alias("is_update"),
        before.alias(DELETE),
        after.alias(INSERT),
    )
    unpivoted_df = changed_df.unpivot(
        [key, "is_update"], [DELETE, INSERT], "change_action", "row"
    )
    return unpivoted_df.filter(col("row").isNotNull()).select(
        key, "change_action", "is_update", "row.*"
    )
