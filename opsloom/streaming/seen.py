"""Deduplicate a stream by id over its full history, at a per-batch cost that does not grow with that history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date, zeroifnull

from opsloom.sources.filesystem import SharedPath


@dataclass(frozen=True)
class SeenIdStore:
    """Previously seen values of the integer ``column``, stored in ``folder`` and partitioned by the day of ``time``.

    Duplicates can arrive arbitrarily late, so a watermark would miss some, and state without one would be unbounded.
    A duplicate must have the same ``time`` as its original, even if null. Each batch then touches only a few day
    partitions, however sparse its ids are.
    """

    folder: str
    column: str
    time: str

    def unseen(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Return the rows whose id no other batch has recorded. Reads only their day partitions and id range.

        Ids recorded by an earlier attempt at this batch are ignored, so retrying after a partial write is safe.
        """
        spark = df.sparkSession
        id_col = col(self.column)
        days, min_id, max_id = df.agg(
            collect_set(self._day()), F.min(id_col), F.max(id_col)
        ).first()
        partition_paths = [
            path
            for day in days
            if SharedPath(spark, path := f"{self.folder}/day={day}").exists()
        ]
        seen = spark.read.schema(f"{self.column} bigint, batch string").parquet(
            *partition_paths
        )
        return df.join(
            seen.filter(id_col.between(min_id, max_id) & (col("batch") != batch_id)),
            self.column,
            "left_anti",
        )

    def note(self, df: DataFrame, batch_id: str) -> None:
        """Record the ids in ``df`` as seen. Call this last, after the rows themselves have been written."""
        ids_df = df.select(
            self.column, lit(batch_id).alias("batch"), self._day().alias("day")
        )
        ids_df.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            self.folder
        )

    def _day(self) -> Column:
        return zeroifnull(unix_date(col(self.time).cast("date")))
