"""Backfill support: replay a stored table to a streaming job in its original arrival order."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from opsloom.sources.scratch import create_scratch_folder


class ReplayStream:
    """A stream that replays all of ``df``, unchanged, in consecutive ranges of the non-null ``order_col``."""

    def __init__(self, df: DataFrame, order_col: str, num_slices: int = 3):
        self._rows = df
        self._order = order_col
        self._slices = num_slices
        self._inbox = create_scratch_folder(df.sparkSession, "replay")
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(self._inbox)

    def deliveries(self) -> Iterator[DataFrame]:
        """Write one slice at a time and yield the stream. Let the job process each slice before advancing."""
        quantiles = [i / self._slices for i in range(1, self._slices + 1)]
        [upper_bounds] = self._rows.agg(
            percentile_approx(self._order, quantiles, 100)
        ).first()
        order_col = col(self._order)
        for lower, upper in pairwise(
            [None, *sorted(set(upper_bounds or []))[:-1], None]
        ):
            df = self._rows if lower is None else self._rows.filter(order_col > lower)
            (df if upper is None else df.filter(order_col <= upper)).write.mode(
                "append"
            ).parquet(self._inbox)
            yield self.stream
