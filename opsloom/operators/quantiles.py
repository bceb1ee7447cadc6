"""Exact order statistics of a column, computed without sorting or collecting its values."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, when

NUM_BINS = 4_096


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class Distribution:
    """The distribution of an expression's non-null values, which must all be in ``[low, high]``.

    ``percentile`` collects every distinct value in one task, and ``percentile_approx`` depends on row
    order. Instead, each pass builds a small histogram and narrows the search to the bin containing the
    target rank, until that bin has one distinct value. A trillion values take about four passes, so
    materialize or cache inputs that are expensive to compute.
    """

    def __init__(self, df: DataFrame, value: Column, low: float, high: float):
        self._values = df.select(value.alias("value"))
        [self._bins] = self._histograms([(low, high)]).values()
        self.count = sum(bin_.size for bin_ in self._bins)

    def at_ranks(self, ranks: Sequence[int]) -> list[float]:
        """Return the values at the given ranks, where rank 1 is the smallest value."""
        if not all(1 <= rank <= self.count for rank in ranks):
            raise ValueError(
                f"Ranks {list(ranks)} do not all lie among {self.count} values"
            )
        locations = [_locate_rank(self._bins, rank) for rank in ranks]
        while unresolved_ranges := sorted(
            {(bin_.low, bin_.high) for bin_, _ in locations if bin_.low < bin_.high}
        ):
            histograms = self._histograms(unresolved_ranges)
            locations = [
                _locate_rank(histograms.get((bin_.low, bin_.high), [bin_]), rank)
                for bin_, rank in locations
            ]
        return [bin_.low for bin_, _ in locations]

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return the requested quantiles, interpolating linearly between adjacent values."""
        positions = [
            1 + probability * (self.count - 1) for probability in probabilities
        ]
        ranks = sorted(
            {
                round_fn(position)
                for position in positions
                for round_fn in (math.floor, math.ceil)
            }
        )
        value_by_rank = dict(zip(ranks, self.at_ranks(ranks)))
        intervals = [
            (
                value_by_rank[math.floor(position)],
                value_by_rank[math.ceil(position)],
                position % 1,
            )
            for position in positions
        ]
        return [
            lower + (upper - lower) * fraction for lower, upper, fraction in intervals
        ]

    def _histograms(
        self, ranges: Sequence[tuple[float, float]]
    ) -> dict[tuple[float, float], list[_Bin]]:
        """Compute the non-empty bins of each disjoint range, in ascending order, in a single pass."""
        value = col("value")
        bin_exprs = [
            when(
                value.between(low, high),
                floor((value - low) / (high - low) * (NUM_BINS - 1))
                + range_index * NUM_BINS,
            )
            for range_index, (low, high) in enumerate(ranges)
        ]
        bin_stats_df = (
            self._values.groupBy(coalesce(*bin_exprs).alias("cell"))
            .agg(F.min(value), F.max(value), count("*"))
            .filter(col("cell").isNotNull())
        )
        histograms = {bounds: [] for bounds in ranges}
        for bin_index, *stats in sorted(bin_stats_df.collect()):
            histograms[ranges[bin_index // NUM_BINS]].append(_Bin(*stats))
        return histograms


def _locate_rank(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing ``rank`` and the relative rank within that bin."""
    for bin_ in bins:
        if rank <= bin_.size:
            return bin_, rank
        rank -= bin_.size
    raise RuntimeError("The rows changed between two passes")
