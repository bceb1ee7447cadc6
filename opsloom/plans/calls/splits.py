"""Split calls by date into training, test and production sets."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from opsloom.functions.calendar import timestamp_ntz_literal

SPLIT_COLUMN = "dataset_split"
TRAIN, TEST, PROD = SPLITS = ("TRAIN", "TEST", "PROD")


@dataclass(frozen=True)
class SplitDates:
    """Inclusive start dates of the test and production splits. Calls with a null start time go to production."""

    test_from: date = date(2024, 9, 1)
    production_from: date = date(2024, 11, 1)

    def __post_init__(self):
        if self.test_from > self.production_from:
            raise ValueError(
                "The test period must not start after the production period"
            )

    def name(self) -> Column:
        """Return an expression for each call's split name: TRAIN, TEST or PROD."""
        return (
            when(self._holds(TRAIN), TRAIN)
            .when(self._holds(TEST), TEST)
            .otherwise(PROD)
        )

    def select(self, calls: DataFrame, split: str) -> DataFrame:
        """Filter calls to one split using these dates, ignoring any stored split assignment.

        The predicate is pushed down to the scan, with partition pruning for tables partitioned by ``year_month``.
        """
        filtered = calls.filter(self._holds(split))
        return (
            filtered.filter(self._months(split))
            if "year_month" in calls.columns
            else filtered
        )

    def _months(self, split: str) -> Column:
        month = col("year_month")
        first_test_month, first_prod_month = (
            day.isoformat()[:7] for day in (self.test_from, self.production_from)
        )
        if split == TRAIN:
            return month <= first_test_month
        if split == TEST:
            return month.between(first_test_month, first_prod_month)
        return month.isNull() | (month >= first_prod_month)

    def _holds(self, split: str) -> Column:
        start_ts = col("call_start_ts")
        if split == TRAIN:
            return start_ts < timestamp_ntz_literal(self.test_from)
        if split == TEST:
            return (start_ts >= timestamp_ntz_literal(self.test_from)) & (
                start_ts < timestamp_ntz_literal(self.production_from)
            )
        return start_ts.isNull() | (
            start_ts >= timestamp_ntz_literal(self.production_from)
        )
