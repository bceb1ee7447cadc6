"""Tests for shipment forecasting and backtesting on time series with known patterns."""

from datetime import date, timedelta
from statistics import mean

import pytest

from opsloom.plans.shipments import forecasting, queries
from tests.support import assert_same_rows, fetch_sql_rows

START_DATE = date(2025, 6, 1)


@pytest.fixture
def lines_of(table_of):
    """Build a shipment lines DataFrame from a mapping of day offsets to quantities."""
    return lambda daily_totals: table_of(
        "shipment_lines",
        [
            (1, 1, START_DATE + timedelta(day), quantity)
            for day, quantity in daily_totals.items()
        ],
    )


@pytest.mark.parametrize("days", [[5], [0, 1, 2, 5], range(90)])
def test_constant_series_produces_constant_forecast(lines_of, warehouse, days):
    rows = forecasting.run_forecast(
        lines_of({**dict.fromkeys(days, 0.1), 200: None}), warehouse
    ).collect()
    assert sorted(rows) == [
        (START_DATE + timedelta(days[-1] + step), step, 0.1, 0.1, 0.1)
        for step in range(1, 11)
    ]


def test_refit_overwrites_saved_model_and_extrapolates_linear_trend_with_gaps(
    lines_of, warehouse
):
    forecasting.run_forecast(lines_of({0: 1.0}), warehouse)
    forecasting.run_forecast(
        lines_of({day: 5.0 - 2 * day for day in range(40) if day % 5}), warehouse
    )
    expected = [
        (START_DATE + timedelta(39 + step), step, *[5.0 - 2 * (39 + step)] * 3)
        for step in (1, 2, 3)
    ]
    assert_same_rows(forecasting.forecast_quantities(warehouse, periods=3), expected)


def test_empty_series_returns_no_rows(spark, empty_dir):
    assert queries.quantity_forecast_job(spark, empty_dir).isEmpty()
    assert queries.forecast_backtest(spark, empty_dir).isEmpty()


def test_forecast_captures_weekly_seasonality(spark, sf_dir):
    series = dict(
        fetch_sql_rows(
            sf_dir,
            "SELECT l_shipdate, sum(l_quantity) FROM shipment_lines WHERE l_shipdate NOTNULL GROUP BY 1",
        )
    )
    recent = {
        day: total for day, total in series.items() if (max(series) - day).days < 56
    }
    weekday_means = [
        mean(total for day, total in recent.items() if day.weekday() == weekday)
        for weekday in range(7)
    ]
    rows = queries.quantity_forecast_job(spark, sf_dir).collect()
    assert all(row.lower_bound < row.forecast < row.upper_bound for row in rows)
    assert mean(
        abs(row.forecast - weekday_means[row.forecast_date.weekday()]) for row in rows
    ) <= 0.3 * mean(recent.values())


def test_backtest_outperforms_mean_baseline(spark, sf_dir):
    rows = queries.forecast_backtest(spark, sf_dir).dropna().collect()
    assert mean(row.abs_error for row in rows) <= 0.6 * mean(
        abs(row.baseline - row.actual) for row in rows
    )


def test_backtest_forecasts_from_cutoff_without_data_leakage(lines_of):
    # The series ends on day 25, so the cutoffs are days 15 and 5 (neither has shipments) and day -5.
    series_df = forecasting.aggregate_daily_quantities(
        lines_of({0: 4.0, 3: 4.0, 12: 4.0, 17: 100.0, 25: 900.0})
    )
    actuals = {12: 4.0, 17: 100.0, 25: 900.0}
    assert_same_rows(
        forecasting.backtest_quantities(series_df),
        [
            (
                START_DATE + timedelta(cutoff),
                START_DATE + timedelta(day),
                actuals.get(day),
                4.0,
                4.0,
                actuals.get(day) and actuals[day] - 4,
            )
            for cutoff in (5, 15)
            for day in range(cutoff + 1, cutoff + 11)
        ],
    )
