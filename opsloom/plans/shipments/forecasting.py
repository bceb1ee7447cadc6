"""Forecast shipped quantities, in total and per supplier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from opsloom.models.forecast import (
    backtest,
    aggregate_daily_totals,
    fit_forecast,
    predict,
)
from opsloom.sources.warehouse import Warehouse

DAILY_SERIES_TABLE = "daily_quantity"
FORECAST_MODEL = "quantity_forecast"
FORECAST_COLUMNS = ("forecast", "lower_bound", "upper_bound")

# The amplitude of weekly seasonality grows with total volume, so recent weeks need a higher weight.
HALF_LIFE_DAYS = 28


def aggregate_daily_quantities(line_items: DataFrame) -> DataFrame:
    """Compute ``total_quantity`` per ``ship_date`` as a single time series named ``total``."""
    return aggregate_daily_totals(line_items, "l_shipdate", "l_quantity").select(
        lit("total").alias("series"),
        col("l_shipdate").alias("ship_date"),
        col("l_quantity").alias("total_quantity"),
    )


def build_daily_series(line_items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create or replace the table of daily totals."""
    return warehouse.table(DAILY_SERIES_TABLE).replace(
        aggregate_daily_quantities(line_items)
    )


def train_forecast(
    series: DataFrame, warehouse: Warehouse, model_name: str = FORECAST_MODEL
) -> None:
    """Fit a model to the daily series and save it as ``model_name``, overwriting any existing model.

    Variance cannot be estimated from a single day, so a one-day series gets a zero-width prediction interval.
    """
    model = fit_forecast(
        series, ["series"], "ship_date", "total_quantity", HALF_LIFE_DAYS
    )
    warehouse.table(model_name).replace(
        model.withColumn("spread", zeroifnull("spread"))
    )


def forecast_quantities(
    warehouse: Warehouse, periods: int = 10, model_name: str = FORECAST_MODEL
) -> DataFrame:
    """Forecast the next ``periods`` daily totals with 95% prediction intervals, using only the saved model."""
    return predict(warehouse.table(model_name).read(), periods).select(
        "forecast_date", "horizon", *FORECAST_COLUMNS
    )


def run_forecast(
    line_items: DataFrame, warehouse: Warehouse, periods: int = 10
) -> DataFrame:
    """Build the daily series, train and save the model, and return the forecast."""
    train_forecast(build_daily_series(line_items, warehouse), warehouse)
    return forecast_quantities(warehouse, periods)


def backtest_quantities(series: DataFrame) -> DataFrame:
    """Backtest the :func:`train_forecast` model, refitting at cutoffs 10, 20 and 30 days before the series ends."""
    return backtest(
        series, ["series"], "ship_date", "total_quantity", half_life_days=HALF_LIFE_DAYS
    ).drop("series")


def forecast_suppliers(line_items: DataFrame, periods: int = 10) -> DataFrame:
    """Forecast each supplier's daily quantity after its last shipment, weighting all observations equally."""
    valid_line_items = line_items.filter(col("l_suppkey").isNotNull())
    series = aggregate_daily_totals(
        valid_line_items, "l_shipdate", "l_quantity", ["l_suppkey"]
    )
    models = fit_forecast(series, ["l_suppkey"], "l_shipdate", "l_quantity")
    return predict(models, periods).select(
        "l_suppkey", "horizon", "forecast_date", *FORECAST_COLUMNS
    )
