"""Ready-to-run shipment queries over the tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from opsloom.plans.shipments import forecasting
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Warehouse


def daily_quantity_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the total ``lineitem`` quantity per ship date."""
    line_items = read_table(spark, sf_dir, "lineitem")
    return forecasting.build_daily_series(line_items, Warehouse.temporary(spark)).drop(
        "series"
    )


def quantity_forecast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the total shipped quantity for each of the next ten days."""
    return forecasting.run_forecast(
        read_table(spark, sf_dir, "shipment_lines"), Warehouse.temporary(spark)
    )


def supplier_quantity_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each supplier's shipped quantity for the ten days after its last shipment."""
    return forecasting.forecast_suppliers(read_table(spark, sf_dir, "shipment_lines"))


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the total quantity forecast and return its error for each of the last thirty days."""
    line_items = read_table(spark, sf_dir, "shipment_lines")
    return forecasting.backtest_quantities(
        forecasting.build_daily_series(line_items, Warehouse.temporary(spark))
    )
