"""Restore dashboard views from a warehouse after the jobs that populated it have finished."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from opsloom.functions.calendar import year_month
from opsloom.plans.calls.jobs import FACTS_TABLE, publish_stored_call_views
from opsloom.plans.calls.views import BASE_VIEW
from opsloom.plans.warranty.gold import VEHICLE_360, publish_stored_vehicle_360
from opsloom.plans.warranty.silver import TELEMETRY
from opsloom.sources.warehouse import Warehouse

# Control total columns for each view: (column to sum, column to take the maximum of).
RECONCILIATION_COLUMNS = {
    BASE_VIEW: ("pred_is_anomaly", "anomaly_score"),
    "top_calls_per_agent_month": ("pred_is_anomaly", "anomaly_score"),
    "top_calls_per_type_month": ("pred_is_anomaly", "anomaly_score"),
    "agent_month_summary": ("pred_anomaly_count", "max_anomaly_score"),
    "calltype_month_summary": ("pred_anomaly_count", "max_anomaly_score"),
    VEHICLE_360: ("has_failed", "repair_cost"),
}


def restore_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the five call views and the gold view in the warehouse's session and return them by name.

    The views are snapshots of the current data; call again to refresh them. No raw input is read and no table is
    written. Views are skipped if their job has never run against this warehouse.
    """
    views = (
        publish_stored_call_views(warehouse)
        if warehouse.table(FACTS_TABLE).exists()
        else {}
    )
    if warehouse.table(TELEMETRY).exists():
        views[VEHICLE_360] = publish_stored_vehicle_360(warehouse)
    if not views:
        raise FileNotFoundError(
            f"{warehouse.root} has neither call facts nor silver tables"
        )
    return views


def compute_monthly_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, flagged count and maximum value per view and month to reconcile a dashboard with its source."""

    def aggregate_view(view_name: str, df: DataFrame) -> DataFrame:
        flagged_col, value_col = RECONCILIATION_COLUMNS[view_name]
        month = (
            year_month(col("event_timestamp"))
            if view_name == VEHICLE_360
            else col("year_month")
        )
        return df.groupBy(
            lit(view_name).alias("view_name"), month.alias("year_month")
        ).agg(
            count("*").alias("row_count"),
            F.sum(flagged_col).alias("flagged_count"),
            F.max(value_col).alias("max_value"),
        )

    return reduce(
        DataFrame.unionByName,
        (aggregate_view(view_name, df) for view_name, df in views.items()),
    )
