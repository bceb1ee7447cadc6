"""Derive the call fact table by adding end time, calendar and outcome columns to raw calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour

from opsloom.functions.calendar import add_seconds, day_of_week, year_month
from opsloom.functions.numeric import clamp, flag

# Valid values of anomaly_reason.
LONG_CALL_REASON = "ExtremeLongHandleTime"
NORMAL_REASON = "Normal"

# The duration multiplier starts at 1.5 for a new agent and drops by 0.01 per month of tenure, to a minimum of 0.9.
NOVICE_FACTOR = 1.5
VETERAN_FACTOR = 0.9


def derive_calendar_columns(start_ts: Column) -> dict[str, Column]:
    """Derive the date, month, day of week (Sunday = 0) and hour from a call's start timestamp."""
    return {
        "call_date": start_ts.cast("date"),
        "year_month": year_month(start_ts),
        "day_of_week": day_of_week(start_ts),
        "hour_of_day": hour(start_ts),
    }


def derive_call_facts(calls: DataFrame) -> DataFrame:
    """Add ``call_end_ts``, the calendar columns, ``is_resolved`` and ``is_escalated``.

    The end time is the start plus handle time and after-call work; hold time is not added. An extremely long call
    counts as both unresolved and escalated. The two flags are never null.
    """
    start_ts = col("call_start_ts")
    handle_type = col("call_handle_type")
    is_long = col("anomaly_reason") == LONG_CALL_REASON
    return calls.withColumns(
        {
            "call_end_ts": add_seconds(
                start_ts, col("handle_time_sec") + col("after_call_work_sec")
            ),
            **derive_calendar_columns(start_ts),
            "is_resolved": 1 - flag((handle_type == "ABANDONED") | is_long),
            "is_escalated": flag((handle_type == "ESCALATED") | is_long),
        }
    )


def adjust_for_tenure(calls: DataFrame) -> DataFrame:
    """Add a tenure-based ``efficiency_factor`` and the handle and knowledge-system times scaled by it."""
    factor = clamp(
        (NOVICE_FACTOR * 100 - col("agent_tenure_months")) / 100,
        VETERAN_FACTOR,
        NOVICE_FACTOR,
    )
    return calls.withColumns(
        {
            "efficiency_factor": factor,
            "tuned_handle_sec": col("handle_time_sec") * factor,
            "tuned_km_sec": col("km_time_sec") * factor,
        }
    )
