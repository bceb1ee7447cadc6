"""Derive fault codes from sensor readings, count affected vehicles and relate faults to warranty claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from opsloom.functions.calendar import days_between, year_month
from opsloom.functions.numeric import flag
from opsloom.operators.joins import lookup_join
from opsloom.operators.running import running_aggregates

# Diagnostic trouble codes (DTCs) for a failing fuel pump and the sensor thresholds that trigger them.
LOW_PRESSURE_CODE = "P0087"
LOW_PRESSURE_PSI = 1200
HIGH_VIBRATION_CODE = "P0325"
HIGH_VIBRATION_G = 4.5

# The Theta sketch is exact up to 2^14 distinct values and has a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14


def has_fault_code(code: str) -> Column:
    """Return a boolean column indicating whether ``active_dtcs`` contains an exact match for ``code``."""
    return array_contains("active_dtcs", code)


def add_derived_codes(readings: DataFrame) -> DataFrame:
    """Add ``derived_codes`` from sensor thresholds and ``unreported_codes``, the subset missing from ``active_dtcs``."""
    threshold_codes = array(
        when(
            col("fuel_rail_pressure_psi") < LOW_PRESSURE_PSI, LOW_PRESSURE_CODE
        ).otherwise(""),
        when(col("vibration_x_g") > HIGH_VIBRATION_G, HIGH_VIBRATION_CODE).otherwise(
            ""
        ),
    )
    with_codes = readings.withColumn("derived_codes", array_remove(threshold_codes, ""))
    return with_codes.withColumn(
        "unreported_codes",
        array_except("derived_codes", coalesce("active_dtcs", array())),
    )


def find_unclaimed_faults(
    readings: DataFrame, claims: DataFrame, code: str = LOW_PRESSURE_CODE
) -> DataFrame:
    """Return VINs that reported ``code`` but have no claim, with the fault count and first and last timestamps."""
    faults = readings.filter(has_fault_code(code) & col("vin").isNotNull())
    faults_by_vin = faults.groupBy("vin").agg(
        count("*").alias("fault_readings"),
        F.min("snapshot_timestamp").alias("first_fault_ts"),
        F.max("snapshot_timestamp").alias("last_fault_ts"),
    )
    return faults_by_vin.join(claims.select("vin").distinct(), "vin", "left_anti")


def compute_claim_lead_times(
    readings: DataFrame, claims: DataFrame, code: str = LOW_PRESSURE_CODE
) -> DataFrame:
    """For each claim, count the VIN's prior readings and faults and compute the days since its first fault.

    Running aggregates over the union of readings and claim dates avoid a range join, so the cost per VIN
    scales with the sum of the two row counts rather than their product.
    """
    claim_dates = claims.select("vin", col("claim_date").alias("time")).dropna()
    events = readings.select(
        "vin",
        col("snapshot_timestamp").alias("time"),
        flag(has_fault_code(code)).alias("fault"),
    )
    claimed_vin_events = lookup_join(
        events, claim_dates.select("vin").distinct(), ["vin"], "left_semi"
    )
    aggregations = {
        "readings": (F.sum, flag(col("fault").isNotNull())),
        "faults": (F.sum, col("fault")),
        "first_fault": (F.min, when(col("fault") == 1, col("time"))),
        "claimed": (F.max, col("fault").isNull()),
    }
    combined_events = claimed_vin_events.unionByName(
        claim_dates, allowMissingColumns=True
    )
    running_totals = running_aggregates(combined_events, ["vin"], "time", aggregations)
    totals_at_claim = running_totals.filter("claimed").withColumnRenamed(
        "time", "claim_date"
    )
    claim_keys = claims.select("claim_id", "vin", "claim_date")
    return lookup_join(
        claim_keys, totals_at_claim, ["vin", "claim_date"], made_from=[claim_dates]
    ).select(
        *claim_keys.columns,
        zeroifnull("readings_before").alias("readings_before"),
        zeroifnull("faults_before").alias("faults_before"),
        col("first_fault_before").alias("first_fault_ts"),
        days_between(col("first_fault_before"), col("claim_date")).alias("lead_days"),
    )


def estimate_vehicles_per_code(readings: DataFrame) -> DataFrame:
    """Return the exact reading count and approximate distinct vehicle count per month and fault code."""
    exploded_codes = readings.select(
        year_month(col("snapshot_timestamp")).alias("year_month"),
        explode(array_distinct("active_dtcs")).alias("code"),
        when(col("vin").isNotNull(), xxhash64("vin")).alias("vehicle"),
    )
    approx_vehicle_count = theta_sketch_estimate(
        theta_sketch_agg("vehicle", SKETCH_SIZE_LOG2)
    )
    by_month_and_code = exploded_codes.filter(col("year_month").isNotNull()).groupBy(
        "year_month", "code"
    )
    return by_month_and_code.agg(
        count("*").alias("readings"), approx_vehicle_count.alias("approx_vehicles")
    )
