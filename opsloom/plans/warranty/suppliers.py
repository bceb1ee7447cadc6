"""Compare pump suppliers by sensor behaviour and actual claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    floor,
    percentile_approx,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from opsloom.operators.joins import lookup_join


def _join_vibration_to_suppliers(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    vibration_df = readings.select("vin", "odometer_km", "vibration_x_g").dropna()
    return lookup_join(
        vibration_df, vehicles.select("vin", "fuel_pump_supplier"), ["vin"], "inner"
    )


def _is_non_constant(column: Column) -> Column:
    """Check for variation using min and max; merging a constant's partial variances can leave a rounding error."""
    return F.min(column) < F.max(column)


def compute_vibration_drift(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fit a least-squares regression of vibration on mileage per supplier; the slope indicates pump wear."""
    vibration = col("vibration_x_g")
    mileage = col("odometer_km")
    by_supplier = _join_vibration_to_suppliers(readings, vehicles).groupBy(
        "fuel_pump_supplier"
    )
    # F.corr raises an error for a constant column in ANSI mode.
    correlation = try_divide(
        covar_pop(vibration, mileage), stddev_pop(vibration) * stddev_pop(mileage)
    )
    return by_supplier.agg(
        count("*").alias("readings"),
        avg(vibration).alias("avg_vibration_g"),
        when(_is_non_constant(mileage), regr_slope(vibration, mileage) * 10_000).alias(
            "slope_per_10000_km"
        ),
        when(_is_non_constant(mileage), regr_intercept(vibration, mileage)).alias(
            "intercept_g"
        ),
        when(
            _is_non_constant(mileage) & _is_non_constant(vibration), correlation
        ).alias("correlation"),
    )


def compute_mileage_profile(
    readings: DataFrame,
    vehicles: DataFrame,
    band_km: int = 5_000,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate the median and 95th percentile of vibration per supplier and mileage band, for plotting.

    The relative rank error within each band is at most ``1 / accuracy``.
    """
    band_start = (
        floor(col("odometer_km") / band_km).cast("double") * band_km
    ).try_cast("bigint")
    by_band = _join_vibration_to_suppliers(readings, vehicles).groupBy(
        "fuel_pump_supplier", band_start.alias("band_start_km")
    )
    quantiles = percentile_approx("vibration_x_g", [0.5, 0.95], accuracy)
    return by_band.agg(
        count("*").alias("readings"),
        quantiles[0].alias("median_vibration_g"),
        quantiles[1].alias("p95_vibration_g"),
    )


def compute_failure_rates(vehicles: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the fraction of vehicles with a claim, claim count and total cost per supplier and location."""
    claims_per_vin = claims.groupBy("vin").agg(
        count("*").alias("claims"), F.sum("repair_cost").alias("cost")
    )
    vehicle_claims = vehicles.filter(col("vin").isNotNull()).join(
        claims_per_vin, "vin", "left"
    )
    return vehicle_claims.groupBy("fuel_pump_supplier", "supplier_location").agg(
        count("*").alias("vehicle_count"),
        count("claims").alias("failed_vehicles"),
        (count("claims") / count("*")).alias("failure_rate"),
        zeroifnull(F.sum("claims")).alias("claim_rows"),
        zeroifnull(F.sum("cost")).alias("repair_cost_total"),
    )
