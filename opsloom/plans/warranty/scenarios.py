"""Reproducible what-if scenarios on real readings, to verify that models and dashboards detect a faulty supplier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opsloom.functions.draws import DEFAULT_SEED
from opsloom.operators.injection import inject_drift, sample_followups
from opsloom.operators.joins import flag_known_keys
from opsloom.plans.warranty.faults import LOW_PRESSURE_CODE, has_fault_code
from opsloom.plans.warranty.gold import SENSORS

# Sensor drift per 10,000 km caused by pump wear.
WEAR_PER_10000_KM = {"vibration_x_g": 1.5, "fuel_rail_pressure_psi": -200.0}
FOLLOWUP_LAG_DAYS = (1, 13)


def inject_pump_wear(
    readings: DataFrame,
    vehicles: DataFrame,
    supplier: str,
    rate: float = 0.30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Drop incomplete readings and add sensor columns that simulate wear in a fraction of the supplier's pumps."""
    measure_cols = ["odometer_km", *SENSORS]
    complete_df = readings.select("vin", *measure_cols).dropna(subset=measure_cols)
    flagged_df = flag_known_keys(
        complete_df,
        vehicles.filter(col("fuel_pump_supplier") == supplier),
        ["vin"],
        "in_cohort",
    )
    cohort_df = flagged_df.withColumn("in_cohort", col("in_cohort") == 1)
    drifted_df = inject_drift(
        cohort_df,
        "vin",
        col("in_cohort"),
        col("odometer_km") / 10_000,
        WEAR_PER_10000_KM,
        rate,
        seed,
    )
    return drifted_df.withColumnsRenamed(
        {
            "drifted_vibration_x_g": "new_vibration_g",
            "drifted_fuel_rail_pressure_psi": "new_pressure_psi",
        }
    )


def generate_fault_followups(
    readings: DataFrame, rate: float = 0.80, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample distinct low-pressure events and assign each a follow-up ID and date."""
    keys = ["vin", "snapshot_timestamp"]
    fault_events = (
        readings.filter(has_fault_code(LOW_PRESSURE_CODE))
        .select(*keys)
        .dropna()
        .distinct()
    )
    return sample_followups(
        fault_events, keys, "snapshot_timestamp", rate, FOLLOWUP_LAG_DAYS, seed
    )
