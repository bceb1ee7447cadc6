"""Ready-to-run warranty queries over ``vehicles``, ``telemetry`` and ``warranty_claims`` in ``sf_dir``.

Queries that write output use a temporary warehouse; :mod:`.jobs` accepts a persistent one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsloom.operators import sampling
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.operators.surrogates import generate_surrogate_ids
from opsloom.plans.warranty import bronze, faults, scenarios, silver, suppliers
from opsloom.sources.scratch import create_scratch_folder
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Warehouse

# Extraction date of the claims file; claims dated later are invalid.
CLAIMS_AS_OF = datetime(2025, 12, 1)
SUSPECT_SUPPLIER = "Kelmorra_Fluid"
# VIN format: a fixed manufacturer prefix, five letters and six digits.
VIN_PATTERN = "1FAHP3?????######"


def read_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and cleanse the vehicle dimension."""
    return silver.cleanse_vehicles(read_table(spark, sf_dir, "vehicles"))


def read_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored sensor readings and parse them into typed columns."""
    return silver.cleanse_telemetry(read_table(spark, sf_dir, "telemetry"))


def read_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and parse the claims dated no later than ``CLAIMS_AS_OF``."""
    return silver.cleanse_claims(
        read_table(spark, sf_dir, "warranty_claims"), CLAIMS_AS_OF
    )


def read_silver(spark: SparkSession, sf_dir: str) -> silver.SilverTables:
    """Read and cleanse the vehicle, telemetry and claims tables."""
    return silver.SilverTables(
        read_vehicles(spark, sf_dir),
        read_readings(spark, sf_dir),
        read_claims(spark, sf_dir),
    )


def _read_raw_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, sf_dir, name) for name in bronze.FLEET_TABLES}


def stage_source_files(
    spark: SparkSession, sf_dir: str, formats: dict[str, str]
) -> str:
    """Export the three tables as source files to a scratch folder and return its path."""
    folder = create_scratch_folder(spark, "source-files")
    tables = _read_raw_tables(spark, sf_dir)
    bronze.export_source_files(
        {**tables, "telemetry": repartition_for_parallelism(tables["telemetry"])},
        folder,
        formats,
    )
    return folder


def bronze_landing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV and JSON source files into bronze tables and return their control totals."""
    folder = stage_source_files(spark, sf_dir, bronze.SOURCE_FORMATS)
    return bronze.compute_control_totals(
        bronze.land_files(folder, Warehouse.temporary(spark))
    )


def silver_layer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the silver tables from CSV files and return the load report."""
    folder = stage_source_files(spark, sf_dir, bronze.ALL_CSV)
    return silver.build_silver(folder, Warehouse.temporary(spark), CLAIMS_AS_OF)


def silver_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the vehicle dimension."""
    return (
        Warehouse.temporary(spark)
        .table(silver.VEHICLES)
        .replace(read_vehicles(spark, sf_dir))
    )


def silver_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the parsed readings."""
    return (
        Warehouse.temporary(spark)
        .table(silver.TELEMETRY)
        .replace(read_readings(spark, sf_dir))
    )


def silver_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the parsed claims, excluding future-dated ones."""
    return (
        Warehouse.temporary(spark)
        .table(silver.CLAIMS)
        .replace(read_claims(spark, sf_dir))
    )


def invalid_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the values in the raw tables that cannot be parsed."""
    return silver.find_invalid_values(_read_raw_tables(spark, sf_dir))


def telemetry_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the parsed readings as CSV and read the exported files back."""
    return silver.export_telemetry(
        read_readings(spark, sf_dir), Warehouse.temporary(spark).output("telemetry_csv")
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw readings with exactly 20% assigned to the test set."""
    return sampling.holdout_split(read_table(spark, sf_dir, "telemetry"))


def fault_codes_from_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive fault codes from each reading's sensor values and identify the unreported ones."""
    derived_df = faults.add_derived_codes(read_readings(spark, sf_dir))
    return derived_df.select(
        "vin", "snapshot_timestamp", "derived_codes", "unreported_codes"
    )


def low_pressure_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings that report low fuel pressure, the strongest indicator of pump failure."""
    low_pressure_df = read_readings(spark, sf_dir).filter(
        faults.has_fault_code(faults.LOW_PRESSURE_CODE)
    )
    return low_pressure_df.select(
        "vin",
        "snapshot_timestamp",
        "odometer_km",
        "fuel_rail_pressure_psi",
        "active_dtcs",
    )


def faulty_vehicles_without_claim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vehicles that reported low pressure but have no claim."""
    return faults.find_unclaimed_faults(
        read_readings(spark, sf_dir), read_claims(spark, sf_dir)
    )


def fault_to_claim_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lead time from the low-pressure fault code to each claim."""
    return faults.compute_claim_lead_times(
        read_readings(spark, sf_dir), read_claims(spark, sf_dir)
    )


def fault_code_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct vehicle count per fault code and month."""
    return faults.estimate_vehicles_per_code(read_readings(spark, sf_dir))


def supplier_vibration_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress vibration on mileage for each pump supplier."""
    return suppliers.compute_vibration_drift(
        read_readings(spark, sf_dir), read_vehicles(spark, sf_dir)
    )


def supplier_mileage_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate vibration quantiles per supplier and 5,000 km mileage band."""
    return suppliers.compute_mileage_profile(
        read_readings(spark, sf_dir), read_vehicles(spark, sf_dir)
    )


def supplier_failure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute failure rates and repair costs per supplier and location."""
    return suppliers.compute_failure_rates(
        read_vehicles(spark, sf_dir), read_claims(spark, sf_dir)
    )


def inject_sensor_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings with simulated mileage-dependent wear in 30% of one supplier's pumps."""
    return scenarios.inject_pump_wear(
        read_readings(spark, sf_dir), read_vehicles(spark, sf_dir), SUSPECT_SUPPLIER
    )


def sample_fault_followups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate follow-ups for a random 80% sample of the low-pressure readings."""
    return scenarios.generate_fault_followups(read_readings(spark, sf_dir))


def vehicle_surrogate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a unique random surrogate ID per VIN so fleet data can be shared without real VINs."""
    return generate_surrogate_ids(
        read_table(spark, sf_dir, "vehicles"), "vin", VIN_PATTERN
    )
