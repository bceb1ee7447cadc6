"""Silver layer: cleansed, typed vehicles, readings and claims."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collate, count, lit, upper

from opsloom.functions.calendar import timestamp_ntz_literal
from opsloom.functions.cells import (
    format_code_list,
    parse_code_list,
    parse_date,
    parse_number,
    parse_time,
)
from opsloom.operators.cleansing import (
    find_invalid_cells,
    parse_cells_with_metrics,
    parse_cells,
)
from opsloom.operators.ranking import latest_per_key
from opsloom.plans.warranty.bronze import ALL_CSV, read_source_files
from opsloom.sources import files
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.scratch import materialize
from opsloom.sources.upserts import KeyedTable
from opsloom.sources.warehouse import VersionedOutput, Warehouse

VEHICLES = "silver_vehicles"
TELEMETRY = "silver_telemetry"
CLAIMS = "silver_warranty_claims"
LIVE_TELEMETRY_TABLE = "silver_live_telemetry"

# Parsers for the string columns of each raw table that need type conversion.
COLUMN_PARSERS = {
    "vehicles": {"production_date": parse_date},
    "telemetry": {
        "odometer_km": parse_number,
        "vibration_x_g": parse_number,
        "fuel_rail_pressure_psi": parse_number,
        "active_dtcs": parse_code_list,
        "snapshot_timestamp": parse_time,
    },
    "warranty_claims": {
        "claim_date": parse_time,
        "repair_cost": parse_number,
        "labor_hours": parse_number,
    },
}

TELEMETRY_EXPORT_SCHEMA = """
    vin string, odometer_km double, vibration_x_g double, fuel_rail_pressure_psi double,
    active_dtcs string, snapshot_timestamp string"""


class SilverTables(NamedTuple):
    vehicles: DataFrame
    telemetry: DataFrame
    warranty_claims: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> "SilverTables":
        """Read the tables written by :func:`build_silver`, including subsequent vehicle upserts."""
        return cls(
            get_vehicle_dimension(warehouse).read(),
            *(warehouse.table(name).read() for name in (TELEMETRY, CLAIMS)),
        )


def get_vehicle_dimension(warehouse: Warehouse) -> KeyedTable:
    """Return the vehicle table keyed by VIN, where the row with the highest ``line_no`` is current."""
    return KeyedTable(warehouse.table(VEHICLES), "vin", "line_no")


def cleanse_vehicles(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the entire latest row per VIN, with the production date parsed and the plant upper-cased."""
    return _deduplicate_vehicles(
        parse_cells(raw_df, COLUMN_PARSERS["vehicles"], strict)
    )


def cleanse_telemetry(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse all readings into typed columns. Invalid values become null, or fail the job if ``strict``."""
    return parse_cells(raw_df, COLUMN_PARSERS["telemetry"], strict)


def cleanse_claims(
    raw_df: DataFrame, run_time: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Parse claims and keep those dated no later than ``run_time``, which defaults to now."""
    return _drop_future_claims(
        parse_cells(raw_df, COLUMN_PARSERS["warranty_claims"], strict), run_time
    )


def read_claims_file(
    spark: SparkSession, path: str, run_time: datetime | None = None
) -> DataFrame:
    """Read and cleanse a claims CSV file. It may be missing or empty, since a new fleet has no claims yet."""
    return cleanse_claims(
        files.read_optional_csv(spark, path, SCHEMAS["warranty_claims"]), run_time
    )


def _deduplicate_vehicles(vehicles: DataFrame) -> DataFrame:
    # The UNICODE collation makes upper-casing independent of the executors' locale.
    plant = collate(upper(collate("assembly_plant", "UNICODE")), "UTF8_BINARY")
    latest_df = latest_per_key(vehicles, ["vin"], "line_no").withColumn(
        "assembly_plant", plant
    )
    return latest_df.select("vin", *latest_df.drop("vin").columns)


def _drop_future_claims(claims: DataFrame, run_time: datetime | None) -> DataFrame:
    return claims.filter(
        col("claim_date") <= timestamp_ntz_literal(run_time or datetime.now())
    )


def build_silver(
    folder: str,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    single_line_tables: Collection[str] = (),
) -> DataFrame:
    """Run :func:`store_silver` directly on the CSV files in ``folder``; see :func:`.bronze.read_source_files`."""
    return store_silver(
        read_source_files(warehouse.spark, folder, ALL_CSV, single_line_tables),
        warehouse,
        run_time,
    )


def store_silver(
    raw_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the three silver tables, scanning each raw table once.

    Returns the input row, output row and invalid cell counts per table.
    """
    final_transforms = {
        "vehicles": lambda df: _deduplicate_vehicles(materialize(df, "vehicles")),
        "telemetry": lambda df: df,
        "warranty_claims": lambda df: _drop_future_claims(df, run_time),
    }
    reports = []
    for name, transform in final_transforms.items():
        observation = Observation()
        parsed_df = parse_cells_with_metrics(
            raw_tables[name], COLUMN_PARSERS[name], observation
        )
        stored_df = warehouse.table(f"silver_{name}").replace(transform(parsed_df))
        reports.append(_build_load_report(name, observation.get, stored_df))
    return reduce(DataFrame.unionByName, reports)


def _build_load_report(
    table_name: str, metrics: Mapping[str, int], stored_df: DataFrame
) -> DataFrame:
    return stored_df.agg(
        lit(table_name).alias("table_name"),
        lit(metrics["rows_in"]).cast("bigint").alias("rows_in"),
        count("*").alias("rows_out"),
        lit(metrics["invalid_cells"]).cast("bigint").alias("invalid_cells"),
    )


def find_invalid_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct unparseable value with its table, column and row count."""
    invalid_dfs = (
        find_invalid_cells(df, COLUMN_PARSERS[name]).withColumn("table_name", lit(name))
        for name, df in raw_tables.items()
    )
    by_value = reduce(DataFrame.unionByName, invalid_dfs).groupBy(
        "table_name", "column_name", "raw_value"
    )
    return by_value.agg(count("*").alias("rows_count"))


def export_telemetry(readings: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish a new CSV export of the parsed readings and read it back as a consumer would."""
    formatted_df = readings.withColumn(
        "active_dtcs", format_code_list(col("active_dtcs"))
    )
    folder = output.publish(lambda path: files.write_csv(formatted_df, path))
    return files.read_csv(output.spark, folder, TELEMETRY_EXPORT_SCHEMA)
