"""Bronze layer: ingest source files into Parquet without transforming their values."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from opsloom.sources import files
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.warehouse import Warehouse

FLEET_TABLES = ("vehicles", "telemetry", "warranty_claims")

# Source format per table. Each <table>.<format> path is a single file or a directory of files.
SOURCE_FORMATS = {"vehicles": "csv", "telemetry": "json", "warranty_claims": "csv"}
ALL_CSV = dict.fromkeys(FLEET_TABLES, "csv")

WRITERS = {"csv": files.write_csv, "json": files.write_json_lines}


def export_source_files(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    formats: Mapping[str, str] = SOURCE_FORMATS,
) -> None:
    """Export raw tables, with values unchanged, as new source files in the formats the jobs read."""
    for table_name, df in tables.items():
        WRITERS[formats[table_name]](
            df, f"{output_dir}/{table_name}.{formats[table_name]}"
        )


def read_source_files(
    spark: SparkSession,
    source_dir: str,
    formats: Mapping[str, str] = SOURCE_FORMATS,
    single_line_tables: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read the raw tables from ``source_dir``. The claims CSV is optional because a new fleet has no claims yet.

    ``single_line_tables`` lists the CSV tables known to have no multiline fields. Their files can be split across
    tasks; any other CSV file is read by a single task.
    """

    def read_source(table_name: str, file_format: str) -> DataFrame:
        path = f"{source_dir}/{table_name}.{file_format}"
        if file_format == "json":
            return files.read_json_lines(spark, path, SCHEMAS[table_name])
        read_csv = (
            files.read_optional_csv
            if table_name == "warranty_claims"
            else files.read_csv
        )
        return read_csv(
            spark, path, SCHEMAS[table_name], table_name in single_line_tables
        )

    return {
        table_name: read_source(table_name, file_format)
        for table_name, file_format in formats.items()
    }


def land_files(
    source_dir: str,
    warehouse: Warehouse,
    formats: Mapping[str, str] = SOURCE_FORMATS,
    single_line_tables: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite each ``bronze_<table>`` with its source data, so repeated loads are idempotent."""
    raw_tables = read_source_files(
        warehouse.spark, source_dir, formats, single_line_tables
    )
    return {
        table_name: warehouse.table(f"bronze_{table_name}").replace(df)
        for table_name, df in raw_tables.items()
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null or empty values, and characters per column to reconcile a copy with its source."""

    def aggregate_column(column_name: str) -> Column:
        length = zeroifnull(F.length(col(column_name).cast("string")))
        return struct(
            lit(column_name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(length == 0).alias("null_count"),
            zeroifnull(F.sum(length)).alias("char_count"),
        )

    def aggregate_table(table_name: str, df: DataFrame) -> DataFrame:
        totals = df.agg(array(*map(aggregate_column, df.columns)).alias("columns"))
        return totals.select(lit(table_name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.unionByName,
        (aggregate_table(table_name, df) for table_name, df in tables.items()),
    )
