"""CSV and JSON Lines I/O for job inputs and outputs. Reads always use an explicit schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# RFC 4180 with a header: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable (one task reads each), so limit the rows written per file.
CSV_ROWS_PER_FILE = 1_000_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read CSV, treating empty fields as null. A header mismatch or malformed record fails the job.

    Multiline fields are allowed by default, so each file is read by one task. If there are none, set
    ``single_line`` to let Spark split large files across tasks.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=not single_line)
    return reader.csv(path, schema, mode="FAILFAST", enforceSchema=False)


def read_optional_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Like :func:`read_csv`, but return an empty DataFrame if the path is missing. Other errors propagate."""
    try:
        return read_csv(spark, path, schema, single_line)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, schema)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder; nulls become empty fields."""
    writer = rows.write.options(**CSV_DIALECT, timestampNTZFormat=CSV_TIME_FORMAT)
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one JSON object per line. A malformed record fails the job."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new folder; null fields are omitted."""
    rows.write.json(path)
