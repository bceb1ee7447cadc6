"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from opsloom.operators.sizing import HOT_KEY_THRESHOLD_CONF


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def force_large_input_plans(spark: SparkSession, hot_key_threshold: int = 20):
    """Force large-input query plans by disabling automatic broadcast joins and lowering the hot key threshold."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            HOT_KEY_THRESHOLD_CONF: hot_key_threshold,
        },
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        # Compare floats last so rounding errors cannot reorder rows that differ in other columns.
        return 1, [
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, float))
        ]
    if isinstance(value, float):
        return 2, f"{value + 0.0:.6e}"
    return 0, repr(value)


def _is_close(first, second) -> bool:
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}.get(
        sql_type, sql_type.lower()
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    result = connect(data_dir).execute(sql)
    assert actual.dtypes == [
        (name, _to_spark_type(str(sql_type)))
        for name, sql_type, *_ in result.description
    ]
    assert_same_rows(actual, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_rows(df: DataFrame) -> DataFrame:
    """Return the same rows with different ordering and partitioning."""
    return df.repartition(3).sortWithinPartitions(df.columns[0], ascending=False)
