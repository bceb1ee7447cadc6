"""Fixtures shared by the tests."""

import os

import pytest

from opsloom.session import build_session
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.tables import stream_table
from opsloom.sources.warehouse import Warehouse
from tests.odd_tables import TABLES, arrow_table, write_tables
from tests.support import force_large_input_plans, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sf_dir():
    """A directory with a realistic sample of all input tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A directory with hand-written edge-case rows for all input tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture(params=["sample", "sample as if large", "odd", "empty"])
def any_dir(request, spark, sf_dir, odd_dir, empty_dir):
    """Run a test on each input directory, and again on the sample with large-input plans forced."""
    with (
        force_large_input_plans(spark, 200)
        if "large" in request.param
        else settings(spark, {})
    ):
        yield {"odd": odd_dir, "empty": empty_dir}.get(request.param, sf_dir)


@pytest.fixture(params=["small", "as if large"])
def both_plans(request, spark):
    """Run a test with the query plans for small inputs and again with those for large, skewed inputs."""
    with (
        force_large_input_plans(spark)
        if "large" in request.param
        else settings(spark, {})
    ):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table_of(spark):
    """Build a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def deliver(spark, table_of, tmp_path):
    """Append rows to an input table and return that table as a stream."""

    def append_rows(name, rows):
        table_of(name, rows).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        return stream_table(spark, str(tmp_path), name)

    return append_rows
