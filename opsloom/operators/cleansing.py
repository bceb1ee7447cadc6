"""Parse raw string columns into typed values and report cells that fail to parse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from opsloom.functions.cells import CellParser
from opsloom.functions.numeric import flag


def _is_invalid(name: str, parse: CellParser) -> Column:
    return col(name).isNotNull() & parse(col(name)).isNull()


def _parse_or_raise(name: str, parse: CellParser) -> Column:
    cell = col(name)
    parse_error = raise_error(
        format_string(f"Invalid value '%s' in column {name}", cell)
    )
    return coalesce(parse(cell), when(cell.isNotNull(), parse_error))


def parse_cells(
    raw_df: DataFrame, parsers: Mapping[str, CellParser], strict: bool = False
) -> DataFrame:
    """Replace string columns with parsed values. Invalid cells become null, or fail the job if ``strict``."""
    if strict:
        return raw_df.withColumns(
            {name: _parse_or_raise(name, parse) for name, parse in parsers.items()}
        )
    return raw_df.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )


def parse_cells_with_metrics(
    raw_df: DataFrame, parsers: Mapping[str, CellParser], observation: Observation
) -> DataFrame:
    """Apply :func:`parse_cells`, recording ``rows_in`` and ``invalid_cells`` in ``observation`` during the same scan.

    Write the result before any shuffle: Spark only avoids double-counting retried tasks in a job's final stage.
    """
    non_null_count = sum((flag(col(name).isNotNull()) for name in parsers), lit(0))
    parsed_df = parse_cells(raw_df.withColumn("_filled", non_null_count), parsers)
    invalid_count = zeroifnull(F.sum(col("_filled") - non_null_count))
    return parsed_df.observe(
        observation, count("*").alias("rows_in"), invalid_count.alias("invalid_cells")
    ).drop("_filled")


def find_invalid_cells(
    raw_df: DataFrame, parsers: Mapping[str, CellParser]
) -> DataFrame:
    """Return the ``column_name`` and ``raw_value`` of every invalid cell, using a single scan."""
    invalid_df = raw_df.select(
        *(
            when(_is_invalid(name, parse), col(name)).alias(name)
            for name, parse in parsers.items()
        )
    )
    return invalid_df.unpivot([], list(parsers), "column_name", "raw_value").dropna(
        subset="raw_value"
    )
