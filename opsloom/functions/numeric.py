"""Small numeric expressions with explicit null and rounding behaviour."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves nulls, which ``least`` would replace with a bound."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded half up to two decimal places using decimal arithmetic."""
    return F.round(
        (count * 100).cast("decimal(18,0)") / total.cast("decimal(18,0)"), 2
    ).cast("double")
