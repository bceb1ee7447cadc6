"""Expressions over vectors stored as arrays of floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, forall, lit, size, sqrt, zip_with


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Return whether the vector has exactly ``dimensions`` elements, all non-null and finite."""
    # Spark orders NaN above infinity, and a null element can make ``forall`` return null.
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce((size(vector) == dimensions) & all_finite, lit(False))


def l2_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance as a double, or null if the lengths differ or an element is null.

    Use this for vectors in the same row. To search a table, use
    :mod:`opsloom.operators.neighbours`, which compares vectors in batches.
    """
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
