"""Element-wise lookup of an array column against a dictionary table."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from opsloom.operators.joins import lookup_join

MAX_INLINE_ENTRIES = 10_000

# Spark map lookups are linear scans, so an inlined dictionary is hash-bucketed into many small maps.
INLINE_BUCKETS = 512


def lookup_terms(
    df: DataFrame,
    terms_col: str,
    dictionary_df: DataFrame,
    output_col: str,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add ``output_col`` with the dictionary value of each string in the ``terms_col`` array, or null if unmatched.

    ``dictionary_df`` has two columns: a unique term and its string or numeric value. Small dictionaries are inlined
    into the query plan to avoid a shuffle. Larger ones are joined, with frequent terms salted as hot keys.
    """
    entries_df = dictionary_df.toDF("_term", "_value").dropna()
    collected_entries = entries_df.select(
        _bucket(col("_term")), "_term", "_value"
    ).take(inline_limit + 1)
    if len(collected_entries) > inline_limit:
        return _lookup_by_join(df, terms_col, entries_df, output_col)
    buckets = [{} for _ in range(INLINE_BUCKETS)]
    for bucket, term, value in collected_entries:
        buckets[bucket][term] = value
    maps = from_json(
        lit(json.dumps(buckets)),
        ArrayType(MapType(StringType(), entries_df.schema["_value"].dataType)),
    )
    return df.withColumn(
        output_col,
        transform(terms_col, lambda term: try_element_at(maps[_bucket(term)], term)),
    )


def _bucket(term: Column) -> Column:
    return pmod(F.hash(term), lit(INLINE_BUCKETS))


def _lookup_by_join(
    df: DataFrame, terms_col: str, entries_df: DataFrame, output_col: str
) -> DataFrame:
    """Look up the terms of each distinct array once, then join the results back to the input rows."""
    hashed_df = df.withColumn("_digest", sha2(to_json(terms_col), 256))
    distinct_arrays_df = hashed_df.select("_digest", terms_col).dropDuplicates(
        ["_digest"]
    )
    exploded_df = distinct_arrays_df.select(
        "_digest", posexplode(terms_col).alias("_place", "_term")
    )
    sorted_entries = sort_array(collect_list(struct("_place", "_value")))
    resolved_df = (
        lookup_join(exploded_df, entries_df, ["_term"])
        .groupBy("_digest")
        .agg(sorted_entries["_value"].alias(output_col))
    )
    joined_df = lookup_join(hashed_df, resolved_df, ["_digest"]).drop("_digest")
    return joined_df.withColumn(
        output_col, when(size(terms_col) == 0, array()).otherwise(col(output_col))
    )
