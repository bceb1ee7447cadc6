"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. That is
not the case when one side was just aggregated by the join key, as a dimension table usually is. These
joins broadcast the right side if it is small enough, and otherwise salt the hot keys.

Spark estimates the size of a join as the product of its inputs. If the right side is itself a join that cannot
have more rows than its inputs combined, pass those inputs as ``made_from`` to use their size estimates instead.

Spark can also badly underestimate a size: the estimate shrinks whenever intermediate columns are dropped, as in
parsing. Spark would then broadcast the left side of an inner join, however large, so its row count is checked first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from opsloom.operators.hot_keys import HotKeys, KeySample
from opsloom.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    get_hot_key_threshold,
)

LEFT_SHARD = "_left_shard"
RIGHT_SHARD = "_right_shard"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    made_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Prune unneeded fact columns first,
    because salting a hot key reads every column.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with how={how!r}")
    if fits_broadcast(*(made_from or [lookup])):
        return facts.join(broadcast(lookup), list(keys), how)
    join_keys = list(keys)
    hot_keys = _detect_hot_keys(facts, keys)
    must_shuffle = how == "inner" and _is_size_underestimated(facts)
    if hot_keys:
        facts = hot_keys.scatter(facts, LEFT_SHARD)
        lookup = hot_keys.replicate(lookup, LEFT_SHARD)
        join_keys.append(LEFT_SHARD)
    return facts.join(
        lookup.hint("merge") if must_shuffle else lookup, join_keys, how
    ).drop(LEFT_SHARD)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    made_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    join_keys = list(keys)
    if fits_broadcast(*(made_from or [right])):
        return left.join(broadcast(right), join_keys)
    left_hot_keys = _detect_hot_keys(left, keys)
    right_hot_keys = _detect_hot_keys(right, keys)
    must_shuffle = _is_size_underestimated(left)
    if left_hot_keys:
        left = left_hot_keys.scatter(left, LEFT_SHARD)
        right = left_hot_keys.replicate(right, LEFT_SHARD)
        join_keys.append(LEFT_SHARD)
    if right_hot_keys:
        left = right_hot_keys.replicate(left, RIGHT_SHARD)
        right = right_hot_keys.scatter(right, RIGHT_SHARD)
        join_keys.append(RIGHT_SHARD)
    return left.join(right.hint("merge") if must_shuffle else right, join_keys).drop(
        LEFT_SHARD, RIGHT_SHARD
    )


def flag_known_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if the row's key exists in ``lookup``, else 0. Never adds or drops a row."""
    known_keys_df = lookup.select(*keys).distinct().withColumn(flag_col, lit(1))
    return lookup_join(facts, known_keys_df, keys).fillna({flag_col: 0})


def _is_size_underestimated(df: DataFrame) -> bool:
    threshold = get_hot_key_threshold(df.sparkSession)
    return fits_broadcast(df) and df.limit(threshold + 1).count() > threshold


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    return None if fits_one_task(df) else KeySample(df).hot_keys(keys)
