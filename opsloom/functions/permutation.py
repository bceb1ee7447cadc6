"""Pseudorandom permutations computed independently per row, without a sort or lookup table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SHUFFLE_ROUNDS = 48


def permute_index(index: Column, size: Column, *keys: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``[0, size)`` determined by ``keys``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012). Each round pairs up all indices and
    hashes each pair to decide whether to swap it, so the mapping is a bijection for any size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(*keys, round_num), size) - position, size)
        return when(
            xxhash64(*keys, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
