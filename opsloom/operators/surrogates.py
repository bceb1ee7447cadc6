"""Random surrogate ids that match a pattern and are guaranteed to be unique."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from opsloom.functions.draws import DEFAULT_SEED, KeyedRandom
from opsloom.functions.ids import pattern_capacity, format_id
from opsloom.functions.permutation import permute_index
from opsloom.operators.offsets import with_offsets
from opsloom.sources.scratch import materialize

MAX_PERMUTATION_SIZE = 2**62


def generate_surrogate_ids(
    df: DataFrame, key: str, pattern: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Map each distinct non-null ``key`` to a ``surrogate_id``, replacing ``?`` with a random letter and ``#`` a digit.

    Independent random ids could collide, so the keys are numbered and mapped through a permutation of the pattern's
    id space. The same set of keys and seed produce the same ids; persist them if keys will be added later. Raises
    ``ValueError`` if the pattern has fewer possible ids than there are keys.
    """
    keys_df = materialize(df.select(key).dropna().distinct(), "keys")
    key_count = keys_df.count()
    if pattern_capacity(pattern) < key_count:
        raise ValueError(
            f"The pattern {pattern!r} has {pattern_capacity(pattern)} values, too few for {key_count} keys"
        )
    # For a very long pattern the suffix alone guarantees uniqueness, so prefix characters are drawn independently.
    prefix_length = next(
        position
        for position in range(len(pattern) + 1)
        if pattern_capacity(pattern[position:]) <= MAX_PERMUTATION_SIZE
    )
    rng = KeyedRandom(key, seed=seed)
    suffix_pattern = pattern[prefix_length:]
    prefix_chars = (
        format_id(
            rng.integer(f"place {position}", 0, pattern_capacity(symbol) - 1), symbol
        )
        for position, symbol in enumerate(pattern[:prefix_length])
    )
    permuted_index = permute_index(
        col("_number"), lit(pattern_capacity(suffix_pattern)), lit(seed)
    )
    numbered_df = with_offsets(
        keys_df, [rng.ticket("order"), key], {"_number": lit(1)}
    ).withColumn("_number", permuted_index)
    return numbered_df.select(
        key,
        concat(*prefix_chars, format_id(col("_number"), suffix_pattern)).alias(
            "surrogate_id"
        ),
    )
