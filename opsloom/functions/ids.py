"""Human-readable surrogate ids."""

import math
import string

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, substr, when

# Character set for each pattern placeholder.
ALPHABETS = {"#": string.digits, "?": string.ascii_uppercase}


def pattern_capacity(pattern: str) -> int:
    """Return the number of distinct ids a pattern can represent."""
    return math.prod(len(ALPHABETS.get(symbol, symbol)) for symbol in pattern)


def format_id(number: Column, pattern: str) -> Column:
    """Encode an integer using a pattern such as ``WO-??###``, where ``#`` is a digit and ``?`` is a letter.

    Distinct numbers produce distinct ids. Returns null if the number is negative or too large for the pattern.
    """
    characters, capacity = [], 1
    for symbol in reversed(pattern):
        alphabet = ALPHABETS.get(symbol, symbol)
        char_index = call_function("div", number, lit(capacity)) % len(alphabet)
        characters.insert(0, substr(lit(alphabet), char_index + 1, lit(1)))
        capacity *= len(alphabet)
    return when(number.between(0, capacity - 1), concat(*characters))
