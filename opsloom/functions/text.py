"""Word and sentence tokenization. A word is a maximal run of Unicode letters or digits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
)

WORD_CHARACTER = r"[\p{L}\p{N}]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}]"
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def has_words(text: Column) -> Column:
    """Return whether the text contains at least one word, or null for null input."""
    return text.rlike(WORD_CHARACTER)


def word_count(text: Column) -> Column:
    """Count the words in the text, including duplicates."""
    return regexp_count(text, lit(f"{WORD_CHARACTER}+"))


def lowercase_array(texts: Column) -> Column:
    """Lowercase each string in an array."""
    return transform(texts, lambda text: lower(text))


def words(text: Column) -> Column:
    """Extract lowercased words, preserving order and duplicates."""
    return lowercase_array(regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0))


def split_words_and_separators(text: Column) -> Column:
    """Split text into word and separator tokens that concatenate back to the original."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+|{NON_WORD_CHARACTER}+"), 0)


def sentences(text: Column) -> Column:
    """Split text into trimmed, non-empty sentences on ASCII whitespace following ``.``, ``!`` or ``?``."""
    return array_remove(split(btrim(text, lit(ASCII_WHITESPACE)), r"(?<=[.!?])\s+"), "")
