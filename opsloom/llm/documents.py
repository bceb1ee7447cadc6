"""Compact join keys that let corpus operators reference a document without shuffling its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

DOCUMENT_KEY_SCHEMA = "struct<doc_id: bigint, content: bigint>"


def document_key(*columns: str) -> Column:
    """Build the ``identity`` join key from ``doc_id`` and a hash of the text and any additional ``columns``.

    The key is never null, and distinguishes different texts that share a duplicate or null id.
    """
    # Match the exact type the key has when read back from a file, so that joins need no cast and no extra shuffle.
    return (
        struct("doc_id", xxhash64("text", *columns))
        .cast(DOCUMENT_KEY_SCHEMA)
        .alias("identity")
    )


def pack_rows_with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Return each document's ``identity``, with its columns packed into a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*columns), struct("*").alias("row"))
