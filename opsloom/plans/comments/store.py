"""The comment vector store: one row per stored text, with its order key, embedding and source change ID.

``change_id`` is null for rows from the initial load, and the embedding is null for texts without words. Embeddings
are stored as ``packed_vector``, which searches read directly; :func:`unpack_store_vectors` converts them to arrays.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from opsloom.models.embedding import Embedder, hashed_words
from opsloom.operators.changes import is_new_row
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.operators.vector_formats import pack_vector, unpack_vector
from opsloom.sources.warehouse import Warehouse

VECTOR_STORE = "comment_vectors"


def build_snapshot_entries(comments: DataFrame) -> DataFrame:
    """Build store entries, without embeddings, from a comment snapshot."""
    null_change_id = lit(None).cast("bigint").alias("change_id")
    return comments.select(
        null_change_id, "o_orderkey", col("o_comment").alias("order_text")
    )


def build_insert_entries(changes: DataFrame) -> DataFrame:
    """Build store entries, without embeddings, from change feed inserts. Updates and deletes are ignored."""
    return changes.filter(is_new_row()).select(
        "change_id", "o_orderkey", col("o_comment").alias("order_text")
    )


def add_embeddings(entries: DataFrame, embedder: Embedder = hashed_words) -> DataFrame:
    """Add ``packed_vector``, the embedding of ``order_text``."""
    return repartition_for_parallelism(entries).withColumn(
        "packed_vector", pack_vector(embedder(col("order_text")))
    )


def unpack_store_vectors(entries: DataFrame) -> DataFrame:
    """Replace ``packed_vector`` with ``order_vector``, an array of floats."""
    return entries.withColumn("order_vector", unpack_vector(col("packed_vector"))).drop(
        "packed_vector"
    )


def add_arrival_times(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``stored_since``: the timestamp of each row's source change, or null for rows from the initial load."""
    feed_entries = entries.join(
        changes.select("change_id", col("changed_at").alias("stored_since")),
        "change_id",
    )
    return entries.filter(col("change_id").isNull()).unionByName(
        feed_entries, allowMissingColumns=True
    )


def build_store(
    comments: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = hashed_words,
    last_change_id: int | None = None,
) -> DataFrame:
    """Create or replace the store from a comment snapshot and return its rows.

    The vectorizer's next run appends the feed's inserts to the new store. If the snapshot already includes part of
    the feed, set ``last_change_id`` to the last change it includes.
    """
    entries = add_embeddings(build_snapshot_entries(comments), embedder)
    return warehouse.table(VECTOR_STORE).replace(
        entries, notes={"last_change_id": last_change_id}
    )


def get_changes_after_snapshot(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the changes made after the snapshot used to build the store."""
    store_table = warehouse.table(VECTOR_STORE)
    last_change_id = (
        store_table.details().get("last_change_id") if store_table.exists() else None
    )
    return (
        changes
        if last_change_id is None
        else changes.filter(col("change_id") > last_change_id)
    )
