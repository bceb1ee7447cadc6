"""Incrementally update the vector store from the comment change feed, and answer questions from the live store."""

import logging
import threading
import time
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from opsloom.functions.calendar import timestamp_ntz_literal
from opsloom.models.embedding import Embedder, hashed_words
from opsloom.models.language import LanguageModel
from opsloom.operators.changes import INSERT, is_new_row
from opsloom.plans.comments.feed import FAILED, SKIPPED, SUCCEEDED, VECTORIZER_TASK
from opsloom.plans.comments.retrieval import OFFLINE_ANSWER_MODEL, answer_from_nearest
from opsloom.plans.comments.store import (
    VECTOR_STORE,
    build_insert_entries,
    build_snapshot_entries,
    get_changes_after_snapshot,
    add_embeddings,
)
from opsloom.sources.upserts import KeyedTable
from opsloom.sources.warehouse import Warehouse
from opsloom.streaming.sinks import process_batches

log = logging.getLogger(__name__)

DEFAULT_SCHEDULE = "1 minute"
RUN_LOG_TABLE = "task_runs"
CONSUMED_CHANGES = "consumed_changes"
CURRENT_VECTORS_TABLE = "current_comment_vectors"
ANSWERS = "question_answers"


class Vectorizer:
    """A task that embeds newly inserted comments and appends them to the vector store.

    Every run is logged in the ``task_runs`` table. A failed run consumes nothing, so the next run retries
    its changes. After the store is rebuilt, the next run consumes the feed from the beginning.
    """

    def __init__(
        self,
        changes: DataFrame,
        warehouse: Warehouse,
        embedder: Embedder = hashed_words,
        name: str = VECTORIZER_TASK,
    ):
        self._changes = changes
        self._warehouse = warehouse
        self._embedder = embedder
        self._name = name
        self._one_run_at_a_time = threading.Lock()
        self._suspended = threading.Event()
        self._schedule: threading.Thread | None = None

    @property
    def is_running(self) -> bool:
        return self._schedule is not None and self._schedule.is_alive()

    def resume(self, every: str = DEFAULT_SCHEDULE) -> None:
        """Start :meth:`run_every` in a background thread."""
        if not self.is_running:
            self._suspended.clear()
            self._schedule = threading.Thread(
                target=self.run_every, args=[pd.Timedelta(every)], daemon=True
            )
            self._schedule.start()

    def suspend(self) -> None:
        """Stop the schedule after any run in progress. Changes stay pending until the task is resumed or run."""
        self._suspended.set()
        if self.is_running:
            self._schedule.join()

    def run_every(self, every: str | pd.Timedelta = DEFAULT_SCHEDULE) -> None:
        """Run immediately, then at the given interval until suspended. A failed run does not stop the schedule."""
        interval = pd.Timedelta(every).total_seconds()
        next_run_time = time.monotonic()
        while not self._suspended.wait(max(0.0, next_run_time - time.monotonic())):
            next_run_time = time.monotonic() + interval
            try:
                self.run_now()
            except Exception:
                log.exception(
                    "A run of %s failed, and its changes keep waiting", self._name
                )

    def run_now(self) -> None:
        """Consume all pending changes, or skip the run if there are none. Failures are logged and re-raised."""
        with self._one_run_at_a_time:
            scheduled_time = datetime.now()
            checkpoint_name = self._progress()
            batch_ids = [None]

            def embed_batch(changes: DataFrame, batch_id: str) -> None:
                if not changes.isEmpty():
                    batch_ids.append(batch_id)
                    entries = build_insert_entries(
                        get_changes_after_snapshot(changes, self._warehouse)
                    )
                    self._warehouse.table(VECTOR_STORE).append(
                        add_embeddings(entries, self._embedder), batch_id
                    )
                    self._warehouse.table(
                        f"{CONSUMED_CHANGES}/{checkpoint_name}"
                    ).append(changes.select("change_id"), batch_id)

            try:
                process_batches(
                    self._changes, embed_batch, self._warehouse, checkpoint_name
                ).awaitTermination()
            except Exception as error:
                self._log(FAILED, scheduled_time, batch_ids[-1], str(error))
                raise
            self._log(
                SUCCEEDED if batch_ids[-1] else SKIPPED, scheduled_time, batch_ids[-1]
            )

    def backlog(self, feed_df: DataFrame) -> DataFrame:
        """Return all unconsumed changes, regardless of age, with a ``will_embed`` flag.

        ``feed_df`` is a batch read of the change feed. This method does not consume any changes.
        """
        consumed = self._warehouse.table(f"{CONSUMED_CHANGES}/{self._progress()}")
        pending = get_changes_after_snapshot(feed_df, self._warehouse).withColumn(
            "will_embed", is_new_row()
        )
        return (
            pending.join(consumed.read(), "change_id", "left_anti")
            if consumed.exists()
            else pending
        )

    def status(self, feed_df: DataFrame) -> DataFrame:
        """Return one row with the last run's number and state, the backlog's size and age, and the store's size."""
        runs = (
            self._warehouse.table(RUN_LOG_TABLE)
            .read()
            .where(col("task_name") == self._name)
        )
        backlog_stats = self.backlog(feed_df).agg(
            count("*").alias("pending_changes"),
            F.min("changed_at").alias("oldest_pending"),
            count_if("will_embed").alias("pending_inserts"),
        )
        return backlog_stats.select(
            runs.agg(count("*").cast("int")).scalar().alias("run_no"),
            runs.agg(max_by("run_state", "run_id")).scalar().alias("run_state"),
            *backlog_stats.columns,
            self._warehouse.table(VECTOR_STORE)
            .read()
            .agg(count("*"))
            .scalar()
            .alias("store_rows"),
        )

    def _progress(self) -> str:
        return self._warehouse.feeding(self._name, VECTOR_STORE)

    def _log(
        self,
        state: str,
        scheduled_time: datetime,
        batch_id: str | None = None,
        error: str | None = None,
    ) -> None:
        entry = self._warehouse.spark.range(1, numPartitions=1).select(
            lit(time.time_ns()).alias("run_id"),
            lit(batch_id).cast("string").alias("query_id"),
            lit(self._name).alias("task_name"),
            lit(state).alias("run_state"),
            lit(error).cast("string").alias("error_message"),
            timestamp_ntz_literal(scheduled_time).alias("scheduled_time"),
            timestamp_ntz_literal(datetime.now()).alias("completed_time"),
        )
        self._warehouse.table(RUN_LOG_TABLE).append(entry)


class UpsertVectorStore:
    """A vector store that also applies updates and deletes, keeping one current vector per order.

    A deleted order leaves a tombstone, so that an older, late-arriving insert cannot restore it.
    """

    def __init__(self, warehouse: Warehouse, embedder: Embedder = hashed_words):
        self._warehouse = warehouse
        self._embedder = embedder
        self._entries = KeyedTable(
            warehouse.table(CURRENT_VECTORS_TABLE), "o_orderkey", "change_id"
        )

    def load(self, comments: DataFrame) -> None:
        """Create or replace the store from a snapshot of the comments."""
        entries = build_snapshot_entries(comments).withColumn("is_deleted", lit(False))
        self._entries.table.replace(add_embeddings(entries, self._embedder))

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Merge a change feed into the store, embedding only the latest change per order in each batch."""
        return process_batches(
            changes, self._merge, self._warehouse, CURRENT_VECTORS_TABLE, every
        )

    def read(self) -> DataFrame:
        """Return the current, non-deleted rows, which can be searched like those of the append-only store."""
        active_df = self._entries.read().where(~col("is_deleted"))
        return active_df.select(
            "o_orderkey", "change_id", "order_text", "packed_vector"
        )

    def _merge(self, changes: DataFrame, batch_id: str) -> None:
        is_insert = col("change_action") == INSERT
        entries = changes.where(col("o_orderkey").isNotNull()).select(
            "change_id",
            "o_orderkey",
            when(is_insert, col("o_comment")).alias("order_text"),
            (~is_insert).alias("is_deleted"),
        )
        self._entries.merge(
            add_embeddings(self._entries.newest(entries), self._embedder), batch_id
        )


def start_answering(
    questions: DataFrame,
    warehouse: Warehouse,
    model: LanguageModel = OFFLINE_ANSWER_MODEL,
    embedder: Embedder = hashed_words,
    every: str | None = None,
) -> StreamingQuery:
    """Answer each question from the nearest comments in the store at processing time.

    ``store_rows`` records the store's row count at that time.
    """

    def answer_batch(batch_df: DataFrame, batch_id: str) -> None:
        store = warehouse.table(VECTOR_STORE).read()
        answers = answer_from_nearest(batch_df, store, model=model, embedder=embedder)
        warehouse.table(ANSWERS).append(
            answers.withColumn("store_rows", lit(store.count()).cast("bigint")),
            batch_id,
        )

    return process_batches(questions, answer_batch, warehouse, ANSWERS, every)
