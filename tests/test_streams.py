"""Tests for streaming queries across micro-batches, restarts and batch replays. All messages are synthetic."""

import json
import time
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from opsloom.models.embedding import hashed_words
from opsloom.models.isolation_forest import ForestSettings
from opsloom.plans.calls import jobs as call_jobs
from opsloom.plans.calls import queries as call_queries
from opsloom.plans.calls.detector import score_production
from opsloom.plans.comments import feed, store
from opsloom.plans.warranty.bronze import FLEET_TABLES
from opsloom.plans.warranty.queries import CLAIMS_AS_OF
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Table
from opsloom.streaming import queries
from opsloom.streaming.calls import start_call_scoring
from opsloom.streaming.replay import ReplayStream
from opsloom.streaming.seen import SeenIdStore
from opsloom.streaming.sinks import process_batches
from opsloom.streaming.vectorizer import (
    ANSWERS,
    RUN_LOG_TABLE,
    UpsertVectorStore,
    Vectorizer,
    start_answering,
)
from tests.odd_tables import (
    CALLS,
    COMMENT_CHANGES,
    ORDER_COMMENTS,
    TELEMETRY_MESSAGES,
    VEHICLES,
    body,
    make_change,
)
from tests.support import assert_same_rows, fetch_sql_rows

# Messages arrive out of order, and both duplicates land in a different batch from their originals.
MESSAGE_BATCHES = [
    TELEMETRY_MESSAGES[2::3],
    TELEMETRY_MESSAGES[0::3],
    TELEMETRY_MESSAGES[1::3],
]


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a streaming query to completion, injecting one crash and restart after each batch write."""
    original_append = Table.append
    crashed_writes = set()

    def append_then_crash(table, df, batch=None):
        original_append(table, df, batch)
        if batch and (table.path, batch) not in crashed_writes:
            crashed_writes.add((table.path, batch))
            raise RuntimeError("simulated crash")

    def run(start_query):
        initial_crash_count = len(crashed_writes)
        while True:
            try:
                start_query().awaitTermination()
                break
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
        assert len(crashed_writes) > initial_crash_count

    monkeypatch.setattr(Table, "append", append_then_crash)
    return run


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def get_run_states(warehouse) -> list[str]:
    run_log = warehouse.table(RUN_LOG_TABLE)
    return (
        [run.run_state for run in sorted(run_log.read().collect())]
        if run_log.exists()
        else []
    )


def assert_vectors_match_texts(df) -> None:
    assert df.where(
        ~col("order_vector").eqNullSafe(hashed_words(col("order_text")))
    ).isEmpty()


def test_replay_delivers_rows_exactly_once_in_order(spark, tmp_path):
    batches = []
    for stream_df in ReplayStream(
        spark.range(100).select((col("id") % 50).alias("n")), "n", 4
    ).deliveries():
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row.n for row in batch_df.collect())
            )
        )
        writer.option("checkpointLocation", str(tmp_path)).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert len(batches) == 4 and sum(batches, []) == sorted([*range(50)] * 2)


def test_batch_deduplication_is_scoped_to_each_stream(deliver, warehouse):
    stream_df = deliver("vehicles", VEHICLES)
    table = warehouse.table("lines")
    for checkpoint in ("first", "first", "second"):
        process_batches(
            stream_df, table.append, warehouse, checkpoint
        ).awaitTermination()
    assert_same_rows(table.read(), VEHICLES * 2)


def test_seen_id_store_writes_one_file_per_day_for_sparse_ids(spark, tmp_path):
    time_expr = "IF(id % 2 = 0, TIMESTAMP_NTZ '2025-11-03 08:00:00', NULL) AS time"
    df = spark.range(-500, 500).selectExpr("id * 1000000007 AS id", time_expr)
    seen_ids = SeenIdStore(str(tmp_path), "id", "time")
    seen_ids.note(df.where("id < 0"), "first")
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert_same_rows(seen_ids.unseen(df, "second"), df.where("id >= 0"))
    assert (
        seen_ids.unseen(df, "first").count() == 1_000
        and seen_ids.unseen(df.limit(0), "second").isEmpty()
    )


def test_call_scoring_stream_appends_to_batch_scores(
    deliver, run_with_crashes, warehouse, table_of
):
    detector = call_jobs.train_detector(
        table_of("calls", CALLS), warehouse, settings=ForestSettings(trees=5)
    )
    call_jobs.score_calls(table_of("calls", CALLS[:8]), detector, warehouse)
    for rows in (CALLS[15:], CALLS[8:15]):
        calls_df = deliver("calls", rows)
        run_with_crashes(lambda: start_call_scoring(calls_df, warehouse))
    assert_same_rows(
        warehouse.table(call_jobs.SCORES_TABLE).read(),
        score_production(table_of("calls", CALLS), detector),
    )


def test_streaming_call_scores_match_batch_scores(spark, sf_dir):
    streamed_df = queries.call_scoring_stream(spark, sf_dir).drop("call_date")
    assert_same_rows(
        streamed_df,
        call_queries.call_scoring_job(spark, sf_dir).select(streamed_df.columns),
    )


def test_vectorizer_logs_runs_and_recovers_without_data_loss(
    deliver, warehouse, table_of
):
    store.build_store(table_of("order_comments", [(1, "old")]), warehouse)
    changes_df = deliver(
        "comment_changes",
        [make_change(1, 1, "new"), make_change(2, 1, "old", "DELETE")],
    )
    with pytest.raises(StreamingQueryException):
        Vectorizer(
            changes_df,
            warehouse,
            lambda text: raise_error("model is down").cast("array<float>"),
        ).run_now()
    vectorizer = Vectorizer(changes_df, warehouse)
    vectorizer.run_now()
    vectorizer.run_now()
    assert_same_rows(
        warehouse.table(store.VECTOR_STORE).read().drop("packed_vector"),
        [(None, 1, "old"), (1, 1, "new")],
    )
    history = sorted(
        feed.get_run_history(warehouse.table(RUN_LOG_TABLE).read()).collect(),
        key=lambda run: run.list_position,
    )
    assert [run.run_state for run in history] == ["SKIPPED", "SUCCEEDED", "FAILED"]
    assert "model is down" in history[2].error_message


def test_scheduled_vectorizer_continues_after_failure_and_logs_skipped_runs(
    deliver, warehouse
):
    pending_errors = [ConnectionError("the model is down")]

    def flaky_embedder(text):
        if pending_errors:
            raise pending_errors.pop()
        return hashed_words(text)

    vectorizer = Vectorizer(
        deliver("comment_changes", [make_change(1, 1, "one")]),
        warehouse,
        flaky_embedder,
    )
    vectorizer.resume(every="100 milliseconds")
    wait_until(lambda: len(get_run_states(warehouse)) >= 3)
    vectorizer.suspend()
    assert get_run_states(warehouse)[:3] == ["FAILED", "SUCCEEDED", "SKIPPED"]
    assert warehouse.table(store.VECTOR_STORE).read().count() == 1


def test_backlog_lists_late_changes_without_consuming_them(
    spark, deliver, warehouse, tmp_path
):
    vectorizer = Vectorizer(
        deliver("comment_changes", [make_change(9, 9, "on time")]), warehouse
    )
    vectorizer.run_now()
    deliver(
        "comment_changes",
        [make_change(1, 1, "late"), make_change(2, 1, "late", "DELETE")],
    )
    delivered_df = read_table(spark, str(tmp_path), "comment_changes")
    for _ in range(2):
        assert_same_rows(
            vectorizer.backlog(delivered_df).select("change_id", "will_embed"),
            [(1, True), (2, False)],
        )
    vectorizer.run_now()
    assert_same_rows(vectorizer.status(delivered_df), [(2, "SUCCEEDED", 0, None, 0, 2)])


def test_changes_remain_pending_while_vectorizer_is_suspended(deliver, warehouse):
    vectorizer = Vectorizer(
        deliver("comment_changes", [make_change(1, 1, "one")]), warehouse
    )
    store_table = warehouse.table(store.VECTOR_STORE)
    vectorizer.resume(every="100 milliseconds")
    wait_until(lambda: get_run_states(warehouse))
    vectorizer.suspend()
    deliver("comment_changes", [make_change(2, 2, "two")])
    assert not vectorizer.is_running and store_table.read().count() == 1
    vectorizer.resume(every="1 hour")
    vectorizer.run_now()
    assert vectorizer.is_running and store_table.read().count() == 2
    vectorizer.suspend()


def test_append_only_store_ignores_updates_and_deletes(spark, any_dir):
    store_df = queries.vectorizer_stream(spark, any_dir)
    expected_sql = """SELECT NULL, * FROM order_comments UNION ALL
        SELECT change_id, o_orderkey, o_comment FROM comment_changes WHERE change_action = 'INSERT' AND NOT is_update"""
    assert_same_rows(
        store_df.drop("order_vector"), fetch_sql_rows(any_dir, expected_sql)
    )
    assert_vectors_match_texts(store_df)


def test_upsert_applies_latest_change_per_order(spark, any_dir):
    store_df = queries.vector_store_upsert_stream(spark, any_dir)
    expected_sql = """
        SELECT o_orderkey, NULL, o_comment FROM order_comments ANTI JOIN comment_changes USING (o_orderkey) UNION ALL
        SELECT o_orderkey, change_id, o_comment FROM comment_changes WHERE o_orderkey NOTNULL
        QUALIFY change_id = max(change_id) OVER (PARTITION BY o_orderkey) AND change_action = 'INSERT'"""
    assert_same_rows(
        store_df.drop("order_vector"), fetch_sql_rows(any_dir, expected_sql)
    )
    assert_vectors_match_texts(store_df)


def test_out_of_order_changes_do_not_overwrite_newer_state(
    deliver, run_with_crashes, warehouse, table_of
):
    vector_store = UpsertVectorStore(warehouse)
    vector_store.load(table_of("order_comments", ORDER_COMMENTS))
    for rows in (COMMENT_CHANGES[7:], COMMENT_CHANGES[:7]):
        changes_df = deliver("comment_changes", rows)
        run_with_crashes(lambda: vector_store.start(changes_df))
    unchanged_rows = [
        (key, None, text) for key, text in ORDER_COMMENTS if key not in (2, 7)
    ]
    upserted_rows = [(2, 9, "happy ok ok ok ok"), (100, 11, "Box late")]
    assert_same_rows(
        vector_store.read().drop("packed_vector"), unchanged_rows + upserted_rows
    )
    assert_vectors_match_texts(store.unpack_store_vectors(vector_store.read()))


def test_applying_change_feed_reproduces_target_export(
    spark, warehouse, sf_dir, tmp_path
):
    old_df, new_df = (
        read_table(spark, sf_dir, name)
        for name in ("order_comments", "order_comments_later")
    )
    vector_store = UpsertVectorStore(warehouse)
    feed_dir = str(tmp_path / "feed")
    vector_store.load(old_df)
    for export_number, (before_df, after_df) in enumerate(
        [(old_df, new_df), (new_df, old_df)]
    ):
        first_count, rerun_count = (
            feed.publish_changes(before_df, after_df, feed_dir, export_number).count()
            for _ in range(2)
        )
        assert first_count == rerun_count
        vector_store.start(
            spark.readStream.schema(SCHEMAS["comment_changes"]).parquet(feed_dir)
        ).awaitTermination()
        assert_same_rows(
            vector_store.read().select("o_orderkey", "order_text"), after_df
        )


def test_publish_changes_assigns_unique_ids_and_completes_partial_write(
    spark, sf_dir, tmp_path
):
    old_df, new_df = (
        read_table(spark, sf_dir, name)
        for name in ("order_comments", "order_comments_later")
    )
    full_feed_df = feed.publish_changes(
        old_df, new_df, f"{tmp_path}/whole", 3, CLAIMS_AS_OF
    )
    assert (
        full_feed_df.select("change_id").distinct().count()
        == full_feed_df.count()
        > 100
    )
    full_feed_df.where("change_id % 3 = 0").write.parquet(f"{tmp_path}/half")
    assert_same_rows(
        feed.publish_changes(old_df, new_df, f"{tmp_path}/half", 3, CLAIMS_AS_OF),
        full_feed_df,
    )


def test_answers_use_comments_ingested_before_question(deliver, warehouse, table_of):
    store.build_store(table_of("order_comments", [(1, "The lamp is fine")]), warehouse)
    start_answering(
        deliver("user_questions", [(1, None, "Which box got wet?")]), warehouse
    ).awaitTermination()
    Vectorizer(
        deliver("comment_changes", [make_change(1, 2, "This box got wet")]), warehouse
    ).run_now()
    later_questions_df = deliver(
        "user_questions", [(2, None, "Which box got wet?"), (3, 1, "?")]
    )
    start_answering(later_questions_df, warehouse).awaitTermination()
    before, after, punctuation_only = sorted(warehouse.table(ANSWERS).read().collect())
    assert (
        before.source_orderkeys,
        after.source_orderkeys,
        punctuation_only.source_orderkeys,
    ) == ([1], [2, 1], None)
    assert (
        "This box got wet" in after.ai_response and punctuation_only.ai_response is None
    )


def test_questions_are_answered_exactly_once_while_store_grows(spark, any_dir):
    rows = sorted(queries.live_question_answering(spark, any_dir).collect())
    assert_same_rows(
        [row[:2] for row in rows],
        fetch_sql_rows(any_dir, "SELECT question_id, question FROM user_questions"),
    )
    assert all(
        bool(row.ai_response) == any(map(str.isalnum, row.question or ""))
        for row in rows
    )
    assert not rows or rows[0].store_rows < rows[-1].store_rows
    assert not spark.streams.active


def test_point_in_time_answers_use_nearest_comment_as_of_question_time(spark, any_dir):
    changed_at_by_id = dict(
        fetch_sql_rows(any_dir, "SELECT change_id, changed_at FROM comment_changes")
    )
    store_pdf = (
        queries.vectorizer_stream(spark, any_dir)
        .dropna(subset="order_vector")
        .toPandas()
    )
    valid_from = np.array(
        [
            changed_at_by_id.get(change_id, datetime.min)
            for change_id in store_pdf.change_id
        ]
    )
    questions = (
        read_table(spark, any_dir, "live_questions")
        .withColumn("vector", hashed_words(col("question")))
        .collect()
    )
    vectors = np.array(store_pdf.order_vector.tolist())
    expected = [
        (
            row.question_id,
            row.vector
            and np.linalg.norm(
                vectors[valid_from <= row.asked_at] - row.vector, axis=1
            ).min(),
        )
        for row in questions
    ]
    assert_same_rows(
        queries.point_in_time_answers(spark, any_dir).select(
            "question_id", "distance_score"
        ),
        expected,
    )
