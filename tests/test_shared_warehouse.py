"""Tests for batch and streaming jobs that share a warehouse. All messages and comments are synthetic."""

from datetime import date

import pytest

from opsloom.models.isolation_forest import ForestSettings
from opsloom.plans.calls import jobs as call_jobs
from opsloom.plans.calls.detector import score_production
from opsloom.plans.comments.store import VECTOR_STORE, build_store
from opsloom.plans.warranty import bronze
from opsloom.sources.tables import read_table
from opsloom.streaming import equivalent_sql, queries
from opsloom.streaming.calls import start_call_scoring
from opsloom.streaming.pipelines import run_comment_store
from opsloom.streaming.vectorizer import Vectorizer
from tests.odd_tables import CALLS, TABLES, VEHICLES, body, make_change
from tests.support import assert_matches_sql, assert_same_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


@pytest.fixture
def raw(table_of):
    return {name: table_of(name, TABLES[name]) for name in bronze.FLEET_TABLES}


def test_rebuilt_store_recovers_streamed_comments_missing_from_export(
    deliver, table_of, warehouse
):
    vectorizer = Vectorizer(
        deliver(
            "comment_changes", [make_change(1, 2, "two"), make_change(2, 3, "three")]
        ),
        warehouse,
    )
    for export_rows, last_change_id in (
        ([(1, "one")], None),
        ([(1, "one")], None),
        ([(1, "one"), (2, "two")], 1),
    ):
        build_store(
            table_of("order_comments", export_rows),
            warehouse,
            last_change_id=last_change_id,
        )
        vectorizer.run_now()
        warehouse.table(VECTOR_STORE).compact()
        vectorizer.run_now()
        assert_same_rows(
            warehouse.table(VECTOR_STORE).read().select("o_orderkey"),
            [(1,), (2,), (3,)],
        )


def test_calls_are_scored_exactly_once_across_batch_and_streaming_runs(
    deliver, table_of, warehouse
):
    detector = call_jobs.train_detector(
        table_of("calls", CALLS), warehouse, settings=SMALL_FOREST_SETTINGS
    )
    expected = score_production(table_of("calls", CALLS), detector).collect()
    for batch_rows, micro_batches in (
        (CALLS[:15], [CALLS[12:], CALLS[20:]]),
        (CALLS[:8], [CALLS[:12]]),
    ):
        call_jobs.score_calls(table_of("calls", batch_rows), detector, warehouse)
        for micro_batch in micro_batches:
            start_call_scoring(
                deliver("calls", micro_batch), warehouse
            ).awaitTermination()
        assert_same_rows(warehouse.table(call_jobs.SCORES_TABLE).read(), expected)


def test_comment_pipeline_stores_new_orders_and_generates_answers(spark, any_dir):
    orders_df = queries.comment_store_end_to_end(spark, any_dir)
    assert_matches_sql(
        orders_df.drop("ai_response"), any_dir, equivalent_sql.EXTENDED_STORE
    )
    assert all(
        row.ai_response if row.prompt else row.ai_response is None
        for row in orders_df.collect()
    )


def test_comment_pipeline_is_idempotent(spark, odd_dir, warehouse):
    export_dfs = [
        read_table(spark, odd_dir, name)
        for name in ("order_comments", "order_comments_later")
    ]
    answers_df = run_comment_store(*export_dfs, warehouse)
    store_df = warehouse.table(VECTOR_STORE).read()
    assert not answers_df.isEmpty()
    assert_same_rows(run_comment_store(*export_dfs, warehouse), answers_df)
    assert_same_rows(warehouse.table(VECTOR_STORE).read(), store_df)
