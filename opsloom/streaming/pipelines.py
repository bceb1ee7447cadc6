"""End-to-end pipelines whose batch and streaming stages share one warehouse. Reruns are idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame

from opsloom.models.embedding import Embedder, hashed_words
from opsloom.models.language import LanguageModel
from opsloom.plans.comments.feed import publish_changes
from opsloom.plans.comments.retrieval import OFFLINE_ANSWER_MODEL, diagnose_new_orders
from opsloom.plans.comments.store import VECTOR_STORE, build_store
from opsloom.plans.warranty.bronze import land_files
from opsloom.plans.warranty.gold import publish_stored_vehicle_360
from opsloom.plans.warranty.silver import store_silver
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.warehouse import Warehouse
from opsloom.streaming.telemetry import BRONZE, start_ingest, start_silver
from opsloom.streaming.vectorizer import Vectorizer

COMMENT_FEED = "comment_feed"
NEW_ORDER_ANSWERS_TABLE = "new_order_answers"


def run_fleet_layers(
    folder: str,
    messages: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    """Process the source files in ``folder`` and the ``messages`` stream through bronze and silver to the gold view.

    Each layer reads only from the previous one. Gold is a view, so late-arriving vehicles and claims also
    join to readings from earlier runs.
    """
    bronze_tables = land_files(folder, warehouse)
    start_ingest(messages, warehouse).awaitTermination()
    store_silver(bronze_tables, warehouse, run_time)
    bronze_stream = warehouse.spark.readStream.schema(messages.schema).parquet(
        warehouse.path(BRONZE)
    )
    start_silver(bronze_stream, warehouse, name="silver_from_bronze").awaitTermination()
    return publish_stored_vehicle_360(warehouse)


def run_comment_store(
    comments: DataFrame,
    later_comments: DataFrame,
    warehouse: Warehouse,
    model: LanguageModel = OFFLINE_ANSWER_MODEL,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Build the vector store from one export, stream in new orders from a later one, and write an answer for each.

    The later export's changes are published to the ``comment_feed`` folder as export 1; publish subsequent exports
    there with :func:`~opsloom.plans.comments.feed.publish_changes`. Returns the answers.
    """
    feed_path = warehouse.path(COMMENT_FEED)
    build_store(comments, warehouse, embedder)
    publish_changes(comments, later_comments, feed_path, export_number=1)
    changes = warehouse.spark.readStream.schema(SCHEMAS["comment_changes"]).parquet(
        feed_path
    )
    Vectorizer(changes, warehouse, embedder, name="EXPORT_VECTORIZER_TASK").run_now()
    answers = diagnose_new_orders(warehouse.table(VECTOR_STORE).read(), model)
    return warehouse.table(NEW_ORDER_ANSWERS_TABLE).replace(answers)
