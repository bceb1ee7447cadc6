"""Ready-to-run streaming queries: each runs a stream over a table in ``sf_dir`` and returns its final output.

Stateless streams read the table's files directly. Stateful streams replay the table in ordered slices
and resume from their checkpoint for each slice.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from opsloom.operators.vector_formats import FLOAT_DTYPE
from opsloom.plans.calls.detector import fit_detector
from opsloom.plans.calls.jobs import DETECTOR_MODEL, SCORES_TABLE
from opsloom.plans.comments.retrieval import answer_from_nearest
from opsloom.plans.comments.store import (
    VECTOR_STORE,
    build_store,
    add_arrival_times,
    unpack_store_vectors,
)
from opsloom.plans.warranty import silver
from opsloom.plans.warranty.bronze import SOURCE_FORMATS
from opsloom.plans.warranty.queries import (
    CLAIMS_AS_OF,
    stage_source_files,
    read_claims,
    read_silver,
    read_vehicles,
)
from opsloom.sources.tables import read_table, stream_table
from opsloom.sources.warehouse import Warehouse
from opsloom.streaming.calls import start_call_scoring
from opsloom.streaming.pipelines import run_comment_store, run_fleet_layers
from opsloom.streaming.replay import ReplayStream
from opsloom.streaming.vectorizer import (
    ANSWERS,
    UpsertVectorStore,
    Vectorizer,
    start_answering,
)


def _stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "telemetry_messages")


def _create_warehouse_with_vehicles(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.table(silver.VEHICLES).replace(read_vehicles(spark, sf_dir))
    return warehouse


def bronze_to_gold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run historical and streaming readings through bronze and silver, and return the gold view."""
    source_dir = stage_source_files(spark, sf_dir, SOURCE_FORMATS)
    return run_fleet_layers(
        source_dir,
        _stream_messages(spark, sf_dir),
        Warehouse.temporary(spark),
        CLAIMS_AS_OF,
    )


def call_scoring_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an anomaly detector, then use it to score the stream of production calls."""
    warehouse = Warehouse.temporary(spark)
    fit_detector(read_table(spark, sf_dir, "calls")).save(
        warehouse.output(DETECTOR_MODEL)
    )
    start_call_scoring(
        stream_table(spark, sf_dir, "calls"), warehouse
    ).awaitTermination()
    return (
        warehouse.table(SCORES_TABLE)
        .read()
        .select("call_id", "call_date", "pred_is_anomaly", "anomaly_score")
    )


def vectorizer_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the append-only vector store after the initial load and all inserts from the change feed."""
    warehouse = Warehouse.temporary(spark)
    build_store(read_table(spark, sf_dir, "order_comments"), warehouse)
    Vectorizer(stream_table(spark, sf_dir, "comment_changes"), warehouse).run_now()
    return unpack_store_vectors(warehouse.table(VECTOR_STORE).read())


def vector_store_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current vector for each order after the initial load and all inserts, updates and deletes."""
    store = UpsertVectorStore(Warehouse.temporary(spark))
    store.load(read_table(spark, sf_dir, "order_comments"))
    for changes in ReplayStream(
        read_table(spark, sf_dir, "comment_changes"), "change_id", 2
    ).deliveries():
        store.start(changes).awaitTermination()
    return unpack_store_vectors(store.read())


def live_question_answering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer every user question, interleaved with vectorizer runs that add comments to the store."""
    warehouse = Warehouse.temporary(spark)
    build_store(read_table(spark, sf_dir, "order_comments"), warehouse)
    changes = ReplayStream(read_table(spark, sf_dir, "comment_changes"), "change_id", 2)
    questions = ReplayStream(
        read_table(spark, sf_dir, "user_questions"), "question_id", 2
    )
    vectorizer = Vectorizer(changes.stream, warehouse)
    for _ in zip_longest(changes.deliveries(), questions.deliveries()):
        vectorizer.run_now()
        start_answering(questions.stream, warehouse).awaitTermination()
    return warehouse.table(ANSWERS).read().drop("prompt", "error_message")


def point_in_time_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer each live question using only the comments available at the time it was asked."""
    warehouse = Warehouse.temporary(spark)
    build_store(read_table(spark, sf_dir, "order_comments"), warehouse)
    Vectorizer(stream_table(spark, sf_dir, "comment_changes"), warehouse).run_now()
    history = add_arrival_times(
        warehouse.table(VECTOR_STORE).read(),
        read_table(spark, sf_dir, "comment_changes"),
    )
    return answer_from_nearest(
        read_table(spark, sf_dir, "live_questions"), history
    ).drop("prompt", "error_message")


def comment_store_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream in the later export and return every order in the store, with a generated answer for each new one."""
    warehouse = Warehouse.temporary(spark)
    exports = (
        read_table(spark, sf_dir, name)
        for name in ("order_comments", "order_comments_later")
    )
    answers = run_comment_store(*exports, warehouse).select(
        "o_orderkey", "prompt", "ai_response"
    )
    store_df = (
        warehouse.table(VECTOR_STORE)
        .read()
        .select(
            "o_orderkey",
            col("change_id").isNotNull().alias("is_new"),
            "order_text",
            (octet_length("packed_vector") / FLOAT_DTYPE.itemsize)
            .cast("int")
            .alias("vector_size"),
        )
    )
    return store_df.join(answers, "o_orderkey", "left")
