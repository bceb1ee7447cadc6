"""Ready-to-run comment and vector queries over the tables in ``sf_dir``, using offline models.

Queries that persist data write to a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from opsloom.functions.vectors import is_valid_vector
from opsloom.models.language import make_stub_model
from opsloom.models.lexical import (
    GlossaryTranslator,
    LexiconClassifier,
    LexiconSentiment,
)
from opsloom.models.summary import ExtractiveSummarizer
from opsloom.operators.neighbours import find_exact_neighbours, build_knn_graph
from opsloom.plans.comments import enrichment, feed, retrieval, store
from opsloom.sources.scratch import create_scratch_folder
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Warehouse

SEARCH_TEXT = "Customer is angry about broken packaging"
STORED_DIMENSIONS = 64


def _read_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_comments")


def _build_temp_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store.build_store(_read_comments(spark, sf_dir), Warehouse.temporary(spark))


def _read_valid_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    valid_df = read_table(spark, sf_dir, "embeddings").filter(
        is_valid_vector(col("embedding"), STORED_DIMENSIONS)
    )
    return valid_df.select(
        col("vec_id").alias("item_id"), col("embedding").alias("vector")
    )


def comment_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment with its sentiment score and label."""
    return enrichment.score_sentiment(
        _read_comments(spark, sf_dir),
        LexiconSentiment(read_table(spark, sf_dir, "lexicon")),
    )


def comment_prompt_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each comment's sentiment by prompting a language model for a one-word label."""
    model = LexiconClassifier(
        read_table(spark, sf_dir, "lexicon"), enrichment.SENTIMENT_INSTRUCTION
    )
    return enrichment.classify_by_prompt(_read_comments(spark, sf_dir), model).drop(
        "o_comment", "error_message"
    )


def comment_translation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Translate each comment into French and count the words covered by the lexicon."""
    translator = GlossaryTranslator(read_table(spark, sf_dir, "lexicon"))
    translated = enrichment.translate(_read_comments(spark, sf_dir), translator)
    return translated.select(
        "o_orderkey", "french_text", "word_count", "translated_count"
    )


def comment_summary_translation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a two-sentence extractive summary of each long comment, in English and French."""
    translator = GlossaryTranslator(read_table(spark, sf_dir, "lexicon"))
    summarised = enrichment.summarise_and_translate(
        _read_comments(spark, sf_dir), ExtractiveSummarizer("o_orderkey"), translator
    )
    return summarised.drop("translated_count")


def batch_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use each comment as a prompt, then store and return the model's response or error."""
    table = Warehouse.temporary(spark).table("comment_replies")
    completions = enrichment.store_completions(
        _read_comments(spark, sf_dir), "o_comment", make_stub_model(), table
    )
    return completions.select("o_orderkey", "status", "response", "error_message")


def vector_store_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the vector store and return its rows."""
    return store.unpack_store_vectors(_build_temp_store(spark, sf_dir)).drop(
        "change_id"
    )


def comment_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three stored comments nearest to the sample packaging complaint."""
    return retrieval.search_text(SEARCH_TEXT, _build_temp_store(spark, sf_dir))


def question_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three nearest stored comments for each user question."""
    return retrieval.search_questions(
        read_table(spark, sf_dir, "user_questions"), _build_temp_store(spark, sf_dir)
    )


def apology_drafts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draft an apology email for each user complaint, grounded in the nearest stored comment."""
    complaints = read_table(spark, sf_dir, "user_questions")
    return retrieval.draft_apologies(complaints, _build_temp_store(spark, sf_dir)).drop(
        "error_message"
    )


def single_apology_draft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draft an apology email for the sample packaging complaint, grounded in the nearest stored comment."""
    complaint = retrieval.create_question_df(spark, SEARCH_TEXT)
    return retrieval.draft_apologies(complaint, _build_temp_store(spark, sf_dir)).drop(
        "question_id", "error_message"
    )


def order_question_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer questions that reference an order, using its snapshot and newly inserted comments as context."""
    insert_entries = store.build_insert_entries(
        read_table(spark, sf_dir, "comment_changes")
    )
    entries = store.build_snapshot_entries(_read_comments(spark, sf_dir)).unionByName(
        insert_entries
    )
    return retrieval.answer_order_questions(
        read_table(spark, sf_dir, "user_questions"), entries
    ).drop("error_message")


def similar_past_comments_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each newly inserted comment to its approximate nearest neighbour among past comments."""
    new_entries = store.build_insert_entries(
        read_table(spark, sf_dir, "comment_changes")
    )
    index = retrieval.index_comments(
        store.build_snapshot_entries(_read_comments(spark, sf_dir))
    )
    return retrieval.match_past_comments(new_entries, index)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three nearest neighbours of the valid embedding with the lowest ID, including itself."""
    items = _read_valid_embeddings(spark, sf_dir)
    hits = find_exact_neighbours(
        items.agg(min_by("vector", "item_id")).scalar(), items, 3
    )
    return hits.select(
        "hit_rank",
        col("item_id").alias("vec_id"),
        col("distance").alias("distance_score"),
    )


def nearest_vectors_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours for each valid embedding."""
    return build_knn_graph(_read_valid_embeddings(spark, sf_dir), 3).select(
        col("query_id").alias("vec_id"),
        "hit_rank",
        col("item_id").alias("neighbor_id"),
        col("distance").alias("distance_score"),
    )


def comment_snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the changes between the two comment snapshots to a scratch feed directory and return them."""
    new_snapshot = read_table(spark, sf_dir, "order_comments_later")
    changes = feed.publish_changes(
        _read_comments(spark, sf_dir),
        new_snapshot,
        create_scratch_folder(spark, "feed"),
        export_number=1,
    )
    return changes.select("o_orderkey", "change_action", "is_update", "o_comment")


def pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes that the vectorizer has not yet consumed."""
    return feed.get_pending_changes(
        read_table(spark, sf_dir, "comment_changes"),
        read_table(spark, sf_dir, "task_runs"),
    )


def task_run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest ten runs of each embedding task."""
    return feed.get_run_history(read_table(spark, sf_dir, "task_runs"))


def stale_store_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return entries in the append-only store whose comment has since been updated or deleted."""
    return feed.find_stale_entries(read_table(spark, sf_dir, "comment_changes"))
