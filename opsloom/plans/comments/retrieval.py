"""Vector search and retrieval-augmented generation (RAG) over stored comments.

Use the same embedder that built the store. Texts without words are excluded from both search queries and results.
"""

import textwrap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_list,
    concat,
    lit,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from opsloom.functions.text import has_words
from opsloom.models.embedding import Embedder, hashed_words
from opsloom.models.language import LanguageModel, make_template_model
from opsloom.operators.joins import lookup_join, many_to_many_join
from opsloom.operators.neighbours import CellIndex, nearest_neighbours
from opsloom.operators.ranking import top_per_group
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.operators.vector_formats import pack_vector
from opsloom.plans.comments.store import add_embeddings
from opsloom.sources.scratch import materialize

# Prompt templates as (context prefix, question prefix) pairs.
APOLOGY_PROMPT = (
    "You are a customer service agent. Based on the following order log, write a polite apology email "
    "to the customer. \n\n Context: ",
    "\n\n User Query: ",
)
ANSWER_PROMPT = ("Context: ", "\nQuestion: ")


def _build_prompt(template: tuple[str, str], context: Column | str) -> Column:
    return concat(lit(template[0]), context, lit(template[1]), "question")


def _extract_context(template: tuple[str, str], prompt: str) -> str:
    return prompt.removeprefix(template[0]).rpartition(template[1])[0].strip()


def _draft_apology_offline(prompt: str) -> str:
    quoted_context = textwrap.indent(_extract_context(APOLOGY_PROMPT, prompt), "> ")
    return f"Dear customer,\n\nWe are sorry for the trouble. Our records say:\n\n{quoted_context}\n\nWe will put this right."


def _answer_offline(prompt: str) -> str:
    return f"The stored comments say: {_extract_context(ANSWER_PROMPT, prompt) or 'nothing.'}"


OFFLINE_APOLOGY_MODEL = make_template_model(_draft_apology_offline)
OFFLINE_ANSWER_MODEL = make_template_model(_answer_offline)


def search_questions(
    questions: DataFrame,
    store: DataFrame,
    k: int = 3,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Return the exact ``k`` nearest stored comments for each ``question``, breaking ties by lowest order key.

    If the store has timestamps from :func:`.store.add_arrival_times`, search it as of each question's ``asked_at``.
    """
    is_point_in_time = "stored_since" in store.columns
    as_of_cols, since_cols = (
        ([col("asked_at").alias("as_of")], [col("stored_since").alias("since")])
        if is_point_in_time
        else ([], [])
    )
    valid_questions = questions.filter(has_words(col("question")))
    queries = valid_questions.select(
        col("question_id").alias("query_id"),
        embedder(col("question")).alias("vector"),
        *as_of_cols,
    )
    items = store.filter(col("packed_vector").isNotNull()).select(
        col("o_orderkey").alias("item_id"),
        "order_text",
        col("packed_vector").alias("vector"),
        *since_cols,
    )
    return nearest_neighbours(queries, items, k).select(
        col("query_id").alias("question_id"),
        "hit_rank",
        col("item_id").alias("o_orderkey"),
        "order_text",
        col("distance").alias("distance_score"),
    )


def create_question_df(spark: SparkSession, text: str) -> DataFrame:
    """Create a single-row questions DataFrame from ``text``."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("question_id"), lit(text).alias("question")
    )


def search_text(
    text: str, store: DataFrame, k: int = 3, embedder: Embedder = hashed_words
) -> DataFrame:
    """Return the exact ``k`` nearest stored comments for ``text``."""
    return search_questions(
        create_question_df(store.sparkSession, text), store, k, embedder
    ).drop("question_id")


def draft_apologies(
    complaints: DataFrame,
    store: DataFrame,
    model: LanguageModel = OFFLINE_APOLOGY_MODEL,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Generate a ``draft_email`` for each ``question``, using the nearest stored comment as context."""
    top_hits = search_questions(complaints, store, 1, embedder).select(
        "question_id", "o_orderkey", "order_text"
    )
    with_context = complaints.select("question_id", "question").join(
        top_hits, "question_id"
    )
    completions = model.complete(
        with_context.withColumn("prompt", _build_prompt(APOLOGY_PROMPT, "order_text")),
        "prompt",
    )
    return completions.withColumnRenamed("response", "draft_email")


def answer_from_nearest(
    questions: DataFrame,
    store: DataFrame,
    k: int = 3,
    model: LanguageModel = OFFLINE_ANSWER_MODEL,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Generate an ``ai_response`` for each question from its ``k`` nearest comments, listing their orders as sources.

    Questions with no search hits are retained with null results.
    """
    hit = struct("hit_rank", "o_orderkey", "order_text", "distance_score")
    grouped_hits = search_questions(questions, store, k, embedder).groupBy(
        "question_id"
    )
    hits = grouped_hits.agg(sort_array(collect_list(hit)).alias("hits"))
    prompts = (
        questions.select("question_id", "question")
        .join(hits, "question_id", "left")
        .select(
            "question_id",
            "question",
            col("hits.o_orderkey").alias("source_orderkeys"),
            array_min("hits.distance_score").alias("distance_score"),
            _build_prompt(ANSWER_PROMPT, array_join("hits.order_text", "\n")).alias(
                "prompt"
            ),
        )
    )
    return model.complete(prompts, "prompt").withColumnRenamed(
        "response", "ai_response"
    )


def answer_order_questions(
    questions: DataFrame, store: DataFrame, model: LanguageModel = OFFLINE_ANSWER_MODEL
) -> DataFrame:
    """Join questions to stored comments on the order key and generate an ``ai_response`` for each pair."""
    entries = store.select("change_id", "o_orderkey", "order_text")
    matched = many_to_many_join(
        entries,
        questions.select("question_id", "o_orderkey", "question"),
        ["o_orderkey"],
    )
    prompt = _build_prompt(ANSWER_PROMPT, "order_text").alias("prompt")
    prompts = matched.select("question_id", "change_id", "o_orderkey", prompt)
    return model.complete(prompts, "prompt").withColumnRenamed(
        "response", "ai_response"
    )


def diagnose_new_orders(
    store: DataFrame, model: LanguageModel = OFFLINE_ANSWER_MODEL
) -> DataFrame:
    """Generate an ``ai_response`` describing the order's issue for each comment ingested from the change feed."""
    question = concat(
        lit("What is the issue with order "), col("o_orderkey").cast("string"), lit("?")
    )
    feed_entries = store.filter(col("change_id").isNotNull()).withColumn(
        "question", question
    )
    prompts = feed_entries.select(
        "change_id",
        "o_orderkey",
        _build_prompt(ANSWER_PROMPT, "order_text").alias("prompt"),
    )
    return model.complete(prompts, "prompt").withColumnRenamed(
        "response", "ai_response"
    )


def index_comments(
    entries: DataFrame, embedder: Embedder = hashed_words, num_probes: int = 4
) -> CellIndex:
    """Build a vector index of store entries, deduplicating by text and keeping the lowest order key.

    Existing ``packed_vector`` values are reused; without that column, the texts are embedded. Save the index to reuse it.
    """
    text = col("order_text")
    valid_entries = entries.filter(has_words(text) & col("o_orderkey").isNotNull())
    deduplicated = materialize(
        top_per_group(valid_entries, ["order_text"], ["o_orderkey"], 1, "_copy"),
        "past-texts",
    )
    embedded = (
        deduplicated
        if "packed_vector" in entries.columns
        else add_embeddings(deduplicated, embedder)
    )
    items = embedded.withColumns(
        {"item_id": xxhash64(text), "vector": col("packed_vector")}
    )
    return CellIndex.build(
        items.select("item_id", "o_orderkey", text, "vector"), num_probes
    )


def match_past_comments(
    new_entries: DataFrame, index: CellIndex, embedder: Embedder = hashed_words
) -> DataFrame:
    """Find each new entry's approximate nearest neighbour in an index built by :func:`index_comments`.

    Both inputs may be large. Only the new texts are embedded, and they are deduplicated before the search.
    """
    text = col("order_text")
    text_hash = sha2("order_text", 256).alias("query_id")
    valid_entries = new_entries.filter(has_words(text))
    matches = index.search(
        repartition_for_parallelism(valid_entries.select(text).distinct()).select(
            text_hash, pack_vector(embedder(text)).alias("vector")
        ),
        1,
    )
    return lookup_join(
        valid_entries.select("change_id", text_hash), matches, ["query_id"], "inner"
    ).select(
        "change_id",
        col("o_orderkey").alias("match_orderkey"),
        text.alias("match_text"),
        col("distance").alias("distance_score"),
    )
