"""Tests for the vector store and similarity search against bag-of-words reference distances."""

from collections import Counter

import numpy as np
import pytest
import regex

from opsloom.models.embedding import DIMENSIONS, make_client_embedder
from opsloom.operators.neighbours import CellIndex
from opsloom.plans.comments import feed, queries, retrieval, store
from opsloom.sources.tables import read_table
from tests.odd_tables import parse_ts, make_change
from tests.support import assert_same_rows, fetch_sql_rows

WORD = regex.compile(r"[\p{L}\p{N}]+")


def fetch_nonempty_texts(data_dir: str, sql: str) -> dict:
    """Return a mapping of key to text, excluding texts with no word tokens."""
    return {
        key: text
        for key, text in sorted(fetch_sql_rows(data_dir, sql))
        if WORD.search(text or "")
    }


def bag_of_words_distances(query_texts: dict, documents: dict) -> dict:
    """Return L2 distances between normalized word-count vectors, keyed by query and then by document."""
    word_counts = [
        Counter(word.lower() for word in WORD.findall(text))
        for text in (*query_texts.values(), *documents.values())
    ]
    vocabulary = sorted(set().union(*word_counts))
    flat_counts = [counts[word] for counts in word_counts for word in vocabulary]
    matrix = np.array(flat_counts, float).reshape(len(word_counts), len(vocabulary))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    distances = np.sqrt(
        np.maximum(0, 2 - 2 * matrix[: len(query_texts)] @ matrix[len(query_texts) :].T)
    )
    return {key: dict(zip(documents, row)) for key, row in zip(query_texts, distances)}


def assert_mostly_true(outcomes: list[bool]) -> None:
    assert sum(outcomes) >= 0.85 * len(outcomes)


@pytest.fixture
def comments(any_dir):
    return fetch_nonempty_texts(
        any_dir, "SELECT o_orderkey, o_comment FROM order_comments"
    )


@pytest.fixture
def questions(any_dir):
    return fetch_nonempty_texts(
        any_dir, "SELECT question_id, question FROM user_questions"
    )


def test_stored_vectors_have_unit_norm_and_preserve_bag_of_words_distances(
    spark, any_dir, comments
):
    rows = queries.vector_store_build(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        fetch_sql_rows(any_dir, "SELECT * FROM order_comments"),
    )
    vectors = {
        row.o_orderkey: np.array(row.order_vector)
        for row in rows
        if row.order_vector is not None
    }
    assert vectors.keys() == comments.keys()
    assert all(
        len(vector) == DIMENSIONS and abs(np.linalg.norm(vector) - 1) < 1e-6
        for vector in vectors.values()
    )
    sample = dict(list(comments.items())[:150])
    ref_distances = bag_of_words_distances(sample, sample)
    assert_mostly_true(
        [
            abs(np.linalg.norm(vectors[a] - vectors[b]) - ref_distances[a][b]) <= 0.15
            for a in sample
            for b in sample
        ]
    )


def test_embedding_depends_only_on_word_tokens(table_of, warehouse):
    expected_vector = (
        store.build_store(table_of("order_comments", [(1, "Été, wet box")]), warehouse)
        .first()
        .packed_vector
    )
    comments_df = table_of(
        "order_comments", [(1, "other words"), (2, None), (3, " box WET... ÉTÉ!")]
    )
    assert (
        store.build_store(comments_df, warehouse)
        .filter("o_orderkey = 3")
        .first()
        .packed_vector
        == expected_vector
    )


def test_store_and_search_use_custom_embedder_and_skip_texts_without_tokens(
    table_of, warehouse
):
    def embed_by_length(texts):
        return [[len(text), 1 / len(text.strip("?"))] for text in texts]

    embedder = make_client_embedder(
        lambda: embed_by_length, dimensions=2, texts_per_request=2
    )
    texts = [None, "??", "aaaa", "a", "bbbb", "aa", "aaaaaaaaa"]
    store_df = store.build_store(
        table_of("order_comments", list(enumerate(texts))), warehouse, embedder
    )
    hits_df = retrieval.search_text("cccc", store_df, embedder=embedder)
    assert_same_rows(
        hits_df,
        [
            (1, 2, "aaaa", 0.0),
            (2, 4, "bbbb", 0.0),
            (3, 5, "aa", float(np.hypot(2, 0.25))),
        ],
    )
    assert retrieval.search_text("?", store_df, embedder=embedder).isEmpty()
    with pytest.raises(Exception, match="finite vectors of 768"):
        store.build_store(
            table_of("order_comments", [(1, "a")]),
            warehouse,
            make_client_embedder(lambda: embed_by_length),
        )


def test_single_text_search_returns_nearest_comments(spark, any_dir, comments):
    [ref_distances] = bag_of_words_distances(
        {0: queries.SEARCH_TEXT}, comments
    ).values()
    hits = sorted(queries.comment_search(spark, any_dir).collect())
    assert [hit.hit_rank for hit in hits] == [1, 2, 3][: len(comments)]
    for hit, expected_distance in zip(hits, sorted(ref_distances.values())):
        assert hit.order_text == comments[hit.o_orderkey]
        assert (
            abs(ref_distances[hit.o_orderkey] - hit.distance_score) <= 0.3
            and abs(ref_distances[hit.o_orderkey] - expected_distance) <= 0.3
        )


def test_question_search_returns_nearest_comments_per_question(
    spark, any_dir, comments, questions
):
    ref_distances = bag_of_words_distances(questions, comments)
    hits = sorted(queries.question_search(spark, any_dir).collect())
    assert [hit[:2] for hit in hits] == [
        (question_id, rank) for question_id in questions for rank in (1, 2, 3)
    ]
    assert hits == sorted(
        hits, key=lambda hit: (hit.question_id, hit.distance_score, hit.o_orderkey)
    )
    assert len({(questions[hit.question_id], *hit[1:]) for hit in hits}) == 3 * len(
        set(questions.values())
    )
    assert_mostly_true(
        [
            abs(ref_distances[question_id][order_key] - distance) <= 0.15
            and abs(
                ref_distances[question_id][order_key]
                - sorted(ref_distances[question_id].values())[rank - 1]
            )
            <= 0.1
            for question_id, rank, order_key, _, distance in hits
        ]
    )


def test_apology_drafts_are_grounded_in_nearest_comment(
    spark, any_dir, comments, questions
):
    ref_distances = bag_of_words_distances(questions, comments)
    drafts = queries.apology_drafts(spark, any_dir).collect()
    assert_same_rows([draft[:2] for draft in drafts], questions.items())
    for draft in drafts:
        assert draft.order_text == comments[draft.o_orderkey] and draft.draft_email
        assert draft.prompt.endswith(
            f"customer. \n\n Context: {draft.order_text}\n\n User Query: {draft.question}"
        )
    assert_mostly_true(
        [
            ref_distances[row.question_id][row.o_orderkey]
            <= min(ref_distances[row.question_id].values()) + 0.1
            for row in drafts
        ]
    )


def test_question_answers_use_every_stored_comment_for_order(spark, any_dir):
    expected_sql = """
        SELECT question_id, change_id, o_orderkey, 'Context: ' || o_comment || chr(10) || 'Question: ' || question
        FROM user_questions JOIN (
            SELECT * FROM order_comments
            UNION ALL BY NAME SELECT * FROM comment_changes WHERE change_action = 'INSERT' AND NOT is_update
        ) USING (o_orderkey)"""
    answers = queries.order_question_answers(spark, any_dir).collect()
    assert_same_rows(
        [answer[:4] for answer in answers], fetch_sql_rows(any_dir, expected_sql)
    )
    assert all(
        answer.ai_response if answer.prompt else answer.ai_response is None
        for answer in answers
    )


def test_incoming_comments_match_similar_historical_comments(spark, any_dir, comments):
    incoming = fetch_nonempty_texts(
        any_dir,
        "SELECT change_id, o_comment FROM comment_changes WHERE change_action = 'INSERT' AND NOT is_update",
    )
    ref_distances = bag_of_words_distances(incoming, comments)
    matches = queries.similar_past_comments_approx(spark, any_dir).collect()
    assert sorted(match.change_id for match in matches) == list(incoming)
    assert all(match.match_text == comments[match.match_orderkey] for match in matches)
    assert all(
        match.distance_score == 0
        for match in matches
        if incoming[match.change_id] in comments.values()
    )
    assert_mostly_true(
        [
            abs(ref_distances[change_id][order_key] - distance) <= 0.15
            and ref_distances[change_id][order_key]
            <= min(ref_distances[change_id].values()) + 0.15
            for change_id, order_key, _, distance in matches
        ]
    )


def test_saved_index_finds_matches_without_reembedding_stored_comments(
    spark, sf_dir, warehouse
):
    store_df = store.build_store(read_table(spark, sf_dir, "order_comments"), warehouse)
    retrieval.index_comments(store_df, embedder=None).save(warehouse.output("index"))
    incoming_df = store.build_insert_entries(
        read_table(spark, sf_dir, "comment_changes")
    )
    matches_df = retrieval.match_past_comments(
        incoming_df, CellIndex.load(warehouse.output("index"))
    )
    assert_same_rows(matches_df, queries.similar_past_comments_approx(spark, sf_dir))


def test_single_apology_draft_uses_top_hit(spark, sf_dir):
    [draft] = queries.single_apology_draft(spark, sf_dir).collect()
    top_hit = min(queries.comment_search(spark, sf_dir).collect())
    assert (draft.question, draft.o_orderkey) == (
        queries.SEARCH_TEXT,
        top_hit.o_orderkey,
    )
    assert top_hit.order_text.strip() in draft.draft_email


def test_entry_becomes_stale_at_first_subsequent_matching_delete(table_of):
    changes = [
        make_change(1, 1, "wet", "DELETE"),
        make_change(2, 1, "wet"),
        make_change(3, 2, "wet"),
        make_change(4, 1, "wet", "DELETE", True),
        make_change(5, 1, "dry", "INSERT", True),
        make_change(6, 1, "wet", "DELETE"),
        make_change(7, 3, None),
        make_change(8, 2, "other text", "DELETE"),
        make_change(9, 3, None, "DELETE"),
    ]
    stale_df = feed.find_stale_entries(table_of("comment_changes", changes)).select(
        "change_id", "removed_by", "reason"
    )
    assert_same_rows(stale_df, [(2, 4, "updated"), (7, 9, "deleted")])


def test_changes_after_last_successful_task_run_are_pending(table_of):
    runs = [
        (run_id, None, task, state, None, parse_ts(f"2025-11-29 00:0{minute}"), None)
        for run_id, (task, state, minute) in enumerate(
            [
                ("VECTORIZER_TASK", "SUCCEEDED", 2),
                ("VECTORIZER_TASK", "FAILED", 5),
                ("OTHER_TASK", "SUCCEEDED", 9),
            ]
        )
    ]
    changes = [
        make_change(1, 1, "a"),
        make_change(2, 2, "b"),
        make_change(3, 3, "c"),
        make_change(4, 3, "d", "INSERT", True),
    ]
    pending_df = feed.get_pending_changes(
        table_of("comment_changes", changes), table_of("task_runs", runs)
    )
    assert_same_rows(
        pending_df.select("change_id", "will_embed"), [(3, True), (4, False)]
    )
