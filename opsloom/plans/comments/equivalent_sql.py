"""The comment queries with a fixed result, restated plainly in DuckDB SQL; the tests compare the two."""

SENTIMENT = r"""
WITH occurrences AS (
    SELECT o_orderkey, lower(unnest(regexp_extract_all(o_comment, '[\p{L}\p{N}]+'))) AS word FROM order_comments
), means AS (
    SELECT o_orderkey, avg(polarity) AS mean FROM occurrences JOIN lexicon USING (word) GROUP BY o_orderkey
)
SELECT o_orderkey, o_comment, CASE WHEN o_comment IS NOT NULL THEN coalesce(mean, 0) END AS sentiment_score,
       CASE WHEN mean > 0.2 THEN 'Positive' WHEN mean < -0.2 THEN 'Negative' ELSE 'Neutral' END AS sentiment_label
FROM order_comments LEFT JOIN means USING (o_orderkey)
"""

TRANSLATION = r"""
WITH cut AS (
    SELECT o_orderkey, regexp_extract_all(o_comment, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') || [''] AS pieces
    FROM order_comments
    WHERE o_comment IS NOT NULL
), numbered AS (
    SELECT o_orderkey, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut
), translated AS (
    SELECT o_orderkey, string_agg(coalesce(french, piece), '' ORDER BY place) AS french_text,
           (count(*) FILTER (regexp_matches(piece, '[\p{L}\p{N}]')))::INT AS word_count,
           count(french)::INT AS translated_count
    FROM numbered LEFT JOIN lexicon ON word = lower(piece) AND regexp_matches(word, '[\p{L}\p{N}]')
    GROUP BY o_orderkey
)
SELECT o_orderkey, french_text, word_count, translated_count FROM order_comments LEFT JOIN translated USING (o_orderkey)
"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
), measured AS (
    SELECT vec_id, list_distance(vector, (SELECT arg_min(vector, vec_id) FROM usable)) AS distance_score FROM usable
)
SELECT (row_number() OVER (ORDER BY distance_score, vec_id))::INT AS hit_rank, * FROM measured QUALIFY hit_rank <= 3
"""

SNAPSHOT_CHANGES = """
SELECT o_orderkey, 'DELETE' AS change_action,
       o_orderkey IN (SELECT o_orderkey FROM order_comments_later) AS is_update, o_comment
FROM (SELECT * FROM order_comments EXCEPT SELECT * FROM order_comments_later)
UNION ALL
SELECT o_orderkey, 'INSERT', o_orderkey IN (SELECT o_orderkey FROM order_comments), o_comment
FROM (SELECT * FROM order_comments_later EXCEPT SELECT * FROM order_comments)
"""

PENDING_CHANGES = """
SELECT *, change_action = 'INSERT' AND NOT is_update AS will_embed
FROM comment_changes
WHERE changed_at > ALL (
    SELECT scheduled_time FROM task_runs WHERE task_name = 'VECTORIZER_TASK' AND run_state = 'SUCCEEDED'
)
"""

RUN_HISTORY = """
WITH recent AS (
    SELECT * FROM task_runs
    QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY scheduled_time DESC, run_id DESC) <= 10
)
SELECT run_id, task_name, (row_number() OVER listing)::INT AS list_position, * EXCLUDE (run_id, task_name)
FROM recent
WINDOW listing AS (PARTITION BY task_name ORDER BY completed_time DESC NULLS FIRST, run_id DESC)
"""

STALE_ENTRIES = """
SELECT entry.change_id, entry.o_orderkey, entry.o_comment, removal.change_id AS removed_by,
       removal.changed_at AS stale_since, if(removal.is_update, 'updated', 'deleted') AS reason
FROM comment_changes entry JOIN comment_changes removal
  ON removal.o_orderkey = entry.o_orderkey AND removal.o_comment IS NOT DISTINCT FROM entry.o_comment
WHERE entry.change_action = 'INSERT' AND NOT entry.is_update
  AND removal.change_action = 'DELETE' AND removal.change_id > entry.change_id
QUALIFY removal.change_id = min(removal.change_id) OVER (PARTITION BY entry.change_id)
"""
