"""The call queries with a fixed result, restated plainly in DuckDB SQL; the tests compare the two."""

SPLIT_NAME = """
CASE WHEN call_start_ts < '2024-09-01' THEN 'TRAIN' WHEN call_start_ts < '2024-11-01' THEN 'TEST' ELSE 'PROD' END
"""

CALL_FACTS = """
SELECT call_id, call_start_ts,
       call_start_ts + to_seconds(round(handle_time_sec + after_call_work_sec)::BIGINT) AS call_end_ts,
       call_start_ts::DATE AS call_date,
       strftime(call_start_ts, '%Y-%m') AS year_month,
       dayofweek(call_start_ts)::INT AS day_of_week,
       hour(call_start_ts)::INT AS hour_of_day,
       if(call_handle_type = 'ABANDONED' OR anomaly_reason = 'ExtremeLongHandleTime', 0, 1) AS is_resolved,
       if(call_handle_type = 'ESCALATED' OR anomaly_reason = 'ExtremeLongHandleTime', 1, 0) AS is_escalated
FROM calls
"""

CALL_SPLITS = f"SELECT call_id, call_start_ts::DATE AS call_date, {SPLIT_NAME} AS dataset_split FROM calls"

REASON_SHARES = """
SELECT anomaly_reason, count(*) AS rows_count,
       ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2)::DOUBLE / 100 AS pct
FROM calls
GROUP BY anomaly_reason
"""

REASON_SHARES_PER_SPLIT = f"""
WITH counted AS (SELECT {SPLIT_NAME} AS dataset_split, anomaly_reason, count(*) AS rows_count FROM calls GROUP BY ALL)
SELECT *, (sum(rows_count) OVER (PARTITION BY dataset_split))::BIGINT AS split_rows,
       ((20000 * rows_count // split_rows + 1) // 2)::DOUBLE / 100 AS pct_in_split
FROM counted
ORDER BY dataset_split, anomaly_reason NULLS LAST
"""

ROC_AUC_PER_SPLIT = f"""
WITH scores AS (
    SELECT {SPLIT_NAME} AS dataset_split, is_anomaly,
           unnest(['handle_time_sec', 'km_time_sec', 'hold_time_sec']) AS score_name,
           unnest([handle_time_sec, km_time_sec, hold_time_sec]) AS score
    FROM calls
    WHERE is_anomaly IN (0, 1)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dataset_split, score_name ORDER BY score)
              + (count(*) OVER (PARTITION BY dataset_split, score_name, score) - 1) / 2 AS mid_rank
    FROM scores
    WHERE score IS NOT NULL
)
SELECT dataset_split, score_name,
       count(*) FILTER (is_anomaly = 1) AS positives,
       count(*) FILTER (is_anomaly = 0) AS negatives,
       (sum(mid_rank * is_anomaly) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY dataset_split, score_name
"""

TENURE_ADJUSTED_TIMES = """
SELECT call_id,
       CASE WHEN agent_tenure_months <= 0 THEN 1.5 WHEN agent_tenure_months >= 60 THEN 0.9
            ELSE (150 - agent_tenure_months) / 100 END AS efficiency_factor,
       handle_time_sec * efficiency_factor AS tuned_handle_sec,
       km_time_sec * efficiency_factor AS tuned_km_sec
FROM calls
"""
