"""Test invariants of call jobs whose output is random or not fully specified."""

import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from opsloom.models.isolation_forest import ForestSettings
from opsloom.models.language import ClientModel
from opsloom.plans.calls import explanations, jobs, queries, views
from opsloom.plans.calls.facts import LONG_CALL_REASON, derive_call_facts
from opsloom.plans.calls.scenarios import CHANNEL_WEIGHTS, HANDLE_TIME_BOUNDS
from opsloom.plans.calls.splits import SPLITS, SplitDates
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Warehouse
from tests.odd_tables import CALLS, make_call
from tests.support import assert_same_rows, get_physical_plan, fetch_sql_rows

ECHO_MODEL = ClientModel("echo", lambda: list)


@pytest.fixture
def base(spark, table_of):
    """Build a base view where agent 1 has one unflagged and 12 flagged November calls, the lowest four tied on score."""
    scores = [
        (3, 1, 9.0),
        (7, 0, -1.0),
        (8, 1, 0.5),
        (10, 0, 0.0),
        *((20 + n, 1, float(max(n, 3))) for n in range(12)),
    ]
    scores_df = spark.createDataFrame(
        scores, "call_id bigint, pred_is_anomaly int, anomaly_score double"
    )
    return views.build_anomaly_base(
        derive_call_facts(table_of("calls", CALLS)), scores_df
    )


def test_base_view_contains_only_scored_production_calls(base):
    assert sorted(row.call_id for row in base.collect()) == [7, 8, 10, *range(20, 32)]


def test_date_filter_is_pushed_down_to_scan(spark, sf_dir, warehouse):
    calls = read_table(spark, sf_dir, "calls")
    scores_df = spark.createDataFrame(
        [], "call_id bigint, pred_is_anomaly int, anomaly_score double"
    )
    assert "PushedFilters: [Or(IsNull(call_start_ts)" in get_physical_plan(
        views.build_anomaly_base(derive_call_facts(calls), scores_df)
    )
    facts_df = jobs.build_facts(calls, warehouse)
    assert "PartitionFilters: [(isnull(year_month" in get_physical_plan(
        views.build_anomaly_base(facts_df, scores_df)
    )


def test_split_dates_select_same_calls_from_raw_and_fact_tables(
    spark, sf_dir, warehouse
):
    calls = read_table(spark, sf_dir, "calls")
    split_dates = SplitDates(date(2024, 3, 15), date(2024, 7, 1))
    facts_df = jobs.build_facts(calls, warehouse)
    for split in SPLITS:
        expected = calls.filter(split_dates.name() == split).select("call_id")
        assert_same_rows(
            split_dates.select(facts_df, split).select("call_id"), expected
        )


def test_reason_shares_are_sorted_by_split_and_reason_nulls_last(spark, any_dir):
    keys = [row[:2] for row in queries.split_reason_shares(spark, any_dir).collect()]
    assert keys == sorted(keys, key=lambda key: (key[0], key[1] is None, key[1]))


def test_saved_detector_reports_excluded_call_count(table_of, warehouse):
    rows = [
        make_call(1, "2024-01-01"),
        make_call(2, "2024-02-01", 60.0),
        make_call(3, "2024-03-01", None),
        make_call(4, None),
    ]
    jobs.train_detector(
        table_of("calls", rows), warehouse, settings=ForestSettings(trees=2)
    )
    assert warehouse.output(jobs.DETECTOR_MODEL).details()["calls_left_out"] == 2


def test_top_calls_break_ties_by_id_and_keep_null_groups(base):
    digest = views.build_agent_month_digest(
        views.agent_months(base), views.top_calls(base, "agent_id")
    )
    assert_same_rows(
        digest.select(
            "year_month",
            "agent_id",
            "total_calls",
            "pred_anomaly_count",
            "top_call_ids",
        ),
        [
            ("2024-11", 1, 13, 12, [31, 30, 29, 28, 27, 26, 25, 24, 20, 21]),
            (None, None, 1, 1, [8]),
            ("2025-01", 2, 1, 0, []),
        ],
    )


def test_dashboard_metrics(base):
    assert_same_rows(
        views.build_monthly_overview(base),
        [
            (False, "2024-11", 13, 12, 12 / 13),
            (False, None, 1, 1, 1.0),
            (False, "2025-01", 1, 0, 0.0),
            (True, None, 15, 13, 13 / 15),
        ],
    )
    assert_same_rows(
        views.build_agent_heatmap(base, ["2024-11", "2025-01"]),
        [(1, 12 / 13, None), (2, None, 0.0), (None, None, None)],
    )
    assert_same_rows(
        views.agent_months(base).select("agent_id", "match_count"),
        [(1, 13), (2, 1), (None, 0)],
    )
    assert views.summarise_by_type_and_channel(base).count() == 3


def test_explains_only_flagged_calls_and_publishes_latest_explanation(base, warehouse):
    first_run = jobs.store_explanations(
        base, warehouse, datetime(2025, 1, 1), ECHO_MODEL
    )
    for row in first_run.collect():
        assert row.anomaly_explanation.startswith(
            "You are a senior call center performance analyst"
        )
        assert row.anomaly_explanation.endswith(row.metrics_json)
    second_run = jobs.store_explanations(
        base.filter("call_id = 8"), warehouse, datetime(2025, 1, 2)
    )
    published = explanations.publish_explained_calls(
        base, first_run.union(second_run)
    ).collect()
    assert Counter(row.model_name for row in published) == {
        "echo": 12,
        "offline": 1,
        None: 2,
    }


def test_agent_briefing_uses_single_model_request(spark, base):
    request_count = spark.sparkContext.accumulator(0)

    def counting_client(prompts):
        request_count.add(len(prompts))
        return prompts

    rows = explanations.generate_agent_briefing(
        base, ClientModel("echo", lambda: counting_client), min_calls=1
    ).collect()
    assert [(row.risk_rank, row.agent_id) for row in rows] == [(1, 1), (2, 2)]
    assert request_count.value == 1 and rows[0].narrative.endswith(rows[1].payload_json)


def test_label_cap_resets_only_excess_labels(spark, any_dir):
    original_by_id = {
        row[0]: row[1:]
        for row in fetch_sql_rows(
            any_dir,
            "SELECT call_id, handle_time_sec, is_anomaly, anomaly_reason FROM calls",
        )
    }
    rows = queries.call_label_cap_job(spark, any_dir).collect()
    assert sorted(row.call_id for row in rows) == sorted(original_by_id)
    for row in rows:
        handle_time, *labels = original_by_id[row.call_id]
        assert (row.handle_time_sec, row.was_candidate) == (
            handle_time,
            labels[1] == LONG_CALL_REASON,
        )
        assert [row.is_anomaly, row.anomaly_reason] in (
            [labels, [0, "Normal"]] if row.was_candidate else [labels]
        )
    retained_count = sum(row.anomaly_reason == LONG_CALL_REASON for row in rows)
    assert retained_count == min(
        sum(row.was_candidate for row in rows), len(rows) // 10
    )


def test_label_cap_is_idempotent_and_reports_before_and_after_counts(
    table_of, warehouse
):
    calls = warehouse.table("calls")
    report = warehouse.table("report")
    calls.replace(table_of("calls", CALLS))
    first_run = jobs.cap_labels(calls, report)
    long_calls = report.read().filter(col("anomaly_reason") == LONG_CALL_REASON)
    assert_same_rows(
        long_calls.select("stage", "rows_count", "pct"),
        [("before", 14, 60.87), ("after", 2, 8.7)],
    )
    assert_same_rows(jobs.cap_labels(calls, report), first_run)


def test_splits_are_independently_readable_after_rerun(spark, table_of, warehouse):
    calls = warehouse.table("calls")
    calls.replace(table_of("calls", CALLS))
    first_run = jobs.split_calls(calls, warehouse)
    second_run = jobs.split_calls(calls, warehouse)
    for split, df in first_run.items():
        assert_same_rows(second_run[split], df)
    new_session_table = Warehouse(spark.newSession(), warehouse.root).table(
        "calls_test"
    )
    for df in (
        new_session_table.read(),
        spark.read.parquet(new_session_table.current()),
    ):
        assert_same_rows(df, [(*row, "TEST") for row in CALLS[3:6]])
    assert_same_rows(
        warehouse.table(jobs.SPLIT_SIZES_TABLE).read(),
        [("TRAIN", 3), ("TEST", 3), ("PROD", 17)],
    )


def test_approximate_thresholds_are_close_to_exact_percentile(spark, any_dir):
    groups = fetch_sql_rows(
        any_dir,
        """SELECT grouping(call_type) = 1, call_type, list(handle_time_sec ORDER BY handle_time_sec) FROM calls
           WHERE call_start_ts < '2024-09-01' AND handle_time_sec IS NOT NULL
           GROUP BY ROLLUP (call_type) HAVING count(*) > 0""",
    )
    actual = {
        row[:2]: row
        for row in queries.anomaly_threshold_approx(spark, any_dir).collect()
    }
    assert len(actual) == len(groups)
    for *key, values in groups:
        row, n = actual[tuple(key)], len(values)
        assert row.n_calls == n
        assert (
            values[max(1, math.floor(0.899 * n)) - 1]
            <= row.threshold
            <= values[min(n - 1, math.ceil(0.901 * n))]
        )


def test_monthly_auc_is_within_tolerance(spark, any_dir):
    expected = fetch_sql_rows(
        any_dir,
        """WITH scored AS (SELECT *, strftime(call_start_ts, '%Y-%m') AS month, handle_time_sec AS score FROM calls)
           SELECT month, avg((sign(p.score - n.score) + 1) / 2) FROM scored p JOIN scored n USING (month)
           WHERE p.is_anomaly = 1 AND n.is_anomaly = 0 GROUP BY month""",
    )
    actual = {
        row.year_month: row.roc_auc
        for row in queries.roc_auc_approx(spark, any_dir).dropna().collect()
    }
    assert actual == pytest.approx(dict(expected), abs=0.002)


def test_sample_returns_ten_percent_of_calls_unmodified(spark, any_dir):
    calls = set(
        fetch_sql_rows(
            any_dir, "SELECT call_id, call_start_ts, agent_id, call_type FROM calls"
        )
    )
    rows = sorted(queries.random_call_sample(spark, any_dir).collect())
    assert [row.rn for row in rows] == list(range(1, len(calls) // 10 + 1))
    assert len({row[1:] for row in rows} & calls) == len(rows)


def test_channel_distribution_matches_weights(spark, sf_dir):
    counts = Counter(
        row.drawn_channel
        for row in queries.weighted_category_assignment(spark, sf_dir).collect()
    )
    expected = {
        channel: weight * counts.total() for channel, weight in CHANNEL_WEIGHTS.items()
    }
    assert counts == pytest.approx(expected, abs=2 * math.sqrt(counts.total()))


def test_baseline_handle_times_span_call_type_bounds(spark, sf_dir):
    rows = queries.draw_by_call_type(spark, sf_dir).collect()
    assert all(
        row[2:] == (None, None, None)
        for row in rows
        if row.call_type not in HANDLE_TIME_BOUNDS
    )
    for call_type, (low, high) in HANDLE_TIME_BOUNDS.items():
        samples = [
            row.base_handle_sec for row in rows if row[1:4] == (call_type, low, high)
        ]
        assert low <= min(samples) <= low + 5 and high - 5 <= max(samples) <= high
        assert abs(
            sum(value < (low + high) / 2 for value in samples) - len(samples) / 2
        ) < 2 * math.sqrt(len(samples))


def test_injects_outliers_into_ten_percent_of_normal_calls(spark, sf_dir):
    rows = queries.inject_handle_time_outliers(spark, sf_dir).collect()
    normal_calls = fetch_sql_rows(
        sf_dir,
        "SELECT call_id, handle_time_sec FROM calls WHERE is_anomaly = 0 AND handle_time_sec NOTNULL",
    )
    assert_same_rows([row[:2] for row in rows], normal_calls)
    offsets = [
        round(row.injected_handle_sec - 4 * row.handle_time_sec, 6)
        for row in rows
        if row[3:] == (1, LONG_CALL_REASON)
    ]
    assert len(offsets) + sum(
        row[2:] == (row.handle_time_sec, 0, "Normal") for row in rows
    ) == len(rows)
    assert abs(len(offsets) - len(rows) / 10) < math.sqrt(len(rows)) and set(
        offsets
    ) <= set(range(600, 1801))


def test_usage_estimates_have_independent_noise(spark, sf_dir, odd_dir):
    rows = (
        queries.knowledge_usage_estimates(spark, sf_dir)
        .filter("km_time_sec > 0")
        .collect()
    )
    noise_counts = Counter(
        (searches - math.ceil(t / 60), articles - math.ceil(t / 120))
        for _, t, searches, articles in rows
    )
    assert noise_counts == pytest.approx(
        {(a, b): len(rows) / 6 for a in range(3) for b in range(2)},
        abs=2 * math.sqrt(len(rows)),
    )
    edge_cases_df = queries.knowledge_usage_estimates(spark, odd_dir).filter(
        "call_id IN (2, 9, 10)"
    )
    assert_same_rows(
        edge_cases_df, [(2, 0.0, 0, 0), (9, None, None, None), (10, -500.0, 1, 1)]
    )
