"""Reporting views and dashboard metrics built on the call fact table and anomaly scores."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping,
    sort_array,
    struct,
    try_divide,
)

from opsloom.operators.ranking import top_per_group
from opsloom.plans.calls.splits import PROD, SplitDates
from opsloom.sources.tables import publish_view

TIME_COLUMNS = (
    "call_start_ts",
    "call_end_ts",
    "call_date",
    "year_month",
    "day_of_week",
    "hour_of_day",
)
CONTEXT_COLUMNS = (
    "agent_id",
    "customer_id",
    "call_type",
    "call_handle_type",
    "channel",
    "agent_tenure_months",
)
DURATION_COLUMNS = (
    "handle_time_sec",
    "km_time_sec",
    "after_call_work_sec",
    "hold_time_sec",
)
OUTCOME_COLUMNS = (
    "km_search_count",
    "km_articles_viewed",
    "is_resolved",
    "is_escalated",
)
SCORE_COLUMNS = ("pred_is_anomaly", "anomaly_score")
LABEL_RENAMES = {
    "is_anomaly": "true_label_is_anomaly",
    "anomaly_reason": "true_anomaly_reason",
}


def build_anomaly_base(
    facts: DataFrame, scores: DataFrame, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Inner join production calls to their scores and rename the ground-truth labels to ``true_...``.

    ``scores`` is any table with ``call_id``, ``pred_is_anomaly`` and ``anomaly_score``.
    """
    scored = dates.select(facts, PROD).join(
        scores.select("call_id", *SCORE_COLUMNS), "call_id"
    )
    return scored.select(
        "call_id",
        *TIME_COLUMNS,
        *CONTEXT_COLUMNS,
        *DURATION_COLUMNS,
        *OUTCOME_COLUMNS,
        *LABEL_RENAMES,
        *SCORE_COLUMNS,
    ).withColumnsRenamed(LABEL_RENAMES)


def is_flagged() -> Column:
    return col("pred_is_anomaly") == 1


def top_calls(base_view: DataFrame, per: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` flagged calls by score for each month and value of ``per``, ranked in ``rn``."""
    context_cols = [
        name for name in ("agent_id", "call_type", "channel") if name != per
    ]
    metric_cols = [
        "handle_time_sec",
        "km_time_sec",
        *SCORE_COLUMNS,
        *LABEL_RENAMES.values(),
    ]
    flagged_calls = base_view.filter(is_flagged()).select(
        "year_month", per, "call_id", "call_date", *context_cols, *metric_cols
    )
    return top_per_group(
        flagged_calls, ["year_month", per], [desc("anomaly_score"), "call_id"], n, "rn"
    )


def build_anomaly_aggregates() -> list[Column]:
    """Return the aggregates shared by all dashboards: call count, flagged count and anomaly rate."""
    return [
        count("*").alias("total_calls"),
        count_if(is_flagged()).alias("pred_anomaly_count"),
        (count_if(is_flagged()) / count("*")).alias("pred_anomaly_rate"),
    ]


def _summarise_by_month(
    base_view: DataFrame, per: str, *extra_aggs: Column
) -> DataFrame:
    true_anomaly_count = count_if(col("true_label_is_anomaly") == 1)
    return base_view.groupBy("year_month", per).agg(
        *build_anomaly_aggregates(),
        avg("anomaly_score").alias("avg_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        true_anomaly_count.alias("true_anomaly_count"),
        (true_anomaly_count / count("*")).alias("true_anomaly_rate"),
        *extra_aggs,
    )


def agent_months(base_view: DataFrame) -> DataFrame:
    """Summarise predicted and labelled anomalies by month and agent, and count predictions that match the label."""
    match_count = count_if(col("pred_is_anomaly") == col("true_label_is_anomaly"))
    return _summarise_by_month(base_view, "agent_id", match_count.alias("match_count"))


def call_type_months(base_view: DataFrame) -> DataFrame:
    """Summarise predicted and labelled anomalies by month and call type."""
    return _summarise_by_month(base_view, "call_type")


BASE_VIEW = "anomaly_base_view"

# Builders for the reports derived from the base view, keyed by SQL view name.
REPORT_BUILDERS = {
    "top_calls_per_agent_month": partial(top_calls, per="agent_id"),
    "top_calls_per_type_month": partial(top_calls, per="call_type"),
    "agent_month_summary": agent_months,
    "calltype_month_summary": call_type_months,
}


def publish_anomaly_views(
    facts: DataFrame,
    scores: DataFrame,
    dates: SplitDates = SplitDates(),
    reports: Iterable[str] = REPORT_BUILDERS,
) -> dict[str, DataFrame]:
    """Publish the base view and the named ``reports`` (default: all ``REPORT_BUILDERS``); return them keyed by name."""
    base_view = publish_view(build_anomaly_base(facts, scores, dates), BASE_VIEW)
    return {BASE_VIEW: base_view} | {
        name: publish_view(REPORT_BUILDERS[name](base_view), name) for name in reports
    }


def build_agent_month_digest(summary: DataFrame, ranked_calls: DataFrame) -> DataFrame:
    """Return each agent-month's key metrics with ``top_call_ids``, a possibly empty array ordered by rank."""
    join_key = struct("year_month", "agent_id").alias("_group")
    call_ids = ranked_calls.groupBy(join_key).agg(
        sort_array(collect_list(struct("rn", "call_id")))["call_id"].alias("ids")
    )
    metric_cols = (
        "total_calls",
        "true_anomaly_count",
        "pred_anomaly_count",
        "avg_anomaly_score",
        "max_anomaly_score",
    )
    return (
        summary.select(join_key, *metric_cols)
        .join(call_ids, "_group", "left")
        .select(
            "_group.*", *metric_cols, coalesce("ids", array()).alias("top_call_ids")
        )
    )


def build_monthly_overview(base_view: DataFrame) -> DataFrame:
    """Aggregate call counts and anomaly rate by month, with a grand total row marked by ``is_total``."""
    monthly_metrics = base_view.rollup("year_month").agg(
        (grouping("year_month") == 1).alias("is_total"), *build_anomaly_aggregates()
    )
    return monthly_metrics.select("is_total", *monthly_metrics.drop("is_total").columns)


def build_agent_heatmap(base_view: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot anomaly rates to one row per agent and one ``rate_yyyy_MM`` column per month; null if there are no calls."""

    def compute_anomaly_rate(month: str) -> Column:
        in_month = col("year_month") == month
        return try_divide(count_if(in_month & is_flagged()), count_if(in_month))

    return base_view.groupBy("agent_id").agg(
        *(
            compute_anomaly_rate(month).alias("rate_" + month.replace("-", "_"))
            for month in months
        )
    )


def summarise_by_type_and_channel(base_view: DataFrame) -> DataFrame:
    """Aggregate call counts and anomaly rate by call type and channel."""
    return base_view.groupBy("call_type", "channel").agg(*build_anomaly_aggregates())
