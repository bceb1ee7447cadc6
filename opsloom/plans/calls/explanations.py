"""Generate natural-language explanations of anomalous calls and of patterns across agents."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
)

from opsloom.functions.calendar import timestamp_ntz_literal
from opsloom.models.language import LanguageModel, make_template_model
from opsloom.operators.ranking import latest_per_key
from opsloom.plans.calls.views import build_anomaly_aggregates, is_flagged
from opsloom.sources.tables import publish_view

CALL_INSTRUCTION = (
    "You are a senior call center performance analyst. Explain briefly why this call is unusual "
    "and give one coaching recommendation. Call metrics:\n"
)
BRIEFING_INSTRUCTION = (
    "You are a senior call center performance analyst. From these monthly figures, say which agents "
    "are most at risk, what patterns you see and which interventions you recommend. Figures:\n"
)
CALL_METRICS = (
    "call_id",
    "agent_id",
    "call_type",
    "handle_time_sec",
    "km_time_sec",
    "anomaly_score",
)
EXPLANATION_COLUMNS = ("explanation_ts", "model_name", "anomaly_explanation")
AGENT_METRICS = (
    "year_month",
    "agent_id",
    "total_calls",
    "pred_anomaly_rate",
    "avg_handle_time_sec",
)


def _explain_offline(prompt: str) -> str:
    call = json.loads(prompt.removeprefix(CALL_INSTRUCTION))
    handle_minutes = call.get("handle_time_sec", 0) / 60
    km_minutes = call.get("km_time_sec", 0) / 60
    advice = (
        "practise finding articles quickly"
        if km_minutes > handle_minutes / 4
        else "escalate stalled calls sooner"
    )
    return (
        f"Call {call['call_id']} took {handle_minutes:.0f} minutes, {km_minutes:.0f} of them in the knowledge system. "
        f"Coaching: {advice}."
    )


def _generate_offline_briefing(prompt: str) -> str:
    groups = json.loads(prompt.removeprefix(BRIEFING_INSTRUCTION))
    at_risk_agents = ", ".join(
        f"{g['agent_id']} ({g['pred_anomaly_rate']:.0%} in {g['year_month']})"
        for g in groups[:3]
    )
    avg_handle_minutes = (
        sum(g.get("avg_handle_time_sec", 0) for g in groups) / len(groups) / 60
    )
    return (
        f"Agents most at risk: {at_risk_agents}. Pattern: calls in these {len(groups)} agent-months average "
        f"{avg_handle_minutes:.0f} minutes. Intervention: go through each agent's top flagged calls with them."
    )


OFFLINE_EXPLANATION_MODEL = make_template_model(_explain_offline)
OFFLINE_BRIEFING_MODEL = make_template_model(_generate_offline_briefing)


def explain_calls(
    base_view: DataFrame,
    run_time: datetime,
    model: LanguageModel = OFFLINE_EXPLANATION_MODEL,
) -> DataFrame:
    """Generate an explanation for each flagged call. Model failures are recorded per row in ``error_message``."""
    flagged_calls = base_view.filter(is_flagged()).select(
        "call_id", to_json(struct(*CALL_METRICS)).alias("metrics_json")
    )
    prompts = flagged_calls.withColumn(
        "prompt", concat(lit(CALL_INSTRUCTION), "metrics_json")
    )
    return model.complete(prompts, "prompt").select(
        "call_id",
        timestamp_ntz_literal(run_time).alias("explanation_ts"),
        lit(model.name).alias("model_name"),
        "metrics_json",
        col("response").alias("anomaly_explanation"),
        "error_message",
    )


def publish_explained_calls(base_view: DataFrame, explanations: DataFrame) -> DataFrame:
    """Left join the base view to the latest explanation per call and publish it as ``explained_calls``."""
    latest = latest_per_key(
        explanations.select("call_id", *EXPLANATION_COLUMNS),
        ["call_id"],
        *EXPLANATION_COLUMNS,
    )
    return publish_view(base_view.join(latest, "call_id", "left"), "explained_calls")


def generate_agent_briefing(
    base_view: DataFrame,
    model: LanguageModel = OFFLINE_BRIEFING_MODEL,
    top_n: int = 20,
    min_calls: int = 10,
) -> DataFrame:
    """Return the ``top_n`` agent-months by anomaly rate, with a single generated ``narrative`` shared by all rows.

    Agent-months with fewer than ``min_calls`` calls are too noisy to rank. If none qualify, the model is not called.
    """
    monthly_metrics = (
        base_view.dropna(subset=["year_month", "agent_id"])
        .groupBy("year_month", "agent_id")
        .agg(
            *build_anomaly_aggregates(),
            avg("handle_time_sec").alias("avg_handle_time_sec"),
        )
        .filter(col("total_calls") >= min_calls)
    )
    sort_key = struct(
        -col("pred_anomaly_rate"),
        -col("total_calls"),
        struct(*AGENT_METRICS).alias("figures"),
    )
    top_agent_months = (
        monthly_metrics.select(sort_key.alias("entry")).orderBy("entry").limit(top_n)
    )
    request = (
        top_agent_months.agg(
            sort_array(collect_list("entry"))["figures"].alias("groups")
        )
        .filter(size("groups") > 0)
        .withColumn("payload_json", to_json("groups"))
        .withColumn("prompt", concat(lit(BRIEFING_INSTRUCTION), "payload_json"))
    )
    narrative = coalesce("response", raise_error(col("error_message"))).alias(
        "narrative"
    )
    ranked = model.complete(request, "prompt").select(
        posexplode("groups"), "payload_json", narrative
    )
    return ranked.select(
        (col("pos") + 1).alias("risk_rank"), "col.*", "payload_json", "narrative"
    )
