"""Ready-to-run queries over the ``calls`` table in the ``sf_dir`` directory.

Queries that write output use a temporary warehouse; use :mod:`.jobs` to write to a persistent one.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from opsloom.models.isolation_forest import IsolationForest
from opsloom.operators.sampling import random_sample
from opsloom.operators.shares import (
    compute_class_distribution,
    compute_class_distribution_by_group,
)
from opsloom.plans.calls import detector, explanations, facts, jobs, scenarios, views
from opsloom.plans.calls.splits import SplitDates
from opsloom.sources.tables import read_table
from opsloom.sources.warehouse import Table, Warehouse


def _read_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "calls")


def _create_writable_copy(calls: DataFrame, warehouse: Warehouse) -> Table:
    """Copy the read-only input to a warehouse table that jobs can update."""
    table = warehouse.table("calls")
    table.replace(calls)
    return table


def call_facts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact table and return each call's derived columns from it."""
    call_facts = jobs.build_facts(
        _read_calls(spark, sf_dir), Warehouse.temporary(spark)
    )
    return call_facts.select(
        "call_id", *views.TIME_COLUMNS, "is_resolved", "is_escalated"
    )


def call_label_cap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cap the long-call label at 10% of all calls; ``was_candidate`` marks the calls that originally had it."""
    warehouse = Warehouse.temporary(spark)
    calls = _read_calls(spark, sf_dir).withColumn(
        "was_candidate", col("anomaly_reason").eqNullSafe(facts.LONG_CALL_REASON)
    )
    capped = jobs.cap_labels(
        _create_writable_copy(calls, warehouse), warehouse.table("label_shares")
    )
    return capped.select(
        "call_id", "handle_time_sec", "was_candidate", "is_anomaly", "anomaly_reason"
    )


def call_split_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write separate training, test and production tables, and return every call with its split."""
    warehouse = Warehouse.temporary(spark)
    splits = jobs.split_calls(
        _create_writable_copy(_read_calls(spark, sf_dir), warehouse), warehouse
    )
    all_calls = reduce(DataFrame.unionByName, splits.values())
    return all_calls.select(
        "call_id", col("call_start_ts").cast("date").alias("call_date"), "dataset_split"
    )


def call_scoring_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the detector, and return the stored scores of the production calls."""
    calls = _read_calls(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    return jobs.score_calls(
        calls, jobs.train_detector(calls, warehouse), warehouse
    ).drop("call_date")


def call_detector_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the detector and evaluate it against the ground-truth labels of the test split."""
    calls = _read_calls(spark, sf_dir)
    return detector.evaluate_detector(calls, detector.fit_detector(calls))


def call_anomalies_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full anomaly detection pipeline and return each agent-month's metrics and top calls."""
    published_views = jobs.detect_call_anomalies(
        _read_calls(spark, sf_dir), Warehouse.temporary(spark)
    )
    return views.build_agent_month_digest(
        published_views["agent_month_summary"],
        published_views["top_calls_per_agent_month"],
    )


def explained_call_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flagged production calls with their anomaly scores and generated explanations."""
    calls = _read_calls(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    base_view = views.build_anomaly_base(
        facts.derive_call_facts(calls),
        jobs.score_calls(calls, detector.fit_detector(calls), warehouse),
    )
    explained = explanations.publish_explained_calls(
        base_view, jobs.store_explanations(base_view, warehouse)
    )
    return explained.filter(views.is_flagged()).select(
        *explanations.CALL_METRICS, "model_name", "anomaly_explanation"
    )


def isolation_forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the detector, and return its stored trees with one row per node."""
    return detector.fit_detector(_read_calls(spark, sf_dir)).save(
        Warehouse.temporary(spark).output(jobs.DETECTOR_MODEL)
    )


def detector_save_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every call with both the fitted detector and a saved and reloaded copy."""
    calls = _read_calls(spark, sf_dir)
    model_output = Warehouse.temporary(spark).output(jobs.DETECTOR_MODEL)
    model = detector.fit_detector(calls)
    model.save(model_output)
    return detector.compare_detectors(
        calls, model, IsolationForest.load(model_output), "reloaded"
    )


def contamination_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute thresholds and flagged call counts for contamination rates from 1% to 20%."""
    return detector.sweep_contamination(_read_calls(spark, sf_dir))


def anomaly_threshold_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate 90th percentile of handle time in the training split."""
    return detector.compute_handle_time_thresholds(_read_calls(spark, sf_dir))


def roc_auc_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per split for each of three duration features."""
    return detector.compute_baseline_auc(_read_calls(spark, sf_dir))


def roc_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate monthly ROC AUC of handle time."""
    return detector.compute_monthly_auc(_read_calls(spark, sf_dir), "handle_time_sec")


def anomaly_reason_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of calls for each anomaly reason."""
    return compute_class_distribution(_read_calls(spark, sf_dir), "anomaly_reason")


def split_reason_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each anomaly reason's count and percentage per split, sorted by split and reason."""
    calls = _read_calls(spark, sf_dir).withColumn("dataset_split", SplitDates().name())
    distribution = compute_class_distribution_by_group(
        calls, "dataset_split", "anomaly_reason"
    )
    renamed = distribution.withColumnsRenamed(
        {"group_rows": "split_rows", "pct": "pct_in_split"}
    )
    return renamed.orderBy("dataset_split", asc_nulls_last("anomaly_reason"))


def random_call_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact 10% sample of the calls, numbered in random order."""
    calls = _read_calls(spark, sf_dir).select(
        "call_id", "call_start_ts", "agent_id", "call_type"
    )
    return random_sample(calls, ["call_id"], 0.1)


def weighted_category_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each call's actual channel and one sampled using the default channel weights."""
    return scenarios.add_random_channel(
        _read_calls(spark, sf_dir).select("call_id", "channel")
    )


def draw_by_call_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a baseline handle time for each call from the range for its call type."""
    return scenarios.add_baseline_handle_time(
        _read_calls(spark, sf_dir).select("call_id", "call_type")
    )


def inject_handle_time_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a labelled test set for the detector by injecting handle time outliers into 10% of normal calls."""
    injected = scenarios.inject_long_calls(_read_calls(spark, sf_dir))
    return injected.select(
        "call_id",
        "handle_time_sec",
        "injected_handle_sec",
        "injected_flag",
        "injected_reason",
    )


def tenure_adjusted_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return handle and knowledge-system times adjusted for agent tenure."""
    adjusted = facts.adjust_for_tenure(_read_calls(spark, sf_dir))
    return adjusted.select(
        "call_id", "efficiency_factor", "tuned_handle_sec", "tuned_km_sec"
    )


def knowledge_usage_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate search and article counts per call from the time spent in the knowledge system."""
    return scenarios.estimate_knowledge_usage(
        _read_calls(spark, sf_dir).select("call_id", "km_time_sec")
    )
