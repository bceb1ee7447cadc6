"""Call jobs that write to a warehouse. Each job overwrites its outputs, so it is safe to rerun."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from opsloom.functions.draws import DEFAULT_SEED
from opsloom.models.isolation_forest import ForestSettings, IsolationForest
from opsloom.models.language import LanguageModel
from opsloom.operators.sampling import exceeds_class_cap
from opsloom.operators.shares import compute_class_distribution_by_group
from opsloom.plans.calls.detector import (
    count_calls,
    evaluate_detector,
    fit_detector,
    score_production,
)
from opsloom.plans.calls.explanations import OFFLINE_EXPLANATION_MODEL, explain_calls
from opsloom.plans.calls.facts import LONG_CALL_REASON, NORMAL_REASON, derive_call_facts
from opsloom.plans.calls.splits import SPLIT_COLUMN, SPLITS, SplitDates
from opsloom.plans.calls.views import publish_anomaly_views
from opsloom.sources.warehouse import Table, Warehouse

FACTS_TABLE = "call_facts"
SPLIT_SIZES_TABLE = "call_split_sizes"
DETECTOR_MODEL = "call_detector"
DETECTOR_METRICS_TABLE = "call_detector_measures"
SCORES_TABLE = "scored_calls"
EXPLANATIONS_TABLE = "call_explanations"


def build_facts(
    calls: DataFrame, warehouse: Warehouse, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Create or replace the fact table with all raw and derived columns, partitioned by month."""
    facts = derive_call_facts(calls).withColumn(SPLIT_COLUMN, dates.name())
    metadata = {
        "split_dates": [dates.test_from.isoformat(), dates.production_from.isoformat()]
    }
    return warehouse.table(FACTS_TABLE).replace(
        facts, partition_by=["year_month"], notes=metadata
    )


def cap_labels(
    calls_table: Table,
    report_table: Table,
    max_fraction: float = 0.10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly relabel long calls as normal until they make up at most ``max_fraction`` of the table.

    Only the two label columns change. Write each reason's count and percentage to ``report_table``
    by ``stage`` (before and after), and return the updated calls.
    """
    before = calls_table.read()
    exceeds_cap = exceeds_class_cap(
        before,
        ["call_id"],
        col("anomaly_reason") == LONG_CALL_REASON,
        max_fraction,
        seed,
    )
    after = calls_table.update(
        {"is_anomaly": lit(0), "anomaly_reason": lit(NORMAL_REASON)}, where=exceeds_cap
    )
    snapshots = before.withColumn("stage", lit("before")).unionByName(
        after.withColumn("stage", lit("after"))
    )
    report_table.replace(
        compute_class_distribution_by_group(snapshots, "stage", "anomaly_reason")
    )
    return after


def split_calls(
    calls_table: Table, warehouse: Warehouse, dates: SplitDates = SplitDates()
) -> dict[str, DataFrame]:
    """Set ``dataset_split`` on the calls table, overwrite the ``calls_<split>`` tables and return them keyed by split.

    Also write the row count of each non-empty split to ``call_split_sizes``.
    """
    calls_table.add_column(SPLIT_COLUMN, "string")
    updated_calls = calls_table.update(
        {SPLIT_COLUMN: dates.name()}, partition_by=[SPLIT_COLUMN]
    )
    warehouse.table(SPLIT_SIZES_TABLE).replace(
        updated_calls.groupBy(SPLIT_COLUMN).agg(count("*").alias("rows_count"))
    )
    return {
        split: warehouse.table(f"calls_{split.lower()}").replace(
            updated_calls.filter(col(SPLIT_COLUMN) == split)
        )
        for split in SPLITS
    }


def train_detector(
    calls: DataFrame,
    warehouse: Warehouse,
    dates: SplitDates = SplitDates(),
    settings: ForestSettings = ForestSettings(),
) -> IsolationForest:
    """Fit the detector on the training split and save it with its threshold, overwriting any existing model.

    The model metadata includes ``calls_left_out``, the number of calls with a null feature.
    """
    counts = count_calls(calls, dates)
    detector = fit_detector(calls, dates, settings, counts.training)
    detector.save(warehouse.output(DETECTOR_MODEL), {"calls_left_out": counts.left_out})
    return detector


def score_calls(
    calls: DataFrame,
    detector: IsolationForest,
    warehouse: Warehouse,
    dates: SplitDates = SplitDates(),
) -> DataFrame:
    """Overwrite the scores table with production scores, sorted by date within partitions for data skipping."""
    return warehouse.table(SCORES_TABLE).replace(
        score_production(calls, detector, dates).sortWithinPartitions("call_date")
    )


def store_explanations(
    base_view: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    model: LanguageModel = OFFLINE_EXPLANATION_MODEL,
) -> DataFrame:
    """Generate and store explanations for flagged calls, so reading the result does not call the model again."""
    return warehouse.table(EXPLANATIONS_TABLE).replace(
        explain_calls(base_view, run_time or datetime.now(), model)
    )


def detect_call_anomalies(
    calls: DataFrame,
    warehouse: Warehouse,
    dates: SplitDates = SplitDates(),
    settings: ForestSettings = ForestSettings(),
) -> dict[str, DataFrame]:
    """Build the fact table, train and evaluate the detector, score production calls and publish the five views."""
    facts = build_facts(calls, warehouse, dates)
    detector = train_detector(facts, warehouse, dates, settings)
    warehouse.table(DETECTOR_METRICS_TABLE).replace(
        evaluate_detector(facts, detector, dates)
    )
    return publish_anomaly_views(
        facts, score_calls(facts, detector, warehouse, dates), dates
    )


def publish_stored_call_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the five views over the current facts and scores, using the split dates saved with the fact table."""
    facts_table = warehouse.table(FACTS_TABLE)
    dates = SplitDates(*map(date.fromisoformat, facts_table.details()["split_dates"]))
    return publish_anomaly_views(
        facts_table.read(), warehouse.table(SCORES_TABLE).read(), dates
    )
