"""Train the unsupervised call anomaly detector and evaluate it against ground-truth labels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    grouping,
    inline,
    lit,
    percentile_approx,
    struct,
)

from opsloom.functions.numeric import flag
from opsloom.models.isolation_forest import (
    ForestSettings,
    IsolationForest,
    compute_score_thresholds,
)
from opsloom.operators.metrics import (
    CLASSES,
    approximate_roc_auc,
    class_measures,
    roc_auc,
)
from opsloom.plans.calls.facts import derive_calendar_columns
from opsloom.plans.calls.splits import PROD, SPLIT_COLUMN, TEST, TRAIN, SplitDates
from opsloom.sources.scratch import materialize

# Ordered model features. Label columns are deliberately excluded.
FEATURES = (
    "handle_time_sec",
    "km_time_sec",
    "after_call_work_sec",
    "hold_time_sec",
    "km_search_count",
    "km_articles_viewed",
    "agent_tenure_months",
    "hour_of_day",
    "day_of_week",
)


def _add_calendar_columns(calls: DataFrame) -> DataFrame:
    return calls.withColumns(derive_calendar_columns(col("call_start_ts")))


def select_features(calls: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``call_id``, the features and any ``extra_cols`` from raw calls or the fact table."""
    return _add_calendar_columns(calls).select("call_id", *FEATURES, *extra_cols)


class CallCounts(NamedTuple):
    """Counts of usable training calls and of calls in any split excluded for a null feature."""

    training: int
    left_out: int


def count_calls(calls: DataFrame, dates: SplitDates = SplitDates()) -> CallCounts:
    """Count usable training calls and calls with null features in a single scan."""
    has_null_feature = greatest(*(col(name).isNull() for name in FEATURES))
    features = select_features(calls, (dates.name() == TRAIN).alias("trains"))
    return CallCounts(
        *features.agg(
            count_if(col("trains") & ~has_null_feature), count_if(has_null_feature)
        ).first()
    )


def fit_detector(
    calls: DataFrame,
    dates: SplitDates = SplitDates(),
    settings: ForestSettings = ForestSettings(),
    training_calls: int | None = None,
) -> IsolationForest:
    """Fit the detector on the training split. Raise ``ValueError`` if no training call has all features.

    Pass the count from :func:`count_calls` as ``training_calls`` to avoid an extra scan.
    """
    return IsolationForest.fit(
        select_features(dates.select(calls, TRAIN)),
        "call_id",
        FEATURES,
        settings,
        training_calls,
    )


def score_production(
    calls: DataFrame, detector: IsolationForest, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Return the date, features, prediction and score of each production call. Supports streaming input."""
    return detector.score(select_features(dates.select(calls, PROD), "call_date"))


def _select_labelled_test_calls(calls: DataFrame, dates: SplitDates) -> DataFrame:
    return dates.select(calls, TEST).filter(col("is_anomaly").isin(*CLASSES))


def evaluate_detector(
    calls: DataFrame, detector: IsolationForest, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Compute per-class counts, precision, recall and F1, plus accuracy and ROC AUC, on the test split."""
    scored = detector.score(
        select_features(
            _select_labelled_test_calls(calls, dates),
            "is_anomaly",
            lit(TEST).alias("split"),
        )
    )
    predictions = materialize(
        scored.select("split", "is_anomaly", "pred_is_anomaly", "anomaly_score"),
        "test-scores",
    )
    auc = (
        roc_auc(predictions, "is_anomaly", "anomaly_score", ["split"])
        .select("roc_auc")
        .scalar()
    )
    return (
        class_measures(predictions, "is_anomaly", "pred_is_anomaly")
        .drop("total")
        .withColumn("roc_auc", auc)
    )


def sweep_contamination(
    calls: DataFrame,
    percentages: Sequence[int] = (1, 5, 10, 15, 20),
    dates: SplitDates = SplitDates(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the score threshold and the flagged training and test counts for each contamination rate.

    A single forest scores the calls once, and all rates are aggregated in one pass over the scores.
    """
    train_features = select_features(
        dates.select(calls, TRAIN), "is_anomaly", lit(True).alias("trains")
    )
    test_features = select_features(
        _select_labelled_test_calls(calls, dates),
        "is_anomaly",
        lit(False).alias("trains"),
    )
    forest = IsolationForest.grow(train_features, "call_id", FEATURES, settings)
    scored = forest.with_isolation_score(train_features.unionByName(test_features))
    scores = materialize(
        scored.select("trains", "is_anomaly", "isolation_score"), "sweep-scores"
    )
    thresholds = compute_score_thresholds(
        scores.filter("trains"), [percentage / 100 for percentage in percentages]
    )
    is_train = col("trains")
    is_test_positive = ~col("trains") & (col("is_anomaly") == 1)

    def build_threshold_metrics(percentage: int, threshold: float) -> Column:
        is_flagged = col("isolation_score") > threshold
        return struct(
            lit(percentage).alias("contamination_pct"),
            lit(threshold).alias("threshold"),
            count_if(is_train).alias("train_rows"),
            count_if(is_train & is_flagged).alias("train_flagged"),
            count_if(~is_train).alias("test_rows"),
            count_if(is_test_positive).alias("test_positives"),
            count_if(~is_train & is_flagged).alias("test_flagged"),
            count_if(is_test_positive & is_flagged).alias("true_positives"),
        )

    return scores.agg(
        array(*map(build_threshold_metrics, percentages, thresholds)).alias("rates")
    ).select(inline("rates"))


def compare_detectors(
    calls: DataFrame, detector: IsolationForest, other: IsolationForest, prefix: str
) -> DataFrame:
    """Score every call with both models, naming the outputs of ``other`` ``<prefix>_score`` and ``<prefix>_pred``."""
    scored = detector.score(select_features(calls))
    comparison = scored.withColumn(
        f"{prefix}_score", other.isolation_score() - other.threshold
    )
    other_prediction = flag(col(f"{prefix}_score") > 0).alias(f"{prefix}_pred")
    return comparison.select(
        "call_id",
        "anomaly_score",
        "pred_is_anomaly",
        f"{prefix}_score",
        other_prediction,
    )


def compute_handle_time_thresholds(
    calls: DataFrame,
    contamination: float = 0.10,
    dates: SplitDates = SplitDates(),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the ``1 - contamination`` quantile of training handle times, per call type and overall.

    The relative rank error is at most ``1 / accuracy``.
    """
    valid_calls = dates.select(calls, TRAIN).filter(col("handle_time_sec").isNotNull())
    thresholds = valid_calls.rollup("call_type").agg(
        (grouping("call_type") == 1).alias("is_total"),
        count("*").alias("n_calls"),
        percentile_approx("handle_time_sec", 1 - contamination, accuracy).alias(
            "threshold"
        ),
    )
    return thresholds.select("is_total", "call_type", "n_calls", "threshold")


def compute_baseline_auc(
    calls: DataFrame,
    score_cols: Sequence[str] = ("handle_time_sec", "km_time_sec", "hold_time_sec"),
    dates: SplitDates = SplitDates(),
) -> DataFrame:
    """Compute the exact ROC AUC of each score column per split, as a single-feature baseline for the detector."""
    wide_scores = calls.select(
        dates.name().alias(SPLIT_COLUMN),
        "is_anomaly",
        *(col(c).cast("double") for c in score_cols),
    )
    long_scores = wide_scores.unpivot(
        [SPLIT_COLUMN, "is_anomaly"], list(score_cols), "score_name", "score"
    )
    return roc_auc(long_scores, "is_anomaly", "score", [SPLIT_COLUMN, "score_name"])


def compute_monthly_auc(
    calls: DataFrame, score_col: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate the monthly ROC AUC of ``score_col`` to within ``tolerance``, for drift monitoring."""
    dated_calls = _add_calendar_columns(calls.filter(col("call_start_ts").isNotNull()))
    return approximate_roc_auc(
        dated_calls, "is_anomaly", score_col, ["year_month"], tolerance
    )
