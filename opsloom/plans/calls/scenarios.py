"""Add reproducible synthetic columns to real calls for labelled test sets and capacity estimates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit, when

from opsloom.functions.draws import DEFAULT_SEED, KeyedRandom
from opsloom.functions.numeric import flag
from opsloom.operators.injection import draw_by_category, inject_outliers
from opsloom.plans.calls.facts import LONG_CALL_REASON, NORMAL_REASON

# Typical distribution of contact channels.
CHANNEL_WEIGHTS = {"PHONE": 0.7, "CHAT": 0.2, "EMAIL": 0.1}

# Minimum and maximum baseline handle time per call type, in seconds.
HANDLE_TIME_BOUNDS = {
    "GENERAL_INQUIRY": (240, 480),
    "BILLING": (300, 720),
    "TECH_SUPPORT": (480, 1200),
    "ACCOUNT_UPDATE": (180, 360),
    "COMPLAINT": (600, 1500),
}


def add_random_channel(
    calls: DataFrame,
    weights: Mapping[str, float] = CHANNEL_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``drawn_channel``, sampled according to ``weights``."""
    return calls.withColumn(
        "drawn_channel", KeyedRandom("call_id", seed=seed).category("channel", weights)
    )


def add_baseline_handle_time(
    calls: DataFrame,
    bounds: Mapping[str, tuple[int, int]] = HANDLE_TIME_BOUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the call type's ``low_sec`` and ``high_sec`` bounds and a ``base_handle_sec`` sampled between them."""
    sampled = draw_by_category(calls, "call_id", "call_type", bounds, seed)
    return sampled.withColumnsRenamed(
        {"low": "low_sec", "high": "high_sec", "drawn": "base_handle_sec"}
    )


def inject_long_calls(
    calls: DataFrame, rate: float = 0.10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return normal calls with labelled outliers (4x handle time plus 10 to 30 minutes) injected at ``rate``."""
    normal_calls = calls.filter(
        (col("is_anomaly") == 0) & col("handle_time_sec").isNotNull()
    )
    injected = inject_outliers(
        normal_calls,
        "call_id",
        "handle_time_sec",
        rate,
        factor=4,
        extra=(600, 1800),
        seed=seed,
    )
    return injected.select(
        *calls.columns,
        col("injected_value").alias("injected_handle_sec"),
        flag(col("is_outlier")).alias("injected_flag"),
        when(col("is_outlier"), LONG_CALL_REASON)
        .otherwise(NORMAL_REASON)
        .alias("injected_reason"),
    )


def estimate_knowledge_usage(calls: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Estimate ``est_searches`` and ``est_articles`` from the time spent in the knowledge system.

    Assume one search per minute and one article per two minutes, rounded up, plus noise of 0-2 and 0-1 respectively.
    """
    km_seconds = col("km_time_sec")
    rng = KeyedRandom("call_id", seed=seed)

    def estimate_count(name: str, seconds_per_item: int, max_noise: int) -> Column:
        count = ceil(km_seconds / seconds_per_item) + rng.integer(name, 0, max_noise)
        return (
            when(km_seconds == 0, 0)
            .when(km_seconds.isNotNull(), greatest(count, lit(1)))
            .alias(name)
        )

    return calls.select(
        "*",
        estimate_count("est_searches", 60, 2),
        estimate_count("est_articles", 120, 1),
    )
