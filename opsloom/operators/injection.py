"""Inject known synthetic effects into data to validate detectors and dashboards.

All random values are derived from hashes of the row key, so these are narrow transformations that are
deterministic across runs.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

from opsloom.functions.calendar import add_days
from opsloom.functions.draws import DEFAULT_SEED, KeyedRandom


def generate_seeded_rows(
    spark: SparkSession,
    row_count: int,
    build_columns: Callable[[KeyedRandom], Mapping[str, Column]],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``row_count`` rows with a zero-based ``id`` and the seeded columns returned by ``build_columns``."""
    return spark.range(row_count).withColumns(
        dict(build_columns(KeyedRandom("id", seed=seed)))
    )


def draw_by_category(
    df: DataFrame,
    key: str,
    category_col: str,
    bounds: Mapping[str, tuple[int, int]],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the category's ``low`` and ``high`` bounds and a random integer ``drawn`` between them; null if unmapped."""
    map_args = (
        column
        for name, limits in bounds.items()
        for column in (lit(name), lit(list(limits)))
    )
    limits = try_element_at(create_map(*map_args), category_col)
    random_value = KeyedRandom(key, seed=seed).integer(
        "baseline", col("low"), col("high")
    )
    return df.withColumns({"low": limits[0], "high": limits[1]}).withColumn(
        "drawn", random_value.cast("int")
    )


def inject_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    rate: float,
    factor: float,
    extra: tuple[int, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Make each row an outlier with probability ``rate``, adding ``is_outlier`` and ``injected_value``.

    Outlier values are multiplied by ``factor`` and offset by a random integer from the range ``extra``.
    """
    rng = KeyedRandom(key, seed=seed)
    is_outlier = rng.chance("outlier", rate)
    outlier_value = col(value_col) * factor + rng.integer("outlier size", *extra)
    return df.withColumns(
        {
            "is_outlier": is_outlier,
            "injected_value": when(is_outlier, outlier_value).otherwise(col(value_col)),
        }
    )


def inject_drift(
    df: DataFrame,
    entity_key: str,
    in_cohort: Column,
    exposure: Column,
    slopes: Mapping[str, float],
    rate: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply drift proportional to ``exposure`` to all rows of a random fraction of the cohort's entities.

    Adds ``is_drifted`` and a ``drifted_<measure>`` column for each measure in ``slopes``.
    """
    is_drifted = coalesce(in_cohort, lit(False)) & KeyedRandom(
        entity_key, seed=seed
    ).chance("drift", rate)
    drifted_columns = {
        f"drifted_{name}": when(is_drifted, col(name) + slope * exposure).otherwise(
            col(name)
        )
        for name, slope in slopes.items()
    }
    return df.withColumns({"is_drifted": is_drifted, **drifted_columns})


def sample_followups(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    rate: float,
    lag_days: tuple[int, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample events with probability ``rate``, adding a ``followup_id`` and a later ``followup_ts``."""
    rng = KeyedRandom(*keys, seed=seed)
    followup_ts = add_days(col(timestamp_col), rng.integer("follow-up lag", *lag_days))
    sampled_df = events_df.filter(rng.chance("follow-up", rate))
    return sampled_df.withColumns(
        {"followup_id": rng.uuid("follow-up id"), "followup_ts": followup_ts}
    )
