"""Daily forecasting for multiple time series, using a linear trend plus day-of-week effects.

The fitted model is a DataFrame with one row per series. Each series has at most one point per calendar
day, so window partitions stay small regardless of the number of source rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    max_by,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from opsloom.functions.calendar import day_of_week
from opsloom.functions.numeric import ratio_or_zero

DAYS_PER_WEEK = 7

# The half-width of a 95% interval, in standard deviations.
INTERVAL_Z_SCORE = 1.96


def aggregate_daily_totals(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value_col`` by series and calendar date, preserving column names. Missing dates are not filled."""
    return df.groupBy(*keys, col(date_col).cast("date").alias(date_col)).agg(
        F.sum(value_col).alias(value_col)
    )


def fit_forecast(
    series_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    half_life_days: float | None = None,
) -> DataFrame:
    """Fit one model per series of daily totals, ignoring points with a null date or value.

    The trend is a least-squares line, with zero slope for a single point. Each weekday effect is the mean
    detrended value for that weekday, and ``spread`` is the sample standard deviation of the residuals.
    If ``half_life_days`` is set, weights decay exponentially with age so that the model adapts to
    changes in level or seasonality.
    """
    series_window = Window.partitionBy(*keys)
    weekday_window = Window.partitionBy(*keys, "weekday")
    x = col("x")
    y = col("y")
    weight = col("weight")

    def weighted_mean(expression: Column, window: WindowSpec = series_window) -> Column:
        return ratio_or_zero(
            F.sum(weight * expression).over(window), F.sum(weight).over(window)
        )

    # Express dates and values relative to the last point so that a constant series is fitted exactly.
    points_df = (
        series_df.filter(col(date_col).isNotNull() & col(value_col).isNotNull())
        .withColumns(
            {
                "last_date": F.max(date_col).over(series_window),
                "last_value": max_by(value_col, date_col).over(series_window),
            }
        )
        .withColumns(
            {
                "x": datediff(date_col, "last_date"),
                "y": col(value_col) - col("last_value"),
            }
        )
        .withColumn("weekday", day_of_week(col(date_col)))
        .withColumn(
            "weight", F.pow(2.0, x / half_life_days) if half_life_days else lit(1.0)
        )
        .withColumns({"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)})
    )
    dx, dy = x - col("mean_x"), y - col("mean_y")
    detrended = dy - col("slope") * dx
    fitted_df = points_df.withColumn(
        "slope", ratio_or_zero(weighted_mean(dx * dy), weighted_mean(dx * dx))
    )
    fitted_df = fitted_df.withColumn("effect", weighted_mean(detrended, weekday_window))

    effects = [
        zeroifnull(F.max(when(col("weekday") == d, col("effect"))))
        for d in range(DAYS_PER_WEEK)
    ]
    degrees_of_freedom = F.sum(weight) - F.sum(weight * weight) / F.sum(weight)
    residual_sum_of_squares = F.sum(weight * F.pow(detrended - col("effect"), 2))
    return fitted_df.groupBy(*keys, "last_date").agg(
        F.max(col("last_value") + col("mean_y") - col("slope") * col("mean_x")).alias(
            "level"
        ),
        F.max("slope").alias("slope"),
        array(*effects).alias("weekday_effects"),
        sqrt(try_divide(residual_sum_of_squares, degrees_of_freedom)).alias("spread"),
        avg(value_col).alias("mean_value"),
    )


def predict(
    models_df: DataFrame, periods: int = 10, after: str = "last_date"
) -> DataFrame:
    """Forecast the ``periods`` days following each model's ``after`` date, with 95% bounds.

    Model columns are preserved. The bounds are null when ``spread`` is null, e.g. for a single-point series.
    """
    horizons_df = models_df.withColumn(
        "horizon", explode(sequence(lit(1), lit(periods)))
    )
    date = date_add(after, "horizon")
    trend = col("level") + col("slope") * datediff(date, "last_date")
    forecast = trend + get("weekday_effects", day_of_week(date))
    margin = INTERVAL_Z_SCORE * col("spread")
    return horizons_df.withColumns(
        {
            "forecast_date": date,
            "forecast": forecast,
            "lower_bound": forecast - margin,
            "upper_bound": forecast + margin,
        }
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    days_back: Sequence[int] = (10, 20, 30),
    periods: int = 10,
    half_life_days: float | None = None,
) -> DataFrame:
    """Refit each series at historical cutoff dates and compare the forecasts with actuals.

    ``baseline`` is a naive benchmark forecast: the mean of all points up to the cutoff.
    """
    points_df = series_df.filter(col(date_col).isNotNull() & col(value_col).isNotNull())
    with_end_date_df = points_df.withColumn(
        "_end", F.max(date_col).over(Window.partitionBy(*keys))
    )
    cutoffs = explode(array(*(date_sub("_end", days) for days in days_back)))
    train_df = with_end_date_df.withColumn("cutoff_date", cutoffs).filter(
        col(date_col) <= col("cutoff_date")
    )
    models_df = fit_forecast(
        train_df, [*keys, "cutoff_date"], date_col, value_col, half_life_days
    )
    forecasts_df = predict(models_df, periods, after="cutoff_date")
    actuals_df = points_df.select(
        *keys, col(date_col).alias("forecast_date"), col(value_col).alias("actual")
    )
    return forecasts_df.join(actuals_df, [*keys, "forecast_date"], "left").select(
        *keys,
        "cutoff_date",
        "forecast_date",
        "actual",
        col("mean_value").alias("baseline"),
        "forecast",
        F.abs(col("forecast") - col("actual")).alias("abs_error"),
    )
