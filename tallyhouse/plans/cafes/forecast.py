"""Forecast each cafe's daily average check.

Checks are scaled by the cafe's mean absolute check and transformed with asinh, which behaves like a logarithm but is
defined at zero. The result is modelled as a per-cafe level and trend plus chain-wide month and weekday effects.
Each cafe's trend is shrunk toward the chain's to avoid overfitting short histories.
Spark aggregates the checks per cafe and per (month, weekday) cell; only the 84 cells are fitted on the driver.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import literal_array, repeatable_sum, unrounded_mean

# Shrinkage weight of the chain's trend, in the same units as a cafe's sum of squared date deviations (in years).
TREND_PRIOR = 10.0
MAX_CHECK = 9999.99

_MONTHS, _WEEKDAYS = 12, 7
# Upper bound on the asinh-scale prediction: larger than any real check, but far too small to overflow sinh.
_MAX_CAFE_SCALE = 50.0


def _seasonal_index() -> Column:
    return (F.month("report_date") - 1) * _WEEKDAYS + F.weekday("report_date")


def _fit_trend_and_seasonality(train_df: DataFrame) -> tuple[float, list[float]]:
    """Fit the chain's yearly trend and the effect of each (month, weekday) cell by within-cafe least squares."""

    def demean(name: str) -> Column:
        cafe_window = Window.partitionBy("cafe_name")
        return (
            F.col(name)
            - repeatable_sum(F.col(name), cafe_window) / F.count("*").over(cafe_window)
        ).alias(name)

    x, y = F.col("years"), F.col("size")
    cell_stats = (
        train_df.select(
            _seasonal_index().alias("cell"), demean("years"), demean("size")
        )
        .groupBy("cell")
        .agg(F.count("*"), *map(repeatable_sum, (x, y, x * x, x * y)))
    )
    num_features = 1 + _MONTHS + _WEEKDAYS
    identity = np.eye(num_features)
    # Starting from the identity adds a light ridge penalty, which also keeps the system solvable for unseen months.
    xtx = np.eye(num_features)
    xty = np.zeros(num_features)
    for cell, n, sum_x, sum_y, sum_xx, sum_xy in sorted(cell_stats.collect()):
        month, weekday = divmod(cell, _WEEKDAYS)
        basis = np.stack(
            [identity[0], identity[1 + month] + identity[1 + _MONTHS + weekday]]
        )
        xtx += basis.T @ [[sum_xx, sum_x], [sum_x, n]] @ basis
        xty += basis.T @ [sum_xy, sum_y]
    trend, month_effects, weekday_effects = np.split(
        np.linalg.solve(xtx, xty), [1, 1 + _MONTHS]
    )
    return trend.item(), np.add.outer(month_effects, weekday_effects).ravel().tolist()


def forecast_checks(checks: DataFrame, cutoff: date) -> DataFrame:
    """Train on the checks before ``cutoff`` and predict the remaining ones for every cafe in the training set.

    ``checks`` must have one row per cafe and day. No outliers are dropped, and an all-zero history predicts 0.
    The ``baseline`` column, for comparison, is the cafe's mean check before the cutoff.
    """
    daily_df = checks.where(F.isnotnull("avg_check")).withColumn(
        "years", F.datediff("report_date", F.lit(cutoff)) / 365.25
    )
    mean_abs_check = (
        F.avg(F.abs("avg_check")).over(Window.partitionBy("cafe_name")).cast("double")
    )
    train_df = daily_df.where(F.col("report_date") < cutoff).withColumn(
        "usual", mean_abs_check
    )
    train_df = train_df.withColumn(
        "size", F.asinh(F.zeroifnull(F.try_divide("avg_check", "usual")))
    )
    chain_trend, seasonal_effects = _fit_trend_and_seasonality(train_df)
    seasonality = literal_array(seasonal_effects, "double")[_seasonal_index()]

    x, y, n = F.col("x"), F.col("y"), F.count("y")
    mean_x = F.try_divide(repeatable_sum(x), n)
    mean_y = F.try_divide(repeatable_sum(y), n)
    ss_xy = repeatable_sum(x * y) - n * mean_x * mean_y
    ss_xx = repeatable_sum(x * x) - n * mean_x * mean_x
    trend = (ss_xy + TREND_PRIOR * chain_trend) / (ss_xx + TREND_PRIOR)
    cafe_params = (
        train_df.withColumns({"x": F.col("years"), "y": F.col("size") - seasonality})
        .groupBy("cafe_name", "usual")
        .agg(
            (mean_y - trend * mean_x).alias("level"),
            trend.alias("trend"),
            unrounded_mean("avg_check").alias("baseline"),
        )
    )

    asinh_prediction = F.col("level") + F.col("trend") * F.col("years") + seasonality
    prediction = F.col("usual") * F.sinh(
        F.least(F.greatest(asinh_prediction, F.lit(0.0)), F.lit(_MAX_CAFE_SCALE))
    )
    return (
        daily_df.where(F.col("report_date") >= cutoff)
        .join(cafe_params, "cafe_name")
        .withColumns(
            {
                "actual": F.col("avg_check"),
                "predicted": F.least(prediction, F.lit(MAX_CHECK)),
            }
        )
        .select("cafe_name", "report_date", "actual", "predicted", "baseline")
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of the baseline."""
    return forecast.agg(
        F.count("*").alias("n_days"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
