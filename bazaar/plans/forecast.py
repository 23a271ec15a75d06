"""Weekly demand forecasts per product category, with a backtest.

Order lines are summed to category and week in Spark; what is left per category is one
number for each week of the shop's history. Each category's series then goes through a
damped trend model whose settings are the ones that forecast the weeks before best. The
backtest hides the last weeks, forecasts them and stands beside what was sold."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.revenue import line_categories
from bazaar.sources.raw import RawTables

HORIZON = 8
#: Smoothing of level and trend, and damping of the trend, that are tried for each series.
SETTINGS = [(level, trend, damping) for level, (trend, damping) in
            itertools.product((0.03, 0.1, 0.2, 0.4), ((0.0, 0.0), (0.05, 0.8), (0.2, 0.9)))]
#: Forecasts from this many earlier points in time judge a setting.
TRIALS = 12


def damped_trend(sold: np.ndarray, settings: tuple[float, float, float], weeks: int) -> np.ndarray:
    """The next ``weeks`` values after ``sold`` by exponential smoothing with a damped
    trend; never negative."""
    level_rate, trend_rate, damping = settings
    level, trend = float(sold[:HORIZON].mean()), 0.0
    for value in sold:
        expected = level + damping * trend
        new = expected + level_rate * (value - expected)
        trend = damping * trend + trend_rate * (new - level - damping * trend)
        level = new
    return np.maximum(level + trend * np.cumsum(damping ** np.arange(1, weeks + 1)), 0.0)


def forecast_units(sold: np.ndarray, weeks: int = HORIZON) -> np.ndarray:
    """Forecast of the ``weeks`` after ``sold``: the mean of the last weeks and the best
    damped trend in equal parts, as the two err in different ways.

    The best settings have the smallest absolute errors over the last ``TRIALS`` starts;
    with less history than that the mean stands alone."""
    if not len(sold):
        return np.zeros(weeks)
    mean = np.full(weeks, sold[-HORIZON:].mean())
    starts = range(len(sold) - weeks - TRIALS + 1, len(sold) - weeks + 1)
    if starts[0] < 2 * HORIZON:
        return mean
    errors = [sum(np.abs(damped_trend(sold[:at], s, weeks) - sold[at:at + weeks]).sum() for at in starts) for s in SETTINGS]
    return (mean + damped_trend(sold, SETTINGS[int(np.argmin(errors))], weeks)) / 2


def weekly_demand(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per ``category`` and ``week``, counted back from 0 for the seven days that
    end with the latest order date, which is in ``latest``."""
    latest = purchases.agg(F.max("order_date").alias("latest"))
    sales = (line_categories(purchases.filter("order_date IS NOT NULL AND quantity > 0"), products, "order_date")
             .filter("category IS NOT NULL").join(F.broadcast(latest)))
    return (sales.groupBy("category", "latest", F.floor(F.date_diff("latest", "order_date") / 7).cast("int").alias("week"))
            .agg(F.sum("units").alias("units")))


def category_demand_forecast(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Sixteen weeks per category with demand: the last eight as a backtest, learned from
    the weeks before them only, and the eight that follow.

    Weeks without sales have demand 0. Returns ``category``, ``week_start``, ``kind``,
    ``actual_units`` (NULL for coming weeks) and ``forecast_units``."""
    def forecast(weeks: pd.DataFrame) -> pd.DataFrame:
        sold = np.zeros(int(weeks["week"].max()) + 1)
        sold[-1 - weeks["week"].to_numpy()] = weeks["units"]
        sold = np.concatenate([np.zeros(max(0, HORIZON - len(sold))), sold])
        start = pd.Timestamp(weeks["latest"].iloc[0]) - pd.Timedelta(days=7 * HORIZON - 1)
        return pd.DataFrame({
            "category": weeks["category"].iloc[0],
            "week_start": [(start + pd.Timedelta(days=7 * i)).date() for i in range(2 * HORIZON)],
            "kind": ["backtest"] * HORIZON + ["forecast"] * HORIZON,
            "actual_units": pd.array([*sold[-HORIZON:].astype(int), *[None] * HORIZON], "Int64"),
            "forecast_units": np.concatenate([forecast_units(sold[:-HORIZON]), forecast_units(sold)])})

    # A group holds one row per week of the calendar, however much was sold.
    return weekly_demand(purchases, products).groupBy("category").applyInPandas(
        forecast, "category string, week_start date, kind string, actual_units bigint, forecast_units double")


def backtest_error(forecasts: DataFrame) -> DataFrame:
    """Units sold in the backtest weeks and the absolute error of their forecasts, per
    category."""
    return (forecasts.filter("kind = 'backtest'").groupBy("category")
            .agg(F.sum("actual_units").alias("units"), F.sum(F.abs(F.col("actual_units") - F.col("forecast_units"))).alias("error")))


def category_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return category_demand_forecast(raw("purchase_info", "product_id", "quantity", "total_amount", "order_date"),
                                    raw("product_info", "product_id", "category"))
