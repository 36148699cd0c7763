"""Approximate reports: distinct sellers, amount quantiles, heavy hitters and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approx, forecast
from salesmart.plans import period_summaries
from salesmart.session import scratch_path
from salesmart.sources.tables import read_table

FORECAST_YEAR = 2019
PERIODS = [tuple(map(dt.date.fromisoformat, ends)) for ends in (
    ("1900-01-01", "2099-12-31"), ("2018-01-01", "2018-12-31"), ("2018-11-17", "2019-01-15"),
    ("2019-06-30", "2019-06-30"), ("2020-02-01", "2020-02-29"))]


def approx_distinct_sellers_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sellers per category id and year."""
    return approx.approx_distinct_sellers_per_category(read_table(spark, root, "venda"))


def approx_amount_quantiles_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category."""
    return approx.approx_amount_quantiles_per_category(read_table(spark, root, "venda"))


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers in at least 1% of sale rows, with estimated counts."""
    return approx.approx_top_sellers(read_table(spark, root, "venda"))


def forecast_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Expected number of sales of each category in each month of 2019."""
    return forecast.forecast_category_sales(read_table(spark, root, "venda"), FORECAST_YEAR)


def estimate_sales_for_period(spark: SparkSession, root: str) -> DataFrame:
    """Store summaries of all sale dates, then answer five periods from them."""
    path = period_summaries.store_day_summaries(read_table(spark, root, "venda"), scratch_path(spark, "day-summaries"))
    return period_summaries.estimate_periods(spark, path, PERIODS)
