"""Forecast of the monthly number of sales per category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEARS = 3  # of history before the forecast year
FADING = 0.7  # weight of a year's sales against those of the year after it
BORROWED = 500  # sales with the season of all categories that join each category's own


def forecast_category_sales(sales: DataFrame, year: int) -> DataFrame:
    """The expected number of sales of each category in each month of ``year``.

    A category's share of all sales comes from its last years, recent ones weighing more, and
    the level of all sales from the last year. Its season is that of all categories, corrected
    by its own sales: categories with few sales follow the others, large ones themselves.

    Only sales dated before ``year`` count. Categories whose sales are all older than the
    history are forecast with zero. Sales are counted first, so everything after that is as small as
    the number of categories.
    """
    before = sales.where((F.col("data_venda") < F.lit(dt.date(year, 1, 1))) & F.col("id_categoria").isNotNull())
    recent = F.when(F.year("data_venda") >= year - YEARS, F.lit(year - 1) - F.year("data_venda"))
    counts = before.groupBy("id_categoria", F.month("data_venda").alias("mes"), recent.alias("age")).agg(
        F.count("*").alias("n"))
    weight = F.coalesce(F.col("n") * F.pow(F.lit(FADING), F.col("age")), F.lit(0.0))
    last_year = F.when(F.col("age") == 0, F.col("n")).otherwise(0)
    own = counts.groupBy("id_categoria", "mes").agg(F.sum(weight).alias("month_weight"), F.sum(last_year).alias("last"))
    level = own.groupBy("id_categoria").agg(F.sum("month_weight").alias("weight"))
    season = own.groupBy("mes").agg(F.sum("month_weight").alias("all_month"))
    total = own.agg(F.sum("month_weight").alias("all_weight"), F.sum("last").alias("all_last"))
    months = (level.withColumn("mes", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(F.broadcast(total))
              .join(season, "mes", "left").join(own, ["id_categoria", "mes"], "left"))
    pooled = F.coalesce(F.col("all_month") / F.nullif("all_weight", F.lit(0.0)), F.lit(0.0))
    share = (F.coalesce("month_weight", F.lit(0.0)) + BORROWED * pooled) / (F.col("weight") + BORROWED)
    expected = F.col("all_last") * F.coalesce(F.col("weight") / F.nullif("all_weight", F.lit(0.0)), F.lit(0.0))
    return months.select("id_categoria", "mes", (expected * share).alias("previsao"))
