"""Answers about any period from small stored summaries of single days.

Each sale date keeps its number of sales, a sketch of its sellers and a sketch of its
amounts. Sketches can be merged, so a longer period reads a row per day and no sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import MONEY
from salesmart.sources.lake import overwrite_table

SELLER_SKETCH = 14  # lg k of the HLL sketch: a standard error of 0.8%
AMOUNT_SKETCH = 1600  # k of the KLL sketch: ranks are off by less than 0.2%
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_day_summaries(sales: DataFrame, path: str) -> str:
    """Write one summary per sale date; sales without a date are in no period."""
    days = sales.where("data_venda IS NOT NULL").groupBy("data_venda").agg(
        F.count("*").alias("vendas"), F.count("venda").alias("valores"),
        F.hll_sketch_agg("id_funcionario", SELLER_SKETCH).alias("vendedores"),
        F.kll_sketch_agg_double(F.col("venda").cast("double"), AMOUNT_SKETCH).alias("distribuicao"))
    return overwrite_table(days, path)


def estimate_periods(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Sales, distinct sellers and typical amounts of each period, from stored days alone.

    Both ends of a period belong to it. ``vendas`` is exact and ``vendedores`` an estimate;
    ``p50``, ``p90`` and ``p99`` are amounts that occur, NULL where there is none.
    """
    asked = F.broadcast(spark.createDataFrame(periods, "from_date date, to_date date").distinct())
    days = spark.read.parquet(path)
    merged = asked.join(days, F.col("data_venda").between(F.col("from_date"), F.col("to_date")), "left").groupBy(
        "from_date", "to_date").agg(
        F.coalesce(F.sum("vendas"), F.lit(0)).alias("vendas"), F.coalesce(F.sum("valores"), F.lit(0)).alias("valores"),
        F.hll_sketch_estimate(F.hll_union_agg("vendedores")).alias("vendedores"),
        F.kll_merge_agg_double(F.when(F.col("valores") > 0, F.col("distribuicao"))).alias("distribuicao"))
    amount = lambda rank: F.when(F.col("valores") > 0, F.kll_sketch_get_quantile_double("distribuicao", F.lit(rank)))
    return merged.select("from_date", "to_date", "vendas", F.coalesce("vendedores", F.lit(0)).alias("vendedores"),
                         *(amount(rank).cast(MONEY).alias(name) for name, rank in QUANTILES.items()))
