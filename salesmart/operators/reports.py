"""Revenue, count and mean reports by calendar period, seller and category.

Amounts are summed exactly (``decimal(20,2)``); means are the exact sum divided
by the count of non-NULL amounts, as a double. Reports that need one sale's
context (its category's statistics, the previous month) aggregate first and
join or window over the small aggregate, never over the raw rows of a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import in_year, iso_day_of_week, month_index
from salesmart.functions.money import mean_as_double, total
from salesmart.schemas import TOTAL
from salesmart.session import written


def filter_year(sales: DataFrame, year: int) -> DataFrame:
    """Sales dated within one calendar year (a range the Parquet scan can use)."""
    return sales.where(in_year("data_venda", year))


def sort_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending sort on the given columns, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])


def total_vendas_por_ano(sales: DataFrame) -> DataFrame:
    """Revenue per year of the sale date (NULL date is its own row)."""
    return (sales.groupBy(F.year("data_venda").alias("ano"))
            .agg(total("venda").alias("total_vendas")))


def vendas_por_mes(sales: DataFrame, year: int) -> DataFrame:
    """Revenue per month of one year, ascending by month."""
    return (filter_year(sales, year)
            .groupBy(F.month("data_venda").alias("mes"))
            .agg(total("venda").alias("total_vendas"))
            .orderBy("mes"))


def vendas_por_trimestre(sales: DataFrame) -> DataFrame:
    """Revenue per year and quarter, the quarter as 'Q1'..'Q4', sorted."""
    grouped = (sales.groupBy(F.year("data_venda").alias("ano"),
                             F.quarter("data_venda").alias("q"))
               .agg(total("venda").alias("total_vendas")))
    labelled = grouped.select(
        "ano", F.concat(F.lit("Q"), F.col("q").cast("string")).alias("trimestre"), "total_vendas")
    return sort_report(labelled, ["ano", "trimestre"])


def top_maiores_vendas(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k largest sales, NULL amounts last, ties by ascending sale id.

    Sort plus limit plans as a per-partition top-k (no full sort).
    """
    return (sales.select("id_venda", "id_categoria", "data_venda", "venda")
            .orderBy(F.desc_nulls_last("venda"), F.asc("id_venda"))
            .limit(k))


def vendas_por_categoria_e_ano(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("id_categoria", F.year("data_venda").alias("ano"))
            .agg(F.count(F.lit(1)).alias("n_vendas"), total("venda").alias("total_vendas")))


def vendas_por_usuario_e_mes(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("id_funcionario").isNotNull() & F.col("data_venda").isNotNull())
    return (rows.groupBy("id_funcionario", F.year("data_venda").alias("ano"),
                         F.month("data_venda").alias("mes"))
            .agg(F.count(F.lit(1)).alias("n_vendas"), total("venda").alias("total_vendas")))


_LEVELS = {0: "month", 1: "quarter", 3: "year", 7: "all"}


def vendas_rollup_calendario(sales: DataFrame) -> DataFrame:
    """Revenue rolled up month -> quarter -> year -> all in one aggregation."""
    dated = sales.where(F.col("data_venda").isNotNull()).select(
        F.year("data_venda").alias("ano"),
        F.quarter("data_venda").alias("trimestre"),
        F.month("data_venda").alias("mes"),
        "venda",
    )
    rolled = (dated.rollup("ano", "trimestre", "mes")
              .agg(F.grouping_id().alias("gid"),
                   F.count(F.lit(1)).alias("n_vendas"),
                   total("venda").alias("total_vendas")))
    level: Column = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("nivel"), "ano", "trimestre", "mes", "n_vendas", "total_vendas")


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def participacao_categoria(sales: DataFrame) -> DataFrame:
    """Revenue per category id and its share of all revenue."""
    per_cat = sales.groupBy("id_categoria").agg(F.sum("venda").alias("s"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    grand = _one_row_key(per_cat.agg(F.sum("s").alias("grand")))
    joined = _one_row_key(per_cat).join(F.broadcast(grand), "_one")
    return joined.select(
        "id_categoria",
        F.col("s").cast(TOTAL).alias("total_vendas"),
        F.try_divide(F.col("s").cast("double"), F.col("grand").cast("double")).alias("share"),
    )


def receita_acumulada_por_usuario(sales: DataFrame) -> DataFrame:
    """Monthly revenue per seller and its running total in calendar order.

    The window runs over one row per seller and month, so a seller's group is
    bounded by the number of months, however many sales the seller has.
    """
    rows = sales.where(F.col("id_funcionario").isNotNull() & F.col("data_venda").isNotNull())
    monthly = (rows.groupBy("id_funcionario", F.year("data_venda").alias("ano"),
                            F.month("data_venda").alias("mes"))
               .agg(F.coalesce(F.sum("venda"), F.lit(0)).cast(TOTAL).alias("total_mes")))
    w = (Window.partitionBy("id_funcionario").orderBy("ano", "mes")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("id_funcionario", "ano", "mes", "total_mes",
                          F.sum("total_mes").over(w).cast("decimal(30,2)").alias("acumulado"))


def crescimento_mensal_categoria(sales: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per category id.

    The previous value is taken only from the calendar month just before; a
    gap month gives NULL.
    """
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("data_venda").isNotNull())
    monthly = (rows.groupBy("id_categoria", F.year("data_venda").alias("ano"),
                            F.month("data_venda").alias("mes"),
                            month_index("data_venda").alias("idx"))
               .agg(F.coalesce(F.sum("venda"), F.lit(0)).cast(TOTAL).alias("total_mes")))
    w = Window.partitionBy("id_categoria").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_total = F.lag("total_mes").over(w)
    with_prev = monthly.select(
        "id_categoria", "ano", "mes", "total_mes",
        F.when(prev_idx == F.col("idx") - 1, prev_total).alias("total_anterior"))
    growth = F.when(
        F.col("total_anterior") != 0,
        (F.col("total_mes") - F.col("total_anterior")).cast("double")
        / F.col("total_anterior").cast("double"))
    return with_prev.select("id_categoria", "ano", "mes", "total_mes",
                            F.col("total_anterior").cast(TOTAL).alias("total_anterior"),
                            growth.alias("growth"))


def atividade_vendedor(sales: DataFrame) -> DataFrame:
    """Per seller: sale count, first/last date, active days, amount statistics.

    Aggregated per (seller, day) first: active days are then a plain count, and
    a hot seller's rows are spread over its days before the per-seller step.
    """
    rows = sales.where(F.col("id_funcionario").isNotNull())
    per_day = (rows.groupBy("id_funcionario", "data_venda")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("venda").alias("s"),
                    F.count("venda").alias("c"),
                    F.min("venda").alias("lo"),
                    F.max("venda").alias("hi")))
    return (per_day.groupBy("id_funcionario")
            .agg(F.sum("n").alias("n_vendas"),
                 F.min("data_venda").alias("primeira_venda"),
                 F.max("data_venda").alias("ultima_venda"),
                 F.count("data_venda").alias("dias_ativos"),
                 F.sum("s").cast(TOTAL).alias("total_vendas"),
                 F.min("lo").alias("minimo"),
                 F.max("hi").alias("maximo"),
                 mean_as_double(F.sum("s"), F.sum("c")).alias("media")))


def receita_diaria_calendario(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily revenue over a dense calendar from ``start`` to ``end`` inclusive.

    The calendar has one row per day of the requested range, so the daily
    aggregate joined to it is bounded by the range and can be broadcast.
    """
    spark = sales.sparkSession
    n_days = (end - start).days + 1
    calendar = spark.range(0, n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("data"))
    in_range = sales.where((F.col("data_venda") >= F.lit(start)) & (F.col("data_venda") <= F.lit(end)))
    daily = (in_range.groupBy(F.col("data_venda").alias("data"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("venda").alias("s")))
    joined = calendar.join(F.broadcast(daily), "data", "left")
    return joined.select(
        "data",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_vendas"),
        F.coalesce(F.col("s"), F.lit(0)).cast(TOTAL).alias("total_vendas"))


def vendas_por_dia_da_semana(sales: DataFrame) -> DataFrame:
    """Count, revenue and mean amount per ISO day of week (1 = Monday)."""
    rows = sales.where(F.col("data_venda").isNotNull())
    return (rows.groupBy(iso_day_of_week("data_venda").alias("dia_semana"))
            .agg(F.count(F.lit(1)).alias("n_vendas"),
                 total("venda").alias("total_vendas"),
                 mean_as_double(F.sum("venda"), F.count("venda")).alias("media")))


def vendas_atipicas(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Sales more than ``threshold`` population standard deviations from their
    category's mean.

    Statistics are one row per category. They are written first, so Spark
    broadcasts them if the files are small, and otherwise splits a hot
    category's rows across tasks.
    """
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("venda").isNotNull())
    amount = F.col("venda").cast("double")
    stats = written(rows.groupBy("id_categoria")
                    .agg(F.avg(amount).alias("mean"), F.stddev_pop(amount).alias("sd"))
                    .where(F.col("sd") > 0), "category-statistics")
    joined = rows.join(stats, "id_categoria")
    z = (F.col("venda").cast("double") - F.col("mean")) / F.col("sd")
    return (joined.select("id_venda", "id_categoria", "venda", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def vendas_do_ano(sales: DataFrame, year: int) -> DataFrame:
    return filter_year(sales, year)


def preview(df: DataFrame, n: int = 20, truncate: bool = True) -> None:
    """Print up to n rows (a diagnostic; reads only what it shows)."""
    df.show(n, truncate=truncate)


__all__ = [
    "filter_year", "sort_report", "total_vendas_por_ano", "vendas_por_mes",
    "vendas_por_trimestre", "top_maiores_vendas", "vendas_por_categoria_e_ano",
    "vendas_por_usuario_e_mes", "vendas_rollup_calendario", "participacao_categoria",
    "receita_acumulada_por_usuario", "crescimento_mensal_categoria", "atividade_vendedor",
    "receita_diaria_calendario", "vendas_por_dia_da_semana", "vendas_atipicas",
    "vendas_do_ano", "preview",
]
