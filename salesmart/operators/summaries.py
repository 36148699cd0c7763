"""Summaries of the fact by a dimension: revenue per seller, count and mean per
category.

Every dimension row is listed (a left outer join from the dimension), with 0,
0 and NULL respectively when nothing matches; sales whose key is NULL or
unknown drop out. A dimension row stored k times counts each matching sale k
times, exactly as grouping the joined rows by ``(id, name)`` would.

The sales are aggregated by key *before* the join (eager aggregation), so the
join and the regrouping see one row per key instead of one per sale: a hot
seller or category never lands whole in one task, and the small per-key side
can be broadcast by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import mean_as_double
from salesmart.schemas import TOTAL


def per_key_totals(sales: DataFrame, key: str) -> DataFrame:
    """``(key, amount_sum, amount_count, id_count)`` per non-NULL key.

    ``amount_sum`` is NULL when no amount is non-NULL.
    """
    return (sales.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("venda").alias("amount_sum"),
                 F.count("venda").alias("amount_count"),
                 F.count("id_venda").alias("id_count")))


def _match(dimension: DataFrame, name_col: str, totals: DataFrame, key: str) -> DataFrame:
    dim = dimension.select(F.col("id"), F.col(name_col))
    return dim.join(totals, dim["id"] == totals[key], "left")


def summarise_sellers(sellers: DataFrame, seller_totals: DataFrame,
                      key: str = "id_funcionario") -> DataFrame:
    """Revenue per ``(id, nome)`` seller pair from per-seller totals."""
    joined = _match(sellers, "nome", seller_totals, key)
    return (joined.groupBy("id", "nome")
            .agg(F.coalesce(F.sum("amount_sum"), F.lit(0)).cast(TOTAL).alias("total_vendas")))


def summarise_category_counts(categories: DataFrame, category_totals: DataFrame,
                              key: str = "id_categoria") -> DataFrame:
    joined = _match(categories, "nome_categoria", category_totals, key)
    return (joined.groupBy("id", "nome_categoria")
            .agg(F.coalesce(F.sum("id_count"), F.lit(0)).cast("bigint").alias("quantidade_vendas")))


def summarise_category_means(categories: DataFrame, category_totals: DataFrame,
                             key: str = "id_categoria") -> DataFrame:
    joined = _match(categories, "nome_categoria", category_totals, key)
    return (joined.groupBy("id", "nome_categoria")
            .agg(mean_as_double(F.sum("amount_sum"), F.sum("amount_count")).alias("media_vendas")))


def total_vendas_por_usuario(sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue per seller row pair; 0 for sellers without non-NULL amounts."""
    return summarise_sellers(sellers, per_key_totals(sales, "id_funcionario"))


def quantidade_vendas_por_categoria(categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Count of non-NULL sale ids per category pair; 0 when unsold."""
    return summarise_category_counts(categories, per_key_totals(sales, "id_categoria"))


def media_vendas_por_categoria(categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean amount per category pair as a double; NULL without amounts."""
    return summarise_category_means(categories, per_key_totals(sales, "id_categoria"))
