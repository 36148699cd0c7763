"""Approximate aggregates for cheap answers at scale.

Distinct counts use an HLL sketch, quantiles a mergeable quantile sketch and
heavy hitters a frequent-items sketch; all are partial aggregates merged
across tasks, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_sellers_per_category(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sellers per (category id, year); at least 1.

    Uses the DataSketches HLL sketch: small groups are counted from a list of
    hashed coupons (practically exact), large ones with a relative standard
    error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at 14). Sketches
    are partial aggregates, merged across tasks.
    """
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("id_funcionario").isNotNull()
                       & F.col("data_venda").isNotNull())
    sketch = F.hll_sketch_agg(F.col("id_funcionario"), lg_config_k)
    return (rows.groupBy("id_categoria", F.year("data_venda").alias("ano"))
            .agg(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint").alias("vendedores")))


def approx_amount_quantiles_per_category(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category id.

    ``accuracy`` bounds the rank error to ``n / accuracy``; returned values are
    amounts that occur in the category (no interpolation).
    """
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("venda").isNotNull())
    q = F.percentile_approx("venda", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("id_categoria").agg(q.alias("q"))
            .select("id_categoria", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, items_tracked: int = 16384,
                  candidates: int = 256) -> DataFrame:
    """Values held by at least ``support`` of all rows, with estimated counts.

    One pass: Spark's frequent-items sketch (``approx_top_k``) is a partial
    aggregate merged across tasks. Its estimates are off by at most
    ``epsilon = 3.5 / items_tracked`` of all rows (0.02% at 16384), whatever
    the data. Keeping estimates of at least ``support - epsilon`` returns
    every value with ``support`` of the rows, and none with less than
    ``support - 2 * epsilon``. At most ``1 / (support - epsilon)`` values can
    pass, so ``candidates`` (the sketch's k) must exceed that. NULL is never a
    candidate; it still counts towards all rows.
    """
    epsilon = 3.5 / items_tracked
    if candidates * (support - epsilon) <= 1:
        raise ValueError("candidates too small for this support")
    sketch = F.expr(f"approx_top_k(`{column}`, {int(candidates)}, {int(items_tracked)})")
    summary = df.agg(F.count(F.lit(1)).alias("n_all"), sketch.alias("top"))
    items = summary.select("n_all", F.explode("top").alias("e")).select(
        F.col("e.item").alias(column), F.col("e.count").cast("bigint").alias("n_estimate"), "n_all")
    return (items.where(F.col(column).isNotNull()
                        & (F.col("n_estimate") >= F.lit(support - epsilon) * F.col("n_all")))
            .select(column, "n_estimate"))


def approx_top_sellers(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Sellers in at least ``support`` of sale rows, with estimated row counts."""
    return heavy_hitters(sales, "id_funcionario", support=support)
