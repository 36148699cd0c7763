"""Rankings and top-k reports.

Per-group top-k uses ``row_number() <= k``, which Spark plans with a partial
window group limit before the shuffle: each map task keeps only k rows per
group, so a hot group never reaches one task whole.

Positions and running totals over an unbounded ordered set (all sellers, or
all sellers of a category) use :func:`ordered_running_totals`, a distributed
prefix sum: the rows are range-partitioned along the order, each slice is
summed locally, and the totals of the slices before it (at most one row per
slice) are added back. No task ever holds a whole group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import TOTAL
from salesmart.session import checkpoint, written

SLICE = "_slice"
POSITION = "_position"


def ordered_running_totals(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, str],
    group: list[str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the 1-based position ``_position`` and inclusive running sums along
    ``order`` within ``group`` (or over all rows).

    ``order`` must be a total order within a group (no ties), e.g. by ending
    with a unique key. ``sums`` maps an output column to the column it sums.
    ``slices`` fixes the number of range slices; by default adaptive
    execution chooses it from the data size.
    The range-partitioned rows are checkpointed so that slice ids are stable
    when tasks are retried.
    """
    group = group or []
    keys = [*[F.col(g) for g in group], *order]
    # Without an explicit count, adaptive execution sizes the slices; it only
    # merges adjacent ranges, so slice ids stay in order.
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    ranged = ranged.withColumn(SLICE, F.spark_partition_id())
    ranged = checkpoint(ranged)

    local_w = (Window.partitionBy(SLICE, *group).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*",
        F.row_number().over(Window.partitionBy(SLICE, *group).orderBy(*order)).alias("_local_n"),
        *[F.sum(src).over(local_w).alias(f"_local_{out}") for out, src in sums.items()],
    )

    slice_totals = ranged.groupBy(SLICE, *group).agg(
        F.count(F.lit(1)).alias("_slice_n"),
        *[F.sum(src).alias(f"_slice_{out}") for out, src in sums.items()],
    )
    before_w = (Window.partitionBy(*group).orderBy(SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slice_totals.select(
        SLICE, *group,
        F.coalesce(F.sum("_slice_n").over(before_w), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_slice_{out}").over(before_w).alias(f"_off_{out}") for out in sums],
    )
    offsets = offsets.select(F.col(SLICE).alias("_o_slice"),
                             *[F.col(g).alias(f"_o_{g}") for g in group],
                             "_off_n", *[f"_off_{out}" for out in sums])
    if not group:
        # One row per slice: bounded by the slice count, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = F.col(SLICE) == F.col("_o_slice")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = local.join(offsets, cond)
    result = joined.select(
        *[c for c in df.columns],
        (F.col("_off_n") + F.col("_local_n")).alias(POSITION),
        *[(F.coalesce(F.col(f"_off_{out}"), F.lit(0)) + F.col(f"_local_{out}")).alias(out)
          for out in sums],
    )
    return result


def seller_revenue(sales: DataFrame) -> DataFrame:
    """Exact revenue per non-NULL seller id; sellers without amounts left out."""
    return (sales.where(F.col("id_funcionario").isNotNull())
            .groupBy("id_funcionario")
            .agg(F.sum("venda").cast(TOTAL).alias("total_vendas"))
            .where(F.col("total_vendas").isNotNull()))


def top_vendedores(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue, ties by ascending id."""
    order = [F.desc("total_vendas"), F.asc("id_funcionario")]
    top = seller_revenue(sales).orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicao"),
                      "id_funcionario", "total_vendas")


def top_vendas_por_categoria(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k largest sales within each category id, ties by ascending sale id."""
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("venda").isNotNull())
    w = Window.partitionBy("id_categoria").orderBy(F.desc("venda"), F.asc("id_venda"))
    ranked = rows.select("id_categoria", "id_venda", "data_venda", "venda",
                         F.row_number().over(w).alias("posicao"))
    return ranked.where(F.col("posicao") <= k).select(
        "id_categoria", F.col("posicao").cast("int").alias("posicao"),
        "id_venda", "data_venda", "venda")


def ranking_vendedor_por_categoria(sales: DataFrame) -> DataFrame:
    """Rank sellers inside each category by revenue; ties share a position.

    The position is 1 plus the number of sellers of the category with a
    strictly greater total: the sellers are counted per distinct total, and a
    distributed running count over the totals (descending) gives how many
    sellers lie above each total.
    """
    rows = sales.where(F.col("id_categoria").isNotNull() & F.col("id_funcionario").isNotNull()
                       & F.col("venda").isNotNull())
    pairs = written(rows.groupBy("id_categoria", "id_funcionario")
                    .agg(F.sum("venda").cast(TOTAL).alias("total_vendas")), "category-sellers")
    per_total = pairs.groupBy("id_categoria", "total_vendas").agg(F.count(F.lit(1)).alias("n"))
    running = ordered_running_totals(per_total, [F.desc("total_vendas")], {"at_or_above": "n"},
                                     group=["id_categoria"])
    positions = running.select(
        "id_categoria", "total_vendas",
        (F.col("at_or_above") - F.col("n") + 1).cast("int").alias("posicao"))
    return pairs.join(positions, ["id_categoria", "total_vendas"]).select(
        "id_categoria", "id_funcionario", "total_vendas", "posicao")


def pareto_vendedores(sales: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top sellers that together make at least ``share`` of
    revenue: every seller whose preceding cumulative share is below it.

    The cut is decided on exact decimal sums; ``cumulative_share`` is reported
    as a double.
    """
    revenue = written(seller_revenue(sales), "seller-revenue")
    running = ordered_running_totals(
        revenue, [F.desc("total_vendas"), F.asc("id_funcionario")], {"running": "total_vendas"})
    grand = revenue.agg(F.sum("total_vendas").alias("grand")).withColumn("_one", F.lit(1))
    joined = running.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one")
    preceding = F.col("running") - F.col("total_vendas")
    cut = F.lit(Decimal(str(share))) * F.col("grand")
    return (joined.where(preceding < cut)
            .select(F.col(POSITION).cast("int").alias("posicao"),
                    "id_funcionario", "total_vendas",
                    (F.col("running").cast("double") / F.col("grand").cast("double"))
                    .alias("cumulative_share")))
