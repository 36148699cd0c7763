"""Summaries of sales kept current from what changed between two daily copies.

The stored state has a row per seller and per category with its exact sums. Each run date adds
the signed differences to the day before it, so only sellers and categories whose sales
changed are worked out again. Every applied day is a new folder: a run that stops leaves
the last complete one, and the next run goes on after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import summaries
from salesmart.operators.changes import changed_sales
from salesmart.schemas import TOTAL
from salesmart.sources.lake import as_date, landing_times, select_day, snapshot_read, snapshot_write

STATE = "somas"
SUMS = ("amount_sum", "amount_count", "id_count")
KEYS = {"seller": "id_funcionario", "category": "id_categoria"}


def changed_sums(changes: DataFrame) -> DataFrame:
    """The change of every seller's and category's sums: ``kind``, ``key`` and the three sums."""
    keyed = changes.select("venda", "change", F.col("id_venda").isNotNull().cast("long").alias("has_id"), F.inline(F.array(
        *(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for kind, c in KEYS.items()))))
    return keyed.where("key IS NOT NULL").groupBy("kind", "key").agg(
        F.coalesce(F.sum(F.col("venda") * F.col("change")), F.lit(0)).cast(TOTAL).alias("amount_sum"),
        F.sum(F.when(F.col("venda").isNotNull(), F.col("change")).otherwise(0)).alias("amount_count"),
        F.sum(F.col("has_id") * F.col("change")).alias("id_count"))


def apply_days(spark: SparkSession, snapshots: DataFrame, state_root: str) -> list[str]:
    """Bring the stored sums up to the latest run date of ``snapshots``; return the days applied.

    Days are applied in ascending order, each after the one before it. Days that were applied
    already are left alone. The sums of keys without changes are carried over as stored.
    """
    done = sorted(landing_times(spark, f"{state_root.rstrip('/')}/{STATE}"))
    days = sorted(r[0].isoformat() for r in snapshots.select("run_date").distinct().collect())
    applied = []
    for day in days:
        if done and day <= done[-1]:
            continue
        before = select_day(snapshots, done[-1]) if done else None
        sums = changed_sums(changed_sales(before, select_day(snapshots, day)))
        if done:
            stored = snapshot_read(spark, state_root, STATE, done[-1])
            sums = stored.join(sums.select("kind", "key", *(F.col(c).alias(f"more_{c}") for c in SUMS)), ["kind", "key"], "full")
            sums = sums.select("kind", "key", *(
                (F.coalesce(c, F.lit(0)) + F.coalesce(f"more_{c}", F.lit(0))).cast(stored.schema[c].dataType).alias(c)
                for c in SUMS))
        snapshot_write(sums, state_root, STATE, day)
        done.append(day)
        applied.append(day)
    return applied


def summaries_of_day(spark: SparkSession, state_root: str, run_date, sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """The three summaries after a run date, from its stored sums alone, in one table."""
    sums = snapshot_read(spark, state_root, STATE, run_date)
    # Without amounts a sum is NULL, as an aggregation over no rows would give.
    known = sums.withColumn("amount_sum", F.when(F.col("amount_count") > 0, F.col("amount_sum")))
    totals = {kind: known.where(F.col("kind") == kind).select(F.col("key").alias(c), *SUMS) for kind, c in KEYS.items()}
    tables = {
        "total_vendas_por_usuario": summaries.summarise_sellers(sellers, totals["seller"]),
        "quantidade_vendas_por_categoria": summaries.summarise_category_counts(categories, totals["category"]),
        "media_vendas_por_categoria": summaries.summarise_category_means(categories, totals["category"])}
    values = {"total_vendas": TOTAL.simpleString(), "quantidade_vendas": "bigint", "media_vendas": "double"}
    parts = None
    for name, table in tables.items():
        part = table.select(
            F.lit(as_date(run_date)).alias("run_date"), F.lit(name).alias("table_name"), "id",
            F.col(table.columns[1]).alias("nome"),
            *((F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in values.items()))
        parts = part if parts is None else parts.unionByName(part)
    return parts
