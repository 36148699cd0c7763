"""Duplicates, orphans and reconciliation between sales and their dimensions.

Rows are compared over all their columns with NULL equal to NULL (as grouping
does). Lookups of sales against dimension ids aggregate the sales by key
first, so the rare unknown keys are found from one row per key and only the
matching sale rows are touched afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import SALE_COLUMNS, TOTAL
from salesmart.session import written

ROWS_PER_TASK = 2_000_000  # rows that one task compares or sorts in memory, about


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sale ids held by more than one row: exact repeats or conflicting versions."""
    versions = (sales.where(F.col("id_venda").isNotNull())
                .groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    per_id = versions.groupBy("id_venda").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return (per_id.where(F.col("n_rows") > 1)
            .select("id_venda", "n_rows", "n_versions",
                    F.when(F.col("n_versions") == 1, "exact").otherwise("conflict").alias("kind")))


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows dealt by ``key`` to a number of tasks that grows with them."""
    tasks = rows.count() // ROWS_PER_TASK + 1
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, key)
    return rows.repartition(key)


def dedup_sales(sales: DataFrame) -> DataFrame:
    """Distinct sale rows; ``conflicting`` flags ids with several versions.

    No version is chosen: conflicting versions all stay.
    """
    # Dealt by id first: removing repeats and counting versions then share the shuffle.
    versions = dealt(sales.select(*SALE_COLUMNS), "id_venda").distinct()
    return versions.withColumn("conflicting", F.count("*").over(Window.partitionBy("id_venda")) > 1)


def dedup_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller id: one stored name (the least) and how many differ."""
    return sellers.groupBy("id").agg(
        F.min("nome").alias("nome"), F.count_distinct("nome").cast("int").alias("n_names"))


def dedup_categories(categories: DataFrame) -> DataFrame:
    """One row per category id: a non-NULL name when any exists, and how many
    distinct non-NULL names the id has."""
    return categories.groupBy("id").agg(
        F.min("nome_categoria").alias("nome_categoria"),
        F.count_distinct("nome_categoria").cast("int").alias("n_names"))


def _unknown_keys(sales: DataFrame, key: str, dimension: DataFrame, flag: str) -> DataFrame:
    """Keys used by sales that the dimension lacks, one row each.

    Written as an outer join plus a NULL test rather than an anti join: an
    anti join would be pushed below the distinct and match every sale row,
    where this matches one row per key.
    """
    used = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_uses"))
    known = dimension.select(F.col("id").alias(key)).distinct().withColumn("_known", F.lit(True))
    return (used.join(known, key, "left").where(F.col("_known").isNull())
            .select(key, F.lit("unknown").alias(flag)))


def orphan_sales(sales: DataFrame, sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """Sale rows whose seller or category is NULL or unknown, with both issues."""
    bad_sellers = written(
        _unknown_keys(sales, "id_funcionario", sellers, "_seller_unknown"), "unknown-sellers")
    bad_categories = written(
        _unknown_keys(sales, "id_categoria", categories, "_category_unknown"), "unknown-categories")
    flagged = (sales.select("id_venda", "id_funcionario", "id_categoria")
               .join(bad_sellers, "id_funcionario", "left")
               .join(bad_categories, "id_categoria", "left"))
    seller_issue = F.when(F.col("id_funcionario").isNull(), "null").otherwise(F.col("_seller_unknown"))
    category_issue = F.when(F.col("id_categoria").isNull(), "null").otherwise(F.col("_category_unknown"))
    return (flagged.select("id_venda", "id_funcionario", "id_categoria",
                           seller_issue.alias("seller_issue"), category_issue.alias("category_issue"))
            .where(F.col("seller_issue").isNotNull() | F.col("category_issue").isNotNull()))


def sellers_without_sales(sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct seller ids that no sale names."""
    used = sales.where(F.col("id_funcionario").isNotNull()).select(
        F.col("id_funcionario").alias("id")).distinct()
    return sellers.select("id").distinct().join(used, "id", "left_anti")


def reconcile_revenue(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fact revenue against the seller summary, in one row.

    The seller summary counts each sale once per stored row of its seller, so
    its total is the sum over sellers of (rows of that seller) x (revenue);
    unmatched revenue belongs to NULL or unknown sellers.
    """
    per_seller = sales.groupBy("id_funcionario").agg(F.sum("venda").alias("s"))
    copies = sellers.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    joined = per_seller.join(copies, per_seller["id_funcionario"] == copies["id"], "left")
    matched = F.col("k").isNotNull()
    sums = joined.agg(
        F.sum("s").alias("fact_total"),
        F.sum(F.when(matched, F.col("s") * F.col("k"))).alias("summary_total"),
        F.sum(F.when(~matched, F.col("s"))).alias("unmatched_total"))
    fact = F.coalesce(F.col("fact_total"), F.lit(0))
    summary = F.coalesce(F.col("summary_total"), F.lit(0))
    unmatched = F.coalesce(F.col("unmatched_total"), F.lit(0))
    return sums.select(
        fact.cast(TOTAL).alias("fact_total"),
        summary.cast(TOTAL).alias("summary_total"),
        unmatched.cast(TOTAL).alias("unmatched_total"),
        (summary - (fact - unmatched)).cast(TOTAL).alias("excess_total"))


def vendas_enriquecidas(sales: DataFrame, sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """Each sale row with calendar parts and its seller and category names.

    Each dimension is first reduced to one name per id (the least, in code
    point order), so the join never multiplies sale rows; a reduced
    dimension within the broadcast limit is joined without shuffling sales.
    """
    seller_names = written(
        sellers.groupBy(F.col("id").alias("id_funcionario")).agg(F.min("nome").alias("nome")),
        "seller-names")
    category_names = written(categories.groupBy(F.col("id").alias("id_categoria")).agg(
        F.min("nome_categoria").alias("nome_categoria")), "category-names")
    d = F.col("data_venda")
    return (sales.join(seller_names, "id_funcionario", "left")
            .join(category_names, "id_categoria", "left")
            .select("id_venda", "data_venda", F.year(d).alias("ano"), F.month(d).alias("mes"),
                    F.quarter(d).alias("trimestre"), "id_funcionario", "nome", "id_categoria",
                    "nome_categoria", "venda"))
