"""Marts whose declared keys hold, replaced only after every key was checked."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import integrity, model, quality
from salesmart.plans import jobs
from salesmart.schemas import MART_PRIMARY_KEYS, MART_TABLES, SALE_COLUMNS
from salesmart.session import written
from salesmart.sources import fs
from salesmart.sources.lake import overwrite_table

QUARANTINE = "quarantine_venda"


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Fail when a mart has NULL or repeated values of its declared key."""
    rows = [quality.primary_key_violations(integrity.dealt(tables[name].select(key), key), key).select(
                F.lit(name).alias("name"), "violations")
            for name, key in MART_PRIMARY_KEYS.items()]
    broken = [f"{r['name']} ({r['violations']} rows)" for part in rows for r in part.collect() if r["violations"]]
    if broken:
        raise quality.ConstraintViolation(f"keys do not hold, marts not replaced: {', '.join(broken)}")


def build_keyed_marts(spark: SparkSession, sales: DataFrame, sellers: DataFrame, categories: DataFrame,
                      analytics_root: str) -> DataFrame:
    """Build the seven marts from distinct sales and one row per seller and category.

    Sales whose stored versions differ, or that have no id, go to ``quarantine_venda``. All tables
    are written to a new folder first. Once every declared key holds there, one pointer file makes
    them the current marts (:func:`salesmart.plans.jobs.read_serving`); otherwise the call fails
    and readers keep the earlier ones. Returns the report of the marts with the quarantine.
    """
    root = analytics_root.rstrip("/")
    build = f"{root}/builds/{uuid.uuid4().hex[:12]}"
    paths = {name: f"{build}/{name}" for name in (*MART_TABLES, QUARANTINE)}
    versions = written(integrity.dedup_sales(sales), "sale-versions")
    bad = F.col("conflicting") | F.col("id_venda").isNull()
    overwrite_table(versions.where(bad).select(*SALE_COLUMNS), paths[QUARANTINE])
    fact = integrity.dealt(model.fato_venda(versions.where(~bad)), "id_venda")
    overwrite_table(model.fact_layout(fact), paths["fato_venda"])
    frames = jobs.build_mart_frames(
        versions, integrity.dedup_sellers(sellers).where("id IS NOT NULL").drop("n_names"),
        integrity.dedup_categories(categories).where("id IS NOT NULL").drop("n_names"),
        fact=spark.read.parquet(paths["fato_venda"]))
    frames["dim_data"] = frames["dim_data"].where("id_data IS NOT NULL")
    for name in MART_TABLES:
        if name != "fato_venda":
            overwrite_table(frames[name], paths[name])
    check_keys({name: spark.read.parquet(paths[name]) for name in MART_TABLES})
    fs.publish_pointer(spark, f"{root}/{jobs.CURRENT_POINTER}", json.dumps({"version": build, "tables": paths}))
    held = spark.read.parquet(paths[QUARANTINE]).agg(F.count("*").alias("row_count")).select(
        F.lit(QUARANTINE).alias("table_name"), "row_count", F.lit(None).cast("double").alias("column_total"))
    return jobs.mart_report(spark, paths).unionByName(held)
