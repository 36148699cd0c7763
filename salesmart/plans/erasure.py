"""Erase sellers' names from every table of the lake that holds them.

The tables are rewritten one after another. Each one's remaining rows are first written
beside it, then put in its place, and a record is kept of every step done. A run that
stops leaves either the table or its finished copy whole; the next run reads the record
and goes on from there.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.json_lines import line_id
from salesmart.operators import model, summaries
from salesmart.sources import fs
from salesmart.sources.lake import RUN_DATE, overwrite_table

NAMED_TABLES = ("usuario", "usuario_resposta", "usuario_json")
LINES = "usuario_json"
STEPS = "_erasures"
REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, unattributed bigint"


def write_whole(df: DataFrame, path: str) -> str:
    """Replace a table, one folder per run date where it has run dates."""
    if RUN_DATE not in df.columns:
        return overwrite_table(df, path)
    df.write.mode("overwrite").partitionBy(RUN_DATE).parquet(path)
    return path


def belongs_to(table: str, seller_ids: list[int]) -> tuple[Column, Column]:
    """Whether a row names one of the sellers, and whether nobody can tell whom it names."""
    if table != LINES:
        return F.coalesce(F.col("id").isin(seller_ids), F.lit(False)), F.lit(False)
    named = line_id(F.col("line"))
    return F.coalesce(named.isin([str(x) for x in seller_ids]), F.lit(False)), named.isNull()


def erase_sellers(spark: SparkSession, lake: str, sales: DataFrame, marts: str, seller_ids: list[int]) -> DataFrame:
    """Erase all rows of the given sellers from the lake's seller tables; account for each table.

    ``lake`` holds the tables ``usuario``, ``usuario_resposta`` and ``usuario_json``. Sales keep
    their seller ids. ``dim_usuario`` and ``total_vendas_por_usuario`` in ``marts`` are built
    again from what is left. Landed lines whose seller cannot be told stay; they are counted as
    ``unattributed`` and listed by :func:`lines_for_review`.

    An erasure that stopped midway is completed first, with its own sellers; then all sellers
    asked for are erased. Another run finds nothing left to erase.
    """
    if not seller_ids:
        raise ValueError("no sellers to erase")
    lake = lake.rstrip("/")
    steps = f"{lake}/{STEPS}"
    state = json.loads(fs.read_pointer(spark, steps) or '{"done": true}')
    if not state["done"] and not set(seller_ids) <= set(state["sellers"]):
        erase_sellers(spark, lake, sales, marts, state["sellers"])
        state = {"done": True}

    def record() -> None:
        fs.publish_pointer(spark, steps, json.dumps(state))

    if state["done"]:
        number = len(fs.list_children(spark, steps))
        state = {"done": False, "sellers": seller_ids, "copies": f"{steps}/copies-{number}", "counts": {}, "replaced": []}
        record()
    for table in NAMED_TABLES:
        path, copy = f"{lake}/{table}", f"{state['copies']}/{table}"
        if table not in state["counts"]:
            rows = spark.read.parquet(path)
            named, unknown = belongs_to(table, state["sellers"])
            before = rows.agg(F.count("*"), F.count_if(named), F.count_if(unknown)).first()
            write_whole(rows.where(~named), copy)
            state["counts"][table] = [before[0], before[1], before[0] - before[1], before[2]]
            record()
        if table not in state["replaced"]:
            write_whole(spark.read.parquet(copy), path)
            state["replaced"].append(table)
            record()
    sellers = spark.read.parquet(f"{lake}/usuario")
    overwrite_table(model.dim_usuario(sellers), f"{marts.rstrip('/')}/dim_usuario")
    overwrite_table(summaries.total_vendas_por_usuario(sellers, sales), f"{marts.rstrip('/')}/total_vendas_por_usuario")
    state["done"] = True
    record()
    return spark.createDataFrame([(t, *state["counts"][t]) for t in NAMED_TABLES], REPORT)


def lines_for_review(spark: SparkSession, lake: str) -> DataFrame:
    """Landed lines that may still name anyone: no single JSON object, or no usable id."""
    lines = spark.read.parquet(f"{lake.rstrip('/')}/{LINES}")
    return lines.where(belongs_to(LINES, [])[1])
