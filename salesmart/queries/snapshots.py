"""Queries over the daily full snapshots of the sales table (``venda_snapshot``,
the raw zone kept as one table with a ``run_date`` column)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import changes, snapshots as ops
from salesmart.plans import archive, current_summaries, history, jobs
from salesmart.session import scratch_path
from salesmart.sources.tables import read_table

DIFF_FROM = dt.date(2020, 1, 7)
DIFF_TO = dt.date(2020, 1, 9)
LATE_LAG_DAYS = 7
STAGE_RUN_DATE = dt.date(2020, 1, 9)
EXTRACT_RUN_DATE = dt.date(2020, 1, 10)


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "venda_snapshot")


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw snapshot day: rows, distinct sales, repeats, revenue, NULL amounts."""
    return ops.snapshot_profile(_snapshots(spark, root))


def sales_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Sales added, removed or changed between 2020-01-07 and 2020-01-09."""
    return ops.sales_snapshot_diff(_snapshots(spark, root), DIFF_FROM, DIFF_TO)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Run dates that never landed between the first and the last one."""
    return ops.snapshot_gaps(_snapshots(spark, root))


def late_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales first seen in a snapshot more than 7 days after their sale date."""
    return ops.late_sales_report(_snapshots(spark, root), LATE_LAG_DAYS)


def sales_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every run date, in order, into a new history and return it."""
    target = scratch_path(spark, "sales_history")
    history.update_history(spark, target, _snapshots(spark, root))
    return history.read_history(spark, target)


def backfill_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact of every run date, partitioned by run date."""
    out = jobs.backfill_fact(_snapshots(spark, root), scratch_path(spark, "fact_by_run_date"))
    return spark.read.parquet(out).select(
        F.col("run_date").cast("date").alias("run_date"), "id_venda", "id_data", "id_usuario",
        "id_categoria", "valor_venda", "quantidade")


def stage_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stage one raw run date (fails when it never ran) and read it back."""
    stage = scratch_path(spark, "stage")
    path = jobs.stage_snapshot_table(spark, _snapshots(spark, root), stage, "venda", STAGE_RUN_DATE)
    return spark.read.parquet(path)


def extract_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole sales table as one run date's raw snapshot; read it back.

    The sales table is read as the operational database would return it; in
    production the source is ``read_jdbc_table``.
    """
    raw = scratch_path(spark, "raw")
    path = jobs.extract_snapshot(read_table(spark, root, "venda"), raw, "venda", EXTRACT_RUN_DATE)
    return spark.read.parquet(path).select(F.lit(EXTRACT_RUN_DATE).alias("run_date"), "*")


def explain_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Causes of each category's change of revenue from one run date to the next."""
    return changes.explain_revenue_change(read_table(spark, root, "venda_snapshot"))


def refresh_summaries_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply every run date's changes to stored sums; the three summaries after each day."""
    state = scratch_path(spark, "current-summaries")
    sellers, categories = read_table(spark, root, "usuario"), read_table(spark, root, "categoria")
    days = current_summaries.apply_days(spark, _snapshots(spark, root), state)
    return reduce(DataFrame.unionByName, (
        current_summaries.summaries_of_day(spark, state, day, sellers, categories) for day in days))


def archive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Archive all run dates as one full day plus changes, restore each and compare it."""
    path = scratch_path(spark, "archive")
    archive.archive_days(spark, _snapshots(spark, root), path)
    return archive.archive_report(spark, _snapshots(spark, root), path)


# Reference SQL (DuckDB).

_COLS = "id_venda, id_funcionario, id_categoria, data_venda, venda"

SNAPSHOT_PROFILE_SQL = f"""
WITH r AS (SELECT run_date, {_COLS}, COUNT(*) AS c FROM venda_snapshot GROUP BY run_date, {_COLS})
SELECT run_date, CAST(SUM(c) AS BIGINT) AS rows, COUNT(DISTINCT id_venda) AS distinct_sales,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeated_rows,
       CAST(SUM(venda * c) AS DECIMAL(20, 2)) AS total_vendas,
       CAST(SUM(CASE WHEN venda IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_amounts
FROM r GROUP BY run_date
"""

SALES_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {_COLS}, COUNT(*) AS c FROM venda_snapshot WHERE run_date = DATE '2020-01-07'
           GROUP BY {_COLS}),
b AS (SELECT {_COLS}, COUNT(*) AS c FROM venda_snapshot WHERE run_date = DATE '2020-01-09'
      GROUP BY {_COLS}),
j AS (SELECT COALESCE(a.id_venda, b.id_venda) AS id, a.c AS ca, b.c AS cb
      FROM a FULL JOIN b
        ON a.id_venda IS NOT DISTINCT FROM b.id_venda
       AND a.id_funcionario IS NOT DISTINCT FROM b.id_funcionario
       AND a.id_categoria IS NOT DISTINCT FROM b.id_categoria
       AND a.data_venda IS NOT DISTINCT FROM b.data_venda
       AND a.venda IS NOT DISTINCT FROM b.venda)
SELECT id AS id_venda,
       CASE WHEN SUM(COALESCE(ca, 0)) = 0 THEN 'added'
            WHEN SUM(COALESCE(cb, 0)) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM j GROUP BY id HAVING bool_or(ca IS DISTINCT FROM cb)
"""

SNAPSHOT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM venda_snapshot),
cal AS (SELECT CAST(x AS DATE) AS day
        FROM range((SELECT CAST(MIN(run_date) AS TIMESTAMP) FROM d),
                   (SELECT CAST(MAX(run_date) AS TIMESTAMP) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x))
SELECT day AS missing_run_date,
       (SELECT MAX(run_date) FROM d WHERE run_date < day) AS previous_run_date,
       (SELECT MIN(run_date) FROM d WHERE run_date > day) AS next_run_date
FROM cal WHERE day NOT IN (SELECT run_date FROM d)
"""

LATE_SALES_REPORT_SQL = f"""
WITH d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
           FROM (SELECT DISTINCT run_date FROM venda_snapshot)),
r AS (SELECT DISTINCT s.run_date, d.prev, s.id_venda, s.id_funcionario, s.id_categoria, s.data_venda,
             s.venda
      FROM venda_snapshot s JOIN d ON s.run_date = d.run_date WHERE d.prev IS NOT NULL)
SELECT run_date, prev AS previous_run_date, {_COLS},
       CAST(prev - data_venda AS INTEGER) AS days_late
FROM r
WHERE data_venda < prev - 7
  AND NOT EXISTS (SELECT 1 FROM venda_snapshot p WHERE p.run_date = r.prev AND p.id_venda = r.id_venda)
"""

SALES_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx
           FROM (SELECT DISTINCT run_date FROM venda_snapshot)),
p AS (SELECT DISTINCT {_COLS}, d.idx, d.run_date FROM venda_snapshot s JOIN d USING (run_date)),
i AS (SELECT *, idx - row_number() OVER (PARTITION BY {_COLS} ORDER BY idx) AS grp FROM p),
g AS (SELECT {_COLS}, MIN(run_date) AS valid_from, MAX(idx) AS last_idx FROM i GROUP BY {_COLS}, grp)
SELECT {_COLS}, valid_from, d.run_date AS valid_to FROM g LEFT JOIN d ON d.idx = g.last_idx + 1
"""

BACKFILL_MARTS_SQL = """
SELECT run_date, id_venda,
       CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS INTEGER) AS id_data,
       id_funcionario AS id_usuario, id_categoria, venda AS valor_venda, CAST(1 AS INTEGER) AS quantidade
FROM venda_snapshot
"""

STAGE_SALES_SNAPSHOT_SQL = f"SELECT {_COLS} FROM venda_snapshot WHERE run_date = DATE '2020-01-09'"

EXTRACT_SALES_SNAPSHOT_SQL = f"SELECT DATE '2020-01-10' AS run_date, {_COLS} FROM venda"

EXPLAIN_REVENUE_CHANGE_SQL = """
WITH d AS (SELECT run_date, LAG(run_date) OVER (ORDER BY run_date) AS previous FROM (SELECT DISTINCT run_date FROM venda_snapshot)),
s AS (SELECT d.run_date, d.previous, v.id_venda, v.id_categoria,
             SUM(CASE WHEN v.run_date = d.previous THEN coalesce(v.venda, 0) ELSE 0 END) AS opening,
             SUM(CASE WHEN v.run_date = d.run_date THEN coalesce(v.venda, 0) ELSE 0 END) AS closing,
             COUNT(*) FILTER (v.run_date = d.previous) AS b, COUNT(*) FILTER (v.run_date = d.run_date) AS a
      FROM d JOIN venda_snapshot v ON v.run_date IN (d.run_date, d.previous) WHERE d.previous IS NOT NULL GROUP BY ALL),
c AS (SELECT s.*, closing - opening AS change,
             CASE WHEN t.b = 0 THEN 'added' WHEN t.a = 0 THEN 'removed' WHEN s.a = 0 OR s.b = 0 THEN 'moved'
                  ELSE 'corrected' END AS cause
      FROM s JOIN (SELECT run_date, id_venda, SUM(a) AS a, SUM(b) AS b FROM s GROUP BY ALL) t USING (run_date, id_venda))
SELECT run_date, previous AS previous_run_date, id_categoria, CAST(SUM(opening) AS DECIMAL(20,2)) AS opening,
       CAST(SUM(CASE WHEN cause = 'added' THEN change ELSE 0 END) AS DECIMAL(20,2)) AS added,
       CAST(SUM(CASE WHEN cause = 'removed' THEN change ELSE 0 END) AS DECIMAL(20,2)) AS removed,
       CAST(SUM(CASE WHEN cause = 'moved' THEN change ELSE 0 END) AS DECIMAL(20,2)) AS moved,
       CAST(SUM(CASE WHEN cause = 'corrected' THEN change ELSE 0 END) AS DECIMAL(20,2)) AS corrected,
       CAST(SUM(closing) AS DECIMAL(20,2)) AS closing
FROM c GROUP BY run_date, previous, id_categoria
"""

REFRESH_SUMMARIES_FROM_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM venda_snapshot),
s AS (SELECT run_date, id_funcionario, SUM(venda) AS total FROM venda_snapshot GROUP BY ALL),
c AS (SELECT run_date, id_categoria, COUNT(id_venda) AS n, SUM(venda) AS total, COUNT(venda) AS valores
      FROM venda_snapshot GROUP BY ALL)
SELECT run_date, 'total_vendas_por_usuario' AS table_name, id, nome, CAST(coalesce(SUM(total), 0) AS DECIMAL(20,2)) AS total_vendas,
       CAST(NULL AS BIGINT) AS quantidade_vendas, CAST(NULL AS DOUBLE) AS media_vendas
FROM d CROSS JOIN usuario u LEFT JOIN s USING (run_date) WHERE s.id_funcionario = u.id GROUP BY ALL
UNION ALL
SELECT run_date, 'total_vendas_por_usuario', id, nome, 0, NULL, NULL FROM d CROSS JOIN (SELECT DISTINCT id, nome FROM usuario) u
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.run_date = d.run_date AND s.id_funcionario = u.id)
UNION ALL
SELECT d.run_date, 'quantidade_vendas_por_categoria', g.id, g.nome_categoria, NULL, CAST(coalesce(SUM(c.n), 0) AS BIGINT), NULL
FROM d CROSS JOIN categoria g LEFT JOIN c ON c.run_date = d.run_date AND c.id_categoria = g.id GROUP BY ALL
UNION ALL
SELECT d.run_date, 'media_vendas_por_categoria', g.id, g.nome_categoria, NULL, NULL,
       CAST(SUM(c.total) AS DOUBLE) / nullif(SUM(c.valores), 0)
FROM d CROSS JOIN categoria g LEFT JOIN c ON c.run_date = d.run_date AND c.id_categoria = g.id GROUP BY ALL
"""

ARCHIVE_SNAPSHOTS_SQL = """
WITH d AS (SELECT run_date, LAG(run_date) OVER (ORDER BY run_date) AS previous, n FROM (
  SELECT run_date, COUNT(*) AS n FROM venda_snapshot GROUP BY run_date)),
r AS (SELECT d.run_date, SUM(CASE WHEN v.run_date = d.run_date THEN 1 ELSE -1 END) AS more
      FROM d JOIN venda_snapshot v ON v.run_date IN (d.run_date, d.previous)
      GROUP BY d.run_date, id_venda, id_funcionario, id_categoria, data_venda, venda)
SELECT d.run_date, previous AS previous_run_date, n AS day_rows,
       CAST(SUM(CASE WHEN more > 0 THEN more ELSE 0 END) AS BIGINT) AS added_rows,
       CAST(SUM(CASE WHEN more < 0 THEN -more ELSE 0 END) AS BIGINT) AS removed_rows, n AS restored_rows
FROM d JOIN r USING (run_date) GROUP BY d.run_date, previous, n
"""
