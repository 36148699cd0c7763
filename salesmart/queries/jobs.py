"""End-to-end jobs run over the input tables: build, publish and the catalog
schemas. Each call writes under a fresh folder of the checkpoint directory."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import jobs, keyed_marts, schema_tables
from salesmart.session import scratch_path
from salesmart.sources.lake import select_day, snapshot_write
from salesmart.sources.tables import read_table

BUILD_RUN_DATE = dt.date(2020, 1, 10)


def _stage_inputs(spark: SparkSession, root: str, run_date: dt.date) -> str:
    """Stage the three input tables as one run date's snapshots."""
    stage = scratch_path(spark, "stage")
    for name in ("venda", "usuario", "categoria"):
        snapshot_write(read_table(spark, root, name), stage, name, run_date)
    return stage


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the seven mart tables from one day's stage snapshots; report them."""
    stage = _stage_inputs(spark, root, BUILD_RUN_DATE)
    _, report = jobs.build_marts_for_day(spark, stage, scratch_path(spark, "analytics"), BUILD_RUN_DATE)
    return report


def publish_marts_atomically(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts and publish them as one serving version; report what
    readers of the serving zone see."""
    stage = _stage_inputs(spark, root, BUILD_RUN_DATE)
    paths, _ = jobs.build_marts_for_day(spark, stage, scratch_path(spark, "analytics"), BUILD_RUN_DATE)
    serving = scratch_path(spark, "serving")
    jobs.publish_marts_atomically(spark, paths, serving, BUILD_RUN_DATE)
    return jobs.serving_report(spark, serving)


def serving_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts of two run dates in turn, then compare what readers get
    with the marts of the second."""
    snapshots = read_table(spark, root, "venda_snapshot")
    serving = scratch_path(spark, "serving")
    for day in (BUILD_RUN_DATE - dt.timedelta(days=1), BUILD_RUN_DATE):
        paths, _ = jobs.build_marts(spark, select_day(snapshots, day), read_table(spark, root, "usuario"),
                                    read_table(spark, root, "categoria"), scratch_path(spark, "analytics"))
        jobs.publish_marts_atomically(spark, paths, serving, day)
    return jobs.check_serving(spark, paths, serving, BUILD_RUN_DATE)


def build_keyed_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the seven marts with every declared key holding; report them and the quarantined sales."""
    return keyed_marts.build_keyed_marts(
        spark, *(read_table(spark, root, t) for t in ("venda", "usuario", "categoria")), scratch_path(spark, "analytics"))


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def build_star_schema_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the four star tables in a new catalog database, fill them, and
    report their row counts."""
    db = _database("star")
    return schema_tables.build_star_schema_tables(
        spark, read_table(spark, root, "venda"), read_table(spark, root, "usuario"),
        read_table(spark, root, "categoria"), db, scratch_path(spark, db))


def build_snowflake_schema_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the nine snowflake tables in a new catalog database, fill them,
    and report their row counts."""
    db = _database("snowflake")
    return schema_tables.build_snowflake_schema_tables(
        spark, read_table(spark, root, "venda"), read_table(spark, root, "usuario"),
        read_table(spark, root, "categoria"), db, scratch_path(spark, db))


# Reference SQL (DuckDB).

BUILD_STAR_SCHEMA_TABLES_SQL = """
SELECT 'fato_vendas' AS table_name, COUNT(*) AS row_count FROM venda
UNION ALL SELECT 'dim_data', COUNT(DISTINCT data_venda) + MAX(CASE WHEN data_venda IS NULL THEN 1 ELSE 0 END)
  FROM venda
UNION ALL SELECT 'dim_funcionario', COUNT(*) FROM usuario
UNION ALL SELECT 'dim_categoria', COUNT(*) FROM categoria
"""

BUILD_SNOWFLAKE_SCHEMA_TABLES_SQL = """
SELECT 'fato_vendas' AS table_name, COUNT(*) AS row_count FROM venda
UNION ALL SELECT 'dim_ano', COUNT(*) FROM (SELECT DISTINCT year(data_venda) FROM venda)
UNION ALL SELECT 'dim_mes', COUNT(*) FROM (SELECT DISTINCT month(data_venda) FROM venda)
UNION ALL SELECT 'dim_trimestre', COUNT(*) FROM (SELECT DISTINCT quarter(data_venda) FROM venda)
UNION ALL SELECT 'dim_data', COUNT(*) FROM (SELECT DISTINCT data_venda FROM venda)
UNION ALL SELECT 'dim_funcionario', COUNT(*) FROM usuario
UNION ALL SELECT 'dim_departamento', 1
UNION ALL SELECT 'dim_categoria', COUNT(*) FROM categoria
UNION ALL SELECT 'dim_grupo_categoria', 1
"""

BUILD_KEYED_MARTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM venda),
v AS (SELECT *, COUNT(*) OVER (PARTITION BY id_venda) > 1 AS bad FROM d),
s AS (SELECT * FROM v WHERE NOT bad),
u AS (SELECT DISTINCT id FROM usuario), c AS (SELECT DISTINCT id FROM categoria),
days AS (SELECT DISTINCT data_venda FROM s WHERE data_venda IS NOT NULL),
m AS (SELECT c.id, AVG(CAST(s.venda AS DOUBLE)) AS media FROM c LEFT JOIN s ON s.id_categoria = c.id GROUP BY c.id)
SELECT 'fato_venda' AS table_name, COUNT(*) AS row_count, CAST(SUM(venda) AS DOUBLE) AS column_total FROM s
UNION ALL SELECT 'dim_categoria', COUNT(*), CAST(SUM(id) AS DOUBLE) FROM c
UNION ALL SELECT 'dim_usuario', COUNT(*), CAST(SUM(id) AS DOUBLE) FROM u
UNION ALL SELECT 'dim_data', COUNT(*),
  CAST(SUM(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda)) AS DOUBLE) FROM days
UNION ALL SELECT 'total_vendas_por_usuario', (SELECT COUNT(*) FROM u), CAST(SUM(venda) AS DOUBLE) FROM s JOIN u ON id_funcionario = id
UNION ALL SELECT 'quantidade_vendas_por_categoria', (SELECT COUNT(*) FROM c), CAST(COUNT(*) AS DOUBLE) FROM s JOIN c ON id_categoria = id
UNION ALL SELECT 'media_vendas_por_categoria', COUNT(*), SUM(media) FROM m
UNION ALL SELECT 'quarantine_venda', COUNT(*), NULL FROM v WHERE bad
"""
