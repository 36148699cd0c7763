"""Constraint checks, profiles and integrity reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import integrity, model, quality, summaries
from salesmart.sources.tables import read_parquet, read_table, table_path


def mart_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven mart tables as DataFrames over the input tables (unwritten)."""
    venda = read_table(spark, root, "venda")
    usuario = read_table(spark, root, "usuario")
    categoria = read_table(spark, root, "categoria")
    return {
        "fato_venda": model.fato_venda(venda),
        "dim_data": model.dim_data(venda),
        "dim_usuario": model.dim_usuario(usuario),
        "dim_categoria": model.dim_categoria(categoria),
        "total_vendas_por_usuario": summaries.total_vendas_por_usuario(usuario, venda),
        "quantidade_vendas_por_categoria": summaries.quantidade_vendas_por_categoria(categoria, venda),
        "media_vendas_por_categoria": summaries.media_vendas_por_categoria(categoria, venda),
    }


def check_sales_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids that are NULL or stored more than once."""
    return quality.check_primary_key(read_table(spark, root, "venda"), ["id_venda"])


def check_mart_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated key values of the seven mart tables."""
    return quality.check_mart_primary_keys(mart_frames(spark, root))


def check_summary_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the summaries' NOT NULL columns."""
    return quality.check_summary_not_null(mart_frames(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Values too large or too long for the serving schema's types."""
    return quality.check_mart_type_bounds(mart_frames(spark, root))


def validate_marts(spark: SparkSession, root: str) -> DataFrame:
    """Every declared constraint of the marts with its violation count."""
    return quality.validate_marts(mart_frames(spark, root), strict=False)


def describe_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names, positions and types of the staged inputs, as they are stored."""
    tables = {name: read_parquet(spark, table_path(root, name)) for name in ("venda", "usuario", "categoria")}
    return quality.describe_schema(spark, tables)


def profile_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per sales column: rows, NULLs, distinct values, minimum and maximum."""
    return quality.profile_columns(read_table(spark, root, "venda"))


def duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Repeated sale ids classified as exact repeats or conflicts."""
    return integrity.duplicate_sales(read_table(spark, root, "venda"))


def dedup_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale rows, flagging ids with conflicting versions."""
    return integrity.dedup_sales(read_table(spark, root, "venda"))


def dedup_sellers(spark: SparkSession, root: str) -> DataFrame:
    """One row per seller id with one stored name and the name count."""
    return integrity.dedup_sellers(read_table(spark, root, "usuario"))


def dedup_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per category id with one name and the name count."""
    return integrity.dedup_categories(read_table(spark, root, "categoria"))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose seller or category is NULL or unknown."""
    return integrity.orphan_sales(read_table(spark, root, "venda"), read_table(spark, root, "usuario"),
                                  read_table(spark, root, "categoria"))


def sellers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Seller ids that no sale names."""
    return integrity.sellers_without_sales(read_table(spark, root, "usuario"),
                                           read_table(spark, root, "venda"))


def reconcile_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Fact revenue against the seller summary, with what is unmatched or repeated."""
    return integrity.reconcile_revenue(read_table(spark, root, "venda"),
                                       read_table(spark, root, "usuario"))


def vendas_enriquecidas(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with calendar parts and seller and category names."""
    return integrity.vendas_enriquecidas(read_table(spark, root, "venda"),
                                         read_table(spark, root, "usuario"),
                                         read_table(spark, root, "categoria"))


# Reference SQL (DuckDB).

DESCRIBE_SCHEMA_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('venda', 'usuario', 'categoria')
"""

CHECK_SALES_PRIMARY_KEY_SQL = """
SELECT id_venda, COUNT(*) AS n FROM venda GROUP BY id_venda HAVING COUNT(*) > 1 OR id_venda IS NULL
"""

DUPLICATE_SALES_SQL = """
WITH v AS (SELECT id_venda, id_funcionario, id_categoria, data_venda, venda, COUNT(*) AS c
           FROM venda WHERE id_venda IS NOT NULL
           GROUP BY id_venda, id_funcionario, id_categoria, data_venda, venda)
SELECT id_venda, SUM(c) AS n_rows, COUNT(*) AS n_versions,
       CASE WHEN COUNT(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM v GROUP BY id_venda HAVING SUM(c) > 1
"""

DEDUP_SALES_SQL = """
WITH d AS (SELECT DISTINCT id_venda, id_funcionario, id_categoria, data_venda, venda FROM venda)
SELECT d.*, COUNT(*) OVER (PARTITION BY id_venda) > 1 AS conflicting FROM d
"""

DEDUP_CATEGORIES_N_NAMES_SQL = """
SELECT id, CAST(COUNT(DISTINCT nome_categoria) AS INTEGER) AS n_names FROM categoria GROUP BY id
"""

DEDUP_SELLERS_N_NAMES_SQL = """
SELECT id, CAST(COUNT(DISTINCT nome) AS INTEGER) AS n_names FROM usuario GROUP BY id
"""

ORPHAN_SALES_SQL = """
SELECT id_venda, id_funcionario, id_categoria,
       CASE WHEN id_funcionario IS NULL THEN 'null'
            WHEN id_funcionario NOT IN (SELECT id FROM usuario WHERE id IS NOT NULL) THEN 'unknown' END
         AS seller_issue,
       CASE WHEN id_categoria IS NULL THEN 'null'
            WHEN id_categoria NOT IN (SELECT id FROM categoria WHERE id IS NOT NULL) THEN 'unknown' END
         AS category_issue
FROM venda
WHERE id_funcionario IS NULL OR id_categoria IS NULL
   OR id_funcionario NOT IN (SELECT id FROM usuario WHERE id IS NOT NULL)
   OR id_categoria NOT IN (SELECT id FROM categoria WHERE id IS NOT NULL)
"""

SELLERS_WITHOUT_SALES_SQL = """
SELECT DISTINCT id FROM usuario
WHERE id NOT IN (SELECT id_funcionario FROM venda WHERE id_funcionario IS NOT NULL)
"""

VENDAS_ENRIQUECIDAS_SQL = """
WITH un AS (SELECT id, MIN(nome) AS nome FROM usuario GROUP BY id),
cn AS (SELECT id, MIN(nome_categoria) AS nome_categoria FROM categoria GROUP BY id)
SELECT v.id_venda, v.data_venda, CAST(year(v.data_venda) AS INTEGER) AS ano,
       CAST(month(v.data_venda) AS INTEGER) AS mes, CAST(quarter(v.data_venda) AS INTEGER) AS trimestre,
       v.id_funcionario, un.nome, v.id_categoria, cn.nome_categoria, v.venda
FROM venda v LEFT JOIN un ON v.id_funcionario = un.id LEFT JOIN cn ON v.id_categoria = cn.id
"""

PROFILE_SALES_SQL = """
SELECT 'id_venda' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id_venda) AS nulls,
       COUNT(DISTINCT id_venda) AS distinct_values, CAST(MIN(id_venda) AS VARCHAR) AS min_value,
       CAST(MAX(id_venda) AS VARCHAR) AS max_value FROM venda
UNION ALL SELECT 'id_funcionario', COUNT(*), COUNT(*) - COUNT(id_funcionario), COUNT(DISTINCT id_funcionario),
       CAST(MIN(id_funcionario) AS VARCHAR), CAST(MAX(id_funcionario) AS VARCHAR) FROM venda
UNION ALL SELECT 'id_categoria', COUNT(*), COUNT(*) - COUNT(id_categoria), COUNT(DISTINCT id_categoria),
       CAST(MIN(id_categoria) AS VARCHAR), CAST(MAX(id_categoria) AS VARCHAR) FROM venda
UNION ALL SELECT 'data_venda', COUNT(*), COUNT(*) - COUNT(data_venda), COUNT(DISTINCT data_venda),
       strftime(MIN(data_venda), '%Y-%m-%d'), strftime(MAX(data_venda), '%Y-%m-%d') FROM venda
UNION ALL SELECT 'venda', COUNT(*), COUNT(*) - COUNT(venda), COUNT(DISTINCT venda),
       CAST(MIN(venda) AS VARCHAR), CAST(MAX(venda) AS VARCHAR) FROM venda
"""
