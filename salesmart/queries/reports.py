"""Revenue, count and ranking reports over the sales table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import rankings, reports
from salesmart.sources.tables import read_table

REPORT_YEAR = 2018
TOP_SALES = 5
TOP_SELLERS = 10
TOP_PER_CATEGORY = 3
PARETO_SHARE = 0.8
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "venda")


def total_vendas_por_ano(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per year of the sale date; NULL dates form their own row."""
    return reports.total_vendas_por_ano(_sales(spark, root))


def vendas_por_mes_2018(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of 2018, ascending by month."""
    return reports.vendas_por_mes(_sales(spark, root), REPORT_YEAR)


def vendas_por_trimestre(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per year and quarter ('Q1'..'Q4'), sorted, NULLs last."""
    return reports.vendas_por_trimestre(_sales(spark, root))


def top_5_maiores_vendas(spark: SparkSession, root: str) -> DataFrame:
    """The five largest sales, NULL amounts last, ties by sale id."""
    return reports.top_maiores_vendas(_sales(spark, root), TOP_SALES)


def vendas_do_ano(spark: SparkSession, root: str) -> DataFrame:
    """The sales dated in 2018, all columns unchanged."""
    return reports.vendas_do_ano(_sales(spark, root), REPORT_YEAR)


def vendas_por_categoria_e_ano(spark: SparkSession, root: str) -> DataFrame:
    """Sale count and revenue per category id and year."""
    return reports.vendas_por_categoria_e_ano(_sales(spark, root))


def vendas_por_usuario_e_mes(spark: SparkSession, root: str) -> DataFrame:
    """Sale count and revenue per seller id and calendar month."""
    return reports.vendas_por_usuario_e_mes(_sales(spark, root))


def vendas_rollup_calendario(spark: SparkSession, root: str) -> DataFrame:
    """Revenue at month, quarter, year and grand-total level in one result."""
    return reports.vendas_rollup_calendario(_sales(spark, root))


def participacao_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category id and its share of all revenue."""
    return reports.participacao_categoria(_sales(spark, root))


def receita_acumulada_por_usuario(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per seller with its running total."""
    return reports.receita_acumulada_por_usuario(_sales(spark, root))


def crescimento_mensal_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth per category id."""
    return reports.crescimento_mensal_categoria(_sales(spark, root))


def atividade_vendedor(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: sale count, first and last date, active days, amount statistics."""
    return reports.atividade_vendedor(_sales(spark, root))


def receita_diaria_calendario(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue over a dense 2016-2019 calendar, zero on empty days."""
    return reports.receita_diaria_calendario(_sales(spark, root), CALENDAR_START, CALENDAR_END)


def vendas_por_dia_da_semana(spark: SparkSession, root: str) -> DataFrame:
    """Sale count, revenue and mean amount per ISO day of week."""
    return reports.vendas_por_dia_da_semana(_sales(spark, root))


def vendas_atipicas(spark: SparkSession, root: str) -> DataFrame:
    """Sales more than three standard deviations from their category's mean."""
    return reports.vendas_atipicas(_sales(spark, root))


def top_vendedores(spark: SparkSession, root: str) -> DataFrame:
    """The ten sellers with the highest revenue."""
    return rankings.top_vendedores(_sales(spark, root), TOP_SELLERS)


def top_vendas_por_categoria(spark: SparkSession, root: str) -> DataFrame:
    """The three largest sales of each category id."""
    return rankings.top_vendas_por_categoria(_sales(spark, root), TOP_PER_CATEGORY)


def ranking_vendedor_por_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by revenue inside each category; ties share a rank."""
    return rankings.ranking_vendedor_por_categoria(_sales(spark, root))


def pareto_vendedores(spark: SparkSession, root: str) -> DataFrame:
    """The smallest set of top sellers making at least 80% of revenue."""
    return rankings.pareto_vendedores(_sales(spark, root), PARETO_SHARE)


# Reference SQL (DuckDB) for the reports above.

_TOTAL = "CAST(SUM(venda) AS DECIMAL(20, 2))"
_YEAR_2018 = "data_venda >= DATE '2018-01-01' AND data_venda < DATE '2019-01-01'"

TOTAL_VENDAS_POR_ANO_SQL = f"""
SELECT CAST(year(data_venda) AS INTEGER) AS ano, {_TOTAL} AS total_vendas
FROM venda GROUP BY year(data_venda)
"""

VENDAS_POR_MES_2018_SQL = f"""
SELECT CAST(month(data_venda) AS INTEGER) AS mes, {_TOTAL} AS total_vendas
FROM venda WHERE {_YEAR_2018}
GROUP BY month(data_venda) ORDER BY mes
"""

VENDAS_POR_TRIMESTRE_SQL = f"""
SELECT CAST(year(data_venda) AS INTEGER) AS ano,
       'Q' || CAST(quarter(data_venda) AS VARCHAR) AS trimestre, {_TOTAL} AS total_vendas
FROM venda GROUP BY year(data_venda), quarter(data_venda)
ORDER BY ano NULLS LAST, trimestre NULLS LAST
"""

TOP_5_MAIORES_VENDAS_SQL = """
SELECT id_venda, id_categoria, data_venda, venda FROM venda
ORDER BY venda DESC NULLS LAST, id_venda LIMIT 5
"""

VENDAS_DO_ANO_SQL = f"SELECT * FROM venda WHERE {_YEAR_2018}"

VENDAS_POR_CATEGORIA_E_ANO_SQL = f"""
SELECT id_categoria, CAST(year(data_venda) AS INTEGER) AS ano, COUNT(*) AS n_vendas,
       {_TOTAL} AS total_vendas
FROM venda GROUP BY id_categoria, year(data_venda)
"""

VENDAS_POR_USUARIO_E_MES_SQL = f"""
SELECT id_funcionario, CAST(year(data_venda) AS INTEGER) AS ano,
       CAST(month(data_venda) AS INTEGER) AS mes, COUNT(*) AS n_vendas, {_TOTAL} AS total_vendas
FROM venda WHERE id_funcionario IS NOT NULL AND data_venda IS NOT NULL
GROUP BY id_funcionario, year(data_venda), month(data_venda)
"""

VENDAS_ROLLUP_CALENDARIO_SQL = f"""
SELECT CASE GROUPING(ano, trimestre, mes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS nivel,
       ano, trimestre, mes, COUNT(*) AS n_vendas, {_TOTAL} AS total_vendas
FROM (SELECT CAST(year(data_venda) AS INTEGER) AS ano, CAST(quarter(data_venda) AS INTEGER) AS trimestre,
             CAST(month(data_venda) AS INTEGER) AS mes, venda
      FROM venda WHERE data_venda IS NOT NULL)
GROUP BY ROLLUP (ano, trimestre, mes)
"""

TOP_VENDEDORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_vendas DESC, id_funcionario) AS INTEGER) AS posicao,
       id_funcionario, total_vendas
FROM (SELECT id_funcionario, CAST(SUM(venda) AS DECIMAL(20, 2)) AS total_vendas
      FROM venda WHERE id_funcionario IS NOT NULL
      GROUP BY id_funcionario HAVING SUM(venda) IS NOT NULL)
QUALIFY posicao <= 10
"""

TOP_VENDAS_POR_CATEGORIA_SQL = """
SELECT id_categoria,
       CAST(row_number() OVER (PARTITION BY id_categoria ORDER BY venda DESC, id_venda) AS INTEGER)
         AS posicao,
       id_venda, data_venda, venda
FROM venda WHERE id_categoria IS NOT NULL AND venda IS NOT NULL
QUALIFY posicao <= 3
"""

PARTICIPACAO_CATEGORIA_SQL = f"""
SELECT id_categoria, {_TOTAL} AS total_vendas,
       CAST(SUM(venda) AS DOUBLE) / (SELECT CAST(SUM(venda) AS DOUBLE) FROM venda) AS share
FROM venda GROUP BY id_categoria
"""

RECEITA_ACUMULADA_POR_USUARIO_SQL = """
WITH m AS (
  SELECT id_funcionario, CAST(year(data_venda) AS INTEGER) AS ano,
         CAST(month(data_venda) AS INTEGER) AS mes,
         CAST(COALESCE(SUM(venda), 0) AS DECIMAL(20, 2)) AS total_mes
  FROM venda WHERE id_funcionario IS NOT NULL AND data_venda IS NOT NULL
  GROUP BY id_funcionario, year(data_venda), month(data_venda))
SELECT id_funcionario, ano, mes, total_mes,
       CAST(SUM(total_mes) OVER (PARTITION BY id_funcionario ORDER BY ano, mes
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(30, 2)) AS acumulado
FROM m
"""

CRESCIMENTO_MENSAL_CATEGORIA_SQL = """
WITH m AS (
  SELECT id_categoria, CAST(year(data_venda) AS INTEGER) AS ano,
         CAST(month(data_venda) AS INTEGER) AS mes,
         year(data_venda) * 12 + month(data_venda) - 1 AS idx,
         CAST(COALESCE(SUM(venda), 0) AS DECIMAL(20, 2)) AS total_mes
  FROM venda WHERE id_categoria IS NOT NULL AND data_venda IS NOT NULL
  GROUP BY id_categoria, year(data_venda), month(data_venda))
SELECT a.id_categoria, a.ano, a.mes, a.total_mes, p.total_mes AS total_anterior,
       CASE WHEN p.total_mes <> 0
            THEN CAST(a.total_mes - p.total_mes AS DOUBLE) / CAST(p.total_mes AS DOUBLE) END AS growth
FROM m a LEFT JOIN m p ON a.id_categoria = p.id_categoria AND p.idx = a.idx - 1
"""

ATIVIDADE_VENDEDOR_SQL = """
SELECT id_funcionario, COUNT(*) AS n_vendas, MIN(data_venda) AS primeira_venda,
       MAX(data_venda) AS ultima_venda, COUNT(DISTINCT data_venda) AS dias_ativos,
       CAST(SUM(venda) AS DECIMAL(20, 2)) AS total_vendas, MIN(venda) AS minimo, MAX(venda) AS maximo,
       CASE WHEN COUNT(venda) > 0 THEN CAST(SUM(venda) AS DOUBLE) / COUNT(venda) END AS media
FROM venda WHERE id_funcionario IS NOT NULL GROUP BY id_funcionario
"""

PARETO_VENDEDORES_SQL = """
WITH r AS (
  SELECT id_funcionario, SUM(venda) AS t FROM venda WHERE id_funcionario IS NOT NULL
  GROUP BY id_funcionario HAVING SUM(venda) IS NOT NULL),
o AS (
  SELECT id_funcionario, t,
         row_number() OVER (ORDER BY t DESC, id_funcionario) AS pos,
         SUM(t) OVER (ORDER BY t DESC, id_funcionario ROWS UNBOUNDED PRECEDING) AS run,
         SUM(t) OVER () AS grand
  FROM r)
SELECT CAST(pos AS INTEGER) AS posicao, id_funcionario, CAST(t AS DECIMAL(20, 2)) AS total_vendas,
       CAST(run AS DOUBLE) / CAST(grand AS DOUBLE) AS cumulative_share
FROM o WHERE run - t < 0.8 * grand
"""

RECEITA_DIARIA_CALENDARIO_SQL = """
SELECT CAST(t.d AS DATE) AS data, COUNT(v.data_venda) AS n_vendas,
       CAST(COALESCE(SUM(v.venda), 0) AS DECIMAL(20, 2)) AS total_vendas
FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY) AS t(d)
LEFT JOIN venda v ON v.data_venda = CAST(t.d AS DATE)
GROUP BY CAST(t.d AS DATE)
"""

VENDAS_POR_DIA_DA_SEMANA_SQL = f"""
SELECT CAST(isodow(data_venda) AS INTEGER) AS dia_semana, COUNT(*) AS n_vendas,
       {_TOTAL} AS total_vendas,
       CASE WHEN COUNT(venda) > 0 THEN CAST(SUM(venda) AS DOUBLE) / COUNT(venda) END AS media
FROM venda WHERE data_venda IS NOT NULL GROUP BY isodow(data_venda)
"""

RANKING_VENDEDOR_POR_CATEGORIA_SQL = """
WITH p AS (
  SELECT id_categoria, id_funcionario, CAST(SUM(venda) AS DECIMAL(20, 2)) AS total_vendas
  FROM venda
  WHERE id_categoria IS NOT NULL AND id_funcionario IS NOT NULL AND venda IS NOT NULL
  GROUP BY id_categoria, id_funcionario)
SELECT id_categoria, id_funcionario, total_vendas,
       CAST(rank() OVER (PARTITION BY id_categoria ORDER BY total_vendas DESC) AS INTEGER) AS posicao
FROM p
"""

VENDAS_ATIPICAS_SQL = """
WITH r AS (SELECT * FROM venda WHERE id_categoria IS NOT NULL AND venda IS NOT NULL),
s AS (SELECT id_categoria, AVG(CAST(venda AS DOUBLE)) AS m, STDDEV_POP(CAST(venda AS DOUBLE)) AS sd
      FROM r GROUP BY id_categoria)
SELECT r.id_venda, r.id_categoria, r.venda, (CAST(r.venda AS DOUBLE) - s.m) / s.sd AS z
FROM r JOIN s ON r.id_categoria = s.id_categoria
WHERE s.sd > 0 AND abs((CAST(r.venda AS DOUBLE) - s.m) / s.sd) > 3
"""
