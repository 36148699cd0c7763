"""Mart tables (fact, dimensions, summaries) and the documented star and
snowflake tables, each built from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import model, summaries
from salesmart.session import scratch_path
from salesmart.sources.lake import overwrite_table
from salesmart.sources.tables import read_table


def _write_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = overwrite_table(df, f"{scratch_path(spark, 'marts')}/{name}")
    return spark.read.parquet(path)


def fato_venda(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the fact table; return it read back."""
    fact = model.fact_layout(model.fato_venda(read_table(spark, root, "venda")))
    return _write_mart(spark, "fato_venda", fact)


def dim_usuario(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the seller dimension; return it read back."""
    return _write_mart(spark, "dim_usuario", model.dim_usuario(read_table(spark, root, "usuario")))


def dim_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the category dimension; return it read back."""
    return _write_mart(spark, "dim_categoria",
                       model.dim_categoria(read_table(spark, root, "categoria")))


def dim_data(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the date dimension; return it read back."""
    return _write_mart(spark, "dim_data", model.dim_data(read_table(spark, root, "venda")))


def total_vendas_por_usuario(spark: SparkSession, root: str) -> DataFrame:
    """Build and write revenue per seller; return it read back."""
    df = summaries.total_vendas_por_usuario(read_table(spark, root, "usuario"),
                                            read_table(spark, root, "venda"))
    return _write_mart(spark, "total_vendas_por_usuario", df)


def quantidade_vendas_por_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the sale count per category; return it read back."""
    df = summaries.quantidade_vendas_por_categoria(read_table(spark, root, "categoria"),
                                                   read_table(spark, root, "venda"))
    return _write_mart(spark, "quantidade_vendas_por_categoria", df)


def media_vendas_por_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the mean amount per category; return it read back."""
    df = summaries.media_vendas_por_categoria(read_table(spark, root, "categoria"),
                                              read_table(spark, root, "venda"))
    return _write_mart(spark, "media_vendas_por_categoria", df)


def star_fato_vendas(spark: SparkSession, root: str) -> DataFrame:
    """The documented fact, seller under id_funcionario."""
    return model.star_fato_vendas(read_table(spark, root, "venda"))


def star_dim_funcionario(spark: SparkSession, root: str) -> DataFrame:
    """The documented seller dimension."""
    return model.star_dim_funcionario(read_table(spark, root, "usuario"))


def snow_dim_funcionario(spark: SparkSession, root: str) -> DataFrame:
    """Snowflake sellers, all in department 1."""
    return model.snow_dim_funcionario(read_table(spark, root, "usuario"))


def snow_dim_categoria(spark: SparkSession, root: str) -> DataFrame:
    """Snowflake categories, all in category group 1."""
    return model.snow_dim_categoria(read_table(spark, root, "categoria"))


def snow_dim_ano(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale years."""
    return model.snow_dim_ano(read_table(spark, root, "venda"))


def snow_dim_mes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale months with their English names."""
    return model.snow_dim_mes(read_table(spark, root, "venda"))


def snow_dim_trimestre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale quarters with 'Q' labels."""
    return model.snow_dim_trimestre(read_table(spark, root, "venda"))


def snow_dim_data(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale dates with keys into month, year and quarter."""
    return model.snow_dim_data(read_table(spark, root, "venda"))


# Reference SQL (DuckDB) for the queries above, over views named after the
# input tables.

_DATE_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"

FATO_VENDA_SQL = f"""
SELECT id_venda, {_DATE_KEY.format(d='data_venda')} AS id_data, id_funcionario AS id_usuario,
       id_categoria, venda AS valor_venda, CAST(1 AS INTEGER) AS quantidade
FROM venda
"""

STAR_FATO_VENDAS_SQL = f"""
SELECT id_venda, {_DATE_KEY.format(d='data_venda')} AS id_data, id_funcionario,
       id_categoria, venda AS valor_venda, CAST(1 AS INTEGER) AS quantidade
FROM venda
"""

DIM_USUARIO_SQL = "SELECT id AS id_usuario, nome FROM usuario"

STAR_DIM_FUNCIONARIO_SQL = "SELECT id AS id_funcionario, nome FROM usuario"

SNOW_DIM_FUNCIONARIO_SQL = (
    "SELECT id AS id_funcionario, nome, CAST(1 AS INTEGER) AS id_departamento FROM usuario")

DIM_CATEGORIA_SQL = "SELECT id AS id_categoria, nome_categoria FROM categoria"

SNOW_DIM_CATEGORIA_SQL = ("SELECT id AS id_categoria, nome_categoria, "
                          "CAST(1 AS INTEGER) AS id_grupo_categoria FROM categoria")

DIM_DATA_SQL = f"""
SELECT DISTINCT {_DATE_KEY.format(d='data_venda')} AS id_data, data_venda AS data,
       CAST(day(data_venda) AS INTEGER) AS dia, CAST(month(data_venda) AS INTEGER) AS mes,
       CAST(year(data_venda) AS INTEGER) AS ano, CAST(quarter(data_venda) AS INTEGER) AS trimestre
FROM venda
"""

SNOW_DIM_DATA_SQL = f"""
SELECT DISTINCT {_DATE_KEY.format(d='data_venda')} AS id_data, data_venda AS data,
       CAST(month(data_venda) AS INTEGER) AS id_mes, CAST(year(data_venda) AS INTEGER) AS id_ano,
       CAST(quarter(data_venda) AS INTEGER) AS id_trimestre
FROM venda
"""

SNOW_DIM_ANO_SQL = """
SELECT DISTINCT CAST(year(data_venda) AS INTEGER) AS id_ano, CAST(year(data_venda) AS INTEGER) AS ano
FROM venda
"""

SNOW_DIM_MES_SQL = """
SELECT DISTINCT CAST(month(data_venda) AS INTEGER) AS id_mes, CAST(month(data_venda) AS INTEGER) AS mes,
       monthname(data_venda) AS nome_mes
FROM venda
"""

SNOW_DIM_TRIMESTRE_SQL = """
SELECT DISTINCT CAST(quarter(data_venda) AS INTEGER) AS id_trimestre,
       CAST(quarter(data_venda) AS INTEGER) AS trimestre,
       'Q' || CAST(quarter(data_venda) AS VARCHAR) AS nome_trimestre
FROM venda
"""
