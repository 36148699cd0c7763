"""The documented star and snowflake schemas as typed catalog tables.

Each table is created empty with its declared column types, then filled by
appending query results (columns matched by name) or literal rows. Primary
keys are not enforced by the catalog; violations are left to the checks.
Rerunning drops and recreates the tables, so counts never double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.operators import model
from salesmart.sources.catalog import (
    create_database,
    create_table,
    insert_select,
    insert_values,
    row_counts,
)


def _schema(spec: str) -> T.StructType:
    return T._parse_datatype_string(spec)


# Declared column types. Ids are bigint (they may exceed 32 bits) and names
# are unbounded strings; their documented lengths are checked separately.
STAR_TABLES = {
    "fato_vendas": "id_venda bigint, id_data int, id_funcionario bigint, id_categoria bigint, "
                   "valor_venda decimal(10,2), quantidade int",
    "dim_data": "id_data int, data date, dia int, mes int, ano int, trimestre int",
    "dim_funcionario": "id_funcionario bigint, nome string",
    "dim_categoria": "id_categoria bigint, nome_categoria string",
}

SNOWFLAKE_TABLES = {
    "fato_vendas": STAR_TABLES["fato_vendas"],
    "dim_ano": "id_ano int, ano int",
    "dim_mes": "id_mes int, mes int, nome_mes string",
    "dim_trimestre": "id_trimestre int, trimestre int, nome_trimestre string",
    "dim_data": "id_data int, data date, id_mes int, id_ano int, id_trimestre int",
    "dim_funcionario": "id_funcionario bigint, nome string, id_departamento int",
    "dim_departamento": "id_departamento int, nome_departamento string",
    "dim_categoria": "id_categoria bigint, nome_categoria string, id_grupo_categoria int",
    "dim_grupo_categoria": "id_grupo_categoria int, nome_grupo string",
}


def _create_all(spark: SparkSession, database: str, location: str | None,
                tables: dict[str, str]) -> dict[str, str]:
    create_database(spark, database, location)
    full = {}
    for name, spec in tables.items():
        full[name] = f"{database}.{name}"
        create_table(spark, full[name], _schema(spec))
    return full


def build_star_schema_tables(spark: SparkSession, sales: DataFrame, sellers: DataFrame,
                             categories: DataFrame, database: str,
                             location: str | None = None) -> DataFrame:
    """Create and fill the four star tables; ``(table_name, row_count)`` read back."""
    full = _create_all(spark, database, location, STAR_TABLES)
    insert_select(spark, full["fato_vendas"], model.star_fato_vendas(sales))
    insert_select(spark, full["dim_data"], model.dim_data(sales))
    insert_select(spark, full["dim_funcionario"], model.star_dim_funcionario(sellers))
    insert_select(spark, full["dim_categoria"], model.dim_categoria(categories))
    return row_counts(spark, full)


def build_snowflake_schema_tables(spark: SparkSession, sales: DataFrame, sellers: DataFrame,
                                  categories: DataFrame, database: str,
                                  location: str | None = None) -> DataFrame:
    """Create and fill the nine snowflake tables; ``(table_name, row_count)`` read back."""
    full = _create_all(spark, database, location, SNOWFLAKE_TABLES)
    insert_select(spark, full["fato_vendas"], model.star_fato_vendas(sales))
    insert_select(spark, full["dim_ano"], model.snow_dim_ano(sales))
    insert_select(spark, full["dim_mes"], model.snow_dim_mes(sales))
    insert_select(spark, full["dim_trimestre"], model.snow_dim_trimestre(sales))
    insert_select(spark, full["dim_data"], model.snow_dim_data(sales))
    insert_select(spark, full["dim_funcionario"], model.snow_dim_funcionario(sellers))
    insert_values(spark, full["dim_departamento"], model.DEPARTAMENTO_ROWS)
    insert_select(spark, full["dim_categoria"], model.snow_dim_categoria(categories))
    insert_values(spark, full["dim_grupo_categoria"], model.GRUPO_CATEGORIA_ROWS)
    return row_counts(spark, full)
