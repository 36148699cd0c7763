"""Star and snowflake schema tables built from sales, sellers and categories.

The fact keeps one row per sale row (nothing is filtered or deduplicated); the
seller and category dimensions rename their source rows without deduplication;
calendar dimensions hold one row per distinct value *seen in sales* (not a
dense calendar), including an all-NULL row when a sale has no date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key

SELLER_KEY = "id_usuario"
DOCUMENTED_SELLER_KEY = "id_funcionario"

# Placeholder parents of the snowflake schema: one department and one
# category group, with these ids and names.
DEPARTAMENTO_ROWS = [(1, "Vendas")]
GRUPO_CATEGORIA_ROWS = [(1, "Produtos")]


def fato_venda(sales: DataFrame, seller_key: str = SELLER_KEY) -> DataFrame:
    """Fact: one row per sale row, date replaced by its yyyyMMdd key, quantity 1."""
    return sales.select(
        F.col("id_venda"),
        date_key("data_venda").alias("id_data"),
        F.col("id_funcionario").alias(seller_key),
        F.col("id_categoria"),
        F.col("venda").alias("valor_venda"),
        F.lit(1).cast("int").alias("quantidade"),
    )


def fact_layout(fact: DataFrame) -> DataFrame:
    """Order each file of the fact by date key before writing it.

    Parquet keeps min/max statistics per row group, so sorted files let a date
    filter on the fact skip most row groups. Each task sorts only its own rows;
    nothing is shuffled.
    """
    return fact.sortWithinPartitions("id_data")


def star_fato_vendas(sales: DataFrame) -> DataFrame:
    """The documented fact, keeping the seller under ``id_funcionario``."""
    return fato_venda(sales, seller_key=DOCUMENTED_SELLER_KEY)


def dim_usuario(sellers: DataFrame, seller_key: str = SELLER_KEY) -> DataFrame:
    """Seller dimension: every seller row renamed, no deduplication."""
    return sellers.select(F.col("id").alias(seller_key), F.col("nome"))


def star_dim_funcionario(sellers: DataFrame) -> DataFrame:
    return dim_usuario(sellers, seller_key=DOCUMENTED_SELLER_KEY)


def dim_categoria(categories: DataFrame) -> DataFrame:
    """Category dimension: every category row renamed, no deduplication."""
    return categories.select(F.col("id").alias("id_categoria"), F.col("nome_categoria"))


def _distinct_dates(sales: DataFrame) -> DataFrame:
    # Deduplicate the date first, then derive its parts from far fewer rows.
    return sales.select(F.col("data_venda").alias("data")).distinct()


def dim_data(sales: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct sale date (NULL included)."""
    d = F.col("data")
    return _distinct_dates(sales).select(
        date_key(d).alias("id_data"),
        d,
        F.dayofmonth(d).alias("dia"),
        F.month(d).alias("mes"),
        F.year(d).alias("ano"),
        F.quarter(d).alias("trimestre"),
    )


def snow_dim_data(sales: DataFrame) -> DataFrame:
    """Snowflake date dimension with keys into month, year and quarter."""
    d = F.col("data")
    return _distinct_dates(sales).select(
        date_key(d).alias("id_data"),
        d,
        F.month(d).alias("id_mes"),
        F.year(d).alias("id_ano"),
        F.quarter(d).alias("id_trimestre"),
    )


def snow_dim_ano(sales: DataFrame) -> DataFrame:
    """Distinct sale years; the key equals the year."""
    years = sales.select(F.year("data_venda").alias("ano")).distinct()
    return years.select(F.col("ano").alias("id_ano"), "ano")


def snow_dim_mes(sales: DataFrame) -> DataFrame:
    """Distinct month numbers 1-12 (not year-qualified) with full English names."""
    months = sales.select(F.month("data_venda").alias("mes")).distinct()
    first_of_month = F.make_date(F.lit(2000), F.col("mes"), F.lit(1))
    return months.select(
        F.col("mes").alias("id_mes"),
        "mes",
        F.date_format(first_of_month, "MMMM").alias("nome_mes"),
    )


def snow_dim_trimestre(sales: DataFrame) -> DataFrame:
    """Distinct quarter numbers 1-4 with labels 'Q1'..'Q4'."""
    quarters = sales.select(F.quarter("data_venda").alias("trimestre")).distinct()
    return quarters.select(
        F.col("trimestre").alias("id_trimestre"),
        "trimestre",
        F.concat(F.lit("Q"), F.col("trimestre").cast("string")).alias("nome_trimestre"),
    )


def snow_dim_funcionario(sellers: DataFrame) -> DataFrame:
    """Sellers, all placed in department 1."""
    return star_dim_funcionario(sellers).withColumn("id_departamento", F.lit(1).cast("int"))


def snow_dim_categoria(categories: DataFrame) -> DataFrame:
    """Categories, all placed in category group 1."""
    return dim_categoria(categories).withColumn("id_grupo_categoria", F.lit(1).cast("int"))
