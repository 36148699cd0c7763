"""Catalog operations: SQL over named DataFrames and typed catalog tables.

Tables are created empty with declared column types and filled by appending
query results or literal rows, matched to the table's columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 replace: bool = True) -> None:
    """Declare an empty typed Parquet table (dropping an older one first)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet")


def insert_select(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append a query result, matching columns by name and casting each to the
    table's declared type (an overflow raises)."""
    target = spark.table(table).schema
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: result lacks columns {missing}")
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    ordered.write.insertInto(table)


def insert_values(spark: SparkSession, table: str, rows: list[tuple]) -> None:
    """Append literal rows given in the table's column order."""
    schema = spark.table(table).schema
    spark.createDataFrame(rows, schema).write.insertInto(table)


def create_table_as(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Store a query result as a new catalog table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for catalog tables, read back from the catalog."""
    from pyspark.sql import functions as F

    parts = [spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(short).alias("table_name"), "row_count")
             for short, full in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
