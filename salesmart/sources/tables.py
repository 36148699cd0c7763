"""Reading the named input tables of a folder (one Parquet file or directory each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import INPUT_SCHEMAS, conform


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and cast it to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = INPUT_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory as it is (schema from the footers)."""
    return spark.read.parquet(path)


def read_json(spark: SparkSession, path: str, schema=None, multi_line: bool = False) -> DataFrame:
    """Read JSON records: JSON Lines by default, or whole-file documents with
    ``multi_line`` (a file holding one array gives one row per element).

    Without ``schema`` Spark infers one in an extra pass over the data; pass
    the declared schema to skip it.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
