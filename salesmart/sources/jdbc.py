"""JDBC source and sink.

Reads split a table into parallel ranges of a numeric column; the bounds only
decide the split, they never filter rows. Writes replace a serving table and
expose the JDBC sink's batching and parallelism knobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str]) -> tuple[int, int]:
    """Least and greatest value of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").options(url=url, dbtable=query, **properties)
           .load().first())
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a whole database table, optionally split into ``num_partitions``
    parallel range queries over ``partition_column``.

    ``schema`` declares the Spark types of the columns (no reliance on the
    driver's type mapping). Missing bounds are taken from the table itself.
    """
    reader = (spark.read.format("jdbc")
              .options(url=url, dbtable=table, fetchsize=str(fetchsize), **properties))
    if schema is not None:
        reader = reader.option("customSchema", _custom_schema(schema))
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lo, hi = column_bounds(spark, url, table, partition_column, properties)
            lower_bound = lo if lower_bound is None else lower_bound
            upper_bound = hi if upper_bound is None else upper_bound
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(max(upper_bound, lower_bound + 1)),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "overwrite",
    truncate: bool = False,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write a DataFrame to a database table (replacing it by default).

    ``truncate`` keeps the existing table definition (and its constraints)
    instead of dropping and recreating it.
    """
    writer = (df.write.format("jdbc").mode(mode)
              .options(url=url, dbtable=table, batchsize=str(batchsize),
                       truncate=str(truncate).lower(), **properties))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()
