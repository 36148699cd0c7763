"""Tell rows apart where documents were loaded twice or have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import written


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column is called so in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, key: str) -> tuple[DataFrame, str]:
    """The documents, and the column that is different in each row and rises with ``key``.

    That is ``key`` itself, unless some rows share their key or have none. Then the rows
    are written with numbers in the order of their keys, null last.
    """
    if docs.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("n")).where("n > 1 or id is null").isEmpty():
        return docs, key
    row = free_name(docs, "row_no")
    order = [F.asc_nulls_last(key), F.col(row)]
    return written(
        docs.withColumn(row, F.monotonically_increasing_id()).repartitionByRange(*order)
        .sortWithinPartitions(*order).withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row
