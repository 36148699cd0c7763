"""Running totals per group that never gather a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import written

ROWS_PER_SLICE = 20_000


def running_offsets(rows: DataFrame, group: str, order: str, value: str, n_rows: int,
                    name: str = "offset") -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group.

    ``order`` is a hash (bigint, spread over its whole range) that sets the order;
    equal hashes follow each other by the other columns. Each group is cut into
    slices along the order. Slices are summed first, and then each slice counts on
    from the sum of those before it, so a hot group is dealt over many tasks.
    """
    bits = max(1, (n_rows // ROWS_PER_SLICE).bit_length())
    rows = rows.withColumn("slice_no", F.shiftright(order, 64 - bits))
    before = Window.partitionBy(group).orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(rows.groupBy(group, "slice_no").agg(F.sum(value).alias("total")).select(
        group, "slice_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("slice_start")), "slice-starts")
    others = [c for c in rows.columns if c not in (group, "slice_no", order)]
    within = Window.partitionBy(group, "slice_no").orderBy(order, *others).rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.withColumn("in_slice", F.coalesce(F.sum(value).over(within), F.lit(0))).join(
        starts, [group, "slice_no"]).withColumn(name, F.col("slice_start") + F.col("in_slice")).drop(
        "slice_no", "slice_start", "in_slice")
