"""What changed between the daily copies of the sales table, and what that does to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import TOTAL

CAUSES = ("added", "removed", "moved", "corrected")


def changed_sales(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Distinct sale rows with ``change``: how many more copies ``after`` has than ``before``."""
    rows = after.withColumn("copies", F.lit(1))
    if before is not None:
        rows = rows.unionByName(before.withColumn("copies", F.lit(-1)))
    return rows.groupBy(*after.columns).agg(F.sum("copies").alias("change")).where("change != 0")


def with_previous_day(snapshots: DataFrame) -> DataFrame:
    """Each row once for its own day and once as the past of the next day that has rows.

    Adds ``day``, ``previous`` (the day before it) and ``now`` (true for the day's own rows).
    The earliest day is only a past. The list of days has a row per run date, so it is small.
    """
    by_day = Window.orderBy("run_date")
    days = F.broadcast(snapshots.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(by_day).alias("before"), F.lead("run_date").over(by_day).alias("after")))
    uses = F.filter(F.array(
        F.struct(F.col("run_date").alias("day"), F.col("before").alias("previous"), F.lit(True).alias("now")),
        F.struct(F.col("after").alias("day"), F.col("run_date").alias("previous"), F.lit(False).alias("now"))),
        lambda x: x["day"].isNotNull() & x["previous"].isNotNull())
    return snapshots.join(days, "run_date").select(*snapshots.columns, F.inline(uses))


def explain_revenue_change(snapshots: DataFrame) -> DataFrame:
    """Split the change of each category's revenue between two run dates into its causes.

    Sales that are new, were deleted, moved between categories, or were corrected in amount or
    number of copies each fill one column, so opening + causes = closing on every row. Sales are
    summed by id and category before they are compared, so a hot category is dealt over many
    tasks, and repeated rows of a sale count each time.
    """
    amount = F.coalesce("venda", F.lit(0))
    now, past = F.col("now"), ~F.col("now")
    sales = with_previous_day(snapshots).groupBy("day", "previous", "id_venda", "id_categoria").agg(
        F.sum(F.when(past, amount).otherwise(0)).alias("opening"), F.sum(F.when(now, amount).otherwise(0)).alias("closing"),
        F.count_if(past).alias("rows_before"), F.count_if(now).alias("rows_after"))
    of_sale = Window.partitionBy("day", "id_venda")  # a row for each category that the sale was in
    cause = (F.when(F.sum("rows_before").over(of_sale) == 0, "added")
             .when(F.sum("rows_after").over(of_sale) == 0, "removed")
             .when((F.col("rows_before") == 0) | (F.col("rows_after") == 0), "moved").otherwise("corrected"))
    change = F.col("closing") - F.col("opening")
    return (sales.withColumn("cause", cause).groupBy("day", "previous", "id_categoria").agg(
        F.sum("opening").cast(TOTAL).alias("opening"),
        *(F.sum(F.when(F.col("cause") == c, change).otherwise(0)).cast(TOTAL).alias(c) for c in CAUSES),
        F.sum("closing").cast(TOTAL).alias("closing"))
        .select(F.col("day").alias("run_date"), F.col("previous").alias("previous_run_date"), "id_categoria",
                "opening", *CAUSES, "closing"))
