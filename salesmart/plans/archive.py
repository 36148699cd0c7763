"""Daily copies of the sales table, kept as one full day and what changed since.

``changes/run_date=D`` has each distinct sale row with ``change``: how many more copies D has
than the day before. The first day's changes are the whole day. A new day adds a folder and
rewrites none, and the days up to any date add up to that day's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.changes import changed_sales
from salesmart.schemas import SALE_COLUMNS
from salesmart.sources.lake import MissingSnapshotError, as_date, landing_times, select_day, snapshot_write

CHANGES = "changes"


class RestoreError(RuntimeError):
    """Raised when a restored day differs from its full copy."""


def archived_days(spark: SparkSession, archive: str) -> list[str]:
    return sorted(landing_times(spark, f"{archive.rstrip('/')}/{CHANGES}"))


def restore_day(spark: SparkSession, archive: str, run_date) -> DataFrame:
    """A run date's rows from the archive alone, each as often as it was stored."""
    day = as_date(run_date).isoformat()
    days = archived_days(spark, archive)
    if day not in days:
        raise MissingSnapshotError(f"{day} is not in the archive")
    changes = spark.read.parquet(*(f"{archive.rstrip('/')}/{CHANGES}/run_date={d}" for d in days if d <= day))
    copies = changes.groupBy(*SALE_COLUMNS).agg(F.sum("change").alias("copies")).where("copies > 0")
    return copies.select(*SALE_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")


def archive_days(spark: SparkSession, snapshots: DataFrame, archive: str) -> list[str]:
    """Add the run dates that are later than the archive's last one; return them.

    Each new day is restored and compared with its full copy. If they differ, the call fails
    before the next day is added.
    """
    added = []
    known = archived_days(spark, archive)
    for row in snapshots.select("run_date").distinct().orderBy("run_date").collect():
        day = row[0].isoformat()
        if known and day <= known[-1]:
            continue
        full = select_day(snapshots, day).select(*SALE_COLUMNS)
        before = restore_day(spark, archive, known[-1]) if known else None
        snapshot_write(changed_sales(before, full), archive, CHANGES, day)
        if not changed_sales(restore_day(spark, archive, day), full).isEmpty():
            raise RestoreError(f"{day} cannot be restored from {archive}")
        known.append(day)
        added.append(day)
    return added


def archive_report(spark: SparkSession, snapshots: DataFrame, archive: str) -> DataFrame:
    """For each archived day: its rows, what it added and removed, and the rows restored."""
    days = archived_days(spark, archive)
    if not days:
        raise MissingSnapshotError(f"no days in the archive {archive}")
    parts = []
    for day, previous in zip(days, [None, *days]):
        change = F.col("change")
        changes = spark.read.parquet(f"{archive.rstrip('/')}/{CHANGES}/run_date={day}").agg(
            F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0)).alias("added_rows"),
            F.coalesce(F.sum(F.when(change < 0, -change)), F.lit(0)).alias("removed_rows"))
        restored = restore_day(spark, archive, day).agg(F.count("*").alias("restored_rows"))
        parts.append(changes.join(restored).select(  # a row each
            F.lit(day).cast("date").alias("run_date"), F.lit(previous).cast("date").alias("previous_run_date"),
            "added_rows", "removed_rows", "restored_rows"))
    stored = snapshots.groupBy("run_date").agg(F.count("*").alias("day_rows"))
    return reduce(DataFrame.unionByName, parts).join(stored, "run_date").select(
        "run_date", "previous_run_date", "day_rows", "added_rows", "removed_rows", "restored_rows")
