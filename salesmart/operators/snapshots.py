"""Operators over daily full snapshots of the sales table.

A snapshot table carries ``run_date`` plus the five sale columns; every run
date holds a full copy of the source, so a sale absent from a day was deleted
and a sale's *version* is a distinct row of its five columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.schemas import SALE_COLUMNS, TOTAL
from salesmart.session import written
from salesmart.sources.lake import MissingSnapshotError, as_date

RUN_DATE = "run_date"


def snapshot_profile(snapshots: DataFrame) -> DataFrame:
    """Per run date: rows, distinct sales, repeated rows, revenue, NULL amounts."""
    per_row = (snapshots.groupBy(RUN_DATE, *SALE_COLUMNS)
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.sum("venda").alias("s"),
                    F.count_if(F.col("venda").isNull()).alias("nulls")))
    return (per_row.groupBy(RUN_DATE)
            .agg(F.sum("copies").alias("rows"),
                 F.count_distinct("id_venda").alias("distinct_sales"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum("s").cast(TOTAL).alias("total_vendas"),
                 F.sum("nulls").cast("bigint").alias("null_amounts")))


def _require_day(snapshots: DataFrame, day: dt.date) -> None:
    if snapshots.where(F.col(RUN_DATE) == F.lit(day)).isEmpty():
        raise MissingSnapshotError(f"no snapshot rows for run date {day}")


def sales_snapshot_diff(snapshots: DataFrame, from_date, to_date) -> DataFrame:
    """Sale ids whose multiset of rows differs between two run dates.

    ``change`` is 'added', 'removed' or 'changed'. Rows are counted per full
    row and day, so repeats and NULLs take part in the comparison exactly.
    """
    a, b = as_date(from_date), as_date(to_date)
    _require_day(snapshots, a)
    _require_day(snapshots, b)
    two_days = snapshots.where(F.col(RUN_DATE).isin(a, b))
    per_row = (two_days.groupBy(*SALE_COLUMNS)
               .agg(F.count_if(F.col(RUN_DATE) == F.lit(a)).alias("n_from"),
                    F.count_if(F.col(RUN_DATE) == F.lit(b)).alias("n_to")))
    per_id = per_row.groupBy("id_venda").agg(
        F.sum("n_from").alias("n_from"), F.sum("n_to").alias("n_to"),
        F.max((F.col("n_from") != F.col("n_to")).cast("int")).alias("differs"))
    change = (F.when(F.col("n_from") == 0, "added")
              .when(F.col("n_to") == 0, "removed")
              .otherwise("changed"))
    return per_id.where(F.col("differs") == 1).select("id_venda", change.alias("change"))


def run_dates(snapshots: DataFrame) -> DataFrame:
    """``(run_date, day_index, previous_run_date, next_run_date)`` for the run
    dates present, ascending. One row per run date."""
    days = snapshots.select(RUN_DATE).distinct()
    w = Window.orderBy(RUN_DATE)
    return days.select(RUN_DATE,
                       F.row_number().over(w).alias("day_index"),
                       F.lag(RUN_DATE).over(w).alias("previous_run_date"),
                       F.lead(RUN_DATE).over(w).alias("next_run_date"))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Days between the first and last run date that have no snapshot, with
    the run dates around each gap (the refresh runs daily).

    The calendar spans only the range of run dates, one row per day, so the
    window over it is bounded by the number of days, not by the data.
    """
    days = snapshots.select(RUN_DATE).distinct().withColumn("_landed", F.col(RUN_DATE))
    span = days.agg(F.min(RUN_DATE).alias("lo"), F.max(RUN_DATE).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias(RUN_DATE))
    marked = calendar.join(days, RUN_DATE, "left")
    w = Window.orderBy(RUN_DATE)
    around = marked.select(
        RUN_DATE, "_landed",
        F.last("_landed", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous_run_date"),
        F.first("_landed", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_run_date"))
    return around.where(F.col("_landed").isNull()).select(
        F.col(RUN_DATE).alias("missing_run_date"), "previous_run_date", "next_run_date")


def late_sales_report(snapshots: DataFrame, lag_days: int = 7) -> DataFrame:
    """Sales that first appear on a run date although dated more than
    ``lag_days`` before the previous run date."""
    days = written(run_dates(snapshots).where(F.col("previous_run_date").isNotNull()).select(
        RUN_DATE, "previous_run_date"), "run-dates")
    cutoff = F.date_sub(F.col("previous_run_date"), lag_days)
    old = snapshots.select(RUN_DATE, *SALE_COLUMNS).join(days, RUN_DATE).where(F.col("data_venda") < cutoff)
    seen = snapshots.select(F.col(RUN_DATE).alias("previous_run_date"), "id_venda")
    late = old.join(seen, ["previous_run_date", "id_venda"], "left_anti").distinct()
    return late.select(RUN_DATE, "previous_run_date", *SALE_COLUMNS,
                       F.datediff("previous_run_date", "data_venda").cast("int").alias("days_late"))


def version_history(snapshots: DataFrame) -> DataFrame:
    """Sale versions with validity ranges over the run dates present.

    One row per version and maximal stretch of consecutive run dates on which
    it is present; ``valid_to`` is the first run date after the stretch, NULL
    when the stretch reaches the latest run date. Each version's group holds
    at most one row per run date.
    """
    days = written(run_dates(snapshots).select(RUN_DATE, "day_index", "next_run_date"), "run-dates")
    present = snapshots.select(RUN_DATE, *SALE_COLUMNS).distinct().join(days, RUN_DATE)
    w = Window.partitionBy(*SALE_COLUMNS).orderBy("day_index")
    islands = present.withColumn("island", F.col("day_index") - F.row_number().over(w))
    stretches = islands.groupBy(*SALE_COLUMNS, "island").agg(
        F.min(RUN_DATE).alias("valid_from"),
        F.max_by("next_run_date", "day_index").alias("valid_to"))
    return stretches.select(*SALE_COLUMNS, "valid_from", "valid_to")


HISTORY_COLUMNS = SALE_COLUMNS + ["valid_from", "valid_to"]


def merge_into_history(history: DataFrame | None, day_rows: DataFrame, run_date) -> DataFrame:
    """Merge one run date's full snapshot into a version history.

    Open versions (``valid_to`` NULL) present on the day stay open; absent ones
    close at this run date; versions without an open row start here. Closed
    rows are kept unchanged. Merging must follow run-date order. The open
    versions and the day's versions meet in a single full outer join on all
    five columns (NULL equal to NULL).
    """
    day = as_date(run_date)
    current = day_rows.select(*SALE_COLUMNS).distinct()
    if history is None:
        return current.select(*SALE_COLUMNS, F.lit(day).alias("valid_from"),
                              F.lit(None).cast("date").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"_o_{c}") for c in SALE_COLUMNS], F.col("valid_from").alias("_o_from"),
        F.lit(True).alias("_was_open"))
    today = current.withColumn("_is_today", F.lit(True))
    cond = None
    for c in SALE_COLUMNS:
        term = today[c].eqNullSafe(open_rows[f"_o_{c}"])
        cond = term if cond is None else cond & term
    met = today.join(open_rows, cond, "full_outer")
    was_open = F.coalesce(F.col("_was_open"), F.lit(False))
    is_today = F.coalesce(F.col("_is_today"), F.lit(False))
    merged = met.select(
        *[F.when(was_open, F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c) for c in SALE_COLUMNS],
        F.when(was_open, F.col("_o_from")).otherwise(F.lit(day)).alias("valid_from"),
        F.when(was_open & ~is_today, F.lit(day)).otherwise(F.lit(None).cast("date")).alias("valid_to"))
    return closed.unionByName(merged)


def fact_by_run_date(snapshots: DataFrame) -> DataFrame:
    """The fact of every run date, built from that day's rows only."""
    return snapshots.select(
        RUN_DATE, "id_venda", date_key("data_venda").alias("id_data"),
        F.col("id_funcionario").alias("id_usuario"), "id_categoria",
        F.col("venda").alias("valor_venda"), F.lit(1).cast("int").alias("quantidade"))
