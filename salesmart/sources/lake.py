"""The lake: zones of dated full snapshots and current-state mart tables.

A *snapshot* is a full copy of a source for one run date, stored under
``<zone>/<dataset>/run_date=YYYY-MM-DD/``. Writing a day replaces that day only
(an empty input leaves an empty day, never the old rows); reading a day that
was never landed fails instead of returning nothing. A *mart table* is a plain
directory replaced whole on every build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources import fs

RUN_DATE = "run_date"


class MissingSnapshotError(RuntimeError):
    """Raised when a run date was never landed."""


def as_date(run_date: dt.date | str) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def day_path(zone: str, dataset: str, run_date: dt.date | str) -> str:
    return f"{zone.rstrip('/')}/{dataset}/{RUN_DATE}={as_date(run_date).isoformat()}"


def snapshot_write(df: DataFrame, zone: str, dataset: str, run_date: dt.date | str,
                   fmt: str = "parquet") -> str:
    """Replace one run date's snapshot with ``df`` and keep the other days.

    The day's directory is written directly in overwrite mode: a rerun leaves
    exactly one copy, and an empty ``df`` leaves an empty day.
    """
    path = day_path(zone, dataset, run_date)
    body = df.drop(RUN_DATE) if RUN_DATE in df.columns else df
    body.write.mode("overwrite").format(fmt).save(path)
    return path


def snapshot_read(spark: SparkSession, zone: str, dataset: str, run_date: dt.date | str,
                  fmt: str = "parquet", schema=None) -> DataFrame:
    """Read one run date; fail when that day was never landed. Adds no column."""
    path = day_path(zone, dataset, run_date)
    if not fs.exists(spark, path):
        raise MissingSnapshotError(f"no {dataset} snapshot for {as_date(run_date)} at {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def snapshot_days(spark: SparkSession, zone: str, dataset: str) -> list[dt.date]:
    """Run dates landed for a dataset, ascending (directory listing only)."""
    days = []
    prefix = f"{RUN_DATE}="
    for name in fs.list_children(spark, f"{zone.rstrip('/')}/{dataset}"):
        if name.startswith(prefix):
            days.append(dt.date.fromisoformat(name[len(prefix):]))
    return sorted(days)


def landing_times(spark: SparkSession, dataset_path: str) -> dict[str, int]:
    """When the landing of each complete run date ended, by ISO date, ascending.

    A write ends with a new ``_SUCCESS`` file; days still being written have none.
    """
    found = fs.modification_times(spark, f"{dataset_path.rstrip('/')}/{RUN_DATE}=*/_SUCCESS")
    return {path.split("/")[-2].removeprefix(f"{RUN_DATE}="): time for path, time in sorted(found.items())}


def select_day(snapshots: DataFrame, run_date: dt.date | str) -> DataFrame:
    """One run date of a table that carries a ``run_date`` column, without it.

    Fails when the day has no rows, so that a day that never ran is not
    mistaken for an empty source. The filter reaches the Parquet scan (and
    prunes partitions on a partitioned lake).
    """
    day = snapshots.where(F.col(RUN_DATE) == F.lit(as_date(run_date))).drop(RUN_DATE)
    if day.isEmpty():
        raise MissingSnapshotError(f"no snapshot rows for run date {as_date(run_date)}")
    return day


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a whole mart table."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> bool:
    """Land records as UTF-8 JSON lines (non-ASCII kept as is).

    Nothing is written when ``df`` has no rows; returns whether it wrote.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return True
