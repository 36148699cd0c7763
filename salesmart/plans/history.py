"""Incremental version history of a sales table kept as daily full snapshots.

Merging a run date writes one new folder under ``days/``, split by state so
that a merge costs the size of that day's snapshot, not of the whole history:

* ``state=closed`` holds the versions that ended on the day;
* ``state=open`` holds the versions still present after merging it.

The history is the closed part of every merged day plus the open part of the
last one. A pointer file lists the merged run dates with their folders and a
digest of the rows each was merged from. A day that arrives late, or again with
other rows, is merged where it belongs, and every later day is merged again on
top of it (its rows are in the history already). Folders are never replaced and
readers follow the pointer, which moves only once the last day is merged.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.snapshots import HISTORY_COLUMNS, merge_into_history
from salesmart.schemas import SALE_COLUMNS, VENDA
from salesmart.sources import fs
from salesmart.sources.lake import as_date

STATE_FILE = "_STATE"
PART = T.StructType([*VENDA.fields, T.StructField("valid_from", T.DateType()),
                     T.StructField("valid_to", T.DateType()), T.StructField("state", T.StringType())])


def _merged_days(spark: SparkSession, root: str) -> dict[dt.date, dict]:
    """Each merged run date's ``folder`` and ``content``, ascending."""
    text = fs.read_pointer(spark, f"{root}/{STATE_FILE}")
    return {dt.date.fromisoformat(day): entry for day, entry in json.loads(text or "{}").items()}


def _contents(snapshots: DataFrame) -> dict[dt.date, str]:
    """A digest of each run date's rows that does not depend on their order."""
    # NULLs leave a hash as it is, so which columns are NULL is hashed too.
    row = F.xxhash64(*SALE_COLUMNS, *(F.col(c).isNull() for c in SALE_COLUMNS)).cast("decimal(38,0)")
    found = snapshots.groupBy("run_date").agg(F.count("*").alias("n"), F.sum(row).alias("total"))
    return {r["run_date"]: f"{r['n']}:{r['total']}" for r in found.collect()}


def _read_parts(spark: SparkSession, root: str, entries: list[dict], state: str) -> DataFrame:
    days = f"{root}/days"
    return (spark.read.schema(PART).option("basePath", days)
            .parquet(*(f"{days}/{e['folder']}" for e in entries))
            .where(F.col("state") == state).select(*HISTORY_COLUMNS))


def _history(spark: SparkSession, root: str, merged: dict[dt.date, dict]) -> DataFrame:
    entries = list(merged.values())
    return _read_parts(spark, root, entries, "closed").unionByName(
        _read_parts(spark, root, entries[-1:], "open"))


def _merge(spark: SparkSession, root: str, snapshots: DataFrame, contents: dict[dt.date, str]) -> list[dt.date]:
    known = _merged_days(spark, root)
    new = {day for day, content in contents.items() if day not in known or known[day]["content"] != content}
    if not new:
        return []
    days = sorted(day for day in {*known, *new} if day >= min(new))
    done = {day: entry for day, entry in known.items() if day < days[0]}
    for day in days:
        if day in new:
            rows = snapshots.where(F.col("run_date") == F.lit(day))
        else:
            rows = _history(spark, root, known).where(
                (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
        previous = _read_parts(spark, root, list(done.values())[-1:], "open") if done else None
        folder = f"merge={day.isoformat()}-{uuid.uuid4().hex[:8]}"
        (merge_into_history(previous, rows, day)
         .withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
         .write.partitionBy("state").parquet(f"{root}/days/{folder}"))
        done[day] = {"folder": folder, "content": contents[day] if day in new else known[day]["content"]}
        if day >= max(known, default=day):
            fs.publish_pointer(spark, f"{root}/{STATE_FILE}", json.dumps({d.isoformat(): e for d, e in done.items()}))
    return days


def merge_day(spark: SparkSession, root: str, day_rows: DataFrame, run_date) -> bool:
    """Merge one run date's full snapshot, which may be empty.

    False when the day was merged from the same rows before.
    """
    day = as_date(run_date)
    rows = day_rows.select(F.lit(day).alias("run_date"), *SALE_COLUMNS)
    return bool(_merge(spark, root.rstrip("/"), rows, _contents(rows) or {day: "0"}))


def update_history(spark: SparkSession, root: str, snapshots: DataFrame,
                   run_dates: list | None = None) -> list[dt.date]:
    """Merge every run date of ``snapshots`` (a table with a ``run_date`` column)
    that is new or has other rows than when it was merged.

    Returns the run dates merged, later ones that were merged again included.
    """
    if run_dates is not None:
        snapshots = snapshots.where(F.col("run_date").isin([as_date(d) for d in run_dates]))
    return _merge(spark, root.rstrip("/"), snapshots, _contents(snapshots))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to`` (NULL while open)."""
    root = root.rstrip("/")
    merged = _merged_days(spark, root)
    if not merged:
        raise FileNotFoundError(f"no history under {root}")
    return _history(spark, root, merged)
