"""Streams of daily full sales snapshots.

The raw zone lands one full snapshot per run date under
``<dataset>/run_date=YYYY-MM-DD/`` and ends each landing with a ``_SUCCESS``
file. A micro-batch only tells that something landed: the consumer then looks
for run dates whose landing ended since it last applied them and reads those
days whole. So a day spread over several files or batches is applied once it is
complete, and a day that lands late, or again with corrections, takes its place
among the days already applied. What was applied is recorded with the state,
so a restart or a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.summaries import total_vendas_por_usuario
from salesmart.schemas import SALE_COLUMNS, VENDA, VENDA_SNAPSHOT, conform
from salesmart.sources.lake import RUN_DATE, landing_times
from salesmart.streaming.state import VersionedState


def read_snapshot_stream(spark: SparkSession, dataset_path: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """The landed snapshots of a dataset as a stream of ``(run_date, ...)`` rows."""
    reader = spark.readStream.schema(VENDA_SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(dataset_path)


class _DailyConsumer:
    """Reads landed days whole and records which landing of each was applied."""

    def __init__(self, spark: SparkSession, state_root: str, source_path: str):
        self.spark = spark
        self.state = VersionedState(spark, state_root)
        self.source_path = source_path.rstrip("/")

    def day_rows(self, day: str) -> DataFrame:
        return conform(self.spark.read.schema(VENDA).parquet(f"{self.source_path}/{RUN_DATE}={day}"), VENDA)

    def applied(self) -> dict[str, dict]:
        """What is known of each applied run date, ascending."""
        return (self.state.current() or {"days": {}})["days"]

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.catch_up()

    def catch_up(self) -> list[str]:
        """Apply what landed since the last call; returns the run dates applied."""
        raise NotImplementedError


class SnapshotUpsert(_DailyConsumer):
    """Current state of each sale, with when it first appeared and last changed.

    State after each run date: the day's distinct rows with their copy counts
    (``rows``) and one row per present sale id with ``first_seen`` and
    ``last_changed`` (``ids``). A sale's rows are compared with the previous
    day's as a multiset, exactly (per full row, NULL equal to NULL); a sale
    absent from a day is deleted, and if it returns it starts afresh. After a
    late or corrected day, the ids of all later days are worked out again.
    """

    def catch_up(self) -> list[str]:
        landed, known = landing_times(self.spark, self.source_path), self.applied()
        new = {day for day, time in landed.items() if day not in known or known[day]["landed"] != time}
        days = sorted(day for day in {*known, *new} if day >= min(new)) if new else []
        done = {day: entry for day, entry in known.items() if day not in days}
        for day in days:
            version = f"{day}-{uuid.uuid4().hex[:8]}"
            entry = known.get(day)
            if day in new:
                # Written once and read back, so the comparison does not recompute them.
                (self.day_rows(day).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
                 .write.parquet(self.state.path(version, "rows")))
                entry = {"landed": landed[day], "rows": version}
            before = list(done.values())[-1] if done else None
            self._ids(entry, before, dt.date.fromisoformat(day)).write.parquet(self.state.path(version, "ids"))
            done[day] = {**entry, "ids": version}
            if day >= max(known, default=day):
                self.state.commit(version, days=done)
        return days

    def _part(self, entry: dict, part: str) -> DataFrame:
        return self.spark.read.parquet(self.state.path(entry[part], part))

    def _ids(self, entry: dict, before: dict | None, day: dt.date) -> DataFrame:
        counts = self._part(entry, "rows")
        if before is None:
            return counts.select("id_venda").distinct().select(
                "id_venda", F.lit(day).alias("first_seen"), F.lit(day).alias("last_changed"))
        p = self._part(before, "rows").select(*[F.col(c).alias(f"p_{c}") for c in SALE_COLUMNS],
                                              F.col("cnt").alias("p_cnt"))
        cond = None
        for c in SALE_COLUMNS:
            term = F.col(c).eqNullSafe(F.col(f"p_{c}"))
            cond = term if cond is None else cond & term
        diff = counts.join(p, cond, "full_outer").select(
            F.coalesce(F.col("id_venda"), F.col("p_id_venda")).alias("id_venda"),
            F.col("cnt"), F.col("p_cnt"))
        per_id = diff.groupBy("id_venda").agg(
            F.sum("cnt").alias("now"),
            F.max((~F.col("cnt").eqNullSafe(F.col("p_cnt"))).cast("int")).alias("changed"))
        joined = per_id.where(F.col("now") > 0).join(self._part(before, "ids"), "id_venda", "left")
        return joined.select(
            "id_venda",
            F.coalesce(F.col("first_seen"), F.lit(day)).alias("first_seen"),
            F.when(F.col("first_seen").isNull() | (F.col("changed") == 1), F.lit(day))
            .otherwise(F.col("last_changed")).alias("last_changed"))

    def current(self) -> DataFrame:
        """One row per distinct row of the latest run date, with its sale's
        ``first_seen`` and ``last_changed``; no rows before anything landed."""
        days = list(self.applied().values())
        if not days:
            return self.spark.createDataFrame([], VENDA).select(
                "*", *(F.lit(None).cast("date").alias(c) for c in ("first_seen", "last_changed")))
        return self._part(days[-1], "rows").join(self._part(days[-1], "ids"), "id_venda").select(
            *SALE_COLUMNS, "first_seen", "last_changed")


class SellerRevenueStream(_DailyConsumer):
    """Revenue per seller kept current as snapshot days arrive.

    Only the latest run date counts (a day is a full copy), so sales are never
    counted once per day. The serving summary is replaced when a later day
    lands or the latest one lands again.
    """

    def __init__(self, spark: SparkSession, state_root: str, source_path: str, sellers: DataFrame):
        super().__init__(spark, state_root, source_path)
        self.sellers = sellers

    def catch_up(self) -> list[str]:
        landed, known = landing_times(self.spark, self.source_path), self.applied()
        day = max(landed, default="")
        if not day or day < max(known, default="") or known.get(day, {}).get("landed") == landed[day]:
            return []
        version = f"{day}-{uuid.uuid4().hex[:8]}"
        total_vendas_por_usuario(self.sellers, self.day_rows(day)).write.parquet(
            self.state.path(version, "summary"))
        self.state.commit(version, days={day: {"landed": landed[day]}})
        return [day]

    def current(self) -> DataFrame:
        """The summary of the latest run date; zeros before anything landed."""
        summary = self.state.read("summary")
        if summary is None:
            return total_vendas_por_usuario(self.sellers, self.spark.createDataFrame([], VENDA))
        return summary


def run_available(stream: DataFrame, consumer, checkpoint_location: str, name: str | None = None
                  ) -> None:
    """Process everything available now through ``consumer.foreach_batch``, then stop."""
    writer = (stream.writeStream.foreachBatch(consumer.foreach_batch)
              .option("checkpointLocation", checkpoint_location)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # A landing that ended after its last file was seen starts no batch of its own.
    consumer.catch_up()
