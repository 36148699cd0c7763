"""Stream landed seller JSON lines into a current seller table.

Lines land as text files under ``<dataset>/run_date=YYYY-MM-DD/`` and are
parsed with the declared record shape. Two streaming queries share the
source:

* good lines feed a stateful aggregation, the latest ``(run_date, nome)`` per
  id (kept in Spark's state store), in update mode; each micro-batch's changed
  ids are upserted into the current seller table. Ids missing on a later day
  keep their earlier record;
* bad lines go to a quarantine table through the exactly-once file sink.

The upsert writes a new version per micro-batch and skips a batch id it has
already applied, so a replayed batch changes nothing. Both queries keep their
progress in their checkpoints and resume after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.sellers import classify_seller_lines, latest_record_per_id
from salesmart.streaming.state import VersionedState

LINES_SCHEMA = "value string, run_date date"


def read_line_stream(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Landed lines as a stream of ``(run_date, line)``."""
    lines = spark.readStream.schema(LINES_SCHEMA).text(dataset_path)
    return lines.select("run_date", F.col("value").alias("line"))


class SellerUpsert:
    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = VersionedState(spark, state_root)

    @property
    def quarantine_path(self) -> str:
        return f"{self.state.root}/quarantine"

    def foreach_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Upsert the ids whose latest record changed in this micro-batch."""
        meta = self.state.current()
        if meta is not None and int(meta["batch_id"]) >= batch_id:
            return
        previous = self.state.read("current")
        version = f"batch-{batch_id}"
        merged = changed.select("id", "nome", "run_date")
        if previous is not None:
            # Written once: each use of the batch would run the stateful aggregation again.
            merged.write.mode("overwrite").parquet(self.state.path(version, "changed"))
            merged = self.spark.read.parquet(self.state.path(version, "changed"))
            kept = previous.join(merged.select("id"), "id", "left_anti")
            merged = kept.select("id", "nome", "run_date").unionByName(merged)
        merged.write.mode("overwrite").parquet(self.state.path(version, "current"))
        self.state.commit(version, batch_id=batch_id)

    def run_available(self, lines: DataFrame, checkpoint_root: str) -> None:
        """Process every landed line available now through both queries."""
        classified = classify_seller_lines(lines)
        good = classified.where(F.col("reason").isNull()).select("run_date", "id", "nome")
        bad = classified.where(F.col("reason").isNotNull()).select("run_date", "line", "reason")
        root = checkpoint_root.rstrip("/")
        upserts = (latest_record_per_id(good).writeStream.outputMode("update")
                   .foreachBatch(self.foreach_batch)
                   .option("checkpointLocation", f"{root}/upsert")
                   .trigger(availableNow=True).start())
        quarantine = (bad.writeStream.format("parquet").option("path", self.quarantine_path)
                      .option("checkpointLocation", f"{root}/quarantine")
                      .trigger(availableNow=True).start())
        for query in (upserts, quarantine):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()

    def current(self) -> DataFrame:
        """The latest record of each seller id; no rows before anything landed."""
        current = self.state.read("current")
        if current is None:
            return self.spark.createDataFrame([], "id long, nome string, run_date date")
        return current.select("id", "nome", "run_date")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)
