"""A small versioned table used as the state of a ``foreachBatch`` consumer.

Each applied step writes a new version folder and then adds a pointer file
naming it (pointer files are written once; the highest one is current). A
step that is replayed after a failure
finds the pointer already past it and does nothing, so every step is applied
exactly once; a step interrupted before the pointer moved is redone from the
previous version.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import fs

POINTER = "_versions"


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict | None:
        text = fs.read_pointer(self.spark, f"{self.root}/{POINTER}")
        return json.loads(text) if text else None

    def path(self, version: str, part: str) -> str:
        return f"{self.root}/versions/{version}/{part}"

    def read(self, part: str) -> DataFrame | None:
        meta = self.current()
        if meta is None:
            return None
        return self.spark.read.parquet(self.path(meta["version"], part))

    def commit(self, version: str, **extra) -> None:
        fs.publish_pointer(self.spark, f"{self.root}/{POINTER}", json.dumps({"version": version, **extra}))
