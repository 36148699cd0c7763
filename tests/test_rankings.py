"""The distributed running totals against a single-partition window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.rankings import POSITION, ordered_running_totals


@pytest.mark.parametrize("slices", [1, 3, 50])
def test_global_running_totals_match_window(spark, slices):
    rng = random.Random(slices)
    rows = [(i, rng.choice([0, 1, 5, 5, 7, 100, -3])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    order = [F.desc("v"), F.asc("k")]
    got = ordered_running_totals(df, order, {"run": "v"}, slices=slices)
    w = Window.orderBy(*order)
    expected = df.select("k", F.row_number().over(w).alias("pos"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted((r.k, r[POSITION], r.run) for r in got.collect()) == \
        sorted((r.k, r.pos, r.run) for r in expected.collect())


def test_grouped_running_totals_match_window(spark):
    rng = random.Random(7)
    # One hot group holds most rows; the others are small.
    rows = [(rng.choice([1] * 8 + [2, 3, None]), i, rng.randint(-5, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, k long, v long")
    order = [F.asc("v"), F.asc("k")]
    got = ordered_running_totals(df, order, {"run": "v"}, group=["g"], slices=6)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select("g", "k", F.row_number().over(w).alias("pos"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert sorted((r.g or -1, r.k, r[POSITION], r.run) for r in got.collect()) == \
        sorted((r.g or -1, r.k, r.pos, r.run) for r in expected.collect())


def test_default_slices_with_many_shuffle_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "k long, v long")
        order = [F.desc("v"), F.asc("k")]
        got = ordered_running_totals(df, order, {"run": "v"})
        w = Window.orderBy(*order)
        expected = df.select("k", F.row_number().over(w).alias("pos"),
                             F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
        assert sorted((r.k, r[POSITION], r.run) for r in got.collect()) == \
            sorted((r.k, r.pos, r.run) for r in expected.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
