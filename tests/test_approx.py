"""Approximate operators against exact answers on made-up skewed data."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators.approx import (
    approx_amount_quantiles_per_category,
    approx_distinct_sellers_per_category,
    heavy_hitters,
)


def _skewed_sales(spark, n=20000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        seller = 1 if r < 0.3 else (2 if r < 0.35 else (rng.randint(3, 400) if r < 0.99 else None))
        cat = rng.choice([10, 10, 10, 20, 30, None])
        amount = None if rng.random() < 0.01 else round(rng.uniform(-50, 5000), 2)
        rows.append((i, seller, cat, f"201{rng.randint(6, 9)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
                     amount))
    df = spark.createDataFrame(rows, "id_venda long, id_funcionario long, id_categoria long, d string, v double")
    return df.select("id_venda", "id_funcionario", "id_categoria",
                     F.to_date("d").alias("data_venda"),
                     F.col("v").cast("decimal(10,2)").alias("venda")).repartition(7), rows


def test_heavy_hitters_bounds(spark):
    df, rows = _skewed_sales(spark)
    n = len(rows)
    exact = Counter(r[1] for r in rows if r[1] is not None)
    got = {r.id_funcionario: r.n_estimate for r in heavy_hitters(df, "id_funcionario").collect()}
    for seller, count in exact.items():
        if count >= 0.01 * n:
            assert seller in got
    for seller, est in got.items():
        assert exact[seller] >= 0.009 * n
        assert abs(est - exact[seller]) <= 0.001 * n
    assert {1, 2} <= set(got)


def test_heavy_hitters_when_values_outnumber_the_sketch(spark):
    rng = random.Random(5)
    # Made-up values: a few heavy ones among thousands of rare ones.
    values = [rng.choice([7, 8, 9]) if rng.random() < 0.2 else rng.randint(100, 6000) for _ in range(30000)]
    values += [None] * 300
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    n = len(values)
    exact = Counter(v for v in values if v is not None)
    tracked = 512
    epsilon = 3.5 / tracked
    got = {r.v: r.n_estimate for r in heavy_hitters(df, "v", support=0.03, items_tracked=tracked).collect()}
    for value, count in exact.items():
        if count >= 0.03 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] >= (0.03 - 2 * epsilon) * n
        assert abs(est - exact[value]) <= epsilon * n
    assert {7, 8, 9} <= set(got)


def test_distinct_sellers_within_tolerance(spark):
    df, _ = _skewed_sales(spark)
    got = {(r.id_categoria, r.ano): r.vendedores for r in approx_distinct_sellers_per_category(df).collect()}
    exact = {(r.id_categoria, r.ano): r.n for r in df.where(
        F.col("id_categoria").isNotNull() & F.col("id_funcionario").isNotNull() & F.col("data_venda").isNotNull())
        .groupBy("id_categoria", F.year("data_venda").alias("ano"))
        .agg(F.count_distinct("id_funcionario").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n


def test_quantiles_are_amounts_of_the_category_with_small_rank_error(spark):
    df, _ = _skewed_sales(spark)
    got = approx_amount_quantiles_per_category(df).collect()
    for row in got:
        amounts = sorted(r.venda for r in df.where(
            (F.col("id_categoria") == row.id_categoria) & F.col("venda").isNotNull()).collect())
        n = len(amounts)
        for q, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            positions = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert positions and min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1)
