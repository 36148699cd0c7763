"""Forecasts against the sales that followed, and periods against exact answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators.forecast import forecast_category_sales
from salesmart.plans.period_summaries import estimate_periods, store_day_summaries
from salesmart.queries import approx as queries
from salesmart.sources.tables import read_table
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("root", ["small_root", "medium_root"])
def test_forecast_beats_last_year(spark, root, request):
    root = request.getfixturevalue(root)
    found = {(r.id_categoria, r.mes): r.previsao for r in queries.forecast_category_sales(spark, root).collect()}
    counts = {r[:3]: r[3] for r in duckdb_rows(root, """
        SELECT id_categoria, month(data_venda), year(data_venda), COUNT(*) FROM venda GROUP BY ALL""")[1]}
    categories = {r[0] for r in duckdb_rows(root, """
        SELECT DISTINCT id_categoria FROM venda WHERE data_venda < '2019-01-01' AND id_categoria IS NOT NULL""")[1]}
    assert found.keys() == {(c, m) for c in categories for m in range(1, 13)}
    truth = lambda key, year: counts.get((*key, year), 0)
    assert min(found.values()) >= 0
    error = sum(abs(value - truth(key, 2019)) for key, value in found.items())
    assert error < 0.9 * sum(abs(truth(key, 2018) - truth(key, 2019)) for key in found)


def test_later_sales_change_no_forecast(spark, small_root):
    sales = read_table(spark, small_root, "venda")
    past = sales.where("data_venda < '2019-01-01'")
    rows = lambda df: sorted((r.id_categoria, r.mes, round(r.previsao, 9)) for r in forecast_category_sales(df, 2019).collect())
    assert rows(past) == rows(sales.withColumn("venda", F.lit(None).cast("decimal(10,2)")))
    old = past.limit(1).select(*[c for c in past.columns if c not in ("id_categoria", "data_venda")],
                               F.lit(9999).cast("bigint").alias("id_categoria"), F.lit(dt.date(1900, 1, 1)).alias("data_venda"))
    assert [r.previsao for r in forecast_category_sales(old, 2019).collect()] == [0.0] * 12


@pytest.mark.parametrize("root", ["medium_root", "odd_root"])
def test_periods_keep_their_bounds(spark, root, request):
    root = request.getfixturevalue(root)
    rows = queries.estimate_sales_for_period(spark, root).collect()
    assert len(rows) == len(queries.PERIODS)
    for r in rows:
        when = f"data_venda BETWEEN '{r.from_date}' AND '{r.to_date}'"
        n, sellers = duckdb_rows(root, f"SELECT COUNT(*), COUNT(DISTINCT id_funcionario) FROM venda WHERE {when}")[1][0]
        amounts = [x for x, in duckdb_rows(root, f"SELECT venda FROM venda WHERE {when} AND venda IS NOT NULL")[1]]
        assert r.vendas == n and abs(r.vendedores - sellers) <= 0.05 * sellers
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not amounts:
                assert value is None
                continue
            assert value in amounts
            assert sum(x <= value for x in amounts) >= (q - 0.01) * len(amounts)
            assert sum(x < value for x in amounts) <= (q + 0.01) * len(amounts)


def test_days_without_sellers_or_amounts(spark, tmp_dir):
    day = dt.date(2020, 1, 1)
    sales = spark.createDataFrame([(None, day, None), (None, None, Decimal(1))],
                                  "id_funcionario long, data_venda date, venda decimal(10,2)")
    path = store_day_summaries(sales, f"{tmp_dir}/days")
    assert [tuple(r) for r in estimate_periods(spark, path, [(day, day)] * 2).collect()] == [(day, day, 1, 0, None, None, None)]
