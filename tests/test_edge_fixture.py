"""The hand-built edge fixture: ties, NULLs, unknown keys, quarter and year
boundaries, a leap day and a repeated dimension row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmart.operators import model, rankings, reports, summaries
from salesmart.schemas import CATEGORIA, USUARIO, VENDA


@pytest.fixture(scope="module")
def edge(spark):
    d = dt.date
    # Made-up sales, sellers and categories for the test.
    sales = spark.createDataFrame([
        (1, 1, 10, d(2018, 1, 31), D("100.00")),
        (2, 1, 10, d(2018, 1, 31), D("50.50")),
        (3, 1, 20, d(2018, 3, 31), D("300.00")),
        (4, 2, 20, d(2018, 4, 1), D("300.00")),
        (5, 2, 10, d(2017, 12, 31), D("-20.00")),
        (6, 99, 20, d(2020, 2, 29), D("75.00")),
        (7, 4, 10, d(2018, 9, 15), None),
        (8, None, 77, d(2019, 1, 1), D("50.50")),
        (9, 2, 20, None, D("10.00")),
    ], VENDA)
    sellers = spark.createDataFrame([(1, "Ana"), (2, "João"), (3, "Caio"), (4, "Duda")], USUARIO)
    categories = spark.createDataFrame([(10, "Books"), (20, "Games"), (30, "Unsold")], CATEGORIA)
    return sales, sellers, categories


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_fact_keeps_every_row(edge):
    sales, _, _ = edge
    fact = model.fato_venda(sales)
    assert fact.count() == 9
    assert sum(r.valor_venda for r in fact.collect() if r.valor_venda is not None) == D("866.00")


def test_revenue_per_seller(edge, spark):
    sales, sellers, _ = edge
    got = _map(summaries.total_vendas_por_usuario(sellers, sales), "id", "total_vendas")
    assert got == {1: D("450.50"), 2: D("290.00"), 3: D("0"), 4: D("0")}
    doubled = sellers.unionByName(spark.createDataFrame([(1, "Ana")], USUARIO))
    twice = summaries.total_vendas_por_usuario(doubled, sales)
    assert twice.count() == 4
    assert _map(twice, "id", "total_vendas")[1] == D("901.00")


def test_category_count_and_mean(edge):
    sales, _, categories = edge
    assert _map(summaries.quantidade_vendas_por_categoria(categories, sales), "id",
                "quantidade_vendas") == {10: 4, 20: 4, 30: 0}
    assert _map(summaries.media_vendas_por_categoria(categories, sales), "id",
                "media_vendas") == {10: 43.5, 20: 171.25, 30: None}


def test_calendar_reports(edge):
    sales, _, _ = edge
    assert _map(reports.total_vendas_por_ano(sales), "ano", "total_vendas") == {
        2017: D("-20.00"), 2018: D("750.50"), 2019: D("50.50"), 2020: D("75.00"), None: D("10.00")}
    by_month = [(r.mes, r.total_vendas) for r in reports.vendas_por_mes(sales, 2018).collect()]
    assert by_month == [(1, D("150.50")), (3, D("300.00")), (4, D("300.00")), (9, None)]
    quarters = [(r.ano, r.trimestre, r.total_vendas) for r in reports.vendas_por_trimestre(sales).collect()]
    assert quarters == [(2017, "Q4", D("-20.00")), (2018, "Q1", D("450.50")), (2018, "Q2", D("300.00")),
                        (2018, "Q3", None), (2019, "Q1", D("50.50")), (2020, "Q1", D("75.00")),
                        (None, None, D("10.00"))]


def test_date_dimensions(edge):
    sales, _, _ = edge
    keys = sorted((r.id_data for r in model.dim_data(sales).collect()), key=lambda k: (k is None, k))
    assert keys == [20171231, 20180131, 20180331, 20180401, 20180915, 20190101, 20200229, None]
    assert sorted(model.snow_dim_data(sales).collect(), key=str) and model.snow_dim_data(sales).count() == 8
    assert model.snow_dim_ano(sales).count() == 5
    assert model.snow_dim_mes(sales).count() == 7
    assert model.snow_dim_trimestre(sales).count() == 5
    names = {r.mes: r.nome_mes for r in model.snow_dim_mes(sales).collect()}
    assert names[2] == "February" and names[None] is None


def test_top_five(edge):
    sales, _, _ = edge
    assert [r.id_venda for r in reports.top_maiores_vendas(sales, 5).collect()] == [3, 4, 1, 6, 2]


def test_star_and_snowflake_flatten_alike(edge):
    sales, _, _ = edge
    fact = model.star_fato_vendas(sales)
    star = fact.join(model.dim_data(sales), "id_data", "left").select("id_venda", "mes", "ano", "trimestre")
    snow = (fact.join(model.snow_dim_data(sales), "id_data", "left")
            .join(model.snow_dim_mes(sales), "id_mes", "left")
            .join(model.snow_dim_ano(sales), "id_ano", "left")
            .join(model.snow_dim_trimestre(sales), "id_trimestre", "left")
            .select("id_venda", "mes", "ano", "trimestre"))
    assert sorted(map(tuple, star.collect()), key=str) == sorted(map(tuple, snow.collect()), key=str)


def test_rankings_on_ties(edge):
    sales, _, _ = edge
    ranked = {(r.id_categoria, r.id_funcionario): r.posicao
              for r in rankings.ranking_vendedor_por_categoria(sales).collect()}
    assert ranked == {(10, 1): 1, (10, 2): 2, (20, 2): 1, (20, 1): 2, (20, 99): 3}
