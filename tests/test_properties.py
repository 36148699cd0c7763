"""Properties on random small inputs with NULLs, repeats and unknown keys:
aggregating before the join equals joining first (the plain formulation),
the fact keeps every row, and calendar roll-ups add up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators import model, reports, summaries
from salesmart.schemas import CATEGORIA, USUARIO, VENDA

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=99999, places=2,
                                           allow_nan=False, allow_infinity=False))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2016, 1, 1), max_value=dt.date(2019, 12, 31)))
sale = st.tuples(st.integers(min_value=1, max_value=30), ids, ids, dates, amounts)
# Made-up seller and category names for the test.
seller = st.tuples(st.integers(min_value=1, max_value=5), st.sampled_from(["Ana", "ana", "Bia", " Bia"]))
category = st.tuples(st.integers(min_value=1, max_value=5),
                     st.one_of(st.none(), st.sampled_from(["Books", "Games"])))

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frames(spark, sales, sellers, categories):
    return (spark.createDataFrame(sales, VENDA), spark.createDataFrame(sellers, USUARIO),
            spark.createDataFrame(categories, CATEGORIA))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(sale, max_size=25), st.lists(seller, min_size=1, max_size=6),
       st.lists(category, min_size=1, max_size=6))
def test_eager_aggregation_equals_join_then_group(spark, sales, sellers, categories):
    v, u, c = _frames(spark, sales, sellers, categories)
    plain_sellers = (u.join(v, u["id"] == v["id_funcionario"], "left").groupBy(u["id"], u["nome"])
                     .agg(F.coalesce(F.sum("venda"), F.lit(0)).cast("decimal(20,2)").alias("t")))
    assert _rows(summaries.total_vendas_por_usuario(u, v)) == _rows(plain_sellers)
    joined = c.join(v, c["id"] == v["id_categoria"], "left")
    plain_counts = joined.groupBy(c["id"], c["nome_categoria"]).agg(F.count("id_venda").alias("n"))
    assert _rows(summaries.quantidade_vendas_por_categoria(c, v)) == _rows(plain_counts)
    plain_means = joined.groupBy(c["id"], c["nome_categoria"]).agg(
        F.try_divide(F.sum("venda").cast("double"), F.count("venda")).alias("m"))
    assert _rows(summaries.media_vendas_por_categoria(c, v)) == _rows(plain_means)


@SETTINGS
@given(st.lists(sale, max_size=25))
def test_fact_and_calendar_properties(spark, sales):
    v = spark.createDataFrame(sales, VENDA)
    fact = model.fato_venda(v)
    assert fact.count() == len(sales)
    keys = {r.id_data for r in model.dim_data(v).collect()}
    assert {r.id_data for r in fact.collect()} <= keys
    rolled = reports.vendas_rollup_calendario(v).collect()
    dated = [s for s in sales if s[3] is not None]
    amounts = [s[4] for s in dated if s[4] is not None]
    expected_total = sum(amounts, Decimal(0)) if amounts else None
    for level in ("month", "quarter", "year"):
        parts = [r for r in rolled if r.nivel == level]
        assert sum(r.n_vendas for r in parts) == len(dated)
        got = [r.total_vendas for r in parts if r.total_vendas is not None]
        assert (sum(got, Decimal(0)) if got else None) == expected_total
    if dated:
        (everything,) = [r for r in rolled if r.nivel == "all"]
        assert everything.n_vendas == len(dated) and everything.total_vendas == expected_total
