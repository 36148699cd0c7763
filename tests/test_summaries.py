"""The summaries and their checks, against rows worked out in plain Python."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from salesmart.queries import jobs, marts, quality


@pytest.fixture(params=["small_root", "odd_root"])
def tables(request, spark):
    root = request.getfixturevalue(request.param)
    return root, {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ("venda", "usuario", "categoria")}


def by_key(sales, key):
    groups = {}
    for sale in sales:
        groups.setdefault(sale[key], []).append(sale)
    return groups


def expected_summaries(rows):
    """Rows with the same id and name are one group, so their sales count once for each."""
    sellers, categories = by_key(rows["venda"], "id_funcionario"), by_key(rows["venda"], "id_categoria")
    sellers.pop(None, None), categories.pop(None, None)
    revenue, counts, means = Counter(), Counter(), Counter()
    for (key, name), n in Counter((r.id, r.nome) for r in rows["usuario"]).items():
        amounts = [s.venda for s in sellers.get(key, []) if s.venda is not None]
        revenue[key, name, n * sum(amounts, Decimal(0))] += 1
    for (key, name), n in Counter((r.id, r.nome_categoria) for r in rows["categoria"]).items():
        sales = categories.get(key, [])
        amounts = [s.venda for s in sales if s.venda is not None]
        counts[key, name, n * sum(s.id_venda is not None for s in sales)] += 1
        means[key, name, round(float(sum(amounts) / len(amounts)), 4) if amounts else None] += 1
    return revenue, counts, means


def test_summaries(spark, tables):
    root, rows = tables
    revenue, counts, means = expected_summaries(rows)
    assert Counter(map(tuple, marts.total_vendas_por_usuario(spark, root).collect())) == revenue
    assert Counter(map(tuple, marts.quantidade_vendas_por_categoria(spark, root).collect())) == counts
    found = marts.media_vendas_por_categoria(spark, root).collect()
    assert Counter((r[0], r[1], r[2] if r[2] is None else round(r[2], 4)) for r in found) == means


def test_reconciliation_and_built_marts(spark, tables):
    root, rows = tables
    revenue, counts, means = expected_summaries(rows)
    total = lambda sales: sum((s.venda for s in sales if s.venda is not None), Decimal(0))
    known = {r.id for r in rows["usuario"]} - {None}
    fact, summary = total(rows["venda"]), sum((k[2] for k in revenue), Decimal(0))
    unmatched = total(s for s in rows["venda"] if s.id_funcionario not in known)
    row = quality.reconcile_revenue(spark, root).first()
    assert tuple(row) == (fact, summary, unmatched, summary - (fact - unmatched))
    built = {r.table_name: r.row_count for r in jobs.build_marts(spark, root).collect()}
    assert built == {
        "fato_venda": len(rows["venda"]), "dim_usuario": len(rows["usuario"]), "dim_categoria": len(rows["categoria"]),
        "dim_data": len({r.data_venda for r in rows["venda"]}), "total_vendas_por_usuario": len(revenue),
        "quantidade_vendas_por_categoria": len(counts), "media_vendas_por_categoria": len(means)}


def test_primary_keys_of_marts(spark, tables):
    root, rows = tables
    repeated = {("fato_venda", k, n) for k, n in Counter(r.id_venda for r in rows["venda"]).items() if n > 1 or k is None}
    repeated |= {("dim_usuario", k, n) for k, n in Counter(r.id for r in rows["usuario"]).items() if n > 1 or k is None}
    found = {tuple(r) for r in quality.check_mart_primary_keys(spark, root).collect()}
    assert {r for r in found if r[0] in ("fato_venda", "dim_usuario")} == repeated
