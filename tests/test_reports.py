"""Reports against reference SQL, on the sample tables and on odd rows."""

from __future__ import annotations

import pytest

from salesmart.queries import reports
from tests.oracle import assert_matches_sql

NAMES = [
    "total_vendas_por_ano", "vendas_por_mes_2018", "vendas_por_trimestre", "top_5_maiores_vendas",
    "vendas_do_ano", "vendas_por_categoria_e_ano", "vendas_por_usuario_e_mes",
    "vendas_rollup_calendario", "top_vendedores", "top_vendas_por_categoria",
    "participacao_categoria", "receita_acumulada_por_usuario", "crescimento_mensal_categoria",
    "atividade_vendedor", "pareto_vendedores", "receita_diaria_calendario",
    "vendas_por_dia_da_semana", "ranking_vendedor_por_categoria", "vendas_atipicas",
]
ORDERED = {"vendas_por_mes_2018", "vendas_por_trimestre", "top_5_maiores_vendas"}


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, small_root, name):
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(reports, name)(spark, small_root), small_root, sql,
                       ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_root, name):
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(reports, name)(spark, odd_root), odd_root, sql,
                       ordered=name in ORDERED)
