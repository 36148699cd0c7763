"""Mart and model tables against reference SQL over the sample tables."""

from __future__ import annotations

import pytest

from salesmart.queries import marts
from tests.oracle import assert_matches_sql

CASES = [
    ("fato_venda", marts.FATO_VENDA_SQL),
    ("dim_usuario", marts.DIM_USUARIO_SQL),
    ("dim_categoria", marts.DIM_CATEGORIA_SQL),
    ("dim_data", marts.DIM_DATA_SQL),
    ("star_fato_vendas", marts.STAR_FATO_VENDAS_SQL),
    ("star_dim_funcionario", marts.STAR_DIM_FUNCIONARIO_SQL),
    ("snow_dim_funcionario", marts.SNOW_DIM_FUNCIONARIO_SQL),
    ("snow_dim_categoria", marts.SNOW_DIM_CATEGORIA_SQL),
    ("snow_dim_ano", marts.SNOW_DIM_ANO_SQL),
    ("snow_dim_mes", marts.SNOW_DIM_MES_SQL),
    ("snow_dim_trimestre", marts.SNOW_DIM_TRIMESTRE_SQL),
    ("snow_dim_data", marts.SNOW_DIM_DATA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_sql(spark, small_root, name, sql):
    assert_matches_sql(getattr(marts, name)(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_mart_matches_sql_on_odd_rows(spark, odd_root, name, sql):
    assert_matches_sql(getattr(marts, name)(spark, odd_root), odd_root, sql)
