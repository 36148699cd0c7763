"""Physical plans: pushdown, pruning, top-k without full sorts, aggregation
below joins, and no Python evaluation in the model and the reports."""

from __future__ import annotations

import pytest

from salesmart.queries import marts, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, small_root):
    text = plan(reports.vendas_por_mes_2018(spark, small_root))
    assert "GreaterThanOrEqual(data_venda,2018-01-01)" in text
    assert "LessThan(data_venda,2019-01-01)" in text


def test_columns_are_pruned(spark, small_root):
    text = plan(reports.total_vendas_por_ano(spark, small_root))
    assert "ReadSchema: struct<data_venda:date,venda:decimal(10,2)>" in text


def test_global_top_k_does_not_sort_everything(spark, small_root):
    assert "TakeOrderedAndProject" in plan(reports.top_5_maiores_vendas(spark, small_root))


def test_top_k_per_category_limits_before_the_shuffle(spark, small_root):
    text = plan(reports.top_vendas_por_categoria(spark, small_root))
    lines = text.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(id_categoria" in line]
    # The tree prints parents first: the partial limit is printed below the
    # exchange, i.e. it runs before the shuffle.
    assert partial and exchange and partial[0] > exchange[0]


def test_sales_are_aggregated_before_the_join(spark, small_root):
    from salesmart.operators import summaries
    from salesmart.sources.tables import read_table

    df = summaries.total_vendas_por_usuario(read_table(spark, small_root, "usuario"),
                                            read_table(spark, small_root, "venda"))
    text = plan(df)
    join_at = text.index("Join")
    assert "keys=[id_funcionario" in text[join_at:]


@pytest.mark.parametrize("name", ["total_vendas_por_ano", "vendas_por_trimestre", "vendas_atipicas",
                                  "ranking_vendedor_por_categoria", "receita_diaria_calendario"])
def test_reports_stay_in_the_jvm(spark, small_root, name):
    text = plan(getattr(reports, name)(spark, small_root))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_model_stays_in_the_jvm(spark, small_root):
    for fn in (marts.star_fato_vendas, marts.snow_dim_mes, marts.snow_dim_data):
        text = plan(fn(spark, small_root))
        assert "EvalPython" not in text


def test_fact_files_are_ordered_by_date_key(spark, small_root):
    from salesmart.operators import model

    written = marts.fato_venda(spark, small_root)
    keys = [r.id_data for r in written.select("id_data").collect()]
    non_null = [k for k in keys if k is not None]
    # One input file gives one written file, ordered by date key (NULLs first).
    assert non_null == sorted(non_null)
    text = plan(model.fact_layout(model.fato_venda(written.sparkSession.read.parquet(
        f"{small_root}/venda.parquet"))))
    assert "Sort [id_data" in text and "Exchange" not in text
