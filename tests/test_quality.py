"""Checks, profiles and integrity reports against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import integrity
from salesmart.queries import quality as q
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

NAMES = ["check_sales_primary_key", "duplicate_sales", "dedup_sales", "orphan_sales", "sellers_without_sales",
         "vendas_enriquecidas", "profile_sales", "describe_schema"]


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_sql(spark, small_root, name):
    assert_matches_sql(getattr(q, name)(spark, small_root), small_root,
                       getattr(q, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_sql_on_odd_rows(spark, odd_root, name):
    assert_matches_sql(getattr(q, name)(spark, odd_root), odd_root,
                       getattr(q, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name,table,name_col", [
    ("dedup_sellers", "usuario", "nome"), ("dedup_categories", "categoria", "nome_categoria")])
def test_dedup_dimension_keeps_a_stored_name(spark, odd_root, name, table, name_col):
    out = getattr(q, name)(spark, odd_root)
    _, expected = duckdb_rows(odd_root, getattr(q, f"{name.upper()}_N_NAMES_SQL"))
    assert_same_rows([tuple(r) for r in out.select("id", "n_names").collect()], expected)
    stored = spark.read.parquet(f"{odd_root}/{table}.parquet").select("id", F.col(name_col).alias("n"))
    picked = out.select("id", F.col(name_col).alias("n"))
    # Each chosen name is one the id really has (NULL only when the id has no other).
    missing = picked.where(F.col("n").isNotNull()).join(stored, ["id", "n"], "left_anti")
    assert missing.count() == 0
    if name == "dedup_categories":
        has_name = stored.where(F.col("n").isNotNull()).select("id").distinct()
        assert picked.where(F.col("n").isNull()).join(has_name, "id").count() == 0


def test_describe_schema_lists_declared_types(spark, small_root):
    rows = {(r.table_name, r.column_name): (r.position, r.data_type)
            for r in q.describe_schema(spark, small_root).collect()}
    assert rows[("venda", "venda")] == (5, "decimal(10,2)")
    assert rows[("venda", "data_venda")] == (4, "date")
    assert rows[("usuario", "id")] == (1, "bigint")
    assert rows[("categoria", "nome_categoria")] == (2, "string")
    assert len(rows) == 9


def test_describe_schema_reports_what_is_stored(spark, tmp_dir):
    for name in ("venda", "usuario", "categoria"):
        spark.range(1).selectExpr("CAST(id AS INT) AS id", "current_timestamp() AS extra").write.parquet(
            f"{tmp_dir}/{name}.parquet")
    rows = [tuple(r) for r in q.describe_schema(spark, tmp_dir).collect()]
    assert len(rows) == 6 and {v for r in rows for v in r} >= {"int", "timestamp", "extra"}


def test_more_sales_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_TASK", 100)
    sales = spark.range(2000).selectExpr(
        "id % 1500 AS id_venda", "1L AS id_funcionario", "2L AS id_categoria", "DATE'2018-01-01' AS data_venda",
        "CAST(IF(id < 1800, id % 1500, 7) AS DECIMAL(10,2)) AS venda")
    found = integrity.dedup_sales(sales)
    assert found.rdd.getNumPartitions() == 21
    assert found.count() == 2000 - 300 and found.where("conflicting").count() == 400
