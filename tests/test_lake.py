"""Snapshots, mart tables and JSON landing: round trips and reruns."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.schemas import VENDA_SNAPSHOT
from salesmart.sources import fs
from salesmart.sources.lake import (
    MissingSnapshotError,
    snapshot_days,
    snapshot_read,
    snapshot_write,
    write_json_lines,
)


def test_snapshot_days_are_replaced_one_at_a_time(spark, tmp_dir):
    zone = f"{tmp_dir}/raw"
    # Made-up seller rows for the test.
    day1 = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, nome string")
    day2 = spark.createDataFrame([(3, "c")], "id long, nome string")
    snapshot_write(day1, zone, "usuario", "2020-01-06")
    snapshot_write(day2, zone, "usuario", "2020-01-07")
    snapshot_write(day2, zone, "usuario", "2020-01-07")
    assert sorted(map(tuple, snapshot_read(spark, zone, "usuario", "2020-01-06").collect())) == \
        [(1, "a"), (1, "a"), (2, "b")]
    assert snapshot_read(spark, zone, "usuario", "2020-01-07").count() == 1
    assert snapshot_days(spark, zone, "usuario") == [dt.date(2020, 1, 6), dt.date(2020, 1, 7)]
    snapshot_write(day2.limit(0), zone, "usuario", "2020-01-07")
    assert snapshot_read(spark, zone, "usuario", "2020-01-07").count() == 0
    assert snapshot_read(spark, zone, "usuario", "2020-01-06").count() == 3
    with pytest.raises(MissingSnapshotError):
        snapshot_read(spark, zone, "usuario", "2020-01-08")


def test_json_lines_keep_text_and_skip_empty(spark, tmp_dir):
    # Made-up seller names for the test.
    records = spark.createDataFrame([(1, "  Zoë Ñandú \n"), (2, "名前")], "id long, nome string")
    assert write_json_lines(records, f"{tmp_dir}/j1")
    back = spark.read.schema("id long, nome string").json(f"{tmp_dir}/j1")
    assert sorted(map(tuple, back.collect())) == [(1, "  Zoë Ñandú \n"), (2, "名前")]
    raw = "".join(open(p, encoding="utf-8").read() for p in
                  __import__("glob").glob(f"{tmp_dir}/j1/part-*"))
    assert "名前" in raw
    assert not write_json_lines(records.limit(0), f"{tmp_dir}/j2")


def test_backfill_replaces_only_days_rebuilt(spark, small_root, tmp_dir):
    from salesmart.sources.tables import read_table

    snaps = read_table(spark, small_root, "venda_snapshot")
    out = f"{tmp_dir}/fact"
    jobs.backfill_fact(snaps, out)
    before = {r.run_date: r["count"] for r in spark.read.parquet(out).groupBy("run_date").count().collect()}
    jobs.backfill_fact(snaps, out, run_dates=["2020-01-09"])
    jobs.backfill_fact(snaps, out, run_dates=["2020-01-09"])
    after = {r.run_date: r["count"] for r in spark.read.parquet(out).groupBy("run_date").count().collect()}
    assert before == after
    assert snaps.count() == sum(after.values())


def test_build_marts_rerun_gives_same_tables(spark, small_root, tmp_dir):
    from salesmart.sources.tables import read_table

    args = [read_table(spark, small_root, n) for n in ("venda", "usuario", "categoria")]
    _, first = jobs.build_marts(spark, *args, f"{tmp_dir}/analytics")
    first_rows = sorted(map(tuple, first.collect()))
    _, second = jobs.build_marts(spark, *args, f"{tmp_dir}/analytics")
    assert sorted(map(tuple, second.collect())) == first_rows


def test_atomic_publish_switches_all_tables_at_once(spark, small_root, tmp_dir):
    from salesmart.sources.tables import read_table

    args = [read_table(spark, small_root, n) for n in ("venda", "usuario", "categoria")]
    paths, _ = jobs.build_marts(spark, *args, f"{tmp_dir}/analytics")
    serving = f"{tmp_dir}/serving"
    with pytest.raises(FileNotFoundError):
        jobs.read_serving(spark, serving)
    jobs.publish_marts_atomically(spark, paths, serving, "2020-01-09")
    jobs.publish_marts_atomically(spark, paths, serving, "2020-01-10")
    meta, tables = jobs.read_serving(spark, serving)
    assert meta["run_date"] == "2020-01-10"
    assert set(tables) == {"fato_vendas", "dim_categorias", "dim_usuarios", "dim_data",
                           "total_vendas_por_usuario", "quantidade_vendas_por_categoria",
                           "media_vendas_por_categoria"}
    report = {r.serving_name: r.row_count for r in jobs.serving_report(spark, serving).collect()}
    assert report["fato_vendas"] == args[0].count()
    missing = dict(paths, dim_data=f"{tmp_dir}/nowhere")
    with pytest.raises(FileNotFoundError):
        jobs.publish_marts_atomically(spark, missing, serving, "2020-01-11")
    assert jobs.read_serving(spark, serving)[0]["run_date"] == "2020-01-10"


def test_stage_records_schema(spark, small_root, tmp_dir):
    from salesmart.sources.tables import read_table

    snaps = read_table(spark, small_root, "venda_snapshot")
    path = jobs.stage_snapshot_table(spark, snaps, f"{tmp_dir}/stage", "venda", "2020-01-09")
    assert spark.read.parquet(path).count() == snaps.where(F.col("run_date") == "2020-01-09").count()
    jobs.stage_snapshot_table(spark, snaps, f"{tmp_dir}/stage", "venda", "2020-01-09")
    record = jobs.read_schema_record(spark, jobs.schema_record_path(f"{tmp_dir}/stage", "venda", "2020-01-09"))
    assert ["venda", "decimal(10,2)"] in record


def test_sql_over_views_and_create_table_as(spark, small_root, tmp_dir):
    from salesmart.sources.catalog import create_table_as, sql_over_views
    from salesmart.sources.tables import read_table

    sales = read_table(spark, small_root, "venda")
    out = sql_over_views(spark, {"tb_venda": sales},
                         "SELECT id_funcionario, COUNT(*) AS n FROM tb_venda GROUP BY id_funcionario")
    create_table_as(spark, "vendas_por_vendedor_ctas", out)
    assert spark.table("vendas_por_vendedor_ctas").agg(F.sum("n")).first()[0] == sales.count()


def test_read_json_array_file(spark, tmp_dir):
    from salesmart.plans.jobs import stage_json
    from salesmart.sources.tables import read_json

    day = f"{tmp_dir}/raw/usuario/run_date=2020-01-09"
    import os

    os.makedirs(day)
    # A made-up landed seller file for the test.
    with open(f"{day}/users.json", "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1, "nome": "Ana"}, {"id": 2, "nome": "João"}]')
    rows = read_json(spark, day, schema="id long, nome string", multi_line=True).collect()
    assert sorted(map(tuple, rows)) == [(1, "Ana"), (2, "João")]
    path = stage_json(spark, f"{tmp_dir}/raw", f"{tmp_dir}/stage", "usuario", "2020-01-09",
                      multi_line=True)
    assert spark.read.parquet(path).count() == 2


def test_command_line_finds_queries():
    from salesmart.__main__ import find_query
    from salesmart.queries import marts

    assert find_query("fato_venda") is marts.fato_venda
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_zero_copy_publish_of_a_versioned_build(spark, small_root, tmp_dir):
    from salesmart.sources.tables import read_table

    args = [read_table(spark, small_root, n) for n in ("venda", "usuario", "categoria")]
    root = jobs.versioned_analytics_root(f"{tmp_dir}/analytics", "2020-01-09")
    paths, _ = jobs.build_marts(spark, *args, root)
    jobs.publish_marts_atomically(spark, paths, f"{tmp_dir}/serving", "2020-01-09", copy=False)
    meta, tables = jobs.read_serving(spark, f"{tmp_dir}/serving")
    assert meta["tables"]["fato_vendas"] == paths["fato_venda"]
    assert tables["fato_vendas"].count() == args[0].count()


def test_command_line_writes_a_query_result(spark, small_root, tmp_dir):
    from salesmart.__main__ import main

    assert main(["query", "total_vendas_por_ano", "--tables", small_root, "--out", f"{tmp_dir}/out"]) == 0
    years = {r.ano for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert 2018 in years and None in years


def test_command_line_validates_written_marts(spark, small_root, tmp_dir):
    from salesmart.__main__ import main
    from salesmart.sources.tables import read_table

    args = [read_table(spark, small_root, n) for n in ("venda", "usuario", "categoria")]
    jobs.build_marts(spark, *args, f"{tmp_dir}/analytics")
    assert main(["validate", "--analytics", f"{tmp_dir}/analytics"]) == 0
    # The sample has repeated sale ids, so a strict validation refuses it.
    assert main(["validate", "--analytics", f"{tmp_dir}/analytics", "--strict"]) == 1


def test_serving_check_reports_other_days_lengths_and_missing_tables(spark, small_root, tmp_dir):
    args = [spark.read.parquet(f"{small_root}/{n}.parquet") for n in ("venda", "usuario", "categoria")]
    paths, _ = jobs.build_marts(spark, *args, f"{tmp_dir}/marts")
    serving = f"{tmp_dir}/checked"
    jobs.publish_marts_atomically(spark, paths, serving, "2020-01-09")
    old = jobs.read_serving(spark, serving)[0]["tables"]
    jobs.publish_marts_atomically(spark, paths, serving, "2020-01-10")
    assert jobs.check_serving(spark, paths, serving, "2020-01-10").where("consistent").count() == 7

    # Made up: a version with one table of the day before, one cut short and one missing.
    meta = jobs.read_serving(spark, serving)[0]
    meta["tables"]["dim_usuarios"] = old["dim_usuarios"]
    spark.read.parquet(paths["dim_data"]).limit(1).write.mode("overwrite").parquet(meta["tables"]["dim_data"])
    del meta["tables"]["fato_vendas"]
    fs.publish_pointer(spark, f"{serving}/{jobs.CURRENT_POINTER}", json.dumps(meta))
    found = {r.serving_name: r for r in jobs.check_serving(spark, paths, serving, "2020-01-10").collect()}
    assert {n for n, r in found.items() if not r.consistent} == {"dim_usuarios", "dim_data", "fato_vendas"}
    assert found["dim_usuarios"].run_date == dt.date(2020, 1, 9)
    assert found["dim_data"].serving_rows == 1
    assert found["fato_vendas"].run_date is None and found["fato_vendas"].serving_rows is None


def test_backfill_empties_a_day_without_rows(spark, tmp_dir):
    # Made-up sales for the test.
    rows = [(dt.date(2020, 1, day), 1, 1, 1, dt.date(2019, 1, 1), None) for day in (6, 7)]
    snapshots = spark.createDataFrame(rows, VENDA_SNAPSHOT)
    out = jobs.backfill_fact(snapshots, f"{tmp_dir}/by_day")
    jobs.backfill_fact(snapshots.where("run_date = '2020-01-06'"), out, ["2020-01-06", "2020-01-07"])
    assert [str(r.run_date) for r in spark.read.parquet(out).collect()] == ["2020-01-06"]


def test_staging_reads_only_the_named_files(spark, tmp_dir):
    # Made up: the same category file landed twice under different names.
    paths = []
    for name in "ab":
        paths.append(f"{tmp_dir}/files/raw/categoria/run_date=2020-01-06/{name}")
        spark.createDataFrame([(1, "x")], "id long, nome_categoria string").write.parquet(paths[-1])
    jobs.stage_snapshot(spark, f"{tmp_dir}/files/raw", f"{tmp_dir}/files/stage", "categoria", "2020-01-06",
                        files=paths[1:])
    assert snapshot_read(spark, f"{tmp_dir}/files/stage", "categoria", "2020-01-06").count() == 1
