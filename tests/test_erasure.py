"""Erasing sellers: stopped runs are completed, and nothing else changes."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import erasure

DAY = dt.date(2020, 1, 9)
# Invented sellers and landed lines.
SELLERS = [(1, "Ana"), (1, "Ana"), (2, "Bia"), (3, "Caio"), (4, "Davi")]
REPLIES = [(DAY, k, 200, f"n{k}") for k in (1, 2, 2, 3)] + [(None, 1, None, None)]
LINES = ['{"id":1,"nome":"Ana"}', '{"id":"1"}', '{"id":"01"}', '{"id":1.0}', '{"id":2}', '{"id":1', '', '{"nome":"Ana"}',
         '{"id":1},"end of seller line"', '{"id":10}', '{"id":"3"}']


@pytest.fixture()
def lake(spark, tmp_dir):
    frames = {
        "usuario": spark.createDataFrame(SELLERS, "id long, nome string"),
        "usuario_resposta": spark.createDataFrame(REPLIES, "run_date date, id long, status int, body string"),
        "usuario_json": spark.createDataFrame([(DAY, x) for x in LINES], "run_date date, line string")}
    for name, frame in frames.items():
        erasure.write_whole(frame, f"{tmp_dir}/{name}")
    return tmp_dir


def sales(spark):
    return spark.createDataFrame([(1, 1, None, None, Decimal(5)), (2, 2, None, None, Decimal(7))],
                                 "id_venda long, id_funcionario long, id_categoria long, data_venda date, venda decimal(10,2)")


def contents(spark, lake):
    read = lambda name: sorted(map(str, spark.read.parquet(f"{lake}/{name}").collect()))
    return {name: read(name) for name in (*erasure.NAMED_TABLES, "marts/dim_usuario", "marts/total_vendas_por_usuario")}


def erase(spark, lake, ids):
    rows = erasure.erase_sellers(spark, lake, sales(spark), f"{lake}/marts", ids).collect()
    return {r.table_name: tuple(r)[1:] for r in rows}


def test_only_the_sellers_rows_go(spark, lake):
    assert erase(spark, lake, [1]) == {"usuario": (5, 2, 3, 0), "usuario_resposta": (5, 2, 3, 0), "usuario_json": (11, 2, 9, 5)}
    assert {r.id for r in spark.read.parquet(f"{lake}/usuario").collect()} == {2, 3, 4}
    assert {r.line for r in spark.read.parquet(f"{lake}/usuario_json").collect()} == set(LINES[2:])
    assert {r.line for r in erasure.lines_for_review(spark, lake).collect()} == {LINES[k] for k in (3, 5, 6, 7, 8)}
    assert {r.id_usuario for r in spark.read.parquet(f"{lake}/marts/dim_usuario").collect()} == {2, 3, 4}
    before = contents(spark, lake)
    assert erase(spark, lake, [1]) == {"usuario": (3, 0, 3, 0), "usuario_resposta": (3, 0, 3, 0), "usuario_json": (9, 0, 9, 5)}
    assert contents(spark, lake) == before


@pytest.mark.parametrize("stop_at", range(0, 15, 2))
def test_a_stopped_erasure_is_completed(spark, lake, monkeypatch, stop_at):
    """Stops before or after each write of a table or record, then runs again, for other sellers."""
    calls = []

    def stopping(function):
        def call(*args, **named):
            calls.append(1)
            if len(calls) == stop_at + 1:
                raise InterruptedError
            return function(*args, **named)
        return call

    with monkeypatch.context() as m:
        m.setattr(erasure, "write_whole", stopping(erasure.write_whole))
        m.setattr(erasure, "overwrite_table", stopping(erasure.overwrite_table))
        m.setattr(erasure.fs, "publish_pointer", stopping(erasure.fs.publish_pointer))
        with pytest.raises(InterruptedError):
            erase(spark, lake, [1])
    erase(spark, lake, [3])
    found = contents(spark, lake)
    left = {"2", "4"} if stop_at else {"1", "2", "4"}  # it had recorded nothing
    for name, key in (("usuario", "id"), ("usuario_resposta", "id"), ("marts/dim_usuario", "id_usuario"),
                      ("marts/total_vendas_por_usuario", "id")):
        assert {str(r[key]) for r in spark.read.parquet(f"{lake}/{name}").collect()} == left - (
            {"4"} if name == "usuario_resposta" else set())
    assert len(found["usuario_json"]) == (8 if stop_at else 10)
