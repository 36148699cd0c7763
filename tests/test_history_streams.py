"""Incremental version history and stream consumers over small made-up
snapshot days, including restarts and replayed days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators.snapshots import version_history
from salesmart.plans import history
from salesmart.schemas import VENDA_SNAPSHOT
from salesmart.sources.lake import snapshot_write
from salesmart.streaming import sellers as seller_stream
from salesmart.streaming import snapshots as snap_stream

d = dt.date
DAYS = [d(2020, 1, 6), d(2020, 1, 7), d(2020, 1, 9), d(2020, 1, 10)]


def _rows():
    # Made-up snapshot days: sale 1 steady, 2 changes amount, 3 is deleted and
    # comes back, 4 is new on the last day, 5 is stored twice, 6 has NULLs.
    base = {
        1: (1, 10, 100, d(2019, 5, 1), D("10.00")),
        5: (5, 11, 101, d(2019, 6, 1), D("5.00")),
        6: (6, None, None, None, None),
    }
    out = []
    for i, day in enumerate(DAYS):
        rows = [base[1], base[5], base[5], base[6]]
        rows.append((2, 12, 102, d(2019, 7, 1), D("20.00") if i < 2 else D("21.00")))
        if i != 1:
            rows.append((3, 13, 103, d(2019, 8, 1), D("30.00")))
        if i == 3:
            rows.append((4, 14, 104, d(2019, 12, 30), D("40.00")))
        out += [(day, *r) for r in rows]
    return out


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(_rows(), VENDA_SNAPSHOT)


def test_incremental_history_equals_batch_history(spark, snapshots, tmp_path):
    root = str(tmp_path / "history")
    assert history.update_history(spark, root, snapshots) == DAYS
    assert history.update_history(spark, root, snapshots) == []
    assert history.update_history(spark, root, snapshots, run_dates=["2020-01-09"]) == []
    inc = sorted(map(tuple, history.read_history(spark, root).collect()), key=str)
    batch = sorted(map(tuple, version_history(snapshots).collect()), key=str)
    assert inc == batch
    sale3 = sorted((r.valid_from, r.valid_to) for r in history.read_history(spark, root)
                   .where(F.col("id_venda") == 3).collect())
    assert sale3 == [(DAYS[0], DAYS[1]), (DAYS[2], None)]


def _all(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_corrected_and_empty_days_take_their_place(spark, snapshots, tmp_path):
    root = str(tmp_path / "history")
    # Made up: the second day comes late, and the third first lands with one sale only.
    partial = snapshots.where((F.col("run_date") != F.lit(DAYS[2])) | (F.col("id_venda") == 1))
    first = partial.where(F.col("run_date") != F.lit(DAYS[1]))
    assert history.update_history(spark, root, first) == [DAYS[0], *DAYS[2:]]
    assert _all(history.read_history(spark, root)) == _all(version_history(first))
    assert history.merge_day(spark, root, snapshots.where(F.col("run_date") == F.lit(DAYS[1])), DAYS[1])
    assert _all(history.read_history(spark, root)) == _all(version_history(partial))
    assert history.update_history(spark, root, snapshots) == DAYS[2:]
    assert _all(history.read_history(spark, root)) == _all(version_history(snapshots))

    # On an empty day every version ends; the next day starts them anew.
    assert history.merge_day(spark, root, snapshots.limit(0), d(2020, 1, 11))
    assert not history.merge_day(spark, root, snapshots.limit(0), d(2020, 1, 11))
    assert history.read_history(spark, root).where(F.col("valid_to").isNull()).isEmpty()
    last = snapshots.where(F.col("run_date") == F.lit(DAYS[3]))
    assert history.merge_day(spark, root, last, d(2020, 1, 12))
    now = history.read_history(spark, root).where(F.col("valid_to").isNull())
    assert _all(now.select("id_venda", "valid_from")) == [(i, d(2020, 1, 12)) for i in range(1, 7)]


def _land(snapshots, raw, days):
    for day in days:
        snapshot_write(snapshots.where(F.col("run_date") == F.lit(day)), raw, "venda", day)


def test_snapshot_upsert_stream_with_restart(spark, snapshots, tmp_path):
    raw, state, ck = str(tmp_path / "raw"), str(tmp_path / "state"), str(tmp_path / "ck")
    consumer = snap_stream.SnapshotUpsert(spark, state, f"{raw}/venda")
    _land(snapshots, raw, DAYS[:2])
    snap_stream.run_available(snap_stream.read_snapshot_stream(spark, f"{raw}/venda", 1), consumer, ck)
    _land(snapshots, raw, DAYS[2:])
    restarted = snap_stream.SnapshotUpsert(spark, state, f"{raw}/venda")
    snap_stream.run_available(snap_stream.read_snapshot_stream(spark, f"{raw}/venda", 1), restarted, ck)
    got = {r.id_venda: (r.first_seen, r.last_changed) for r in restarted.current().collect()}
    assert got == {1: (DAYS[0], DAYS[0]), 2: (DAYS[0], DAYS[2]), 3: (DAYS[2], DAYS[2]),
                   4: (DAYS[3], DAYS[3]), 5: (DAYS[0], DAYS[0]), 6: (DAYS[0], DAYS[0])}
    assert restarted.current().count() == 6
    assert restarted.catch_up() == []


def test_snapshot_stream_with_late_and_partly_landed_days(spark, snapshots, tmp_path):
    raw = str(tmp_path / "raw")

    def run(name, days=()):
        consumer = snap_stream.SnapshotUpsert(spark, str(tmp_path / name), f"{raw}/venda")
        _land(snapshots, raw, days)
        snap_stream.run_available(snap_stream.read_snapshot_stream(spark, f"{raw}/venda"), consumer,
                                  str(tmp_path / f"{name}-checkpoint"))
        return consumer

    # Made up: the last day lands in two parts, and the second day after it.
    last = snapshots.where(F.col("run_date") == F.lit(DAYS[3]))
    snapshot_write(last.where("id_venda < 3"), raw, "venda", DAYS[3])
    assert run("state", [DAYS[0], DAYS[2]]).current().count() == 2
    last.where("id_venda >= 3").drop("run_date").write.mode("append").parquet(
        f"{raw}/venda/run_date={DAYS[3].isoformat()}")
    run("state")
    late = run("state", [DAYS[1]])
    assert _all(late.current()) == _all(run("afresh").current())
    assert {r.id_venda: r.first_seen for r in late.current().collect()}[3] == DAYS[2]

    # A day without its end mark is still landing: it waits, and is not lost.
    mark = tmp_path / "raw" / "venda" / "run_date=2020-01-11"
    _land(last.withColumn("run_date", F.lit(d(2020, 1, 11))).where("id_venda = 1"), raw, [d(2020, 1, 11)])
    (mark / "_SUCCESS").rename(mark / "_LANDING")
    assert run("state").current().count() == 6
    (mark / "_LANDING").rename(mark / "_SUCCESS")
    assert run("state").current().count() == 1


def test_streams_before_anything_landed(spark, tmp_path):
    consumer = snap_stream.SnapshotUpsert(spark, str(tmp_path / "a"), str(tmp_path / "none"))
    assert consumer.catch_up() == [] and consumer.current().isEmpty()
    sellers = spark.createDataFrame([(10, "A")], "id long, nome string")  # made up for the test
    revenue = snap_stream.SellerRevenueStream(spark, str(tmp_path / "b"), str(tmp_path / "none"), sellers)
    assert revenue.catch_up() == [] and revenue.current().first().total_vendas == 0
    assert seller_stream.SellerUpsert(spark, str(tmp_path / "c")).current().isEmpty()


def test_seller_revenue_stream_counts_latest_day_once(spark, snapshots, tmp_path):
    raw = str(tmp_path / "raw")
    _land(snapshots, raw, DAYS)
    # Made-up sellers for the test.
    sellers = spark.createDataFrame([(10, "A"), (12, "B"), (14, "C"), (14, "C"), (99, "Z")],
                                    "id long, nome string")
    consumer = snap_stream.SellerRevenueStream(spark, str(tmp_path / "state"), f"{raw}/venda", sellers)
    snap_stream.run_available(snap_stream.read_snapshot_stream(spark, f"{raw}/venda"), consumer,
                              str(tmp_path / "ck"))
    got = {r.id: r.total_vendas for r in consumer.current().collect()}
    assert got == {10: D("10.00"), 12: D("21.00"), 14: D("80.00"), 99: D("0.00")}


def test_seller_json_stream_upserts_and_quarantines(spark, tmp_path):
    raw, state, ck = str(tmp_path / "raw"), str(tmp_path / "state"), str(tmp_path / "ck")
    # Made-up landed seller lines for the test.
    days = {
        d(2020, 1, 9): ['{"id": 1, "nome": "Ana"}', '{"id": 2, "nome": "Bia"}', '{"id": "3"}', ''],
        d(2020, 1, 10): ['{"id": 1, "nome": "Ana Maria"}', '{"id": 4, "nome": null}', '{"id": 5'],
    }

    def land(day):
        (spark.createDataFrame([(x,) for x in days[day]], "line string")
         .write.mode("overwrite").text(f"{raw}/usuario_json/run_date={day.isoformat()}"))

    def run():
        consumer = seller_stream.SellerUpsert(spark, state)
        consumer.run_available(seller_stream.read_line_stream(spark, f"{raw}/usuario_json"), ck)
        return consumer

    land(d(2020, 1, 9))
    first = run()
    assert {r.id: r.nome for r in first.current().collect()} == {1: "Ana", 2: "Bia"}
    land(d(2020, 1, 10))
    second = run()
    got = {r.id: (r.nome, r.run_date) for r in second.current().collect()}
    assert got == {1: ("Ana Maria", d(2020, 1, 10)), 2: ("Bia", d(2020, 1, 9)), 4: (None, d(2020, 1, 10))}
    assert sorted(r.reason for r in second.quarantined().collect()) == ["bad_id", "not_object", "not_object"]
    # A restart with nothing new changes nothing.
    third = run()
    assert {r.id: (r.nome, r.run_date) for r in third.current().collect()} == got
    assert third.quarantined().count() == 3
