"""Stored sums: a restart goes on after the last day, and unchanged rows are carried over."""

from salesmart.operators.changes import changed_sales
from salesmart.plans import current_summaries as cs
from salesmart.sources.tables import read_table


def test_days_are_applied_once(spark, small_root, tmp_dir):
    snapshots = read_table(spark, small_root, "venda_snapshot")
    days = sorted(r[0].isoformat() for r in snapshots.select("run_date").distinct().collect())
    assert cs.apply_days(spark, snapshots.where(f"run_date <= '{days[1]}'"), tmp_dir) == days[:2]
    assert cs.apply_days(spark, snapshots, tmp_dir) == days[2:]
    assert cs.apply_days(spark, snapshots, tmp_dir) == []
    rows = lambda path: {(r.kind, r.key): (r.amount_sum or 0, r.amount_count, r.id_count)
                         for r in spark.read.parquet(path).collect() if r.id_count}
    whole = f"{tmp_dir}/whole"
    cs.apply_days(spark, snapshots.where(f"run_date = '{days[-1]}'"), whole)
    assert rows(f"{tmp_dir}/somas/run_date={days[-1]}") == rows(f"{whole}/somas/run_date={days[-1]}")


def test_only_changed_rows_are_compared(spark, small_root):
    snapshots = read_table(spark, small_root, "venda_snapshot")
    first, second = (snapshots.where(f"run_date = '{d}'").drop("run_date") for d in ("2020-01-06", "2020-01-07"))
    changes = changed_sales(first, second)
    assert 0 < changes.count() < 0.1 * second.count()
    assert changed_sales(second, second).isEmpty()
