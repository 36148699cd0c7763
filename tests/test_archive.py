"""The archive grows by a day at a time and notices what it cannot restore."""

import pytest

from salesmart.plans import archive
from salesmart.sources.lake import MissingSnapshotError, landing_times
from salesmart.sources.tables import read_table


def test_new_days_rewrite_none(spark, odd_root, tmp_dir, monkeypatch):
    snapshots = read_table(spark, odd_root, "venda_snapshot")
    assert archive.archive_days(spark, snapshots.where("run_date <= '2020-01-07'"), tmp_dir) == ["2020-01-06", "2020-01-07"]
    before = landing_times(spark, f"{tmp_dir}/changes")
    assert archive.archive_days(spark, snapshots.where("run_date <= '2020-01-09'"), tmp_dir) == ["2020-01-09"]
    assert before.items() < landing_times(spark, f"{tmp_dir}/changes").items()
    rows = lambda df: sorted(map(str, df.collect()))
    for day in ("2020-01-06", "2020-01-09"):
        assert rows(archive.restore_day(spark, tmp_dir, day)) == rows(snapshots.where(f"run_date = '{day}'").drop("run_date"))
    with pytest.raises(MissingSnapshotError):
        archive.restore_day(spark, tmp_dir, "2020-01-08")
    restore = archive.restore_day
    monkeypatch.setattr(archive, "restore_day", lambda *a: restore(*a).limit(5))
    with pytest.raises(archive.RestoreError):
        archive.archive_days(spark, snapshots, tmp_dir)
