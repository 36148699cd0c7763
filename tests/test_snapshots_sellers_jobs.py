"""Snapshot, seller-ingest and job queries against reference SQL."""

from __future__ import annotations

import pytest
from salesmart.sources.lake import MissingSnapshotError


def test_missing_run_date_fails(spark, small_root):
    from salesmart.plans import jobs
    from salesmart.sources.tables import read_table

    snaps = read_table(spark, small_root, "venda_snapshot")
    with pytest.raises(MissingSnapshotError):
        jobs.stage_snapshot_table(spark, snaps, "/tmp/never-written", "venda", "2020-01-08")
