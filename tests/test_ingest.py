"""Keyed fetches and file copies with injected, offline inputs."""

from __future__ import annotations

import os

import pytest

from salesmart.plans import jobs
from salesmart.sources.files import copy_files


class RuleFetcher:
    """Made-up replies for the test: the reply depends only on the id."""

    def __call__(self, key):
        if key % 7 == 0:
            raise TimeoutError("no reply")
        if key % 5 == 0:
            return 503, "busy"
        if key % 3 == 0:
            return 404, "not found"
        if key % 11 == 0:
            return 200, ""
        return 200, f" seller {key}\n"


def expected(key):
    if key % 7 == 0:
        return None, None
    if key % 5 == 0:
        return 503, "busy"
    if key % 3 == 0:
        return 404, "not found"
    if key % 11 == 0:
        return 200, ""
    return 200, f" seller {key}\n"


def test_ingest_sellers_lands_records_once(spark, tmp_dir):
    keys = spark.range(1, 40).select("id")
    result = jobs.ingest_sellers(spark, keys, RuleFetcher(), f"{tmp_dir}/raw", "2020-01-09", backoff=0.0)
    assert result.failed_count == len([k for k in range(1, 40) if k % 7 == 0 or k % 5 == 0 or k % 3 == 0])
    landed = jobs.read_landed_records(spark, f"{tmp_dir}/raw", "2020-01-09")
    assert sorted(r.id for r in landed.collect()) == [k for k in range(1, 40)
                                                      if k % 7 and k % 5 and k % 3 and k % 11]
    nothing = jobs.ingest_sellers(spark, spark.range(7, 8).select("id"), RuleFetcher(),
                                  f"{tmp_dir}/raw2", "2020-01-09", backoff=0.0)
    assert nothing.records_path is None


def test_copy_files(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    payload = bytes(range(256)) * 50
    with open(f"{src}/cats.bin", "wb") as fh:
        fh.write(payload)
    open(f"{src}/empty.bin", "wb").close()
    manifest = copy_files(spark, [f"file://{src}/cats.bin", f"file://{src}/empty.bin",
                                  f"file://{src}/missing.bin"], f"{tmp_dir}/dest")
    rows = {os.path.basename(r.uri): r for r in manifest.collect()}
    assert rows["cats.bin"].length == len(payload) and rows["cats.bin"].error is None
    with open(rows["cats.bin"].path, "rb") as fh:
        assert fh.read() == payload
    assert rows["empty.bin"].path is None and rows["empty.bin"].error == "empty download"
    assert rows["missing.bin"].path is None and "FileNotFoundError" in rows["missing.bin"].error
    assert [name.split("-", 1)[1] for name in os.listdir(f"{tmp_dir}/dest")] == ["cats.bin"]


def test_sources_with_equal_names_are_all_kept(spark, tmp_dir):
    for folder in ("a", "b"):
        os.makedirs(f"{tmp_dir}/{folder}")
        with open(f"{tmp_dir}/{folder}/c.bin", "w") as fh:
            fh.write(folder)
    uris = [f"file://{tmp_dir}/{folder}/c.bin" for folder in ("a", "b")]
    for _ in range(2):  # a rerun replaces its own copies
        paths = [r.path for r in copy_files(spark, uris, f"{tmp_dir}/dest").collect()]
    assert sorted(open(path).read() for path in paths) == ["a", "b"]
    assert len(os.listdir(f"{tmp_dir}/dest")) == 2
