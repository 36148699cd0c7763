import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm import offsets
from salesmart.llm.mixing import Schedule, document_mix, mix_documents, plan_mix, source_targets
from tests.llm.samples import no_documents, odd_documents


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_are_met_and_no_document_is_overused(spark):
    docs, texts = odd_documents(spark, n=300)
    rows = plan_mix(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: count_words(t) for k, t in texts.items()}
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, sizes = {}, {}
    for r in rows:
        s = sources[r.doc_id]
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        sizes.setdefault(s, (r.source_size, r.target))
    for s, (size, target) in sizes.items():
        assert abs(taken[s] - target) <= 0.5 and target <= 3 * size
    assert sum(t for _, t in sizes.values()) == pytest.approx(sum(count_words(t) for t in texts.values()))
    again = plan_mix(docs.repartition(7)).collect()
    assert sorted(again) == sorted(rows)


def test_excess_is_shared_again_by_weight():
    even = lambda w: Schedule(w, w)
    targets = source_targets({"a": 10, "b": 100, None: 290}, {"a": even(1), "b": even(2), None: even(1)})
    assert targets["a"] == 30 and targets["b"] == pytest.approx(370 * 2 / 3)
    assert targets[None] == pytest.approx(370 / 3)


def test_positions_follow_the_schedule(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("w " * 5).alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    uses = plan_mix(docs, schedules=lambda s: {"0": Schedule(2, 0), "1": Schedule(0, 2)}).join(
        docs, "doc_id").select("source", F.inline("uses"))
    early = dict(uses.where("position < 0.5").groupBy("source").agg(F.sum("words")).collect())
    # The integral of 2 - 2t up to one half is 3/4 of the source, that of 2t is 1/4.
    assert early["0"] == pytest.approx(7500, rel=0.01) and early["1"] == pytest.approx(2500, rel=0.01)


def test_rows_are_sorted_by_their_place_in_training(spark, small_root):
    rows = document_mix(spark, small_root).collect()
    first = [r.positions[0] if r.positions else 2 for r in rows]
    assert first == sorted(first) and 0 <= first[0] < 0.1
    assert all(bool(r.taken) == bool(r.positions) and r.positions == sorted(r.positions) for r in rows)


def test_columns_named_like_the_mix_own(spark):
    docs, _ = odd_documents(spark)
    names = ("mixed_at", "Mixed_Row", "row_no")
    clashing = docs.select("*", *(F.col("doc_id").alias(c) for c in names))
    for rows in (clashing, clashing.union(clashing)):
        found = mix_documents(rows)
        assert found.columns == clashing.columns
        assert all(r.doc_id == r.mixed_at == r.Mixed_Row == r.row_no for r in found.collect())


def test_running_offsets_over_many_slices(spark, monkeypatch):
    monkeypatch.setattr(offsets, "ROWS_PER_SLICE", 10)
    rows = spark.range(500).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), "id",
                                   (F.col("id") % 7).alias("v"))
    found = sorted(offsets.running_offsets(rows, "g", "o", "v", 500).collect(), key=lambda r: (r.g, r.o))
    total = {}
    for r in found:
        assert r.offset == total.get(r.g, 0)
        total[r.g] = total.get(r.g, 0) + r.v


def test_mixed_documents_hold_the_planned_words(spark):
    docs, texts = odd_documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        words[r.doc_id] = words.get(r.doc_id, 0) + count_words(r.text)
    assert words == {r.doc_id: r.taken for r in plan_mix(docs, whole=True).collect() if r.taken}
    assert mix_documents(no_documents(spark)).count() == 0


def test_repeated_rows_have_their_own_uses(spark):
    docs, _ = odd_documents(spark)
    twice = docs.union(docs)
    taken = plan_mix(twice, whole=True).agg(F.sum("taken")).first()[0]
    assert sum(count_words(r.text) for r in mix_documents(twice).collect()) == taken


def test_last_document_is_taken_whole_where_that_is_nearer(spark):
    docs = spark.range(80).select(
        F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    schedules = lambda s: {"0": Schedule(1, 1), "1": Schedule(1.4, 1.4)}  # targets of 333 and 467 words
    found = mix_documents(docs, schedules=schedules).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w")))).collect()
    assert dict(found) == {"0": 330, "1": 470}
