import hashlib
import re

import pytest
from pyspark.sql import functions as F

from salesmart.llm.exact import drop_copies, group_copies
from tests.llm.samples import no_documents, odd_documents


def by_hand(texts):
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in texts.items()}
    groups = {}
    for key, text in plain.items():
        groups.setdefault(text, []).append(key)
    return {k: (min(groups[t]), len(groups[t]), min(groups[t]) == k, hashlib.sha256(t.encode()).hexdigest())
            for k, t in plain.items()}


@pytest.mark.parametrize("content_hash", [
    F.md5, lambda text: F.length(text) % 3], ids=["md5", "collisions"])
def test_groups_as_found_by_hand(spark, content_hash):
    docs, texts = odd_documents(spark, ["a  b", "a\tb", "a\u00a0b", "a b "] * 2)
    found = group_copies(docs, content_hash=content_hash).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == by_hand(texts)


def test_drop_copies_keeps_columns_and_one_of_each(spark):
    docs, texts = odd_documents(spark)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in by_hand(texts).items() if v[2]}
    assert drop_copies(no_documents(spark)).count() == 0


def test_large_group_is_salted(spark):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    row = group_copies(docs).groupBy("keep_id", "group_size").count().collect()
    assert [tuple(r) for r in row] == [(0, 2500, 2500)]


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (2, "c"), (3, "c"), (1, "d"), (4, "d"), (4, "e"), (None, "e"), (None, "f")],
                                 "doc_id long, text string")
    assert {tuple(r) for r in drop_copies(docs).collect()} == {(2, "a b"), (2, "c"), (1, "d"), (4, "e"), (None, "f")}
    assert drop_copies(docs).count() == 5
    for content_hash in (F.md5, lambda text: F.lit(1)):
        marked = group_copies(docs, content_hash=content_hash).collect()
        assert len(marked) == 9 and sum(r.kept for r in marked) == 5
