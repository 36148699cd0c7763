import random
import re
from pathlib import Path

import numpy as np
import pytest

from salesmart.llm import ngram_join
from salesmart.llm.ngram_join import drop_similar, join_similar, size_levels
from salesmart.session import current_checkpoint_dir
from tests.llm.samples import no_documents, odd_documents, prose


def by_hand(texts, n=3, percent=90):
    sets = {}
    for key, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[key] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["new", "words", "here", ""])
    return " ".join(words)


def near_copies(seed):
    """Families of texts with more and more edits, so that many pairs lie close to the threshold."""
    rng, texts = random.Random(seed), []
    for size in (4, 9, 12, 13, 20, 35, 60, 90, 150, 400):
        base = prose(rng, size)
        texts += [base.upper() if i == 3 else edited(rng, base, rng.randint(0, 1 + size // 25)) for i in range(14)]
        texts += [base + " " + prose(rng, k) for k in (1, 2, size // 10, size // 9)]
    return texts


@pytest.mark.parametrize("seed, block", [(1, 2000), (2, 2000), (3, 4)])
def test_links_as_found_by_hand(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    docs, texts = odd_documents(spark, near_copies(seed))
    expected = by_hand(texts)
    assert len({c for _, c in expected.values()}) < len(texts) - 50
    found = join_similar(docs.repartition(3)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_other_thresholds_and_no_documents(spark):
    docs, texts = odd_documents(spark, near_copies(5))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, n=5, percent=80).collect()}
    assert found == by_hand(texts, 5, 80)
    assert join_similar(no_documents(spark)).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_shortened_copies_with_larger_keys(spark, n, percent):
    texts = {}
    for first in [size for size in size_levels(percent) if size < 600]:
        for size in (first, first + 1, first * 100 // percent):
            words = [f"w{len(texts)}x{k}" for k in range(size + n - 1)]
            for kept in (size, size - 1, -(-size * percent // 100)):
                texts[len(texts)] = " ".join(words[:kept + n - 1])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, n=n, percent=percent).collect()}
    assert found == by_hand(texts, n, percent)


def test_repeated_rows_leave_one(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " end"), (1, "other text of few words"), (0, "a b c d")],
                                 "doc_id long, text string")
    kept = sorted(drop_similar(docs).collect())
    assert [r.doc_id for r in kept] == [0, 1, 1] and len({r.text[:5] for r in kept}) == 3


def test_a_frequent_key_is_posted_once():
    sets = {7 + a: np.array([5, 1000 + a], np.uint64) for a in range(3000)}
    posted = ngram_join.postings(sets).to_pylist()
    assert sum(r["key"] == 5 for r in posted) == 1
    met = {}
    for r in posted:
        met.setdefault(r["key"], set()).add(r["a"])
    assert all(met[a] == {7, a} for a in sets if a != 7 and a < 1000)


def test_keys_are_not_written(spark):
    folder = Path(current_checkpoint_dir(spark).removeprefix("file:"))

    def size():
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    texts = [" ".join(f"w{k}x{i}" for i in range(1000)) for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = size()
    assert drop_similar(docs, n=5, percent=80).count() == 100
    assert size() - before < 100 * 1000


def test_a_common_ngram_makes_no_candidates():
    rng, levels = np.random.default_rng(4), size_levels(80)
    common = np.array([1 << 62], np.uint64)
    sets = [np.unique(np.append(rng.integers(0, 1 << 64, 500, np.uint64), common)) for _ in range(200)]
    keys = np.concatenate([ngram_join.prefix_keys(s, 80, levels)[0] for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_a_loose_group_is_parted_before_texts_are_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    dealt, write = [], ngram_join.written

    def counted(table, purpose):
        table = write(table, purpose)
        if purpose == "comparisons":
            dealt.append(table.count())
        return table

    monkeypatch.setattr(ngram_join, "written", counted)
    line = " ".join(f"line{k}" for k in range(12))
    texts = [" ".join(f"w{k // 2}x{i}" for i in range(150)) + f" {line} end{k}" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    near = docs.selectExpr("id", "0L AS component", "159L AS n")
    links = ngram_join.compare_candidates(docs, near, 5, 80).collect()
    assert sorted(tuple(r) for r in links) == [(k + 1, k) for k in range(0, 200, 2)]
    assert dealt == [200]


def test_a_repeated_line_chains_no_strangers(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    purposes, write = [], ngram_join.written
    monkeypatch.setattr(ngram_join, "written", lambda table, purpose: purposes.append(purpose) or write(table, purpose))
    line = " ".join(f"line{k}" for k in range(40))
    texts = [" ".join(f"w{k // 2}x{i}" for i in range(200)) + f" {line} end{k}" for k in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = join_similar(docs, n=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 2 * 2 for k in range(600)}
    assert "comparisons" in purposes and "large-groups" not in purposes
