import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import fingerprints
from salesmart.llm.fingerprints import add_fingerprints, compare_edits, find_matches, likeness, stay_table, walk
from tests.llm.samples import no_documents, odd_documents, prose
import numpy as np


def test_walk_moves_as_its_table_says():
    stay, codes = stay_table(), np.frombuffer("abcabcaébcxyz".encode("utf-32-le"), np.uint32)
    ends = np.array([8, 13])
    steps = walk(codes, ends, stay)
    assert steps[0] == steps[8] == 0
    for a, b in ((0, 8), (8, 13)):
        gaps = np.diff(steps[a:b])
        assert (gaps >= 1).all()
    again = walk(codes[:8], np.array([8]), stay)
    assert (again == steps[:8]).all()


def test_likeness_falls_with_edits(spark):
    rng, rows = random.Random(4), []
    for k in range(20):
        text = prose(rng, 300)
        for edits in (0, 1, 5, 40):
            changed = list(text)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(["", "x", "yz"])
            rows.append((edits, text, "".join(changed)))
        rows.append((-1, text, prose(rng, 300)))
    frame = spark.createDataFrame(rows, "edits int, a string, b string")
    found = dict(add_fingerprints(frame, {"a": "pa", "b": "pb"}).groupBy("edits").agg(F.avg(likeness("pa", "pb"))).collect())
    assert found[0] == 1 and found[0] > found[1] > found[5] > found[40] > found[-1] and found[5] > 0.6 and found[-1] < 0.1


def test_odd_texts_and_matches(spark):
    docs, texts = odd_documents(spark)
    prints = add_fingerprints(docs.select("doc_id", "text"), {"text": "fingerprint"})
    by_text = {}
    for r in prints.collect():
        by_text.setdefault(texts[r.doc_id] or "", set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in by_text.values()) and len(set().union(*by_text.values())) == len(by_text)
    matches = {r.doc_id: r.match_id for r in find_matches(prints).collect()}
    first = {}
    for key in sorted(texts):
        if (texts[key] or "") in first:
            assert matches[key] <= first[texts[key] or ""]
        first.setdefault(texts[key] or "", key)


def replace_end(text, following):
    """An edit made up for the tests: the last third gives way to the next text's start."""
    return text[:len(text) - len(text) // 3] + following[:len(text) // 3]


@pytest.mark.parametrize("pairs", [2000, 3])
def test_edited_and_next_texts(spark, monkeypatch, pairs):
    monkeypatch.setattr(fingerprints, "PAIRS", pairs)
    docs, texts = odd_documents(spark, n=200)
    far = spark.createDataFrame([(10**15, "one far document")], "doc_id long, text string")
    texts[10**15] = "one far document"
    found = {r.doc_id: r for r in compare_edits(docs.select("doc_id", "text").union(far).repartition(5), replace_end).collect()}
    assert set(found) == set(texts)
    keys, stay = sorted(texts), stay_table()
    own = [texts[k] or "" for k in keys]
    edited = [replace_end(t, n) for t, n in zip(own, own[1:] + own[:1])]
    prints, changed = (fingerprints.fingerprint_texts(x, stay) for x in (own, edited))

    def alike(one, other):
        equal = [one[k:k + 2] == other[k:k + 2] for k in range(0, len(one), 2)]
        return fingerprints.share_in_common(sum(equal) / len(equal))

    for k, key in enumerate(keys):
        r = found[key]
        assert (r.n_chars, r.fingerprint, r.edited_fingerprint) == (len(own[k]), prints[k], changed[k])
        assert r.edited_sha256 == hashlib.sha256(edited[k].encode()).hexdigest()
        assert r.near_edited == pytest.approx(alike(prints[k], changed[k]))
        assert r.near_next == pytest.approx(alike(prints[k], prints[(k + 1) % len(keys)]))


def test_documents_without_ids_come_last(spark):
    rows = [(None, "no id"), (5, "five"), (5, "five"), (7, None)]
    found = compare_edits(spark.createDataFrame(rows, "doc_id long, text string"), lambda text, following: following).collect()
    following = sorted((r.doc_id or 99, r.edited_sha256) for r in found)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert following == sorted([(5, digest("five")), (5, digest("")), (7, digest("no id")), (99, digest("five"))])
    assert {r.match_id for r in found} == {None, 5}
    one = compare_edits(spark.createDataFrame([(1, "alone")], "doc_id long, text string"), replace_end).collect()
    assert [(r.near_edited < 1, r.near_next) for r in one] == [(True, 1)]
    assert compare_edits(no_documents(spark), replace_end).count() == 0


def test_strangers_do_not_multiply_near_copies(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_MEMBERS", 20)
    rng, sent = random.Random(8), []
    copy = rng.randbytes(128)
    rows = [(k, (copy[:4] + rng.randbytes(124)).hex()) for k in (0, 1)]
    for k in range(2, 400):  # near copies that all differ in one sample
        near = bytearray(copy)
        near[100:102] = k.to_bytes(2, "big")
        rows.append((k, near.hex()))
    deal = fingerprints.deal_members
    monkeypatch.setattr(fingerprints, "deal_members", lambda *rows: sent.append(deal(*rows)) or sent[-1])
    found = find_matches(spark.createDataFrame(rows, "doc_id long, fingerprint string"))
    assert {r.doc_id: r.match_id for r in found.collect()} == {k: 2 for k in range(3, 400)}
    assert sent[0].groupBy("band").count().agg(F.max("count")).first()[0] <= 420


def test_near_copies_behind_the_first_of_every_band(spark):
    rng = random.Random(6)
    copy = rng.randbytes(128)
    rows = []
    for k in range(16):  # each shares one part with the copies, and together they share all
        other = bytearray(rng.randbytes(128))
        other[8 * k:8 * k + 8] = copy[8 * k:8 * k + 8]
        rows.append((k, other.hex()))
    rows += [(20, copy.hex()), (21, copy[:-1].hex() + "00"), (22, copy.hex())]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    assert {r.doc_id: r.match_id for r in find_matches(prints).collect()} == {21: 20, 22: 20}


@pytest.mark.parametrize("block", [2000, 3])
def test_edited_texts_find_their_smallest_match(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_MEMBERS", block)
    rng, texts = random.Random(7), []
    for _ in range(40):
        text = prose(rng, 150)
        for edits in (0, 2, 4, 6, 9):
            changed = list(text)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(["", "x", "yz"])
            texts.append("".join(changed))
    rng.shuffle(texts)
    prints = add_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              {"text": "fingerprint"}).cache()
    samples = {r.doc_id: np.frombuffer(bytes.fromhex(r.fingerprint), np.uint8) for r in prints.collect()}
    width = 128 // fingerprints.BANDS
    alike, together = {}, {}
    for i in samples:
        for j in range(i):
            equal = samples[i] == samples[j]
            if fingerprints.share_in_common(equal.mean()) >= 0.7:
                alike.setdefault(i, j)
                if equal.reshape(-1, width).all(axis=1).any():
                    together.setdefault(i, j)
    found = {r.doc_id: r.match_id for r in find_matches(prints).collect()}
    assert found == together
    assert len(alike) > 60 and len(found) >= 0.95 * len(alike)
