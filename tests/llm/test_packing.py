import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing
from salesmart.llm.packing import pack_documents, plan_sequences
from tests.llm.samples import no_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["It's well. it's.. well, WELL,well 'S", "a\x85b c\x1cd é, É. ΣΑΣ. İ", "x<|endoftext|>Y z<|ENDOFTEXT|>.",
         "<|startoftext|>.", ". , .", "12,5. 3.", "日本語. 日本,", "a ́b", "ﬁ. Å,"]


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for x in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= x]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - x)
    return len(rooms)


@pytest.mark.parametrize("capacity", [2048, 64])
def test_every_id_is_in_one_place(spark, capacity):
    docs, texts = odd_documents(spark, TEXTS, n=150)
    tokenizer = Tokenizer.from_file(FILE)
    rows = pack_documents(docs, FILE, capacity=capacity).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted(pieces[key], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in parts] == [(k, k * capacity) for k in range(-(-len(ids) // capacity))]
        for r in parts:
            part = ids[r.start:r.start + capacity]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(places) <= best_fit_decreasing([r.length for r in rows], capacity)
    assert pack_documents(no_documents(spark), FILE).count() == 0


def test_repeated_rows_are_packed_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b")] * 5, "doc_id long, text string")
    rows = pack_documents(docs, FILE, capacity=7).collect()
    assert sorted((r.sequence_id, r.offset) for r in rows) == sorted({(r.sequence_id, r.offset) for r in rows})
    assert len(rows) == 5 and len({r.sequence_id for r in rows}) == 3


def test_plans_of_random_histograms_hold_every_piece():
    rng = np.random.default_rng(2)
    for n in (3, 300, 30_000):
        counts = np.bincount(rng.integers(1, 101, n), minlength=101)
        used = np.zeros(101, int)
        for lengths, uses in plan_sequences(counts):
            assert sum(lengths) <= 100 and uses > 0
            for x in lengths:
                used[x] += uses
        assert (used == counts).all()
        sequences = sum(uses for _, uses in plan_sequences(counts))
        if n <= 300:
            assert sequences <= best_fit_decreasing(np.repeat(np.arange(101), counts).tolist(), 100)
        else:
            assert sequences <= 1.01 * counts @ np.arange(101) / 100 + 2


def test_the_programme_fills_most_sequences(monkeypatch):
    rng, fitted, best_fit = np.random.default_rng(3), [], packing.best_fit
    monkeypatch.setattr(packing, "best_fit", lambda left: fitted.append(best_fit(left)) or fitted[-1])
    for n, rest_share in ((10_000, 0.5), (1_000_000, 0.75)):
        lengths = np.minimum(rng.lognormal(5.5, 1, n).astype(int) + 1, 2047)
        plan = plan_sequences(np.bincount(lengths, minlength=2049))
        total = sum(uses for _, uses in plan)
        rest = next(x for x in fitted[-len(packing.SHARES):] if plan[-len(x):] == x)
        assert sum(uses for _, uses in rest) < rest_share * total
        assert total <= 1.0003 * lengths.sum() / 2048 + 1
