import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import windows
from salesmart.llm.windows import choose_cuts, cut_windows, padding
from tests.llm.samples import no_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cost_of(cuts, penalty, capacity):
    return sum(padding(b - a, capacity) + penalty[b] for a, b in zip([0, *cuts], cuts))


def test_cuts_cost_least_of_all(monkeypatch):
    monkeypatch.setattr(windows, "LEAST_SHORT", 1)
    rng = random.Random(7)
    for _ in range(300):
        capacity = rng.choice([4, 8, 16])
        places = np.cumsum([rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]).tolist()
        penalty = {p: rng.choice([0, 1, 3, 9]) for p in places}
        least = None
        for chosen in range(1 << (len(places) - 1)):
            cuts = [p for k, p in enumerate(places[:-1]) if chosen >> k & 1] + places[-1:]
            if max(np.diff([0, *cuts])) <= capacity:
                cost = cost_of(cuts, penalty, capacity)
                least = cost if least is None else min(least, cost)
        cuts = choose_cuts(places, list(penalty.values()), capacity)
        assert cuts[-1] == places[-1] and max(np.diff([0, *cuts])) <= capacity
        assert cost_of(cuts, penalty, capacity) == least


@pytest.mark.parametrize("capacity,stretch", [(2048, 1 << 20), (64, 5000)])
def test_every_id_is_in_one_place_and_in_order(spark, monkeypatch, capacity, stretch):
    monkeypatch.setattr(windows, "STRETCH", stretch)
    docs, texts = odd_documents(spark, ["no end " * 9000, "a. " * 40], n=150)
    tokenizer = Tokenizer.from_file(FILE)
    rows = cut_windows(docs.coalesce(2), FILE, capacity=capacity).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        place = 0
        for r in pieces[key]:
            assert (r.start, r.doc_tokens) == (place, len(ids))
            place += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:place].tobytes())
        assert place == len(ids)
    order, total, padded = {key: k for k, key in enumerate(texts)}, 0, 0
    for parts in sequences.values():
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts)]).tolist()[:-1]
        assert [order[r.doc_id] for r in parts] == sorted(order[r.doc_id] for r in parts)
        length = sum(r.length for r in parts)
        assert length <= capacity
        total, padded = total + length, padded + padding(length, capacity)
    assert padded < (0.01 if capacity == 2048 else 0.2) * total


def test_no_documents_and_repeated_rows(spark):
    assert cut_windows(no_documents(spark), FILE).count() == 0
    rows = cut_windows(spark.createDataFrame([(None, "a b")] * 5, "doc_id long, text string").coalesce(1), FILE).collect()
    assert [r.offset for r in rows] == [0, 3, 6, 9, 12]
