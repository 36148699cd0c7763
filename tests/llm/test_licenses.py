import re

import pytest

from salesmart.llm.licenses import BASE_PHRASES, evaluate_expression, scan_licenses
from tests.llm.samples import no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    starts, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        p = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(p)] == p:
                starts.append(i)
                labels.add(label)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(labels)))


def test_phrases_as_found_by_hand(spark):
    docs, texts = odd_documents(spark, [
        "CC-BY cc by, cc cc by by", "ALL rights\nreserved. GNU General  Public License", "accc by cc byé",
        "General Public License All Rights Reserved cc by"])
    found = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        r = found[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert scan_licenses(no_documents(spark)).count() == 0


@pytest.mark.parametrize("text, labels, score", [
    ("MIT", {"mit"}, 0.1),
    ("MIT OR GPL-2.0-only */", {"mit", "gpl"}, 0.1),
    ("MIT AND GPL-2.0-only OR Apache-2.0", {"mit", "gpl", "apache"}, 0.15),
    ("MIT AND (GPL-2.0+ OR Apache-2.0)", {"mit", "gpl", "apache"}, 0.15),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.525),
])
def test_expressions(text, labels, score):
    found = evaluate_expression(text)
    assert found[0] == labels and found[1] == pytest.approx(score)


@pytest.mark.parametrize("text", ["", "OR MIT", "MIT OR", "(MIT", "()"])
def test_malformed_expressions(text):
    assert evaluate_expression(text) is None


def test_tags_in_texts(spark):
    docs = spark.createDataFrame(
        [(1, "// SPDX-License-Identifier: MIT OR MPL-2.0\ncode")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row.labels, row.n_base, row.score) == ("mit,mpl", 0, pytest.approx(0.1))
