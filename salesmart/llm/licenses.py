"""Find licences in texts: notice phrases, identifier tags and their expressions.

One Aho-Corasick automaton finds all notice phrases in a single pass over a
text's words. Where an identifier tag stands, the expression after it
(``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) goes through a
shunting-yard parser that works out which obligations remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Notice phrases, in words, with the label of each.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)

# Obligations of each label, from 0 (public domain) to 1 (no use allowed).
OBLIGATIONS = {
    "agpl": 0.8, "apache": 0.15, "bsd": 0.1, "cc-by": 0.2, "cc0": 0.0, "gpl": 0.7,
    "isc": 0.1, "lgpl": 0.5, "mit": 0.1, "mpl": 0.4, "reserved": 1.0, "unlicense": 0.0,
}
UNKNOWN_OBLIGATION = 0.6
EXCEPTION_FACTOR = 0.75

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")

# Bytes to words: A-Z to lower case, every other ASCII character that is no
# letter or digit to a space. Bytes from 128 belong to words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))

FOUND = ("n_words long, n_base long, first_word long, last_word long, "
         "base_labels string, labels string, score double")


def license_label(identifier: str) -> str:
    """``GPL-2.0-only`` to ``gpl``; an unknown identifier stays, in lower case."""
    name = identifier.lower().rstrip("+")
    return max((x for x in OBLIGATIONS if name == x or name.startswith(x + "-")),
               key=len, default=name)


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Labels and remaining obligations of a licence expression; None if malformed.

    ``or`` leaves the choice of the lighter side, ``and`` imposes the heavier one,
    and ``with`` lightens a licence by an exception. Text after a complete
    expression, such as the end of a comment, ends it.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], left[1] * EXCEPTION_FACTOR))
        else:
            choose = min if operator == "or" else max
            values.append((left[0] | right[0], choose(left[1], right[1])))

    operand_next = True
    for token in EXPRESSION_TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in PRECEDENCE:
                return None
            else:
                label = license_label(token)
                values.append(({label}, OBLIGATIONS.get(label, UNKNOWN_OBLIGATION)))
                operand_next = False
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def phrase_automaton() -> ahocorasick.Automaton:
    """Automaton over texts whose words are joined, led and followed by one space."""
    automaton = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | NOTICE_PHRASES | {TAG_PHRASE: ""}).items():
        automaton.add_word(f" {phrase} ", (len(phrase.split()), label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """The columns of ``FOUND`` for one text."""
    words = text.encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    score, tagged, seen, n_before = 0.0, False, 0, 0
    for end, (n_words, label, is_base) in automaton.iter(joined):
        n_before += joined.count(" ", seen, end)
        seen = end
        if not label:
            tagged = True
            continue
        labels.add(label)
        score = max(score, OBLIGATIONS[label])
        if is_base:
            base.add(label)
            starts.append(n_before - n_words)
    for tag in TAG.finditer(text) if tagged else ():
        if found := evaluate_expression(tag[1]):
            labels |= found[0]
            score = max(score, found[1])
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every text: one row per input row, with its key.

    Null and empty texts have no words, no labels and score 0. Repeated rows
    each give a row; other columns are ignored.
    """
    columns = [x.split() for x in FOUND.split(", ")]
    arrow = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()
        for batch in batches:
            rows = [scan_text(x.as_py() or "", automaton) for x in batch.column(1)]
            found = zip(*rows) if rows else [[] for _ in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(values), arrow[kind])
                                    for values, (_, kind) in zip(found, columns))],
                names=["key", *(name for name, _ in columns)])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, f"key {kind}, {FOUND}")
    return found.withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents, with how strongly they restrict use (score)."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
