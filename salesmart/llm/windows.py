"""Cut a stream of documents into training sequences without changing their order.

Dynamic programming chooses the cuts, at the ends of documents and sentences, so that
padding and penalties for parted documents are least together. A monotone queue holds the
best start of a sequence for every end, so the work grows with the number of sentences.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.token_ids import TokenIds

CAPACITY = 2048
END_ID = b"\1\0\0\0"  # id 1 after each document
SENTENCE_ENDS = (".", "!", "?", "。", "！", "？")
SENTENCE_PENALTY = 16  # padded ids that it takes to outweigh a cut between two sentences
WORD_PENALTY = 48  # the same for a cut inside a sentence
LONG_SENTENCE = 256  # ids; longer ones may be cut anywhere
LEAST_SHORT = 64  # shorter sequences are always padded
DOCS_AT_ONCE = 500  # whose new words are encoded together
STRETCH = 1 << 20  # ids that are cut together; the end of a document ends a stretch

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def padding(length: int, capacity: int = CAPACITY) -> int:
    """Ids added to a sequence; none where its length is a power of two."""
    return 0 if length & (length - 1) == 0 else capacity - length


def choose_cuts(places: list[int], penalties: list[int], capacity: int = CAPACITY) -> list[int]:
    """The ends of all sequences, out of ``places``, for the least padding and penalties.

    ``places`` rise, none more than ``capacity`` behind the one before, and the last one is the
    end of the stream. A sequence from i to j costs ``capacity - (j - i)`` unless its length is
    a power of two. So the best i is the one with the least cost so far plus i; the queue keeps
    those that can still become the best.
    """
    short = [1 << k for k in range(capacity.bit_length()) if min(LEAST_SHORT, capacity) <= 1 << k < capacity]
    best, start_of = {0: 0}, {}
    queue = deque([(0, 0)])  # (cost so far + place, place): both rise
    for end, penalty in zip(places, penalties):
        while queue[0][1] < end - capacity:
            queue.popleft()
        cost, start = queue[0]
        cost += capacity - end
        for length in short:
            before = best.get(end - length)
            if before is not None and before < cost:
                cost, start = before, end - length
        cost += penalty
        best[end], start_of[end] = cost, start
        while queue and queue[-1][0] >= cost + end:
            queue.pop()
        queue.append((cost + end, end))
    cuts, end = [], places[-1]
    while end:
        cuts.append(end)
        end = start_of[end]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                  capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, and the penalty of each place. Long sentences may be cut anywhere."""
    penalties = np.where(ends_sentence[ids], SENTENCE_PENALTY, -1)
    penalties[doc_ends - 1] = 0
    places = np.flatnonzero(penalties >= 0)
    starts = np.append(-1, places[:-1])
    for k in np.flatnonzero(places - starts > min(LONG_SENTENCE, capacity)):
        inside = penalties[starts[k] + 1:places[k]]
        inside[:] = WORD_PENALTY
    places = np.flatnonzero(penalties >= 0)
    return places + 1, penalties[places]


def cut_windows(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents in sequences of at most ``capacity`` ids, a row per piece.

    Documents follow each other as the table holds them, each with id 1 at its end; null and
    empty texts are that id alone. Returns the key, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens`` (ids of the document), ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed one by one; other columns are ignored.

    Each task cuts the documents of its own partition as they come, so nothing is shuffled,
    and it holds no more than a stretch of about a million ids, or one longer document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in PIECES.split(", ")]

    def pieces(keys: pa.Array, parts: list[bytes], ends_sentence: np.ndarray, first_id: int) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in parts]) // 4
        doc_ends = np.cumsum(lengths)
        data = b"".join(parts)
        places, penalties = possible_cuts(np.frombuffer(data, "<u4"), doc_ends, ends_sentence, capacity)
        cuts = np.array(choose_cuts(places.tolist(), penalties.tolist(), capacity))
        ends = np.union1d(cuts, doc_ends)
        starts = np.append(0, ends[:-1])
        doc, window = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
        crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
        columns = (starts - (doc_ends - lengths)[doc], ends - starts, crcs, lengths[doc], first_id + window,
                   starts - np.append(0, cuts)[window])
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)],
            names=["key", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(model.value)
        ends_sentence = encoder.ending_in(SENTENCE_ENDS)
        sequence_id = TaskContext.get().partitionId() << 40
        keys, parts, size = [], [], 0
        for batch in batches:
            kind = batch.schema.types[0]
            for k in range(0, len(batch), DOCS_AT_ONCE):
                group = batch.slice(k, DOCS_AT_ONCE)
                encoded = encoder.of([t or "" for t in group.column(1).to_pylist()])
                for name, ids in zip(group.column(0).to_pylist(), encoded):
                    keys.append(name)
                    parts.append(ids + END_ID)
                    size += len(ids) // 4 + 1
                    if size >= STRETCH:
                        yield pieces(pa.array(keys, kind), parts, ends_sentence, sequence_id)
                        sequence_id += size  # more than there are sequences
                        keys, parts, size = [], [], 0
        if keys:
            yield pieces(pa.array(keys, kind), parts, ends_sentence, sequence_id)

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {key_type}, {PIECES}").withColumnRenamed("key", key)


def document_windows(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents cut into sequences of at most 2048 ids, in their order.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    return cut_windows(spark.read.parquet(f"{root}/documents.parquet"),
                       tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
