"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for the packing, so a histogram
is all that the planner sees. A linear programme over configurations (sets of
lengths that fit one sequence) gives most sequences: multiplicative weights price
the lengths, a knapsack over the capacity finds the best-priced configurations,
and their amounts become whole numbers by carrying fractions on to the next one. What
is left is packed largest first, where it fits best.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.offsets import running_offsets
from salesmart.llm.token_ids import TokenIds
from salesmart.session import written

CAPACITY = 2048
END_ID = b"\0\0\0\0"  # id 0 after each document
GROUP_CHARS = 1_000_000  # texts whose new words are encoded together

PRICE_STEP = 0.1  # how fast the price of a length falls where its cover is ahead
PRICINGS = 60  # rounds of the multiplicative weights method
NEAR_BEST = 0.005  # configurations this close to the best price count as best
STEP = 0.1  # part of the scarcest length that one configuration takes at once
SHARES = (0.9, 0.7, 0.5, 0.3, 0.1, 0.0)  # parts of the programme's amounts to try; the rest goes to the best fit
SLACK = 0.0002  # more sequences than the best of these plans that a larger share may cost

PIECES = "piece int, start long, length long, ids_crc32 long"


def in_groups(texts: pa.Array, most_chars: int) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``most_chars`` characters."""
    group, size = [], 0
    for value in texts.to_pylist():
        group.append(value or "")
        size += len(group[-1])
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def cut_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
               capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every tokenised document: at most ``capacity`` ids each, 0 at its end."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [x.split()[0] for x in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TokenIds(model.value)
        for batch in batches:
            rows, pieces = [], ([], [], [], [])
            encoded = chain.from_iterable(map(words.of, in_groups(batch.column(1), GROUP_CHARS)))
            for row, ids in enumerate(encoded):
                ids += END_ID
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append(row)
                    for column, found in zip(pieces, (
                            start // 4 // capacity, start // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces[0], pa.int32()),
                 *(pa.array(p, pa.int64()) for p in pieces[1:])], names=["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, {PIECES}")


def best_fills(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best total price for each room, and the length to take first.

    ``prices[l]`` is the price of length ``l``; minus infinity where there is none.
    """
    size = len(prices)
    total, first = np.zeros(size), np.zeros(size, int)
    reverse = prices[::-1]
    for room in range(1, size):
        options = reverse[size - 1 - room:size - 1] + total[:room]  # lengths room to 1
        best = int(options.argmax())
        if options[best] > total[room - 1]:
            total[room], first[room] = options[best], room - best
        else:
            total[room], first[room] = total[room - 1], first[room - 1]
    return total, first


def fill(room: int, first: np.ndarray) -> list[int]:
    lengths = []
    while room > 0 and first[room]:
        lengths.append(int(first[room]))
        room -= lengths[-1]
    return lengths


def solve_configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """Fractional amounts of configurations that cover the counts of all lengths about once."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    covered = np.zeros(len(counts))
    amounts: Counter = Counter()
    for _ in range(PRICINGS):
        prices = np.full(len(counts), -np.inf)
        share = covered[present] / counts[present]
        # Prices start in proportion to the length and fall where cover is ahead.
        prices[present] = present * np.exp(-PRICE_STEP * (share - share.mean()))
        total, first = best_fills(prices)
        values = prices[present] + total[capacity - present]
        for length in present[values >= (1 - NEAR_BEST) * values.max()]:
            lengths = Counter([int(length), *fill(capacity - int(length), first)])
            step = STEP * min(counts[x] / n for x, n in lengths.items())
            amounts[tuple(sorted(lengths.elements(), reverse=True))] += step
            for x, n in lengths.items():
                covered[x] += step * n
    scale = counts[present].sum() / max(covered.sum(), 1e-9)
    return {k: v * scale for k, v in amounts.items()}


def use_amounts(counts: np.ndarray, amounts: list[tuple[tuple[int, ...], float]],
                share: float) -> list[tuple[tuple[int, ...], int]]:
    """A plan that takes ``share`` of the programme's amounts and packs the rest by best fit."""
    left, plan, due = counts.copy(), [], 0.0
    for lengths, amount in amounts:
        due += share * amount  # most amounts are below one; what is due is carried on
        uses = int(min(due, *(left[x] // n for x, n in Counter(lengths).items())))
        if uses > 0:
            plan.append((lengths, uses))
            due -= uses
            for x in lengths:
                left[x] -= uses
    return plan + best_fit(left)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each; together they hold every piece once.

    ``counts[l]`` is the number of pieces of length ``l``, up to the capacity. The plan takes
    as much of the linear programme as costs no more sequences than taking less of it, but for
    a part of ``SLACK``.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    whole = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if not left.any():
        return whole
    amounts = sorted(solve_configurations(left.astype(float)).items(), key=lambda x: (-sum(x[0]), -x[1], x[0]))
    amounts = [x for x in amounts if sum(x[0]) == capacity]  # others are left to the best fit
    plans = [use_amounts(left, amounts, share) for share in SHARES]
    sizes = [sum(uses for _, uses in plan) for plan in plans]
    return whole + next(plan for plan, n in zip(plans, sizes) if n <= min(sizes) * (1 + SLACK))


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    capacity = len(counts) - 1
    room_for: dict[int, Counter] = {}  # by room: the sequences that have it, by their lengths

    def put(lengths: tuple[int, ...], n: int) -> None:
        room_for.setdefault(capacity - sum(lengths), Counter())[lengths] += n

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (fits := [room for room in room_for if room >= length]):
            group = room_for[min(fits)]
            lengths, n = group.popitem()
            uses = min(n, left)
            left -= uses
            put((*lengths, length), uses)
            if n > uses:
                group[lengths] = n - uses
            if not group:
                del room_for[min(fits)]
        each = capacity // length
        if left >= each:
            put((length,) * each, left // each)
        if left % each:
            put((length,) * (left % each), 1)
    return [x for group in room_for.values() for x in group.items()]


def place_by_rank(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, the ranges of its pieces' ranks that each configuration takes.

    Columns ``length``, ``rank`` (first of the range), ``sequence`` (first), ``each``
    (pieces in a sequence) and ``offset`` (of the first of them), in order.
    """
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for lengths, uses in plan:
        offset = 0
        for x, n in Counter(lengths).items():
            rows.append((x, ranks[x], sequence, n, offset))
            ranks[x] += n * uses
            offset += x * n
        sequence += uses
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table))


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: a row per piece.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null and empty texts are a piece of one id. Repeated rows are packed
    one by one. Other columns are ignored. The planner on the driver gets the number of
    pieces of each length, ``capacity`` numbers at most.
    """
    pieces = written(cut_pieces(docs, tokenizer_file, key, text, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(place_by_rank(plan_sequences(counts)))
    ranked = running_offsets(
        pieces.withColumns({"dealt": F.xxhash64("key", "piece"), "one": F.lit(1)}),
        "length", "dealt", "one", int(counts.sum()), name="rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = places.value
        ranges = (at["length"] << 44) + at["rank"]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            k = np.searchsorted(ranges, (length << 44) + rank, side="right") - 1
            nth = rank - at["rank"][k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(at["sequence"][k] + nth // at["each"][k]),
                 pa.array(at["offset"][k] + nth % at["each"][k] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["key", "piece", "start", "length", "ids_crc32"]
    kind = pieces.schema["key"].dataType.simpleString()
    return ranked.select(*columns, F.col("rank").cast("long").alias("rank")).mapInArrow(
        place, f"key {kind}, {PIECES}, sequence_id long, offset long").withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
