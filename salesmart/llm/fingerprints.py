"""Fingerprints under which texts that differ by few edits look alike.

A shared random walk embeds every text: a character and the step at which the walk
is on it decide how long it stays. Where two texts agree, their walks soon run in
step again after an insertion or deletion, so few edits leave most steps on the same
characters, and edit distance becomes Hamming distance. A fingerprint samples the
embedded text at places that depend on step and character alone, eight bits each.
Bands of samples find candidates, and the share of equal samples verifies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.llm.keys import with_row_key
from salesmart.llm.words import mixed
from salesmart.session import written

SAMPLES = 128
BANDS = 32  # of four samples: they bring together 94% of pairs with a likeness of 0.7, and nearly all from 0.8
PERIOD = 4096  # steps after which the random walk's table repeats
CLASSES = 256  # of characters
BLOCK_CHARS = 6_000_000  # walked at a time; a longer text is a block by itself
# Members of a band that are compared in one place. A larger band is cut into blocks, and
# every pair of blocks is compared.
BLOCK_MEMBERS = 2000
# Neighbouring documents that are compared at a time, and about how many characters of them.
PAIRS, PAIR_CHARS = 2000, 2_000_000


def stay_table() -> np.ndarray:
    """Steps that the walk stays on a character of each class when it arrives at each step.

    At every step, the walk leaves a class of characters with probability one half.
    """
    step = np.arange(CLASSES * 2 * PERIOD, dtype=np.uint64)
    step = (step // np.uint64(2 * PERIOD)) * np.uint64(PERIOD) + step % np.uint64(PERIOD)
    leaves = (mixed(step + np.uint64(1)) & np.uint64(1)).astype(bool).reshape(CLASSES, 2 * PERIOD)
    at = np.where(leaves, np.arange(2 * PERIOD), 2 * PERIOD)
    following = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    return (following - np.arange(PERIOD) + 1).astype(np.int32).ravel()


def walk(codes: np.ndarray, ends: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """The step at which the walk arrives at each character.

    ``codes`` holds the texts one after another, longest first; ``ends`` their ends.
    """
    begins = np.concatenate([[0], ends[:-1]])
    lengths = ends - begins
    classes = (mixed(codes.astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int32) * PERIOD
    arrival = np.empty(len(codes), np.int32)
    step = np.zeros(len(ends), np.int32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for i, n in enumerate(active.tolist()):
        at, now = begins[:n] + i, step[:n]
        arrival[at] = now
        now += stay[classes[at] + (now & (PERIOD - 1))]
    return arrival


def sample(arrival: np.ndarray, codes: np.ndarray) -> bytes:
    """Of each of ``SAMPLES`` ranges of hashes, eight bits of the first character there or after."""
    if not len(codes):
        return bytes(SAMPLES)
    places = np.sort(mixed((arrival.astype(np.uint64) << np.uint64(21)) + codes))
    starts = np.arange(SAMPLES, dtype=np.uint64) * np.uint64((1 << 64) // SAMPLES)
    return places[np.searchsorted(places, starts) % len(places)].astype(np.uint8).tobytes()


def fingerprint_texts(texts: list[str], stay: np.ndarray) -> list[str]:
    """Hexadecimal fingerprints; texts of similar length are walked together."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    found = [""] * len(texts)
    while order:
        n, size = 0, 0
        while n < len(order) and (not n or size + len(texts[order[n]]) <= BLOCK_CHARS):
            size += len(texts[order[n]])
            n += 1
        block, order = order[:n], order[n:]
        codes = np.frombuffer("".join(texts[i] for i in block).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(texts[i]) for i in block])
        arrival = walk(codes, ends, stay)
        for i, end in zip(block, ends.tolist()):
            part = slice(end - len(texts[i]), end)
            found[i] = sample(arrival[part], codes[part]).hex()
    return found


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, under the names that ``columns`` gives.

    Equal texts have equal fingerprints. Null texts count as empty.
    """
    others = [c for c in rows.columns if c not in columns]
    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay = stay_table()
        for batch in batches:
            texts = [x.as_py() or "" for c in range(len(others), batch.num_columns) for x in batch.column(c)]
            found = fingerprint_texts(texts, stay)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], *(pa.array(found[k:k + batch.num_rows], pa.string()) for k in range(
                    0, len(columns) * batch.num_rows, batch.num_rows or 1))] if batch.num_rows else
                [*batch.columns[:len(others)], *(pa.array([], pa.string()) for _ in columns)],
                names=[*others, *columns.values()])

    return rows.select(*others, *columns).mapInArrow(
        embed, ", ".join([*kinds, *(f"`{name}` string" for name in columns.values())]))


def share_in_common(equal: np.ndarray) -> np.ndarray:
    """Estimated share of the embedded text in common, from the share of equal samples."""
    jaccard = np.maximum(0.0, (equal - 1 / 256) / (1 - 1 / 256))  # eight bits agree by chance
    return 2 * jaccard / (1 + jaccard)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of the embedded text that two fingerprints' texts have in common, 0 to 1."""
    a, b = (np.frombuffer("".join(x).encode(), "S2").reshape(-1, SAMPLES) for x in (one, other))
    return pd.Series(share_in_common((a == b).mean(axis=1)))


def find_matches(prints: DataFrame, key: str = "doc_id", least: float = 0.7) -> DataFrame:
    """For each fingerprint, the smallest key that shares a band with it and is alike.

    Returns the key, ``match_id`` and ``match_likeness``; only keys with a smaller match.
    Equal fingerprints are one class, which its smallest key stands for in all comparisons.
    """
    rows = prints.select(F.col(key).alias("id"), F.unhex("fingerprint").alias("print"))
    classes = written(rows.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("n")), "print-classes")
    found = written(match_classes(classes.select("id", "print"), least), "class-matches")
    copies = rows.join(classes.where("n > 1").withColumnRenamed("id", "first"), "print").where("id > first").select(
        "id", "first").join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("match_id", "first").alias("match_id"), F.coalesce("match_likeness", F.lit(1.0)).alias("match_likeness"))
    return found.union(copies).withColumnRenamed("id", key)


def match_classes(prints: DataFrame, least: float) -> DataFrame:
    """The smallest match (``match_id``, ``match_likeness``) of each ``id``; all prints differ.

    Each band first compares its members with its smallest one, which settles most near
    copies. The others meet all members that could still be a smaller match.
    """
    width = SAMPLES // BANDS
    bands = prints.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("print", k * width + 1, F.lit(width)))))).select(
        "id", F.col("col").alias("band"))
    first = written(bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "bands")
    members = written(bands.join(first, "band").where("id > first"), "band-members")
    of = lambda name: prints.select(F.col("id").alias(name), F.hex("print").alias(f"{name}_print"))
    pairs = members.select("id", F.col("first").alias("match_id")).distinct()
    smallest = F.min(F.struct("match_id", "match_likeness")).alias("m")
    alike = written(pairs.join(of("id"), "id").join(of("match_id"), "match_id").select(
        "id", "match_id", likeness("id_print", "match_id_print").alias("match_likeness")).where(
        F.col("match_likeness") >= least).groupBy("id").agg(smallest).select("id", "m.*"), "first-matches")
    later = compare_members(prints, members.where("n > 2").join(alike.select("id", "match_id"), "id", "left"), least)
    return alike.union(later).groupBy("id").agg(smallest).select("id", "m.*")


def deal_members(rows: DataFrame) -> DataFrame:
    """Send band members to units of work in which each that ``looks`` meets all that don't.

    Small bands go to a unit with others. In a large one, the blocks of those that look for a
    match meet the blocks of the others; where either are few, each member is sent once.
    """
    looks = F.col("looks")
    blocks = lambda condition: F.ceil(F.count_if(condition) / BLOCK_MEMBERS)
    bands = written(rows.groupBy("band").agg(blocks(looks).alias("looking"), blocks(~looks).alias("seen")), "band-blocks")
    mine = F.pmod(F.xxhash64("id"), F.when(looks, F.col("looking")).otherwise(F.col("seen")))
    others = F.when(looks, F.col("seen")).otherwise(F.col("looking"))
    other, units = F.col("other"), rows.count() // BLOCK_MEMBERS + 1
    return rows.join(bands, "band").where("looking > 0 and seen > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))).select(
        "id", "band", "below", "looks", F.when((F.col("looking") == 1) & (F.col("seen") == 1), F.pmod(
            F.xxhash64("band"), F.lit(units))).otherwise(F.xxhash64(
                "band", F.when(looks, mine).otherwise(other), F.when(looks, other).otherwise(mine))).alias("unit"))


def compare_members(prints: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Matches (``id``, ``match_id``, ``match_likeness``) behind the smallest member of each band.

    ``members`` has ``id``, ``band``, its smallest member ``first``, and the smallest match so
    far (``match_id``). A member looks for one below that match, or below itself without one.
    """
    members = members.select("id", "band", F.coalesce("match_id", "id").alias("below"),
                             (F.coalesce("match_id", "id") > F.col("first")).alias("looks"))
    bands = written(members.groupBy("band").agg(
        F.min("id").alias("second"), F.max(F.when(F.col("looks"), F.col("below"))).alias("top")).where("second < top"), "open-bands")
    rows = written(members.join(bands, "band").select(
        "id", "band", "below", F.explode(F.filter(F.array(
            F.when(F.col("looks") & (F.col("below") > F.col("second")), F.lit(True)),
            F.when(F.col("id") < F.col("top"), F.lit(False))), lambda x: x.isNotNull())).alias("looks")), "open-members")
    dealt = deal_members(rows)

    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([("band", "ascending"), ("id", "ascending")])
        ids, below, looks, band = (unit[c].to_numpy() for c in ("id", "below", "looks", "band"))
        samples = np.frombuffer(b"".join(unit["print"].to_pylist()), np.uint8).reshape(-1, SAMPLES)
        found = []
        edges = [0, *(np.flatnonzero(band[1:] != band[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(edges[:-1], edges[1:]):
            open_rows = a + np.flatnonzero(looks[a:b])
            for j in (a + np.flatnonzero(~looks[a:b])).tolist():
                open_rows = open_rows[below[open_rows] > ids[j]]
                if not len(open_rows):
                    break
                near = share_in_common(np.count_nonzero(samples[open_rows] == samples[j], axis=1) / SAMPLES)
                alike = near >= least
                found += [(i, int(ids[j]), x) for i, x in zip(ids[open_rows[alike]].tolist(), near[alike].tolist())]
                open_rows = open_rows[~alike]
        return pa.table({name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(
            (("id", pa.int64()), ("match_id", pa.int64()), ("match_likeness", pa.float64())))})

    return dealt.join(prints, "id").groupBy("unit").applyInArrow(
        compare, "id long, match_id long, match_likeness double")


def compare_neighbours(texts: list[str], following: list[str], edit: Callable[[str, str], str],
                       stay: np.ndarray) -> list[pa.Array]:
    """The columns that ``COMPARED`` names, for texts and those of the next documents."""
    edited = [edit(a, b) for a, b in zip(texts, following)]
    different = list({*texts, *following, *edited})
    prints = dict(zip(different, fingerprint_texts(different, stay)))
    found = [[prints[t] for t in column] for column in (texts, edited, following)]
    own, changed, after = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, SAMPLES) for x in found)
    return [pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).digest() for t in edited], pa.binary()),
            *(pa.array([bytes.fromhex(x) for x in column], pa.binary()) for column in found[:2]),
            *(pa.array(share_in_common((own == x).mean(axis=1))) for x in (changed, after))]


COMPARED = ("n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def compare_with_next(rows: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Compare each text with its edited text and with the next one, in the order of ``id``.

    ``rows`` has ``id``, ``doc_id`` and ``text``. Texts are shuffled once, to ranges of ``id``.
    The last text of each range then meets the first of the next range; after the last
    range comes the first.
    """
    names = ["id", "doc_id", *(c.split()[0] for c in COMPARED.split(", ")), "range_no", "is_last", "text"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    result = f"id long, doc_id {kind}, {COMPARED}"
    edge_result = f"{result}, range_no int, is_last boolean, text string"

    def edge(ids: pa.RecordBatch, text: str, is_last: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*ids.columns, *(pa.nulls(1, t) for t in (pa.int64(), *[pa.binary()] * 3, *[pa.float64()] * 2)),
             pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([is_last]), pa.array([text])], names=names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.cumsum([len(x.as_py() or "") for x in batch.column(2)])
            begin = 0
            while begin < batch.num_rows:
                done = lengths[begin - 1] if begin else 0
                end = min(begin + PAIRS, max(begin + 1, int(np.searchsorted(lengths, done + PAIR_CHARS))))
                yield batch.slice(begin, end - begin)
                begin = end

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay, last = stay_table(), None
        for block in blocks(batches):
            ids, texts = block.select(["id", "doc_id"]), [x or "" for x in block.column(2).to_pylist()]
            if last is None:
                yield edge(ids.slice(0, 1), texts[0], False)
            else:
                ids = pa.Table.from_batches([last[0], ids]).combine_chunks().to_batches()[0]
                texts.insert(0, last[1])
            n = len(texts) - 1
            if n:
                yield pa.RecordBatch.from_arrays(
                    [*ids.slice(0, n).columns, *compare_neighbours(texts[:-1], texts[1:], edit, stay),
                     pa.nulls(n, pa.int32()), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.string())], names=names)
            last = ids.slice(n, 1), texts[-1]
        if last:
            yield edge(*last, True)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay = stay_table()
        for batch in batches:
            for k in range(batch.num_rows):  # two texts for each range in all
                row = batch.slice(k, 1)
                yield pa.RecordBatch.from_arrays([*row.columns[:2], *compare_neighbours(
                    row.column(2).to_pylist(), row.column(3).to_pylist(), edit, stay)], names=names[:-3])

    compared = written(rows.select(F.col("id").cast("long").alias("id"), "doc_id", "text").repartitionByRange("id")
                       .sortWithinPartitions("id").mapInArrow(within, edge_result), "fingerprints")
    in_order = Window.orderBy("range_no")  # a row for each range
    firsts = compared.where("not is_last").select(F.col("text").alias("following"), F.coalesce(
        F.lag("range_no").over(in_order), F.max("range_no").over(Window.partitionBy())).alias("range_no"))
    edges = compared.where("is_last").select("id", "doc_id", "text", "range_no").join(firsts, "range_no").select(
        "id", "doc_id", "text", "following").mapInArrow(across, result)
    return compared.where("range_no is null").drop("range_no", "is_last", "text").union(written(edges, "range-edges"))


def compare_edits(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """How alike each document is to its edited text and to the next document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``edit`` makes the edited
    text from a document's text and the next one's, by ascending ``doc_id``. Rows without a
    ``doc_id`` come last, and repeated rows one after another. Null texts count as empty.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and
    ``near_next``, and the document's first near copy, if any (``match_id``, ``match_likeness``).
    """
    rows, row = with_row_key(docs.select("doc_id", "text"), "doc_id")
    compared = compare_with_next(rows.select(F.col(row).alias("id"), "doc_id", "text"), edit)
    hexed = lambda c: F.lower(F.hex(c)).alias(c)
    matches = find_matches(compared.select("id", hexed("fingerprint")), "id")
    if row != "doc_id":
        matches = matches.join(compared.select(F.col("id").alias("match_id"), F.col("doc_id").alias("match_doc")), "match_id").select(
            "id", F.col("match_doc").alias("match_id"), "match_likeness")
    return compared.join(written(matches, "matches"), "id", "left").select(
        "doc_id", "n_chars", hexed("edited_sha256"), hexed("fingerprint"), hexed("edited_fingerprint"),
        "near_edited", "near_next", "match_id", "match_likeness")
