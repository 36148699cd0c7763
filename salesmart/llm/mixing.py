"""Mix sources to target weights along a curriculum that changes over time.

Every source has a weight at the start and at the end of training and moves
between them in a straight line. The integral of a source's weight is its share of
the mix. Its documents, in shuffled order, meet its cumulative demand: where that
demand reaches a document's words is the document's place in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.keys import free_name, with_row_key
from salesmart.llm.offsets import running_offsets
from salesmart.session import written

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def share(self) -> float:
        return (self.start + self.end) / 2


def dealt_schedules(sources: list[str | None]) -> dict[str | None, Schedule]:
    """Mean weights 1, 2, 3, repeating, in order of code points with null last.

    Every other source fades from one and a half times its mean weight to half of it,
    the rest the other way.
    """
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: Schedule(w * (1.5 - k % 2), w * (0.5 + k % 2))
            for k, s in enumerate(ordered) for w in [k % 3 + 1]}


def source_targets(sizes: dict[str | None, int], schedules: dict[str | None, Schedule],
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: the total of all, shared by integrated weight.

    No source gives more than ``max_repeats`` times its size; what it cannot give is
    shared among the others until none is above.
    """
    targets, open_sources, left = {}, {s for s in sizes if schedules[s].share > 0}, float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(schedules[s].share for s in open_sources)
        full = {s for s in open_sources if unit * schedules[s].share > max_repeats * sizes[s]}
        if not full:
            targets |= {s: unit * schedules[s].share for s in open_sources}
            break
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def training_position(done: Column, start: Column, end: Column) -> Column:
    """Time (0 to 1) at which a source has met the share ``done`` of its demand.

    Solves the integral of the straight line from ``start`` to ``end`` for time.
    """
    a, b = F.try_divide(2 * start, start + end), F.try_divide(2 * end, start + end)
    return F.coalesce(F.try_divide(
        2 * done, a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * done))), F.lit(0.0))


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             schedules=dealt_schedules, max_repeats: int = MAX_REPEATS, seed: int = 17,
             others: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns the key, ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``taken`` (repeats counted) and ``uses``: for each repeat its ``words``
    and ``position`` in training, from 0 to 1. A source's last document is taken in
    part, so that its words meet the target; with ``whole``, it is taken whole or left
    out, whichever is nearer to the target. Null texts have no words. The order within
    a source depends on the keys and the seed alone. Totals of sources (a row for each)
    go through the driver. Repeated rows are taken one after another. The
    columns ``others`` are returned as well.
    """
    rows = written(docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"), *others), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in rows.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes = {s: size for s, (size, _) in totals.items()}
    weights = schedules(list(sizes))
    targets = source_targets(sizes, weights, max_repeats)
    known = docs.sparkSession.createDataFrame(
        [(k, s, sizes[s], targets[s], float(weights[s].start), float(weights[s].end))
         for k, s in enumerate(sizes)],
        "source_no int, name string, source_size long, target double, first double, last double")

    placed = running_offsets(
        rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).select(
            "source_no", "id", "size", F.xxhash64(F.lit(seed), "id").alias("dealt"), *others),
        "source_no", "dealt", "size", sum(n for _, n in totals.values()))
    quota = F.round("target").cast("long")
    start = lambda k: F.col("offset") + k * F.col("source_size")
    fitting = lambda k: F.least(F.col("size"), quota - start(k))
    words = (lambda k: F.when(2 * fitting(k) >= F.col("size"), F.col("size")).otherwise(0)) if whole else fitting
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.struct(
            words(k).alias("words"),
            training_position(F.try_divide(start(k), F.col("target")), F.col("first"), F.col("last")).alias("position"))),
        lambda x: x["words"] > 0)
    return placed.join(F.broadcast(known), "source_no").withColumn("uses", uses).select(
        F.col("id").alias(key), "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda total, x: total + x["words"]).alias("taken"), "uses", *others)


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of the mix, in training order.

    A document appears once for each use, always with its whole text. Documents without
    words have no use and leave the corpus.
    """
    rows, row = with_row_key(docs, key)
    mixed_row, mixed_at = free_name(docs, "mixed_row"), free_name(docs, "mixed_at")
    uses = written(plan_mix(rows, key, text=text, others=(row,) if row != key else (), whole=True, **options).select(
        F.col(row).alias(mixed_row), F.explode("uses.position").alias(mixed_at)), "mix")
    return (rows.join(uses, F.col(row) == F.col(mixed_row))
            .repartitionByRange(mixed_at, key).sortWithinPartitions(mixed_at, key).select(docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents' sources, with sources weighing 1, 2, 3, repeating.

    ``positions`` has the place in training (0 to 1) of each use of a document. Rows are
    sorted by the first of them; documents that the mix leaves out come last.
    """
    mix = plan_mix(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.withColumn("positions", F.col("uses.position")).drop("uses").orderBy(
        F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")
