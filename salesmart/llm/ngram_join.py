"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. It filters candidates under several global orders of all
n-grams: order ``k`` starts at its own point of the circle of n-gram hashes and goes
round. A document's prefix under an order ends where the next order starts. Two
similar sets differ in a bounded number of n-grams, and each difference spoils one
prefix. There are more orders than that, so similar sets agree on the whole prefix under
several of them. Documents that share no prefix never meet; those that share fewer
than they must are dropped before their sets are compared. Lines that many documents repeat
would chain strangers into large groups, so prefixes of such n-grams are left out first. A
group that is still large is parted by the prefixes that few of its documents hold.

Equal sets become one class first. Only classes that share a prefix have their texts
shuffled, once, to a unit of work that compares them and returns a forest of
links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.keys import with_row_key
from salesmart.llm.words import mixed, word_blocks
from salesmart.session import written

SHARED = 4  # orders under which linked sets agree, at least
# Limits of a block of candidates. A larger group is cut into blocks, and every pair
# of blocks is a unit of work, so the limits leave no pair out.
BLOCK_DOCUMENTS, BLOCK_NGRAMS = 2000, 1_000_000
POSTED_AT_ONCE = 2000  # documents whose keys are put together before the shuffle
# An n-gram is common if 4 of 400 texts hold it. The limit bounds what each task is sent; the
# choice decides which keys are left out first, never which sets link.
COUNTED_AT_ONCE, COMMON_TEXTS, COMMON_NGRAMS = 400, 4, 100_000
NO_NGRAMS = np.zeros(0, np.uint64)
# Hash buckets by which texts without a candidate are left out before the shuffle;
# their number bounds the broadcast (4 bytes each).
BUCKETS = 1 << 20


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    weights = [np.uint64(w) for w in mixed(np.arange(1, n + 1, dtype=np.uint64))]
    for block in word_blocks(texts):
        starts = block.starts()
        grams = np.zeros(max(0, len(block.hashes) - n + 1), np.uint64)
        for k, weight in enumerate(weights):
            grams += mixed(block.hashes[k:k + len(grams)] + weight)
        grams = mixed(grams)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                short = sum(int(mixed(h + w)) for h, w in zip(block.hashes[a:b], weights))
                yield mixed(np.array([(short + b - a) % (1 << 64)], np.uint64))
            else:
                yield grams[:0]


def size_levels(percent: int) -> tuple[int, ...]:
    """First sizes of the levels within which, or between neighbours of which, sets can link."""
    first = -(-percent // (100 - percent))  # smaller sets only link with equal ones
    levels = [first]
    while levels[-1] < 1 << 40:
        levels.append(max(levels[-1] * 5 // 4, levels[-1] * 100 // percent) + 1)
    return tuple(levels)


KNOWN_ORDERS: dict[tuple[int, int], tuple[int, int]] = {}


def orders_of(level: int, percent: int, levels: tuple[int, ...]) -> tuple[int, int]:
    """How many orders a level has, and under how many of them its linked sets agree.

    Linked sets of the level differ in at most ``orders - shared`` n-grams. ``shared``
    stays well above the number of empty prefixes that a set of the level has by chance,
    unless that takes more orders than a set has n-grams.
    """
    if (level, percent) in KNOWN_ORDERS:
        return KNOWN_ORDERS[level, percent]
    differences = 2 * (levels[level + 1] - 1) * (100 - percent) // (100 + percent)
    smallest, shared = levels[level] * percent // 100, SHARED
    for _ in range(20):
        orders = differences + shared
        if orders > max(smallest, differences + SHARED):
            shared = max(smallest - differences, SHARED)
            break
        shared = SHARED + int(1.5 * orders * math.exp(-smallest / orders))
    KNOWN_ORDERS[level, percent] = differences + shared, shared
    return KNOWN_ORDERS[level, percent]


def prefix_keys(grams: np.ndarray, percent: int, levels: tuple[int, ...], least: int | None = 1,
                common: np.ndarray = NO_NGRAMS) -> tuple[np.ndarray, int]:
    """A key for the set's prefix under each order, at each level where it can find a partner.

    Also returns how many keys linked sets share at least. Prefixes with few n-grams besides
    the ``common`` ones (sorted) say little, as strangers share them. So those with the fewest
    have no key, as long as linked sets still share ``least`` of the others (``SHARED`` at
    most); ``None`` leaves out no key. How many that are depends on the set's own size: the
    smaller it is, the fewer n-grams can differ from its largest partner's. The last bit of a
    key tells the two levels of a set apart.
    """
    size = len(grams)
    if size < levels[0]:
        return np.zeros(0, np.uint64), 1
    own, partner = (int(np.searchsorted(levels, n, side="right")) - 1 for n in (size, size * 100 // percent))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams), dtype=np.uint64)])
    rare = np.arange(size + 1)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
        rare = np.concatenate([[0], np.cumsum(~known)])
    keys = []
    for level in range(own, partner + 1):
        orders = orders_of(level, percent, levels)[0]
        largest = min(size * 100 // percent, levels[level + 1] - 1)
        differences = (size + largest) * (100 - percent) // (100 + percent)
        k = np.arange(orders, dtype=np.uint64)
        ends = np.append(np.searchsorted(grams, k * np.uint64((1 << 64) // orders)), size)
        found = mixed(sums[ends[1:]] - sums[ends[:-1]] + mixed(k + np.uint64(level << 40)))
        found = found >> np.uint64(1) << np.uint64(1) | np.uint64(level & 1)
        if least is not None:
            weakest_first = np.lexsort((np.diff(ends), np.diff(rare[ends])))
            found = found[weakest_first[orders - differences - least:]]
        keys.append(found)
    return np.concatenate(keys), orders_of(own, percent, levels)[1]


def link_unit(sets: list[np.ndarray], sides: np.ndarray, percent: int, levels: tuple[int, ...]) -> np.ndarray:
    """For each set, the first one that it is linked with, directly or through others.

    Sets of the same side are not compared, unless the side is negative. Two sets meet at
    the level of the larger one, which says how many keys they must share.
    """
    label = np.arange(len(sets))
    keys, needed = zip(*(prefix_keys(s, percent, levels, least=None) for s in sets))
    needed = np.array(needed)
    _, keys_at = np.unique(np.concatenate(keys), return_inverse=True)
    owner = np.repeat(label, [len(k) for k in keys])
    posted = owner[np.argsort(keys_at, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(keys_at))])
    key_ends = np.cumsum([0, *map(len, keys)])
    grams, grams_at = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    gram_ends = np.concatenate([[0], np.cumsum(sizes)])
    has = np.zeros(len(grams), bool)
    for i in range(1, len(sets)):
        own = keys_at[key_ends[i]:key_ends[i + 1]]
        lengths = begins[own + 1] - begins[own]
        if lengths.sum() == len(own):
            continue
        at = np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        least = np.where(sizes[:i] > sizes[i], needed[:i], needed[i])
        others = np.flatnonzero(np.bincount(posted[at], minlength=i)[:i] >= least)
        others = others[(label[others] != label[i]) & ((sides[i] < 0) | (sides[others] != sides[i]))
                        & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if not len(others):
            continue
        mine = grams_at[gram_ends[i]:gram_ends[i + 1]]
        has[mine] = True
        theirs = np.concatenate([grams_at[gram_ends[j]:gram_ends[j + 1]] for j in others])
        common = np.add.reduceat(has[theirs].astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        has[mine] = False
        for found in np.unique(label[others[100 * common >= percent * (sizes[others] + sizes[i] - common)]]):
            a, b = sorted((int(found), int(label[i])))
            label[label == b] = a
    return label


def set_digest(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that tell sets apart."""
    return tuple(int(np.sum(mixed(grams + np.uint64(k)), dtype=np.uint64).view(np.int64)) for k in (1, 2))


def common_ngrams(sets: DataFrame) -> np.ndarray:
    """The n-grams named most often in the column ``common``, sorted."""
    named = sets.select(F.explode("common").alias("gram")).groupBy("gram").count()
    top = named.orderBy(F.desc("count"), "gram").limit(COMMON_NGRAMS).select("gram").toArrow()
    return np.sort(top["gram"].to_numpy().view(np.uint64))


def postings(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of ``key`` and ``a``, a set that holds it, for the keys of some sets (by digest).

    Only the first of these sets is posted under a key that several of them hold. The
    others meet it under their own digest, so a frequent key gives few rows.
    """
    keys = np.concatenate([np.zeros(0, np.uint64), *sets.values()]).view(np.int64)
    owner = np.repeat(np.array(list(sets), np.int64), [len(k) for k in sets.values()])
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    holder = owner[first][group]
    met = np.unique(np.stack([owner, holder])[:, owner != holder], axis=1)
    own = np.unique(met[0])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([keys[first], met[0], own])), pa.array(np.concatenate([owner[first], met[1], own]))],
        names=["key", "a"])


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3,
                 percent: int = 90) -> DataFrame:
    """Group documents by links of at least ``percent`` Jaccard similarity.

    Words are parted by ASCII white space and compared in ASCII lower case. Returns the
    key, ``n_shingles`` (distinct n-grams; a text of fewer words is one) and
    ``component_id``, the smallest key that links reach. Null texts and those without
    words have no n-grams and no links. Other columns are ignored. Keys must be unique
    integers.
    """
    levels = size_levels(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED_AT_ONCE):
                part, rows, sets = batch.slice(at, COUNTED_AT_ONCE), [], {}
                for grams in ngram_sets(part.column(1), n):
                    rows.append((len(grams), *set_digest(grams)))
                    sets[rows[-1]] = grams  # copies count once
                grams, holders = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                common = [grams[holders >= COMMON_TEXTS].view(np.int64), *[None] * (len(rows) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                     pa.array(common, pa.list_(pa.int64()))], names=["id", "n", "set_a", "set_b", "common"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), POSTED_AT_ONCE):
                sets = {}  # copies have the same keys
                for grams in ngram_sets(batch.column(0).slice(at, POSTED_AT_ONCE), n):
                    if len(grams) >= levels[0] and (digest := set_digest(grams)[0]) not in sets:
                        sets[digest] = prefix_keys(grams, percent, levels, common=common)[0]
                yield postings(sets)

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written(texts.mapInArrow(describe, "id long, n long, set_a long, set_b long, common array<long>"), "sets")
    common = common_ngrams(sets)
    classes = written(sets.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("n").alias("n")),
                      "classes")

    # Most keys belong to one set only. They are shuffled once and never written, as they
    # take more space than the texts.
    posted = texts.select("text").mapInArrow(post, "key long, a long")
    met = posted.select("a", F.min("a").over(Window.partitionBy("key")).alias("b")).where("a != b")
    near = written(connected_components(met), "candidates").withColumnRenamed("id", "set_a").join(
        classes, "set_a").select("id", "component", "n")
    links = connected_components(compare_candidates(texts, near, n, percent, common))

    joined = classes.select("set_a", "set_b", "id").join(links, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return sets.select("id", "n", "set_a", "set_b").join(written(joined, "class-components"), ["set_a", "set_b"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of all ``ids``, with a few others, found without a shuffle."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    return texts.select("*", bucket).join(
        F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi").select("id", "text")


def candidate_groups(near: DataFrame) -> DataFrame:
    """Each ``component`` of candidates with its number of ``blocks`` and of n-grams, ``n``."""
    return written(near.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_NGRAMS)).alias("blocks"),
        F.sum("n").alias("n")), "candidate-groups")


def part_candidates(texts: DataFrame, near: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Candidates in smaller groups, between which there are no links.

    Linked sets share at least ``SHARED`` keys of a level. Each set leaves out one fewer, those
    that most sets hold, so linked sets still meet under the rarest key that they share.
    Unrelated sets seldom share more than the few keys of a common line.
    """
    levels = size_levels(percent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), POSTED_AT_ONCE):
                part = batch.slice(at, POSTED_AT_ONCE)
                keys = [prefix_keys(grams, percent, levels, SHARED, common)[0] for grams in ngram_sets(part.column(1), n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
                     pa.array(np.repeat(part.column(0).to_numpy(), [len(k) for k in keys]))], names=["key", "id"])

    holders = Window.partitionBy("key")
    frequent_first = Window.partitionBy("id", F.col("key").bitwiseAND(1)).orderBy(F.desc("holders"), "key")
    rare = texts_of(texts, near).mapInArrow(post, "key long, id long").withColumn(
        "holders", F.count("*").over(holders)).where("holders > 1").withColumn(
        "place", F.row_number().over(frequent_first)).where(F.col("place") >= SHARED)
    met = rare.select(F.col("id").alias("a"), F.min("id").over(holders).alias("b")).where("a != b")
    return connected_components(met).join(near.select("id", "n"), "id")


def compare_candidates(texts: DataFrame, near: DataFrame, n: int, percent: int,
                       common: np.ndarray = NO_NGRAMS) -> DataFrame:
    """Links (``a``, ``b``) that join up all similar texts among each group of candidates.

    ``near`` has ``id``, its ``component`` of candidates and ``n``, its number of n-grams;
    ``common`` are n-grams that many texts hold.
    """
    levels = size_levels(percent)
    groups = candidate_groups(near)
    large = groups.where("blocks > 1").select("component")
    if not large.isEmpty():
        parted = part_candidates(texts, written(near.join(large, "component"), "large-groups"), n, percent, common)
        near = written(near.join(large, "component", "left_anti").unionByName(parted), "candidates")
        groups = candidate_groups(near)
    units = (groups.agg(F.sum("n")).first()[0] or 0) // BLOCK_NGRAMS + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    # A small group goes to a unit with others, a block of a large one meets every block.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = near.drop("n").join(groups.drop("n"), "component").select(
        "id", "component", "blocks", block.alias("block"), other).select(
        "id", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(units))).otherwise(
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).alias("unit"),
        F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"))
    dealt = written(dealt, "comparisons")

    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("id")
        ids = unit["id"].to_numpy()
        sets = [s for chunk in unit["text"].chunks for s in ngram_sets(chunk, n)]
        label = link_unit(sets, unit["side"].to_numpy(), percent, levels)
        linked = label != np.arange(len(label))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return texts_of(texts, dealt).join(dealt, "id").groupBy("unit").applyInArrow(compare, "a long, b long")


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3,
                 percent: int = 90) -> DataFrame:
    """The documents without those linked to one with a smaller key, or to an earlier row with the same key."""
    rows, row = with_row_key(docs, key)
    joined = join_similar(rows, row, text, n, percent).where(F.col(row) != F.col("component_id"))
    return rows.join(written(joined.select(row), "dropped-copies"), row, "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles with a Jaccard similarity of 0.9 or more."""
    return join_similar(spark.read.parquet(f"{root}/documents.parquet"))
