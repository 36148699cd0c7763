"""Repair the order of turns in damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation. Each row is kept, given another role or deleted, and empty turns may be
inserted. A depth-first branch-and-bound search finds the cheapest edits: an explicit
stack, a lower bound for what the remaining rows cost, the best repair so far, and a
table for each row of the best way to reach it, which ends all worse ones.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated text that stays
BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

LEGAL = ("su", "ua", "au")  # initials of roles that may follow each other
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role to give after each last role
CLOSING = {"": "", "s": "ua", "u": "a", "a": ""}  # the turns that complete a conversation
MUST_GO = "-"
OTHER_ROLE = "x"
ROWS_PER_SEARCH = 16  # longer conversations are searched part by part, so that the work grows with their length
ROWS_PER_BATCH = 10_000


def moves(row: str, last: str) -> list[tuple[str, int, str]]:
    """Edits of one row after the role ``last``: letters, cost and the new last role.

    ``row`` is the initial of its role, a capital if its text is truncated, ``OTHER_ROLE``,
    or ``MUST_GO``. Turns are inserted only before a row that stays: before a deleted one
    they cost the same and sort behind.
    """
    found = [(DELETE, COST[DELETE], last)]
    if row == MUST_GO:
        return found
    role, stays = row.lower(), TRUNCATED_COST if row.isupper() else 0
    for inserted in range(3):
        letters, cost = INSERT * inserted, inserted * COST[INSERT] + stays
        if last + role in LEGAL or (last == "" and role in ("s", "u")):
            found.append((letters + KEEP, cost + COST[KEEP], role))
        if FOLLOWS[last] != role:
            found.append((letters + REROLE, cost + COST[REROLE], FOLLOWS[last]))
        last = FOLLOWS[last]
    return found


MOVES = {(row, last): sorted(moves(row, last), key=lambda m: (m[1], m[0]), reverse=True)
         for row in "suaxSUAX-" for last in FOLLOWS}


def least_costs(rows: str) -> list[int]:
    """What the rows from each place on cost at least, whatever came before them.

    Rows that must go are deleted, truncated ones deleted or kept at their cost, and of two
    sound neighbours that may not follow each other at least one is edited.
    """
    least = [0] * (len(rows) + 1)
    following = None  # the next row that may stay
    for k in reversed(range(len(rows))):
        row = rows[k]
        if row == MUST_GO:
            least[k] = COST[DELETE] + least[k + 1]
            continue
        own = min(TRUNCATED_COST, COST[DELETE]) if row.isupper() else COST[REROLE] * (row == OTHER_ROLE)
        least[k] = own + least[k + 1]
        if following and row in "sua" and rows[following] in "sua" and row + rows[following] not in LEGAL:
            least[k] = max(least[k], COST[REROLE] + COST[DELETE] * (following - k - 1) + least[following + 1])
        following = k
    return least


def search(rows: str, starts: dict[str, tuple[int, int]], ends: bool) -> dict[str, tuple[int, int, str]]:
    """The cheapest edits of ``rows`` for each last role, or only for a complete conversation.

    ``starts`` has the cost so far of each possible last role before the rows, and the rank
    of its edits in alphabetical order. Returns cost, rank of the start and letters; of
    equally cheap edits the first in alphabetical order.
    """
    least = least_costs(rows)
    # Two inserted turns let a conversation go on from any last role as from any other.
    margin = 0 if ends else 2 * COST[INSERT]
    best: dict[str, tuple[int, int, str]] = {}
    limit = float("inf")
    reached: list[dict[str, tuple[int, int, str]]] = [{} for _ in range(len(rows) + 1)]
    stack = [(0, last, (cost, rank, "")) for last, (cost, rank) in starts.items()]
    while stack:
        k, last, path = stack.pop()
        if path[0] + least[k] > limit or (last in reached[k] and reached[k][last] <= path):
            continue
        reached[k][last] = path
        cost, rank, letters = path
        if k < len(rows):
            stack.extend((k + 1, role, (cost + more, rank, letters + edit))
                         for edit, more, role in MOVES[rows[k], last])
            continue
        if ends:
            path = (cost + COST[INSERT] * len(CLOSING[last]), rank, letters + INSERT * len(CLOSING[last]))
            last = "a"
        best[last] = min(path, best.get(last, path))
        limit = min(limit, best[last][0] + margin)
    return best


def cheapest_edits(rows: str) -> str:
    """The letters of the cheapest repair of a whole conversation, first in alphabetical order.

    Long conversations are searched in parts. Each part goes on from the best way to each
    last role before it, so the result is that of one search.
    """
    starts, ways = {"": (0, 0)}, [None]
    for first in range(0, max(len(rows), 1), ROWS_PER_SEARCH):
        part = rows[first:first + ROWS_PER_SEARCH]
        found = search(part, starts, ends=first + ROWS_PER_SEARCH >= len(rows))
        order = sorted(found, key=lambda last: found[last][1:])
        starts = {last: (found[last][0], rank) for rank, last in enumerate(order)}
        ways = [(ways[found[last][1]], found[last][2]) for last in order]
    parts, way = [], ways[0]
    while way:
        way, letters = way
        parts.append(letters)
    return "".join(reversed(parts))


def number_turns(turns: DataFrame, key: str) -> DataFrame:
    """The rows with ``row_no`` in the order of conversation, turn, role and text, and their ``fault``."""
    order = [F.asc_nulls_first(c) for c in ("key", "turn", "role", "text")]
    rows = written(
        turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                     *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("row_no", F.monotonically_increasing_id()), "turns")
    said = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    firsts = written(rows.groupBy("key", said.alias("said")).agg(
        F.min("row_no").alias("first_no"), F.count("*").alias("n")).where("n > 1").select(
        F.col("key").alias("first_key"), "said", "first_no"), "repeated-turns")
    text = F.rtrim("text", F.lit(BLANKS))
    return rows.join(firsts, F.col("key").eqNullSafe(F.col("first_key")) & (said == F.col("said")), "left").select(
        *rows.columns,
        F.when(text == "", "blank").when(F.col("row_no") > F.col("first_no"), "duplicate")
        .when(~F.right(text, F.lit(1)).isin(*SENTENCE_ENDS), "truncated").alias("fault"))


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, row_no, row) in order: the edits of each row, with inserted turns around it.

    ``edits`` has a letter for each edit and ``roles`` the initial of the role that it gives.
    """
    def planned(numbers: array, rows: str) -> Iterator[pa.RecordBatch]:
        found, edits, roles, last = [], "", "", ""
        for letter in cheapest_edits(rows):
            if letter != DELETE:
                last = FOLLOWS[last] if letter != KEEP else rows[len(found)].lower()
            edits, roles = edits + letter, roles + (last or MUST_GO)
            if letter != INSERT:
                found.append((edits, roles))
                edits, roles = "", ""
        found[-1] = (found[-1][0] + edits, found[-1][1] + roles)
        for k in range(0, len(found), ROWS_PER_BATCH):
            edits, roles = zip(*found[k:k + ROWS_PER_BATCH])
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[k:k + ROWS_PER_BATCH], pa.int64()), pa.array(edits), pa.array(roles)],
                names=["row_no", "edits", "roles"])

    key, numbers, parts = None, array("q"), []
    for batch in batches:
        for this, number, row in zip(*(c.to_pylist() for c in batch.columns)):
            if numbers and this != key:
                yield from planned(numbers, "".join(parts))
                numbers, parts = array("q"), []
            key = this
            numbers.append(number)
            parts.append(row)
    if numbers:
        yield from planned(numbers, "".join(parts))


def repair_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Every edit of the cheapest repair, a row each, in the order of ``row_no`` and ``place``.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; other columns are ignored. Null
    roles and texts count as one space, and rows without a key are one conversation.
    Turns with equal numbers, null first, follow each other by role and text.

    Returns ``key``, ``row_no``, ``place``, ``turn``, ``role`` (as given), ``fault`` (blank,
    duplicate, truncated or null), ``edit`` (K, R, D or I), ``new_role``, ``text`` and
    ``cost``. The rows that are not deleted are the repaired conversation. Inserted turns
    have an empty text and no ``turn``, ``role`` and ``fault``.

    The search sees a few bytes of each row, so one task can hold a very long
    conversation; its texts stay dealt over many tasks.
    """
    rows = written(number_turns(turns, key), "turn-faults")
    first = F.left("role", F.lit(1))
    initial = F.when(first.isin("s", "u", "a"), first).otherwise(OTHER_ROLE)
    short = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    planned = written(
        rows.select("key", "row_no", short.alias("row")).repartition("key")
        .sortWithinPartitions("key", "row_no").mapInArrow(plan_edits, "row_no long, edits string, roles string"),
        "turn-edits")
    edits = rows.join(planned, "row_no").select(
        *rows.columns, F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("to")))
        .alias("place", "e")).select("*", "e.edit", "e.to")
    given = lambda c: F.when(F.col("edit") != INSERT, F.col(c)).alias(c)
    costs = F.create_map(*(F.lit(x) for pair in COST.items() for x in pair))
    truncated = (F.col("fault") == "truncated") & F.col("edit").isin(KEEP, REROLE)
    return edits.select(
        F.col("key").alias(key), "row_no", "place", given("turn"), given("role"), given("fault"), "edit",
        F.when(F.col("edit") == KEEP, F.col("role")).when(F.col("edit") != DELETE, F.when(
            F.col("to") == "u", "user").otherwise("assistant")).alias("new_role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"),
        (costs[F.col("edit")] + F.when(truncated, TRUNCATED_COST).otherwise(0)).alias("cost"))


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def report_repairs(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults, cost and result of each conversation's repair, a row each, from :func:`repair_turns`.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbouring rows as given whose roles may not follow each other. ``audit`` has the letters
    of all edits, ``repaired_sha256`` digests the lines ``role:text`` of the repaired
    conversation. Rows stream through a task in order; only the audit grows with them.
    """
    names = [x.split()[0] for x in REPORT.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([key_now], kind), *(pa.array([counts[n]], pa.int64()) for n in names[:-2]),
                 pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=["key", *names])

        audit = None
        for batch in batches:
            kind = batch.schema.types[0]
            for this, turn, role, fault, edit, new_role, text, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or this != key_now:
                    if audit is not None:
                        yield finished()
                    key_now, counts, audit, digest = this, dict.fromkeys(names, 0), [], hashlib.sha256()
                    last_turn = last_role = None
                    between = b""
                audit.append(edit)
                counts["cost"] += cost
                if fault:
                    counts[fault] += 1
                if edit != INSERT:
                    if last_role is not None and last_role[:1] + role[:1] not in LEGAL:
                        counts["illegal"] += 1
                    if turn is not None and last_turn is not None and turn > last_turn:
                        counts["gaps"] += turn - last_turn - 1
                    last_turn, last_role = turn, role
                if edit != DELETE:
                    digest.update(between + f"{new_role}:{text}".encode())
                    between = b"\n"
        if audit is not None:
            yield finished()

    kind = edits.schema[key].dataType.simpleString()
    columns = ["turn", "role", "fault", "edit", "new_role", "text", "cost"]
    return edits.select(F.col(key).alias("key"), "row_no", "place", *columns).repartition("key").sortWithinPartitions(
        "key", "row_no", "place").select("key", *columns).mapInArrow(report, f"key {kind}, {REPORT}").withColumnRenamed(
        "key", key)
