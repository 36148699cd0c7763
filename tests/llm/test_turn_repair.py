import hashlib
import random
import re
from itertools import product

import pytest

from salesmart.llm import turn_repair
from salesmart.llm.turn_repair import cheapest_edits, repair_turns, report_repairs

# Made-up chat turns with faults.
SCHEMA = "conv_id long, turn long, role string, text string, row_no long, key string, fault string"
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
TEXTS = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "é.", "Yes."]


def cheapest_by_trial(rows, most_inserted=2):
    """All ways to edit a few rows, by the rules alone."""
    best = None
    for inserted in product(range(most_inserted + 1), repeat=len(rows) + 1):
        if sum(inserted) > most_inserted:
            continue
        for edits in product("KRD", repeat=len(rows)):
            choices, audit, cost = [], "", 5 * sum(inserted)
            for k, n in enumerate(inserted):
                choices += ["ua"] * n
                audit += "I" * n
                if k < len(rows):
                    row, edit = rows[k], edits[k]
                    audit += edit
                    cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (row.isupper() and edit != "D")
                    if row == "-" and edit != "D":
                        break
                    choices += [row.lower()] if edit == "K" else ["ua"] if edit == "R" else []
            else:
                if best is None or (cost, audit) < best:
                    if any(re.fullmatch("(s?(ua)+)?", "".join(c)) for c in product(*choices)):
                        best = (cost, audit)
    return best


@pytest.mark.parametrize("part", [16, 2])
def test_edits_are_the_cheapest_of_all(monkeypatch, part):
    monkeypatch.setattr(turn_repair, "ROWS_PER_SEARCH", part)
    rng = random.Random(part)
    cases = ["".join(c) for n in range(1, 3) for c in product("suaxSUAX-", repeat=n)]
    cases += ["".join(rng.choice("suauaua-UAx") for _ in range(rng.randint(3, 5))) for _ in range(120)]
    for rows in cases:
        assert cheapest_edits(rows) == cheapest_by_trial(rows)[1], rows


def test_parts_of_long_conversations_fit_together(monkeypatch):
    rng = random.Random(3)
    for _ in range(30):
        rows = "".join(rng.choice("uauauauasx-UA") for _ in range(50))
        monkeypatch.setattr(turn_repair, "ROWS_PER_SEARCH", 64)
        whole = cheapest_edits(rows)
        monkeypatch.setattr(turn_repair, "ROWS_PER_SEARCH", 7)
        assert cheapest_edits(rows) == whole
    assert cheapest_edits("u" * 20_000).count("R") == 10_000


def test_repairs_of_odd_conversations(spark):
    rng = random.Random(5)
    rows = [(c, t if rng.random() < .9 else None, rng.choice(ROLES), rng.choice(TEXTS), 1, "x", "y")
            for c in [None, *range(60)] for t in sorted(rng.sample(range(9), rng.randint(1, 4)))]
    rows += [(99, 0, "user", "twice.", 1, "x", "y")] * 3 + [(98, k, "user", "long " * 9000 + ".", 1, "x", "y") for k in (1, 9)]
    found = {r.conv_id: r for r in report_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or " " if role is None else role, " " if text is None else text)
                      for c, t, role, text, *_ in rows if c == conv))
        short, counts, seen = "", dict.fromkeys(("blank", "duplicate", "truncated"), 0), set()
        for _, _, role, text in own:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text.rstrip()[-1] not in ".!?" else None)
            seen.add((role, text))
            code = role[:1] if role[:1] and role[:1] in "sua" else "x"
            short += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
            if fault:
                counts[fault] += 1
        cost, audit = cheapest_by_trial(short)
        r = found.pop(conv)
        assert (r.cost, r.audit) == (cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(counts.values())
        initials = [role[:1] for _, _, role, _ in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for known, t, *_ in own if known}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        lines, k = [], 0
        for letter in audit:
            due = "assistant" if lines and lines[-1][0] == "u" else "user"
            if letter == "I":
                lines.append(f"{due}:")
                continue
            _, _, role, text = own[k]
            k += 1
            if letter != "D":
                lines.append(f"{role if letter == 'K' else due}:{text}")
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert not found


def test_no_conversations(spark):
    assert report_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
