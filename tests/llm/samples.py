"""Small documents with the cases that texts of a crawl bring."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, hash string"
WORDS = ("alpha beta gamma delta Épsilon zeta eta theta iota kappa lambda mu nu xi omicron "
         "pi rho sigma tau upsilon phi chi psi omega ünit 日本 emoji😀 cc by license").split()


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(n))


def odd_documents(spark, extra: list[str | None] = (), n: int = 60, seed: int = 1):
    """Documents with nulls, empty, blank, repeated and very long texts, and clashing columns."""
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "two words", *extra, prose(rng, 30_000)]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(n)]
    texts += [t for t in texts[-12:] for _ in range(3)] + [None, ""]
    rows = [(k * 3 - 5, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 4}",
             None, f"x{k}", "h") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r[1] for r in rows}


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
