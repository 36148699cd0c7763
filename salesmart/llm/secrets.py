"""Find credentials in texts.

Three patterns catch assignments to sensitive names, access key ids and long
hexadecimal strings. Beyond them, every long token after a sensitive word is
judged by its novelty: how many bytes zstandard needs for it once it has seen
the text around it and a dictionary of common identifiers. Names and paths
compress well there; keys do not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS_KEY = 6, 20

LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(
    r"auth|bearer|credential|passphrase|private|pwd|secret|signature|token|key", re.I | re.A)
CONTEXT, REACH = 256, 48

# Words and phrases that source code around credentials often holds.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
    "access account address application argument attribute authorization background "
    "certificate class client column command component configuration connection const "
    "container content controller credential database default description destination "
    "development directory document element environment exception export extension "
    "factory false filename framework function generator handler header identifier "
    "implementation import information initialize instance interface internal language "
    "library listener location management manager message metadata method module "
    "namespace notification number object operation option organization package parameter "
    "password permission platform private process production project property protected "
    "provider public reference register repository request resource response return "
    "schema security sequence server service session settings signature source standard "
    "static status storage string structure subscription system template temporary "
    "timestamp transaction transform true undefined update username validation value "
    "variable version https://www.example.com/index.html /usr/local/share/ application/json ")

KINDS = ("assign", "access", "hex", "novel")
FOUND = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


class Novelty:
    """Marginal compressed size of strings, given context and identifiers."""

    def __init__(self) -> None:
        primed = zstandard.ZstdCompressionDict(
            IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=19, dict_data=primed, write_content_size=False)

    def share(self, candidate: str, before: str, after: str) -> float:
        """Compressed bytes that the candidate adds, for each of its own bytes."""
        around = f"{before}\n{after}\n".encode()
        added = candidate.encode()
        size = self.compressor.compress
        return (len(size(around + added)) - len(size(around))) / len(added)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, each kind leftmost and apart."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text)
             if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)
              if m.end() - m.start() >= MIN_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], novelty: Novelty,
                least: float) -> list[tuple[int, int, int]]:
    """Incompressible long tokens after a sensitive word, apart from known spans."""
    found, at = [], 0
    ends = []  # the furthest end of the spans up to each start
    for _, _, end in known:
        ends.append(max(end, ends[-1] if ends else 0))
    for m in LONG_TOKEN.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            at += 1
        if at and ends[at - 1] > start:
            continue
        if not SENSITIVE.search(text, max(0, start - REACH), start):
            continue
        if novelty.share(m[0], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]) >= least:
            found.append((start, 3, end))
    return found


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 least_novelty: float = 0.7) -> DataFrame:
    """Credentials of every text: one row per input row, with its key.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) of all finds,
    ``base_sha256`` is the digest of those that the patterns found. Null and empty
    texts have none. Repeated rows each give a row; other columns are ignored.
    """
    names = [x.split()[0] for x in FOUND.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        listed = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        for batch in batches:
            counts, digests, spans = ([], [], []), [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                base = base_spans(content)
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in base))
                digests.append(hashlib.sha256(listed(base).encode()).hexdigest())
                spans.append(listed(sorted(
                    base + novel_spans(content, base, novelty, least_novelty))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, f"key {kind}, {FOUND}")
    return found.withColumnRenamed("key", key)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents, as counts, spans and a digest of the pattern finds."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
