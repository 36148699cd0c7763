"""Remove exact copies: texts that are equal up to white space.

Texts are grouped by a 128-bit content hash. Inside groups, every text is
compared byte by byte with the one that stays, so a hash collision never drops
a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.keys import with_row_key
from salesmart.session import written

# Rows of a group that meet one copy of its kept text. Larger groups are salted.
ROWS_PER_SALT = 1000
# Hash buckets by which texts without a copy are left out before the shuffle;
# their number bounds the broadcast (4 bytes each).
BUCKETS = 1 << 20


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Per document: the equal document that stays, and how many are equal.

    Returns the key, ``keep_id`` (the smallest key of equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. Null texts count as
    empty, and empty texts are copies of each other. Other columns are ignored. Of
    repeated rows, one is ``kept``.
    """
    docs, row = with_row_key(docs, key)
    return mark_copies(docs, row, key, text, content_hash).drop("row")


def mark_copies(docs: DataFrame, row: str, key: str, text: str,
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """As :func:`group_copies`, with the column ``row`` that tells rows apart and rises with the key."""
    texts = docs.select(F.col(row).alias("row"), F.col(key).alias("id"), normalised(F.col(text)).alias("body")).withColumn(
        "hash", content_hash("body"))
    hashes = written(texts.select("row", "id", "hash", F.sha2("body", 256).alias("text_sha256")), "hashes")
    groups = written(hashes.groupBy("hash").agg(
        F.min("row").alias("keep_row"), F.min("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1"), "copy-groups")

    repeated = groups.select(bucket(F.col("hash")).alias("bucket")).distinct()
    copies = written(
        texts.withColumn("bucket", bucket(F.col("hash")))
        .join(F.broadcast(repeated), "bucket", "left_semi").join(groups, "hash")
        .select("row", "id", "hash", "body", "keep_row", F.ceil(F.col("n") / ROWS_PER_SALT).alias("salts")),
        "copies")
    stays = copies.where("row = keep_row").select(
        "hash", F.col("body").alias("kept_body"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    collided = written(
        copies.withColumn("salt", F.pmod(F.xxhash64("row"), F.col("salts")))
        .join(stays, ["hash", "salt"]).where("body != kept_body").select("row", "id", "hash", "body"),
        "hash-collisions")

    # Texts that only share their hash with the kept one are grouped by themselves.
    apart = collided.groupBy("hash", "body").agg(
        F.min("row").alias("own_row"), F.min("id").alias("own_keep"), F.count("*").alias("own_n"))
    apart = collided.join(apart, ["hash", "body"]).select("row", "own_row", "own_keep", "own_n")
    sizes = written(groups.join(
        collided.groupBy("hash").agg(F.count("*").alias("n_apart")), "hash", "left").select(
        "hash", "keep_row", "keep_id", (F.col("n") - F.coalesce("n_apart", F.lit(0))).alias("n")), "copy-sizes")
    return (hashes.join(sizes, "hash", "left").join(apart, "row", "left").select(
        "row", F.col("id").alias(key), F.coalesce("own_keep", "keep_id", "id").alias("keep_id"),
        F.coalesce("own_n", "n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("row") == F.coalesce("own_row", "keep_row", "row")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One of all documents with equal texts: the one with the smallest key, once if its row is repeated."""
    rows, row = with_row_key(docs, key)
    dropped = mark_copies(rows, row, key, text).where(~F.col("kept")).select(F.col("row").alias(row))
    return rows.join(written(dropped, "dropped-copies"), row, "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, and which of them stays."""
    return group_copies(spark.read.parquet(f"{root}/documents.parquet"))
