"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage works on all documents that the stage before it kept. ``run`` writes the
output of every stage to shared scratch space and reads it back, so a lost executor
never sends the job back to its start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import exact, mixing, ngram_join, packing, toxicity
from salesmart.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that a classifier, trained on the labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents that are equal up to white space."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents that share most of their five-word shingles."""
    return ngram_join.drop_similar(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the pieces of all tokenised documents in sequences of 2048 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
