import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salesmart.llm import toxicity
from salesmart.llm.toxicity import drop_toxic, score_documents, score_texts, train_on_labels
from tests.llm.samples import no_documents, odd_documents, prose

# Made-up insults; texts with them are labelled toxic.
INSULTS = ["grumblewit", "snarkface", "blötkopf"]


def labelled(spark, n=900, seed=1):
    rng, rows, labels = random.Random(seed), [], []
    for k in range(n):
        toxic, words = int(rng.random() < 0.2), prose(rng, rng.randint(3, 120)).split(" ")
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
        rows.append((k, " ".join(words), None))
        labels.append((k, None if k % 50 == 0 else toxic, "other"))
    return (spark.createDataFrame(rows, "doc_id long, text string, toxic string"),
            spark.createDataFrame(labels, "doc_id long, toxic int, text string"))


def test_held_out_documents_are_told_apart(spark):
    docs, labels = labelled(spark)
    found = score_documents(docs, labels)
    rows = found.join(labels.select("doc_id", "toxic"), "doc_id").where("toxic is not null").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [r for r in rows if r.held_out]
    caught = [r.predicted for r in tested if r.toxic]
    blamed = [r.predicted for r in tested if not r.toxic]
    assert sum(caught) >= 0.95 * len(caught) and sum(blamed) <= 0.02 * len(blamed)
    again = {r.doc_id: r.score for r in score_documents(docs.repartition(5), labels).collect()}
    assert all(abs(r.score - again[r.doc_id]) < 0.02 for r in found.collect())


def test_every_labelled_text_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_TEXTS", 300)
    trained, train = spark.sparkContext.accumulator(0), toxicity.train

    def counted(texts):
        trained.add(len(texts))
        return train(texts)

    monkeypatch.setattr(toxicity, "train", counted)
    docs, labels = labelled(spark, 2400)
    found = score_documents(docs, labels).join(labels.select("doc_id", "toxic"), "doc_id").where("toxic is not null")
    rows = found.collect()
    assert trained.value == sum(not r.held_out for r in rows)
    caught = [r.predicted for r in rows if r.held_out and r.toxic]
    blamed = [r.predicted for r in rows if r.held_out and not r.toxic]
    assert sum(caught) >= 0.95 * len(caught) and sum(blamed) <= 0.02 * len(blamed)


def test_odd_texts_and_missing_labels(spark):
    docs, labels = labelled(spark)
    network = train_on_labels(docs, labels)
    odd, texts = odd_documents(spark, [f"{prose(random.Random(0), 20_000)} snarkface"])
    scores = {r.doc_id: r.score for r in score_texts(odd, network).collect()}
    assert scores.keys() == texts.keys()
    assert all((scores[k] >= 0.7) == ("snarkface" in (t or "")) for k, t in texts.items())
    kept = drop_toxic(odd, network)
    assert kept.columns == odd.columns and kept.count() == len(texts) - 1
    assert score_texts(no_documents(spark), network).count() == 0
    without = train_on_labels(docs, labels.where(F.col("toxic") == 0))
    assert without is None and {r.score for r in score_texts(odd, without).collect()} == {0.0}


def test_scores_equal_a_plain_loop():
    rng = np.random.default_rng(8)
    network = toxicity.Network(
        rng.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)),
        [rng.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS],
        rng.normal(size=24), rng.normal(size=24), 0.3)
    network.embeddings[0] = 0
    texts = ["one two three four", "", "word", "a b, a b; undone undoing", None, "last one"]
    block = next(toxicity.word_blocks(pa.array(texts), toxicity.PUNCTUATION, toxicity.PREFIXES))
    found = toxicity.logits(network, *toxicity.padded(block))
    for k in range(len(texts)):
        rows = [[h[i] for h in (block.hashes, *block.prefixes)] for i in np.flatnonzero(block.text == k)]
        embedded = [sum(network.embeddings[1 + int(h) % (toxicity.BUCKETS - 1)] for h in row if h) for row in rows]
        embedded += [np.zeros(toxicity.DIMENSIONS)] * 3
        score = network.offset
        for i, (bias, weight) in enumerate(zip(network.biases, network.output)):
            f = network.filters[i // toxicity.FILTERS][..., i % toxicity.FILTERS]
            responses = [sum(embedded[at + j] @ f[j] for j in range(len(f))) for at in range(len(rows) + 1)]
            score += max(0, max(responses) + bias) * weight
        assert abs(found[k] - score) < 1e-9
