"""Score texts for toxicity with a small convolutional network.

Words are hashed to embeddings; a word's embedding is the sum of its own and those of
its beginnings, so that inflected and compound forms resemble each other. Filters over one, two and three neighbouring words run
over the whole text, the strongest response of each filter is kept, and a linear
layer turns these into a score. All labelled texts train it: they are dealt to parts,
each part trains a network in its own task, and the mean of their weights is the
classifier. The threshold between toxic and clean differs by language, which
is told from a text's own function words; scores are moved so that it lies at 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import WordBlock, word_blocks
from salesmart.session import written

PART_TEXTS = 4000  # labelled texts that one task trains on, about
BROADCAST_LABELS = 5_000_000  # labels that are sent to all tasks at most
SCORE_STEP = 0.01  # to which raw scores are rounded where thresholds are set
THRESHOLD = 0.7

BUCKETS, DIMENSIONS = 1 << 16, 8
PREFIXES = (4, 5, 7)  # bytes of a word's beginnings
WIDTHS, FILTERS = (1, 2, 3), 8
EPOCHS, BATCH, RATE, DECAY = 8, 32, 0.03, 1e-4
FALSE_ALARM = 3.0  # cost of flagging all clean texts, against missing all toxic ones
FOLDS = 4  # of the texts, if there is one part; each is scored by a network trained on the others

# Words end at every ASCII character that is no letter or digit.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
FUNCTION_WORDS = {
    "de": "der die das und ist nicht von mit den auf für ein",
    "en": "the of and to in is that it for was with as",
    "es": "el los las que y en una del por con es para",
    "fr": "le la les et des est une dans que pour qui au",
}


def function_word_hashes() -> list[np.ndarray]:
    return [next(word_blocks(pa.array([words]), PUNCTUATION)).hashes for words in FUNCTION_WORDS.values()]


@dataclass
class Network:
    """Weights of the classifier, and the threshold of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: words, dimensions, filters
    biases: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Response of each filter at each word, width by width; bucket 0 pads the end of every text."""
        embedded = np.zeros((words.shape[1] + max(WIDTHS) - 1, DIMENSIONS))
        for x in with_padding(words):
            embedded += self.embeddings[x]
        for f in self.filters:
            yield sum(embedded[k:k + words.shape[1]] @ f[k] for k in range(len(f)))


    def weights(self) -> np.ndarray:
        """All trained weights in a row."""
        return np.concatenate([self.embeddings.ravel(), *(f.ravel() for f in self.filters), self.biases,
                               self.output, [self.offset]])


def network_of(weights: np.ndarray) -> Network:
    """The network with these weights."""
    shapes = [(BUCKETS, DIMENSIONS), *((w, DIMENSIONS, FILTERS) for w in WIDTHS), *[(len(WIDTHS) * FILTERS,)] * 2]
    parts = np.split(weights, np.cumsum([np.prod(x) for x in shapes]))
    embeddings, *filters, biases, output = (p.reshape(x) for p, x in zip(parts, shapes))
    return Network(embeddings, filters, biases, output, float(parts[-1][0]))


def with_padding(words: np.ndarray) -> np.ndarray:
    return np.pad(words, ((0, 0), (0, max(WIDTHS) - 1)))


def padded(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and their beginnings with padding after each text, and where each text begins."""
    starts, pad = block.starts(), max(WIDTHS) - 1
    words = np.zeros((1 + len(PREFIXES), len(block.hashes) + pad * (len(starts) - 1)), np.int32)
    at = np.arange(len(block.hashes)) + pad * block.text
    for row, hashes in zip(words, (block.hashes, *block.prefixes)):
        row[at] = np.where(hashes > 0, 1 + hashes % np.uint64(BUCKETS - 1), 0)
    return words, starts + pad * np.arange(len(starts))


def languages(block: WordBlock, function_words: list[np.ndarray]) -> np.ndarray:
    """For each text, the language with most function words; the last number if it has none."""
    n_texts = block.last - block.first
    counts = np.stack([np.bincount(block.text[np.isin(block.hashes, known)], minlength=n_texts)
                       for known in function_words])
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(function_words))


def logits(network: Network, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Raw scores; a text always has padding, where filters respond with zero, not with the next text."""
    if len(starts) == 1:
        return np.zeros(0)
    padding, strongest = (starts[1:, None] - np.arange(1, max(WIDTHS))).ravel(), []
    for responses in network.responses(words):
        responses[padding] = 0
        strongest.append(np.maximum.reduceat(responses, starts[:-1]))
    strongest = np.concatenate(strongest, axis=1)
    return np.maximum(strongest + network.biases, 0) @ network.output + network.offset


def train(texts: list[tuple[np.ndarray, int]], seed: int = 5) -> Network:
    """Fit a network to (padded words, label) pairs by stochastic gradient descent.

    Both classes weigh the same. The first dimension of the embeddings starts as how much
    more often a word occurs in toxic texts, so that rare insults count from the start.
    """
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in texts])
    seen = np.ones((2, BUCKETS))
    for words, label in texts:
        seen[label, np.unique(words)] += 1
    n = np.bincount(labels, minlength=2) + 2
    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS))
    embeddings[:, 0] = np.clip(np.log(seen[1] / n[1]) - np.log(seen[0] / n[0]), -3, 3) / 2
    embeddings[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[0, 0] += 0.5
    network = Network(embeddings, filters, np.zeros(len(WIDTHS) * FILTERS),
                      rng.normal(0.1, 0.05, len(WIDTHS) * FILTERS), -1.0)
    weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH)):
            step(network, [texts[i] for i in batch], weight, rate)
    return network


def step(network: Network, batch: list[tuple[np.ndarray, int]], weight: np.ndarray, rate: float) -> None:
    """One gradient step; only the strongest response of each filter passes a gradient on."""
    starts = np.cumsum([0, *(words.shape[1] for words, _ in batch)])
    words = np.concatenate([words for words, _ in batch], axis=1)
    labels = np.array([label for _, label in batch])
    responses = np.concatenate(list(network.responses(words)), axis=1)
    strongest = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:])])
    pooled = np.take_along_axis(responses, strongest, axis=0) + network.biases
    active = np.maximum(pooled, 0)
    error = 1 / (1 + np.exp(-(active @ network.output + network.offset))) - labels
    error *= weight[labels] / len(batch)
    back = error[:, None] * network.output * (pooled > 0)
    network.output -= rate * 10 * (active.T @ error + DECAY * network.output)
    network.offset -= rate * 10 * error.sum()
    network.biases -= rate * back.sum(axis=0)
    words = with_padding(words)
    for i, f in enumerate(network.filters):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        for k in range(len(f)):
            at, gradient = words[:, strongest[:, part] + k], back[:, part]
            embedded = network.embeddings[at].sum(axis=0)
            np.add.at(network.embeddings, at, -10 * rate * gradient[..., None] * f[k].T)
            f[k] -= rate * (np.einsum("bfd,bf->df", embedded, gradient) + DECAY * f[k])
    network.embeddings[0] = 0


def best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray, fallback: float) -> float:
    """The score that parts the classes at the least cost of errors.

    ``toxic`` and ``clean`` count the texts with each score. Lies in the middle of the widest
    gap between neighbouring scores that does so.
    """
    if not toxic.sum() or not clean.sum() or len(scores) < 2:
        return fallback
    order = np.argsort(scores)
    scores, toxic, clean = scores[order], toxic[order], clean[order]
    missed = np.cumsum(toxic) / toxic.sum()
    flagged = 1 - np.cumsum(clean) / clean.sum()
    errors = (missed + FALSE_ALARM * flagged)[:-1]
    gaps = np.diff(scores) * (errors <= errors.min() + 1e-9)
    k = int(gaps.argmax())
    return float(scores[k] + scores[k + 1]) / 2


def language_thresholds(spoken: np.ndarray, scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """The threshold of each language; the one of all texts where a language has few of a class."""
    overall = best_threshold(scores, toxic, clean, 0.0)
    return np.array([
        best_threshold(scores[own], toxic[own], clean[own], overall) if min(toxic[own].sum(), clean[own].sum()) >= 20
        else overall for own in (spoken == k for k in range(len(FUNCTION_WORDS) + 1))])


def labelled_words(texts: pa.Array, labels: list[int]) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """The (padded words, label) pair of each text, and its language."""
    function_words, samples, spoken = function_word_hashes(), [], [np.zeros(0, int)]
    for block in word_blocks(texts, PUNCTUATION, PREFIXES):
        words, starts = padded(block)
        spoken.append(languages(block, function_words))
        samples += [(words[:, a:b], labels[block.first + k]) for k, (a, b) in enumerate(zip(starts[:-1], starts[1:]))]
    return samples, np.concatenate(spoken)


def fit_classifier(texts: list[str], labels: list[int]) -> Network | None:
    """Train on labelled texts and set the thresholds; None without both classes.

    Thresholds come from scores that each text gets from a network which has not seen it.
    """
    if len(set(labels)) < 2:
        return None
    samples, spoken = labelled_words(pa.array(texts, pa.string()), labels)
    truth = np.array(labels)
    fold = np.arange(len(samples)) // 2 % FOLDS
    scores = np.zeros(len(samples))
    for k in range(FOLDS):
        inside = [s for s, f in zip(samples, fold) if f != k]
        if len({label for _, label in inside}) == 2:
            network = train(inside)
            for i in np.flatnonzero(fold == k):
                scores[i] = logits(network, samples[i][0], np.array([0, samples[i][0].shape[1]]))[0]
    network = train(samples)
    network.thresholds = language_thresholds(spoken, scores, truth, 1 - truth)
    return network


def fit_in_parts(rows: DataFrame, parts: int) -> Network:
    """Train on ``rows`` (``order``, ``body``, ``toxic``) in as many tasks as there are parts.

    Texts are dealt by ``order``, a hash, so reruns agree. The means of the even and of the odd parts
    are a network each. Thresholds come from the scores that each of the two gives to the
    other's texts; the classifier is the mean of both.
    """
    part = F.pmod("order", F.lit(parts)).alias("part")

    def train_part(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("body", "ascending")])
        samples, _ = labelled_words(table["body"].combine_chunks(), table["toxic"].to_pylist())
        return pa.table({"half": pa.array([table["part"][0].as_py() % 2], pa.int64()),
                         "weights": pa.array([train(samples).weights()], pa.list_(pa.float64()))})

    trained = rows.select("*", part).groupBy("part").applyInArrow(train_part, "half long, weights array<double>")
    means = trained.groupBy("half").agg(Summarizer.mean(array_to_vector("weights")).alias("weights")).collect()
    halves = {r["half"]: network_of(r["weights"].toArray()) for r in means}
    shared = rows.sparkSession.sparkContext.broadcast(halves)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function_words = function_word_hashes()
        for batch in batches:
            half = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1), PUNCTUATION, PREFIXES):
                words, starts = padded(block)
                raw = np.stack([logits(shared.value[1 - k], words, starts) for k in (0, 1)])
                at = slice(block.first, block.last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages(block, function_words)),
                     pa.array(np.round(raw[half[at], np.arange(raw.shape[1])] / SCORE_STEP).astype(np.int64)),
                     batch.column(2).slice(block.first, block.last - block.first)], names=["spoken", "score", "toxic"])

    counts = rows.select((part % 2).alias("half"), "body", "toxic").mapInArrow(
        score, "spoken long, score long, toxic int").groupBy("spoken", "score").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    network = network_of((halves[0].weights() + halves[1].weights()) / 2)
    network.thresholds = language_thresholds(
        counts["spoken"].to_numpy(), counts["score"].to_numpy() * SCORE_STEP, counts["toxic"].to_numpy(),
        counts["clean"].to_numpy())
    return network


def score_batch(network: Network | None, texts: pa.Array, function_words: list[np.ndarray]) -> np.ndarray:
    """Scores from 0 to 1, with the threshold of each text's language at ``THRESHOLD``."""
    middle, found = np.log(THRESHOLD / (1 - THRESHOLD)), [np.zeros(0)]
    for block in word_blocks(texts, PUNCTUATION, PREFIXES):
        if network is None:
            found.append(np.zeros(block.last - block.first))
            continue
        raw = logits(network, *padded(block)) - network.thresholds[languages(block, function_words)]
        found.append(1 / (1 + np.exp(-np.clip(raw + middle, -30, 30))))
    return np.concatenate(found)


def score_texts(docs: DataFrame, network: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every whole text: the key and ``score`` from 0 to 1.

    Null texts and those without words get the score of a text in which no filter
    responds. Without a network (no labelled texts of both classes) every score is 0.
    Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function_words = function_word_hashes()
        for batch in batches:
            scores = score_batch(shared.value, batch.column(1), function_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function_words = function_word_hashes()
        for batch in batches:
            yield batch.filter(pa.array(score_batch(shared.value, batch.column(at), function_words) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training, to test the scores on it."""
    return F.crc32(key.cast("string")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Network | None:
    """Train on all labelled documents that are not held out.

    ``labels`` has the key and ``toxic`` (0 or 1; null rows are left out). None without
    documents of both classes.
    """
    known = written(labels.where(~held_out(F.col(key))).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic")).where(
        "toxic is not null"), "known-labels")
    found = {r["toxic"]: r["count"] for r in docs.select(key).join(known, key).groupBy("toxic").count().collect()}
    if len(found) < 2:
        return None
    few = sum(found.values()) <= BROADCAST_LABELS  # then only labelled texts are shuffled
    rows = docs.select(key, F.coalesce(text, F.lit("")).alias("body")).join(F.broadcast(known) if few else known, key).select(
        F.xxhash64(key).alias("order"), "body", "toxic")
    parts = sum(found.values()) // PART_TEXTS + 1
    if parts > 1:
        return fit_in_parts(rows, parts)
    rows = rows.orderBy("order", "body").toPandas()
    return fit_classifier(rows["body"].tolist(), rows["toxic"].tolist())


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels of some documents and score them all.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).
    """
    return score_texts(docs, train_on_labels(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"))
