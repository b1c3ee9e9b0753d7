"""A quality classifier on random-indexing word vectors.

Every word form has a fixed random vector, and a word's vector is the sum of
those of its neighbours in all texts, so words used alike lie close together.  Words are also seen by the shape of their ending (letters, capitals,
digits, marks), which speaks for words that training has not met.  A document is
the mean of its words' vectors; a small network turns it into a probability,
whose temperature is set on documents left out of the network's training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.llm.documents import keep_rows, table, texts_as_bytes
from gtmforge.session import cut_lineage

# Rows of the word-vector table; words share them by their hash.
WORD_ROWS, SHAPE_ROWS, DIMENSIONS = 2**14, 2**10, 64
# The network is trained on at most so many labelled documents, chosen by a hash of their ids.
MAX_LABELLED = 8_000
TRAINING_PARTS = 16
KEEP_FROM = 0.3

_SHAPES = bytes.maketrans(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1)) + b"0123456789"
                          + bytes(range(128, 256)), b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128)


def random_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each row, the same in every process."""
    return np.random.default_rng(1).choice(
        [-1, 0, 1], (WORD_ROWS + SHAPE_ROWS, DIMENSIONS), p=[0.05, 0.9, 0.05]).astype(np.float32)


def word_rows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a text, its table row and that of its ending's shape.

    The ending of a word that repeats the one before it counts as a shape of its own.
    """
    words = text.split()
    rows = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_ROWS
    ends = np.fromiter((crc32(s[-3:]) for s in text.translate(_SHAPES).split()), np.int64, len(words)) % (SHAPE_ROWS - 1)
    ends[1:][rows[1:] == rows[:-1]] = SHAPE_ROWS - 1
    return rows, ends + WORD_ROWS


def context_sums(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """For each row, the sum of its neighbours' random vectors, one word to each side."""
    sums = np.zeros_like(vectors)
    for text in texts:
        rows, ends = word_rows(text)
        own = vectors[rows] + vectors[ends]
        around = np.zeros_like(own)
        around[1:] += own[:-1]
        around[:-1] += own[1:]
        np.add.at(sums, rows, around)
        np.add.at(sums, ends, around)
    return sums


def word_vectors(docs: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The context sums over the texts of all ``docs``, each scaled to length one.

    Every task adds up its own texts; these sums are dealt out by table row and
    added up on the executors, so the driver gets each row once.
    """
    def as_rows(sums: np.ndarray) -> pa.RecordBatch:
        met = np.flatnonzero(sums.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array([sums[i].tobytes() for i in met], pa.binary())],
                                          ["row", "sums"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vectors.shape, np.int64)
        for batch in batches:
            sums += context_sums(texts_as_bytes(batch), vectors).astype(np.int64)
        yield as_rows(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vectors.shape, np.int64)
        for batch in batches:
            parts = np.frombuffer(b"".join(batch.column("sums").to_pylist()), np.int64)
            np.add.at(sums, batch.column("row").to_numpy(), parts.reshape(-1, DIMENSIONS))
        yield as_rows(sums)

    found = np.zeros(vectors.shape, np.float32)
    for r in (docs.select("text").mapInArrow(count, "row long, sums binary").repartition(TRAINING_PARTS, "row")
              .mapInArrow(add, "row long, sums binary").collect()):
        found[r.row] = np.frombuffer(r.sums, np.int64)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """The mean vectors of a text's words and of their endings, then the number of words."""
    rows, ends = word_rows(text)
    n = max(len(rows), 1)
    return np.concatenate([vectors[rows].sum(axis=0) / n, vectors[ends].sum(axis=0) / n, [len(rows)]]).astype(np.float32)


@dataclass
class Network:
    """Two layers; ``centre`` and ``spread`` scale the input, ``temperature`` the output.

    The fewer words a text has, the closer its input is moved to the average text.
    """

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def scaled(self, inputs: np.ndarray) -> np.ndarray:
        words = inputs[:, -1:]
        return (inputs[:, :-1] - self.centre) / self.spread * (words / (words + 5))

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(self.scaled(inputs) @ self.layers[0] + self.layers[1])

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.layers[2] + self.layers[3]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def train(inputs: np.ndarray, labels: np.ndarray, width: int = 32, rounds: int = 200, seed: int = 0) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    last = rng.permutation(len(inputs))[:len(inputs) // 5]
    kept = np.ones(len(inputs), bool)
    kept[last] = False
    x, y = inputs[kept].astype(np.float64), labels[kept].astype(np.float64)
    size = x.shape[1] - 1
    layers = [rng.normal(0, size ** -0.5, (size, width)), np.zeros(width), rng.normal(0, width ** -0.5, width), np.zeros(1)]
    net = Network(x[:, :-1].mean(axis=0), x[:, :-1].std(axis=0) + 1e-6, tuple(layers))
    scaled = net.scaled(x)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, rounds + 1):
        hidden = np.tanh(scaled @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        for w, g, a, b in zip(layers, (scaled.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)),
                              first, second, strict=True):
            g = g + 1e-4 * w
            a += 0.1 * (g - a)
            b += 0.001 * (g**2 - b)
            w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    if len(last):
        def loss(temperature: float) -> float:
            z, t = net.logits(inputs[last]) / temperature, labels[last]
            return float(np.logaddexp(0, np.where(t > 0, -z, z)).mean())
        net.temperature = min(np.geomspace(0.5, 8, 40), key=loss)
    return net


@dataclass
class QualityModel:
    """Word vectors and network; ``score`` gives the probability of good quality."""

    vectors: np.ndarray
    network: Network

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return self.network.scores(np.stack([pooled(t, self.vectors) for t in texts]))


def held_out() -> Column:
    """True for the fifth of documents that never takes part in training; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs``, and the network from labelled ones outside the held-out fifth.

    At most ``max_labelled`` documents train the network.
    The chosen labels are few enough to broadcast, so the texts are not shuffled.
    Labels without an id or quality are left out.  Without any labels, every
    text gets a score of one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").where(~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
                        .repartition(TRAINING_PARTS))
    found = word_vectors(docs, random_vectors())

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [pooled(t, found).tobytes() for t in texts_as_bytes(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(means, pa.binary()), batch.column("quality")], ["mean", "quality"])

    rows = sorted((bytes(r.mean), r.quality) for r in texts.mapInArrow(pool, "mean binary, quality int").collect())
    if not rows:
        size = 2 * DIMENSIONS
        return QualityModel(found, Network(np.zeros(size), np.ones(size), (np.zeros((size, 1)), np.zeros(1), np.zeros(1),
                                                                          np.zeros(1))))
    inputs = np.stack([np.frombuffer(mean, np.float32) for mean, _ in rows])
    return QualityModel(found, train(inputs, np.array([quality for _, quality in rows])))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``doc_id, text``.

    A null text counts as empty.  Rows repeat as given; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(texts_as_bytes(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())],
                                             ["doc_id", "held_out", "score"])
    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
            .mapInArrow(read, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` predicts to be good, unchanged."""
    model = fit_quality_model(docs, labels)
    return keep_rows(docs, lambda batch: (model.score(texts_as_bytes(batch)) >= KEEP_FROM).tolist())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of ``documents``."""
    docs = table(spark, folder, "documents")
    return score_documents(docs, fit_quality_model(docs, table(spark, folder, "labels")))
