"""Quality classifier: random-indexing word vectors, pooled per document, and
a small neural network with calibrated probabilities.

Random indexing gives every token bucket a sparse random *index vector*.  A
bucket's *word vector* is the sum of the index vectors found next to it
anywhere in the corpus, so it is a count that Spark adds up over all documents.
A document is the mean of its word vectors and the mean step between
neighbouring ones (repeated words take no steps).  A two-layer network maps
that to a logit, and a temperature fitted on examples it did not see makes the
logit a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.labelled import examples, fold
from tributary.llm.rows import utf8
from tributary.sources.tables import read_table

BUCKETS = 1 << 14
DIMENSIONS = 32
# Most labelled documents that the network is fitted on.
MAX_EXAMPLES = 20_000

# Letters (any non-ASCII byte counts as one), digits, or a run of other marks.
_TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


class _Buckets(dict):
    """Token to bucket; forgets its tokens when it has grown large."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = bucket = zlib.crc32(token) % BUCKETS
        return bucket


def token_buckets(text: bytes, known: _Buckets) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, _TOKEN.findall(text)), np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's dimension that counts +1 and the one that counts -1."""
    rng = np.random.default_rng(17)
    plus = rng.integers(0, DIMENSIONS, BUCKETS)
    return plus, (plus + rng.integers(1, DIMENSIONS, BUCKETS)) % DIMENSIONS


def context_sums(texts: list[np.ndarray]) -> np.ndarray:
    """Sum of the index vectors on either side of each bucket's tokens, none
    of them from another text."""
    plus, minus = index_vectors()
    cells = BUCKETS * DIMENSIONS
    total = np.zeros(cells, np.int64)
    tokens, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    inside = np.ones(max(len(tokens) - 1, 0), bool)
    inside[ends[(ends > 0) & (ends < len(tokens))] - 1] = False
    left, right = tokens[:-1][inside], tokens[1:][inside]
    for here, beside in ((left, right), (right, left)):
        total += np.bincount(here * DIMENSIONS + plus[beside], minlength=cells)
        total -= np.bincount(here * DIMENSIONS + minus[beside], minlength=cells)
    return total.reshape(BUCKETS, DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors of all buckets, from every text of ``docs``.  A task
    sends one row per bucket it saw, which Spark sums."""
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(), np.zeros((BUCKETS, DIMENSIONS), np.int64)
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append(token_buckets(text.as_py(), known))
                size += len(waiting[-1])
                if size > 1_000_000:
                    total += context_sums(waiting)
                    waiting, size = [], 0
        if size:
            total += context_sums(waiting)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].T)], ["bucket", *names])

    sums = docs.select(utf8("text").alias("text")).mapInArrow(run, ", ".join(f"{n} bigint" for n in ["bucket", *names]))
    table = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    vectors[table.column("bucket").to_numpy()] = np.column_stack([table.column(n).to_numpy() for n in names])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(text: bytes, vectors: np.ndarray, known: _Buckets) -> np.ndarray:
    """Mean word vector, mean absolute step to the next one, and log length."""
    tokens = token_buckets(text, known)
    if not len(tokens):
        return np.zeros(2 * DIMENSIONS + 1, np.float32)
    words = vectors[tokens]
    steps = np.abs(np.diff(words, axis=0)).mean(axis=0) if len(tokens) > 1 else np.zeros(DIMENSIONS)
    return np.concatenate([words.mean(axis=0), steps, [np.log1p(len(tokens)) / 10]]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer; ``scores`` are calibrated probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def log_loss(p: np.ndarray, y: np.ndarray) -> float:
    return float(-np.mean(np.log(np.where(y == 1, p, 1 - p).clip(1e-9))))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 256) -> Network:
    """Adam on the logistic loss over four fifths of the examples; the rest
    choose the temperature.  Without both labels the scores are the label's
    smoothed frequency."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    x, y = x[order].astype(np.float64), y[order].astype(np.float64)
    cut = len(x) - len(x) // 5
    wide = x.shape[1]
    rate = (y.sum() + 1) / (len(y) + 2)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(wide), x.std(axis=0) + 1e-3 if len(x) else np.ones(wide),
                  rng.normal(0, wide**-0.5, (wide, hidden)), np.zeros(hidden), np.zeros(hidden),
                  np.array(np.log(rate / (1 - rate))))
    if len(set(y.tolist())) < 2:
        return net
    values = [net.w1, net.b1, net.w2, net.b2]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    inputs, step = (x - net.mean) / net.scale, 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(cut), max(1, cut // batch)):
            step += 1
            layer = np.tanh(inputs[rows] @ net.w1 + net.b1)
            error = (1 / (1 + np.exp(-np.clip(layer @ net.w2 + net.b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (1 - layer**2)
            slopes = [inputs[rows].T @ back + 1e-4 * net.w1, back.sum(axis=0), layer.T @ error + 1e-4 * net.w2,
                      error.sum()]
            for v, g, (m, s) in zip(values, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if cut < len(x):
        choices = np.geomspace(0.5, 5, 40)
        logits = net.logits(x[cut:])
        losses = [log_loss(1 / (1 + np.exp(-np.clip(logits / t, -30, 30))), y[cut:]) for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def features(texts: Iterable, vectors: np.ndarray, known: _Buckets) -> np.ndarray:
    rows = [pooled(t.as_py(), vectors, known) for t in texts]
    return np.stack(rows) if rows else np.zeros((0, 2 * DIMENSIONS + 1), np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``: the probability, 0
    to 1, that its text has label 1, learnt from ``labels`` (``doc_id``,
    ``label``).

    Word vectors come from all texts; the network is fitted on at most
    ``max_examples`` labelled ones.  Only texts are used to score, and how
    the table is split into partitions makes no difference.  Null texts count
    as empty, and an empty text gets a score like any other.  Labels other than
    0 and 1 are ignored.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in batches:
            x = features(batch.column("text"), vectors, known)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(x), pa.list_(pa.float32()))],
                                             ["label", "x"])

    sample = examples(docs, labels, max_examples).select(F.col("label").cast("int").alias("label"),
                                                         utf8("text").alias("text"))
    table = sample.mapInArrow(pool, "label int, x array<float>").toArrow()
    x = np.array(table.column("x").to_pylist(), np.float32).reshape(len(table), 2 * DIMENSIONS + 1)
    y = table.column("label").to_numpy()
    order = np.lexsort([y, *x.T])  # rows arrive in any order, and the fit depends on it
    network = fit_network(x[order], y[order])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for batch in batches:
            scores = network.scores(features(batch.column("text"), vectors, known))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        score, "doc_id bigint, score double"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels;
    ``held_out`` marks the documents whose labels were never used."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").withColumnRenamed("quality", "label")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    scored = score_quality(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
