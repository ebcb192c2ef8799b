"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors over a lexicon: the words and word beginnings that
the labelled examples show to be telling.  A text's nearest examples by cosine
come from an inverted index that stores, per term and block of examples, the
largest weight found there.  These maxima bound every cosine in a block, so
blocks are opened from the highest bound down until no other can hold a nearer
example: the result is that of comparing with all of them.  Neighbours vote by
similarity, and a curve fitted on the examples' own neighbours turns votes into
probabilities.  The neighbours stay in the result as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.labelled import examples, fold
from tributary.llm.rows import utf8
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

# Most labelled documents that the lexicon and the index are built from.
MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000
NEIGHBOURS = 15
BLOCK = 64
# Lengths, in bytes, of the word beginnings that count as terms ("lose-").
STEMS = (4, 5, 6)

# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_TERMS = "terms array<int>, counts array<int>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def terms_of(word: bytes) -> list[bytes]:
    """The word and its beginnings, which end in a dash."""
    return [word, *(word[:n] + b"-" for n in STEMS if len(word) > n)]


def telling_terms(sample: DataFrame, max_terms: int, least: int = 3, lift: float = 20.0,
                  deviations: float = 6.0) -> list[bytes]:
    """Terms in at least ``least`` texts of label 1 and ``lift`` times as
    frequent there as in the others, by more than ``deviations`` standard
    errors, so that few are telling by chance; the ``max_terms`` in most
    texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                found[label].update({t for w in set(words(text.as_py())) for t in terms_of(w)})
            for label in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found[label]), pa.binary()), pa.array([label] * len(found[label]), pa.int32()),
                     pa.array(list(found[label].values()), pa.int64())], ["term", "label", "n"])

    sizes = dict(sample.groupBy("label").count().toArrow().to_pandas().itertuples(index=False))
    if not sizes.get(1):
        return []
    counts = sample.mapInArrow(run, "term binary, label int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("ones"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("zeros"),
    )
    ones, zeros = sizes[1], sizes.get(0, 0) + 1
    share = (F.col("ones") + F.col("zeros")) / (ones + zeros)
    error = F.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    chosen = counts.filter(
        (F.col("ones") >= least) & (F.col("ones") >= lift * ones / zeros * (F.col("zeros") + 0.5))
        & (F.col("ones") / ones - F.col("zeros") / zeros > deviations * error)
    )
    return sorted(bytes(r.term) for r in chosen.orderBy(F.desc("ones"), "term").limit(max_terms).collect())


def term_counts(docs: DataFrame, lexicon: list[bytes]) -> DataFrame:
    """``docs`` with the lexicon's terms in its ``text`` instead of it."""
    number = {t: i for i, t in enumerate(lexicon)}
    heads = {t[:4] for t in lexicon}
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                close = [w for w in words(text.as_py()) if w[:4] in heads]
                rows.append(sorted(Counter(number[t] for w in close for t in terms_of(w) if t in number).items()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array([[t for t, _ in r] for r in rows], pa.list_(pa.int32())),
                 pa.array([[n for _, n in r] for r in rows], pa.list_(pa.int32()))],
                [*(f.name for f in others), "terms", "counts"])

    head = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in others)
    return docs.mapInArrow(run, head + _TERMS)


@dataclass
class ExampleIndex:
    """Labelled examples by term, in blocks with their largest weights."""

    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # one row of postings per term, over the examples
    block_max: np.ndarray  # one row per term, over the blocks
    curve: tuple[float, float] = (0.0, 1.0)
    base_rate: float = 0.5

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.idf[terms]
        return w / np.linalg.norm(w)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term;
        ties go to the smaller place."""
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")
        places, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in order:
            # Rounding must not shut out a block that ties with the last neighbour.
            if bounds[block] <= 0 or len(places) == k and bounds[block] < least - 1e-6:
                break
            start = block * BLOCK
            found = weights @ self.weights[terms, start : start + BLOCK]
            hit = np.flatnonzero((found > 0) & (found >= least - 1e-6))
            places, cosines = np.append(places, hit + start), np.append(cosines, found[hit])
            best = np.lexsort((places, -np.round(cosines, 6)))[:k]
            places, cosines = places[best], cosines[best]
            least = cosines[-1] if len(places) == k else 0.0
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of label 1, each neighbour weighed by its squared cosine; two
        imagined neighbours at the base rate temper a few distant ones."""
        w = cosines**2
        return float((w @ self.labels[places] + 0.2 * self.base_rate) / (w.sum() + 0.2))

    def probability(self, vote: float) -> float:
        a, b = self.curve
        odds = np.log((vote + 1e-3) / (1 - vote + 1e-3))
        return float(1 / (1 + np.exp(-(a + b * odds))))


def build_index(table: pa.Table, idf: np.ndarray, neighbours: int) -> ExampleIndex:
    """The index over the examples that hold any term.  Those that hold none
    give the score of texts without evidence."""
    table = table.sort_by("doc_id")
    labels = table.column("label").to_numpy()
    columns = (table.column(n).to_pylist() for n in ("terms", "counts"))
    rows = [(np.array(t, np.int64), np.array(c)) for t, c in zip(*columns, strict=True)]
    some = np.array([len(t) > 0 for t, _ in rows], bool)
    # Examples with the same leading term lie together, which keeps block maxima tight.
    lead = [t[np.argmax(c * idf[t])] if len(t) else -1 for t, c in rows]
    order = [i for i in np.argsort(lead, kind="stable") if some[i]]
    size = -(-len(order) // BLOCK) * BLOCK
    index = ExampleIndex(idf, table.column("doc_id").to_numpy()[order], labels[order],
                         np.zeros((len(idf), size), np.float32), np.zeros((len(idf), size // BLOCK), np.float32))
    index.base_rate = (labels[~some].sum() + 1) / ((~some).sum() + 10)
    for place, i in enumerate(order):
        index.weights[rows[i][0], place] = index.vector(*rows[i])
    index.block_max = index.weights.reshape(len(idf), size // BLOCK, BLOCK).max(axis=2)
    odds = []
    for place, i in enumerate(order):
        places, cosines = index.nearest(rows[i][0], index.vector(*rows[i]), neighbours + 1)
        others = places != place
        vote = index.vote(places[others][:neighbours], cosines[others][:neighbours])
        odds.append(np.log((vote + 1e-3) / (1 - vote + 1e-3)))
    if odds:
        index.curve = fit_curve(np.array(odds), labels[order])
    return index


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` (Platt scaling), by Newton's
    method with a light pull towards the identity."""
    inputs, at, pull = np.column_stack([np.ones(len(x)), x]), np.array([0.0, 1.0]), np.eye(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (p - y) + pull @ (at - [0.0, 1.0])
        at = at - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + pull, slope)
    return float(at[0]), float(max(at[1], 0.0))


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = NEIGHBOURS,
                   max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS) -> DataFrame:
    """``doc_id``, ``score`` (the probability, 0 to 1, that the text has label
    1) and ``evidence`` (the nearest examples with their ``similarity`` and
    ``label``) for every row of ``docs``, learnt from ``labels`` (``doc_id``,
    ``label``).

    At most ``max_examples`` labelled documents and ``max_terms`` terms are
    used; document frequencies come from all texts.  Texts without any telling
    term, empty and null ones among them, have no neighbours and get the rate
    of such examples.  Only texts are used to score; labels other than 0 and 1
    are ignored.
    """
    sample = examples(docs, labels, max_examples).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("int").alias("label"), utf8("text").alias("text")
    )
    sample = staged(sample)
    lexicon = telling_terms(sample, max_terms)
    vectors = staged(
        term_counts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text")), lexicon)
    )
    frequency = np.ones(len(lexicon))
    for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        frequency[term] += n
    idf = np.log((vectors.count() + 1) / frequency) + 1
    index = build_index(term_counts(sample, lexicon).toArrow(), idf, neighbours)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
        for batch in batches:
            scores, evidence = [], []
            for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
                if not len(terms) or not len(index.ids):
                    scores.append(index.base_rate)
                    evidence.append([])
                    continue
                places = np.array(terms.as_py(), np.int64)
                near, cosines = index.nearest(places, index.vector(places, np.array(counts.as_py())), neighbours)
                scores.append(index.probability(index.vote(near, cosines)))
                evidence.append([{"doc_id": int(index.ids[p]), "similarity": float(c), "label": int(index.labels[p])}
                                 for p, c in zip(near, cosines, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, kind)],
                ["doc_id", "score", "evidence"])

    return vectors.mapInArrow(
        run, "doc_id bigint, score double, evidence array<struct<doc_id:bigint,similarity:double,label:int>>"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score with its evidence, learnt from three
    quarters of the labels; ``held_out`` marks the documents whose labels were
    never used."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").withColumnRenamed("toxic", "label")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    scored = score_toxicity(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
