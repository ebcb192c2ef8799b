"""Passages that repeat across documents, found by the MinHash of short
paragraphs and by runs of words.

Texts are cut at line breaks and sentence ends, so a passage is found wherever
it was pasted, also in the middle of a line.  Equal paragraphs become one by
their hash.  The different ones are compared where a band of their MinHash
signatures collides, verified by the exact Jaccard index of their word
shingles, and clustered by connected components.

Short sentences, and those that were cut where a passage was pasted, are found
by anchors: runs of eight words, chosen by their own hashes alone, so that a
passage has the same ones wherever it stands.  A passage is a run of repeated
paragraphs and anchors that is long enough to matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns, utf8
from tributary.operators.components import connected_components
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import short_lived_shuffles, staged

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Shorter paragraphs repeat by chance; only anchors cover them.
MIN_PARAGRAPH_WORDS = 8
MIN_PASSAGE_WORDS = 20

ANCHOR_WORDS = 8
# Of so many neighbouring runs of words, one at least is an anchor.  Not more
# than a run has words, so that neighbouring anchors leave no word out.
ANCHOR_WINDOW = 8

# Hashes in a band.  More of them keep variants of a sentence apart that are not similar enough.
BAND_ROWS = 6
# Words that are hashed in one go.
CHUNK_WORDS = 1 << 17

PASSAGE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64()),
                     ("clusters", pa.list_(pa.int64())), ("kept_in", pa.list_(pa.int64())), ("removed", pa.bool_())])

_PARAGRAPH = re.compile(rb"[^\n.!?]+")
# Lower-cases A-Z and turns what separates words or paragraphs into spaces.
_WORDS = bytes(32 if b in b" \t\n\r\x0b\f.!?" else b for b in range(256)).lower()


def tuned_bands(similarity: float, rows: int = BAND_ROWS, recall: float = 0.95) -> int:
    """Bands of ``rows`` hashes that bring pairs of this similarity together
    with at least this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def shingle_hashes(paragraph: bytes) -> list[int]:
    words = paragraph.lower().split()
    return [xxhash.xxh3_64_intdigest(b" ".join(words[i : i + SHINGLE_WORDS]))
            for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]


def paragraphs_of(text: bytes) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """Start, end, number of the first word and words of the paragraphs that
    are long enough."""
    number = 0
    for found in _PARAGRAPH.finditer(text):
        words = found[0].lower().split()
        if len(words) >= MIN_PARAGRAPH_WORDS:
            yield found.start(), found.end(), number, words
        number += len(words)


def gram_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, given by their hashes."""
    grams = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        grams = (grams ^ h[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(31)
    return grams


def anchors_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, number of the first word and digest of each anchor: the runs
    of words with the smallest hash of a window."""
    plain = text.translate(_WORDS)
    words = plain.split()
    if len(words) < ANCHOR_WORDS:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = gram_hashes(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), ANCHOR_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(ANCHOR_WINDOW, len(grams)))
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2][chosen], edges[1::2][chosen + ANCHOR_WORDS - 1], chosen, grams[chosen].view(np.int64)


def band_keys(paragraphs: list[list[bytes]], factors: np.ndarray, bands: int) -> np.ndarray:
    """A row of MinHash band keys for each paragraph, given by its words."""
    sizes = np.array([len(words) for words in paragraphs])
    ends = np.cumsum(sizes)
    # Padded, so that the last paragraph ends inside the array like the others.
    h = np.zeros(ends[-1] + SHINGLE_WORDS, np.uint64)
    h[: ends[-1]] = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in paragraphs for w in words), np.uint64, ends[-1])
    grams = gram_hashes(h, SHINGLE_WORDS)
    # Shingles that cross a paragraph's end fall between the cuts.
    cuts = np.column_stack([ends - sizes, ends - SHINGLE_WORDS + 1]).ravel()
    keys = np.zeros((bands, len(paragraphs)), np.uint64)
    for i, factor in enumerate(factors):
        key = (keys[i % bands] ^ np.minimum.reduceat(grams * factor, cuts)[::2]) * np.uint64(0xBF58476D1CE4E5B9)
        keys[i % bands] = key ^ (key >> np.uint64(29))
    return keys.T


def signed_paragraphs(docs: DataFrame, bands: int, rows: int = BAND_ROWS) -> DataFrame:
    """Every paragraph of ``docs``: :data:`KEY`, ``place`` (its number in the
    text), byte ``start`` and ``end``, ``word`` (the number of its first one),
    ``words``, ``digest`` of its words and ``bands`` of its MinHash signature."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    names = [*KEY, "place", "start", "end", "word", "words", "digest"]
    schema = pa.schema([*((n, pa.int64()) for n in names), ("bands", pa.list_(pa.int64()))])

    def signed(places: list[tuple], paragraphs: list[list[bytes]]) -> pa.RecordBatch:
        digests = np.array([xxhash.xxh3_64_intdigest(b" ".join(words)) for words in paragraphs], np.uint64)
        keys = np.ascontiguousarray(band_keys(paragraphs, factors, bands)).view(np.int64)
        ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in zip(*places, strict=True)), pa.array(digests.view(np.int64)),
             pa.ListArray.from_arrays(ends, keys.ravel())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, paragraphs, size = [], [], 0
        for batch in batches:
            ids, hashes = (batch.column(k).to_pylist() for k in KEY)
            for i, text in enumerate(batch.column("text")):
                for place, (start, end, number, words) in enumerate(paragraphs_of(text.as_py())):
                    places.append((ids[i], hashes[i], place, start, end, number, len(words)))
                    paragraphs.append(words)
                    size += len(words)
                    if size >= CHUNK_WORDS:
                        yield signed(places, paragraphs)
                        places, paragraphs, size = [], [], 0
        if paragraphs:
            yield signed(places, paragraphs)

    ddl = ", ".join(f"{n} bigint" for n in names)
    return docs.select(*KEY, utf8("text").alias("text")).mapInArrow(run, f"{ddl}, bands array<bigint>")


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """The anchors that occur in several rows of ``docs``: :data:`KEY`, byte
    ``start`` and ``end``, ``word``, and ``keeper``, the first row's key."""
    names = [*KEY, "start", "end", "word", "digest", "fresh"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors_of(text.as_py()) for text in batch.column("text")]
            if not found:
                continue
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            fresh = [np.zeros(len(f[0]), np.int64) for f in found]
            for new, (*_, digests) in zip(fresh, found, strict=True):
                new[np.unique(digests, return_index=True)[1]] = 1
            columns = [pa.array(np.concatenate(c)) for c in [*zip(*found, strict=True), fresh]]
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(rows) for k in KEY), *columns], names)

    # An anchor is fresh once in each row, so that repeats inside a text don't count.
    same = Window.partitionBy("digest")
    return (
        docs.select(*KEY, utf8("text").alias("text")).mapInArrow(places, ", ".join(f"{n} bigint" for n in names))
        .withColumns({"rows": F.sum("fresh").over(same), "keeper": F.min(F.struct(*KEY)).over(same)})
        .filter("rows > 1").drop("rows", "fresh").distinct().drop("digest")
    )


def shingle_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``digest`` and ``shingles`` (distinct hashes) of the ``chosen``
    paragraphs, read from the text where each is ``first`` found."""
    wanted = chosen.select("first.*", "digest").groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "end", "digest")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, shingles = [], []
            for text, places in zip(batch.column("text"), batch.column("wanted"), strict=True):
                data = text.as_py()
                for p in places.as_py():
                    digests.append(p["digest"])
                    shingles.append(np.unique(np.array(shingle_hashes(data[p["start"] : p["end"]]), np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(shingles, pa.list_(pa.int64()))],
                                             ["digest", "shingles"])

    texts = docs.select(*KEY, utf8("text").alias("text")).dropDuplicates(list(KEY)).join(wanted, list(KEY))
    return texts.select("text", "wanted").mapInArrow(run, "digest bigint, shingles array<bigint>")


def similar(min_similarity: float) -> Column:
    """Whether the sets ``a_shingles`` and ``b_shingles`` have this Jaccard index."""
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return shared >= min_similarity * (F.size("a_shingles") + F.size("b_shingles") - shared)


def shared_buckets(units: DataFrame) -> DataFrame:
    """``digest`` and ``bucket`` (a band key) of the paragraphs that share a
    bucket with a different one, and ``a``, the bucket's smallest digest."""
    # Each band has its own hash functions, so its keys need no number to tell them apart.
    banded = units.select("digest", F.explode("bands").alias("bucket"))
    same = Window.partitionBy("bucket")
    ends = banded.withColumns({"a": F.min("digest").over(same), "b": F.max("digest").over(same)})
    return ends.filter("a < b").drop("b").distinct()


def similar_paragraphs(docs: DataFrame, units: DataFrame, distinct: DataFrame, min_similarity: float) -> DataFrame:
    """``node`` and ``component`` of the digests that similar paragraphs link.
    ``units`` has the ``digest`` and ``bands`` of every paragraph, ``distinct``
    one row per ``digest`` and where it is ``first`` found.

    All paragraphs of a bucket are compared with its first one, which joins
    large groups of variants at the cost of one pair each.  Then members that
    are still in different clusters are compared inside the join, which only
    similar pairs leave.  So every similar pair that shares a bucket ends in
    one cluster, and neither a cluster's inner pairs nor mere candidates are
    ever listed.
    """
    banded = staged(shared_buckets(units))
    sets = staged(shingle_sets(docs, distinct.join(banded.select("digest").distinct(), "digest")))
    first = banded.filter("a < digest").select("a", F.col("digest").alias("b")).distinct()
    side = lambda name: sets.select(F.col("digest").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    near = staged(first.join(side("a"), "a").join(side("b"), "b").filter(similar(min_similarity)).select("a", "b"))
    placed = staged(
        banded.drop("a").join(connected_components(near).withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("cluster", F.coalesce("component", "digest")).drop("component")
    )
    largest = (
        placed.groupBy("bucket", "cluster").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.count("*").alias("clusters"), F.max(F.struct("n", "cluster"))["cluster"].alias("main"))
        .filter("clusters > 1").drop("clusters")
    )
    apart = staged(placed.join(largest, "bucket").join(sets, "digest"))
    other = apart.select("bucket", F.col("digest").alias("b"), F.col("cluster").alias("other"), F.col("shingles").alias("b_shingles"))
    rest = (
        apart.filter("cluster != main").withColumnsRenamed({"digest": "a", "shingles": "a_shingles"}).join(other, "bucket")
        .filter("cluster != other and (other = main or a < b)").filter(similar(min_similarity)).select("a", "b")
    )
    return connected_components(near.unionByName(rest))


def joined_units(doc_ids: pa.Array, found: pa.ListArray, min_words: int) -> pa.RecordBatch:
    """The passages that the repeated paragraphs and anchors of some texts
    make up, given in order for each text.  A passage goes on while the next one
    overlaps it, follows its last word, or is the paragraph after its last one."""
    units = found.flatten()
    counts = found.value_lengths().to_numpy(zero_copy_only=False)
    if not len(units):
        return pa.RecordBatch.from_pylist([], schema=PASSAGE)
    text = np.repeat(np.arange(len(counts)), counts)
    start, end, word, words, kept_in = (
        units.field(k).to_numpy(zero_copy_only=False) for k in ("start", "end", "word", "words", "kept_in"))
    is_paragraph = units.field("place").is_valid().to_numpy(zero_copy_only=False)
    place = units.field("place").fill_null(-1).to_numpy(zero_copy_only=False)

    # Texts are laid end to end, so that one running maximum serves them all.
    word = word + (text << 32)
    last = word + words
    reach = np.concatenate([[-1], np.maximum.accumulate(last)[:-1]])  # first word behind all units before
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    gap = new_text | (word > reach)
    # A gap before the next paragraph is only white space or short sentences,
    # unless an anchor between the two already began another passage.
    broken = np.cumsum(gap & ~is_paragraph)
    at = np.flatnonzero(is_paragraph)
    follows = np.zeros(len(gap), bool)
    follows[at[1:]] = (place[at[1:]] == place[at[:-1]] + 1) & (broken[at[1:]] == broken[at[:-1]]) & (text[at[1:]] == text[at[:-1]])
    heads = np.flatnonzero(gap & ~follows)

    total = np.add.reduceat(np.maximum(0, last - np.maximum(word, reach)), heads)
    long = total >= min_words
    passage = np.repeat(np.arange(len(heads)), np.diff([*heads, len(gap)]))
    order = np.lexsort((kept_in, passage))
    kept_in = kept_in[order]
    other = np.concatenate([[True], (kept_in[1:] != kept_in[:-1]) | (passage[1:] != passage[:-1])])
    lists = []
    for owner, values in (
        (passage[is_paragraph], units.field("cluster").drop_null().to_numpy(zero_copy_only=False)),
        (passage[other], kept_in[other]),
    ):
        inside = long[owner]
        sizes = np.bincount(owner[inside], minlength=len(heads))[long]
        lists.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values[inside])))
    removed = np.logical_or.reduceat(units.field("removed").to_numpy(zero_copy_only=False), heads)
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(text[heads][long])), pa.array(start[heads][long]), pa.array(np.maximum.reduceat(end, heads)[long]),
         pa.array(total[long]), *lists, pa.array(removed[long])], schema=PASSAGE)


@short_lived_shuffles
def repeated_passages(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                      min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """One row per passage with at least ``min_words`` words in paragraphs that
    occur again, or nearly, and in repeated anchors: ``doc_id``, its byte
    ``start`` and ``end`` in the UTF-8 text, the number of these ``words``, the
    ``clusters`` of its paragraphs (none if only anchors cover it), the
    documents that keep them (``kept_in``, the first of each cluster or
    anchor), and ``removed``: false where this document is the only one of them.

    Anchors can miss up to seven words at either end of a passage, so a verbatim
    one is always found from 14 words above ``min_words``.

    Null and empty texts have no passages.  Rows that repeat another are
    copies of it, and each is reported.  Other columns are ignored.
    """
    bands = tuned_bands(min_similarity)
    texts = docs.select("text", *key_columns())
    # First, while no other table takes up disk beside the shuffled anchors.
    anchors = staged(repeated_anchors(texts))
    units = staged(signed_paragraphs(texts, bands))
    distinct = staged(units.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "end")).alias("first")))
    linked = similar_paragraphs(texts, units, distinct, min_similarity)
    classes = distinct.join(linked.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "n", "first", F.coalesce("component", "digest").alias("cluster"))
    groups = classes.groupBy("cluster").agg(F.sum("n").alias("n"), F.min("first").alias("keeper")).filter("n > 1")
    repeated = staged(classes.select("digest", "cluster").join(groups, "cluster").select("digest", "cluster", "keeper"))
    found = units.drop("bands").distinct().join(repeated, "digest")
    kept_in = F.col(f"keeper.{KEY[0]}").alias("kept_in")
    found = found.select(*KEY, F.struct(
        "word", "place", "start", "end", "words", "cluster", kept_in,
        (~F.struct(*KEY, "start", "end").eqNullSafe(F.col("keeper"))).alias("removed")).alias("unit"))
    anchors = anchors.select(*KEY, F.struct(
        "word", F.lit(None).cast("bigint").alias("place"), "start", "end", F.lit(ANCHOR_WORDS).cast("bigint").alias("words"),
        F.lit(None).cast("bigint").alias("cluster"), kept_in,
        (~F.struct(*KEY).eqNullSafe(F.col("keeper"))).alias("removed")).alias("unit"))
    by_text = found.unionByName(anchors).groupBy(*KEY).agg(F.sort_array(F.collect_list("unit")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield joined_units(batch.column("doc_id"), batch.column("found"), min_words)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *key_columns()).join(by_text, list(KEY))
    return rows.select("doc_id", "found").mapInArrow(
        run, "doc_id bigint, start bigint, end bigint, words bigint, clusters array<bigint>, kept_in array<bigint>, removed boolean")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated passages of all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"))
