"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints are compared through an inverted index over their byte
positions.  A pair that differs in ``r`` bits shares at least ``8 - r``
positional bytes, so the postings are keyed by every set of ``8 - r``
positions together with the bytes found there: a posting list then holds
exactly those fingerprints that reach the guaranteed number of shared bytes,
and never the documents that merely have one byte in common.  Each pair is
verified by its differing bits.  Equal fingerprints enter the index once, so a
group of copies costs no pairs, however large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import utf8
from tributary.operators.components import connected_components
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text.  Words are runs of anything but ASCII
    white space, lower-cased in A-Z only; a bit is set if it is set in over
    half of the shingles' XXH64 hashes.  No words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(words) - shingle_words + 1].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_of(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)], "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints within ``max_bits``, each
    once.  ``distinct`` has one row per ``fingerprint``.

    The postings are many times larger than ``distinct``, by whose size Spark
    would judge them, so they are merged and never broadcast."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    shared = 8 - max_bits
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    postings = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias(
            "positions", "found"
        ),
    )
    other = postings.select("positions", "found", F.col("fingerprint").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        postings.withColumnRenamed("fingerprint", "a")
        .join(other.hint("merge"), ["positions", "found"])
        .filter((F.col("a") < F.col("b")) & (differing <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of
    ``docs``: the smallest doc_id that links of at most ``max_bits`` differing
    bits reach, itself included.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they come in; rows without a doc_id
    get the component of their fingerprint, null if nothing in it has an id.
    Other columns of ``docs`` are ignored.

    Tables with a row per fingerprint are merged, as a broadcast of them would
    grow with the corpus in the driver's memory.
    """
    prints = staged(fingerprints(docs, shingle_words))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = staged(joined.join(smallest.hint("merge"), "component").select("fingerprint", "component_id"))
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest
    doc_id of its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
