"""Exact removal of byte strings that occur more than once in a corpus.

The suffixes of all texts are ordered by their first ``threshold`` bytes only,
most significant digit first, and a suffix leaves as soon as no other shares
its digits.  The groups that are equal after the last pass are the repeated
windows.  Three things keep the passes small:

* Suffixes travel in runs.  A run is a range of neighbouring window starts
  that share an *anchor*, the gram with the smallest hash inside the window.
  Equal windows have equal anchors at equal places, so the anchor's gram is
  the first digit, and about one suffix in 70 is shuffled for it.
* A run whose whole stretch of text occurs elsewhere is settled at once; only
  the runs at the rims of repeated passages are cut into smaller ones, whose
  common bytes are the next digit, down to single windows.
* Runs with equal stretches go on as one.

Digits are counted with partial aggregation and counts are joined back, so no
task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, keyed, utf8
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

THRESHOLD = 200
# Window starts in a run of the second pass.
BLOCK = 16
# Texts are hashed in slices of about this many bytes, which fit a core's cache.
SLICE_BYTES = 1 << 18

RUN_COLUMNS = (*KEY, "start", "stop", "anchor", "digit", "whole")
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each ``size``-byte gram; ``size`` is a power of two."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_MIX[0])
    h ^= h >> np.uint64(29)
    width, factor = 1, _MIX[1]
    while width < size:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    h ^= h >> np.uint64(32)
    return h * np.uint64(_MIX[0])


def anchored_runs(data: np.ndarray, threshold: int, gram: int) -> tuple[np.ndarray, ...]:
    """The window starts of one text in runs of equal anchor: first start,
    last start, anchor and the hash of the anchor's gram."""
    h = gram_hashes(data, gram)
    span = threshold - gram + 1
    place = np.arange(len(h), dtype=np.uint64)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | place
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: width - span], low[span - width :])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return first, last, anchor[first], h[anchor[first]]


_RUN_SCHEMA = pa.schema([(name, pa.int64()) for name in RUN_COLUMNS])
_RUN_DDL = ", ".join(f"{name} bigint" for name in RUN_COLUMNS)


def _runs(*columns: np.ndarray | list | tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_RUN_SCHEMA)


def _signed(hashes: list[int] | tuple[int, ...]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)


def _whole(data: bytes, start: int, end: int, shift: int) -> int:
    """Digest of a stretch and of the place of its anchor in it."""
    return xxhash.xxh3_64_intdigest(data[start:end], shift)


def first_runs(docs: DataFrame, threshold: int) -> DataFrame:
    """One row per run: its windows start at ``start`` to ``stop``, ``digit``
    hashes the bytes that all of them share at the same place, and ``whole``
    the stretch that they cover together."""
    gram = 1 << max(0, int(np.log2(threshold / 3)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(k).to_numpy() for k in KEY)
            for i, text in enumerate(batch.column("text")):
                data = text.as_py()
                if len(data) < threshold:
                    continue
                array = np.frombuffer(data, np.uint8)
                # Slices overlap by a window less one byte: each start is in exactly one.
                for at in range(0, len(data) - threshold + 1, SLICE_BYTES):
                    first, last, anchor, digit = anchored_runs(array[at : at + SLICE_BYTES + threshold - 1],
                                                               threshold, gram)
                    wholes = [
                        _whole(data, a + at, b + at + threshold, c - a)
                        for a, b, c in zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True)
                    ]
                    n = len(first)
                    yield _runs(np.full(n, ids[i]), np.full(n, hashes[i]), first + at, last + at, anchor + at,
                                digit.view(np.int64), _signed(wholes))

    return docs.select(*KEY, utf8("text").alias("text")).mapInArrow(run, _RUN_DDL)


def smaller_runs(docs: DataFrame, runs: DataFrame, threshold: int, block: int) -> DataFrame:
    """``runs`` cut at every ``block``-th distance from their anchors, with new
    digits and the ``open`` mark of the run they come from.  Where the text
    allows it a run is widened to whole blocks, so that equal windows meet
    whatever surrounds them."""
    wanted = runs.groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop", "anchor", "open")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(k).to_pylist() for k in KEY)
            out: dict[tuple, bool] = {}
            for i, text in enumerate(batch.column("text")):
                data = text.as_py()
                for r in batch.column("runs")[i].as_py():
                    anchor = r["anchor"]
                    for level in range((anchor - r["stop"]) // block, (anchor - r["start"]) // block + 1):
                        b = anchor - level * block
                        a = b - block + 1
                        place = (i, a, b, anchor)
                        if place in out:
                            out[place] |= r["open"]
                        else:
                            out[place] = r["open"]
                if not out:
                    continue
                rows = []
                for (_, a, b, anchor), is_open in out.items():
                    start, stop = max(a, 0), min(b, len(data) - threshold)
                    rows.append((ids[i], hashes[i], start, stop, anchor, _whole(data, b, a + threshold, anchor - b),
                                 _whole(data, start, stop + threshold, anchor - start), is_open))
                out.clear()
                *columns, digit, whole, opened = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*_runs(*columns, _signed(digit), _signed(whole)).columns, pa.array(opened)],
                    [*RUN_COLUMNS, "open"])

    texts = docs.select(*KEY, utf8("text").alias("text")).join(wanted, list(KEY))
    return texts.mapInArrow(run, _RUN_DDL + ", open boolean")


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass.  Returns the open runs whose whole stretch occurs again, and
    the runs to cut smaller: those that share their digit with a different
    stretch, one for each distinct stretch, ``open`` if it is still unsettled.
    """
    again = staged(runs.groupBy("digit").count().filter("count > 1").select("digit"))
    alive = staged(runs.join(again, "digit", "left_semi"))
    stretches = staged(
        alive.groupBy("digit", "whole").agg(
            F.count("*").alias("n"),
            F.min(F.struct(*KEY, "start", "stop", "anchor")).alias("run"),
            F.max("open").alias("open"),
        )
    )
    repeated = alive.filter("open").join(stretches.filter("n > 1").select("digit", "whole"), ["digit", "whole"])
    single = F.col("open") & (F.col("n") == 1)
    mixed = stretches.groupBy("digit").agg(F.count("*").alias("k"), F.max(single).alias("any")).filter("k > 1 and any")
    return (
        repeated.select(*KEY, "start", "stop"),
        stretches.join(mixed.select("digit"), "digit").select("run.*", single.alias("open")),
    )


def repeated_runs(docs: DataFrame, threshold: int) -> DataFrame:
    """``start`` and ``stop`` of ranges of window starts, per :data:`KEY`, that
    hold every window that also starts somewhere else, and no other."""
    found, rest = settle(first_runs(docs, threshold).withColumn("open", F.lit(True)))
    for block in (BLOCK, 1):
        more, rest = settle(smaller_runs(docs, staged(rest), threshold, block))
        found = found.unionByName(more)
    return found


def without_repeats(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every row's ``doc_id`` and ``kept``: the UTF-8 bytes of its text without
    any byte covered by a ``threshold``-byte string that also starts anywhere
    else in ``docs``, the same text included; with ``n_bytes``, ``n_removed``
    and ``spans``, the maximal removed byte ranges.

    Strings are judged on the input.  Null texts count as empty, and texts
    shorter than the threshold are kept whole.  Repeated rows repeat each other.
    Other columns of ``docs`` are ignored.
    """
    if threshold < 3:
        raise ValueError("threshold must be at least 3 bytes")
    docs = keyed(docs)
    ranges = repeated_runs(docs, threshold).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data, merged = text.as_py(), []
                for r in sorted(found.as_py() or (), key=lambda r: r["start"]):
                    if merged and r["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], r["stop"] + threshold)
                    else:
                        merged.append({"start": r["start"], "end": r["stop"] + threshold})
                edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                spans.append(merged)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            removed = [n - len(k) for n, k in zip(sizes, kept, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *KEY, utf8("text").alias("text"))
    return texts.join(ranges, list(KEY), "left").select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document, and
    the SHA-256 of what it leaves."""
    found = without_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
