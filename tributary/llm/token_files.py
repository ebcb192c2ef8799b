"""Tokenised documents in Arrow files of equal-length sequences.

Every file is a complete Arrow IPC file.  A row is one sequence: ``ids``, a
fixed-size list of token ids, and ``mask``, a fixed-size list that is false
where the last sequence of a file is padded.  So sequence ``k`` lies at a known
offset, and a memory-mapped file hands it out without copying
(:func:`sequences`).  ``doc_ids`` and ``doc_ends`` say which documents end in a
sequence, and behind which position; an end id alone can't, as texts may
contain its token.

Files are written with Spark's text writer, one row each: the six bytes that
end an Arrow file serve as the line separator.  They can go to any storage
Spark knows, and a task that fails leaves no half file.
"""

from __future__ import annotations

import json
import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.rows import KEY, key_columns, utf8
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import checkpoint_dir, staged

MAGIC = b"ARROW1"
END_ID = 2
SEQUENCE_IDS = 1024
# Sequences in a record batch, and token ids after which a file ends with its document.
BATCH_SEQUENCES = 1024
FILE_IDS = 8 << 20
# Words whose ids are remembered before they count as old, and those that are old already go.
CACHED_WORDS = 500_000
# Words of a text that are looked up in one go.
TEXT_WORDS = 10_000
# A word that seldom occurs.
BORDER = b"~"


class WordIds:
    """The ids of words, as the bytes of an array.  New words are encoded
    together; of the others at least the latest are remembered."""

    def __init__(self, tokenizer: Tokenizer, dtype: type, apart: bytes):
        self.tokenizer, self.dtype, self.apart = tokenizer, dtype, apart
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.border = self.encode(BORDER.decode())

    def of(self, words: list[bytes]) -> bytes:
        """The ids of all ``words``, one after the other."""
        if len(self.recent) >= CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        if gaps:
            self.learn({words[i] for i in gaps})
            for i in gaps:
                found[i] = self.recent[words[i]]
        return b"".join(found)

    def learn(self, new: set[bytes]) -> None:
        """Remembers the ids of ``new`` words."""
        split, missing = [], set()
        for word in new:
            if word in self.older:
                self.recent[word] = self.older[word]
                continue
            stem = word.rstrip(self.apart)
            if len(stem) < len(word) and stem[-1:].isalnum():
                split.append((word, stem, word[len(stem) :]))
                missing.update(split[-1][1:])
            else:
                missing.add(word)
        unknown = []
        for word in missing.difference(self.recent):
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                unknown.append(word)
        self.recent.update(zip(unknown, self.encode_each(unknown), strict=True))
        for word, stem, end in split:
            self.recent[word] = self.recent[stem] + self.recent[end]

    def encode_each(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, found by encoding them as one text with a
        border between them.  A word with the border's own id would add a
        border; then they are encoded one by one."""
        size = np.dtype(self.dtype).itemsize
        if len(words) > 1 and len(self.border) == size:
            ids = self.encode((b" " + BORDER + b" ").join(words).decode())
            borders = np.flatnonzero(np.frombuffer(ids, self.dtype) == np.frombuffer(self.border, self.dtype)) * size
            if len(borders) == len(words) - 1:
                return [ids[a:b] for a, b in zip([0, *(borders + size).tolist()], [*borders.tolist(), len(ids)], strict=True)]
        return [self.encode(word.decode()) for word in words]

    def encode(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, self.dtype).tobytes()


class TextEncoder:
    """Encodes texts word by word, as most words come again, where the
    tokenizer allows it: it must drop white space, which no special token may
    contain.  If it also keeps closing punctuation apart, or ignores the case of
    letters, fewer words are different.  Probes tell what holds."""

    def __init__(self, tokenizer: Tokenizer):
        self.dtype = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

        def same(whole: str, *parts: str) -> bool:
            coded = [tokenizer.encode(text, add_special_tokens=False).ids for text in (whole, *parts)]
            return coded[0] == [i for ids in coded[1:] for i in ids]

        self.by_word = same("a b\n\nc\t d\r", *"abcd") and all(len(s.split()) == 1 for s in self.special)
        free = (c for c in string.punctuation if not any(c.encode() in s for s in self.special))
        apart = "".join(c for c in free if all(same(x + c * n, x, c * n) for x in "x7" for n in (1, 2, 3)))
        self.ignores_case = all(same(c, c.lower()) for c in string.ascii_uppercase)
        self.words = WordIds(tokenizer, self.dtype, apart.encode())

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, as the bytes of an array."""
        if not self.by_word:
            return self.words.encode(text.decode())
        lowered = text.lower() if self.ignores_case else text
        if any(s in lowered for s in self.special):  # their own case matters
            lowered = text
        words = lowered.split()
        return b"".join(self.words.of(words[i : i + TEXT_WORDS]) for i in range(0, len(words), TEXT_WORDS))


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> TextEncoder:
    """The encoder for a tokenizer's JSON.  Tasks that a Python worker runs one
    after the other share it, with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TextEncoder(Tokenizer.from_str(tokenizer))


def arrow_file(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray, place: dict, length: int = SEQUENCE_IDS) -> bytes:
    """An Arrow file of the concatenated ``ids`` of documents, which end at
    ``ends``.  ``place`` says where the file belongs among all files."""
    count = -(-len(ids) // length)
    padded = np.zeros(count * length, ids.dtype)
    padded[: len(ids)] = ids
    last = (ends - 1) // length  # the sequence in which each document ends
    borders = np.searchsorted(last, np.arange(count + 1)).astype(np.int32)
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(count * length) < len(ids)), length),
        "doc_ids": pa.ListArray.from_arrays(borders, pa.array(doc_ids, pa.int64())),
        "doc_ends": pa.ListArray.from_arrays(borders, pa.array(ends - last * length, pa.int32())),
    }
    table = pa.table(columns).replace_schema_metadata({"place": json.dumps(place)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue().to_pybytes()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> None:
    """Writes the token ids of all ``docs`` (``doc_id``, ``text``), each closed
    by ``end_id``, to Arrow files in the new folder ``path``, in ascending order
    of doc_id.  ``tokenizer`` is the JSON of a tokenizer of the ``tokenizers``
    library.

    A null text is empty: its only id is the end id.  Rows without a doc_id
    come first; rows with one doc_id follow each other in an order that
    depends on nothing but their texts.  Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shipped.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        parts, doc_ids, ends, number, first = [], [], [0], 0, None

        def filled() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), encoder.dtype)
            place = {"doc_id": doc_ids[0], "text_hash": first, "number": number}
            content = arrow_file(ids, doc_ids, np.array(ends[1:]), place)
            return pa.RecordBatch.from_arrays([pa.array([content[: -len(MAGIC)]])], ["value"])

        for batch in batches:
            keys = (batch.column(name).to_pylist() for name in ("doc_id", KEY[1]))
            for doc_id, text_hash, text in zip(*keys, batch.column("text"), strict=True):
                first = first if parts else text_hash
                parts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(parts[-1]) // len(end))
                if ends[-1] >= file_ids:
                    yield filled()
                    parts, doc_ids, ends, number = [], [], [0], number + 1
        if parts:
            yield filled()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text"), *key_columns())
    ordered = rows.repartitionByRange("doc_id", KEY[1]).sortWithinPartitions("doc_id", KEY[1])
    files = ordered.select("doc_id", KEY[1], "text").mapInArrow(run, "value binary")
    # A string column takes any bytes and writes them as they are.
    files.select(F.col("value").cast("string")).write.option("lineSep", MAGIC.decode()).option("maxRecordsPerFile", 1).text(path)


def sequences(path: str) -> Iterator[tuple[np.ndarray, pa.BooleanArray]]:
    """Ids and mask of every sequence of a local file, as views of the mapped
    file."""
    with pa.memory_map(path) as source:
        reader = pa.ipc.open_file(source)
        for number in range(reader.num_record_batches):
            batch = reader.get_batch(number)
            for ids, mask in zip(batch.column("ids"), batch.column("mask"), strict=True):
                yield ids.values.to_numpy(), mask.values


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                table = pa.ipc.open_file(content.as_buffer()).read_all()
                place = json.loads(table.schema.metadata[b"place"])
                ids = np.concatenate([c.flatten().to_numpy() for c in table.column("ids").chunks])
                sequence = np.repeat(np.arange(len(table)), table.column("doc_ends").combine_chunks().value_lengths())
                size = table.schema.field("ids").type.list_size
                ends = table.column("doc_ends").combine_chunks().flatten().to_numpy() + sequence.astype(np.int64) * size
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * n, pa.string()), pa.array([place] * n, place_type), table.column("doc_ids").combine_chunks().flatten(),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["path", "place", "doc_id", "start", "n_tokens", "ids_crc32"])

    place_type = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64(), "number": pa.int64()})
    names = ("path string, place struct<doc_id: bigint, text_hash: bigint, number: bigint>, doc_id bigint, start bigint, "
             "n_tokens bigint, ids_crc32 bigint")
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
    documents = staged(files.mapInArrow(run, names))
    # One row per file: few enough for a running sum over all of them.
    totals = documents.groupBy("path", "place").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "path").select("doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to token files and read back.  ``tokenizer`` is the
    path of a tokenizer's JSON, by default one of the folder TOKENIZER_DIR."""
    chosen = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), path, chosen.read_text())
    return read_tokens(spark, path)
