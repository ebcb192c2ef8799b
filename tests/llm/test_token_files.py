"""Token files read back, against texts encoded whole."""

import os
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents
from tributary.llm.token_files import MAGIC, SEQUENCE_IDS, TextEncoder, encoder_of, read_tokens, sequences, write_tokens
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import checkpoint_dir

LOWER, EXACT = "word_bpe_49k.json", "byte_bpe_50k.json"


def tokenizer(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def slow(rows, name):
    """Documents in order with what their files must hold."""
    coder, start, out = Tokenizer.from_str(tokenizer(name)), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def round_trip(spark, docs, name, **options):
    path = f"{checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer(name), **options)
    return path, [tuple(r) for r in read_tokens(spark, path).orderBy("start").collect()]


@pytest.mark.parametrize("name", [LOWER, EXACT])
def test_odd_texts(spark, name):
    end = Tokenizer.from_str(tokenizer(name)).id_to_token(2)
    texts = ["It's  A\ttest\r\n", None, "", " ", f"x {end} y{end}", "ΟΔΟΣ Straße é ́x y z\x0bq", "<|endoftext|> a<|endoftext|>b",
             "<|EndOfText|> A", "x.) x., 'S. it's!? É.. Ⅷ. ½? _. x\x1cy\x85z\xa0\u2003q",
             "word " * 300_000, "a" * 5000, "日本語のテキスト 🙂"]
    rows = [(7 * i % 17, t) for i, t in enumerate(texts)] + [(None, "no id"), (-5, "below")]
    _, got = round_trip(spark, documents(spark, rows, extra=True).repartition(5), name, file_ids=1000)
    assert got == slow(rows, name)


def test_repeated_rows_and_empty_table(spark):
    rows = [(3, "same")] * 5 + [(3, "other one")] * 2 + [(None, "x")] * 2
    _, got = round_trip(spark, documents(spark, rows), LOWER, file_ids=3)
    assert sorted(r[::2] for r in got if r[0]) == sorted(r[::2] for r in slow(rows, LOWER) if r[0])
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got[:-1])]).tolist()
    assert round_trip(spark, documents(spark, []), LOWER)[1] == []


def test_whole_corpus(spark, root):
    docs = read_table(spark, f"{root}/sf0.001", "documents", "doc_id", "text")
    _, got = round_trip(spark, docs, LOWER)
    assert got == slow([tuple(r) for r in docs.collect()], LOWER)
    assert encoder_of(tokenizer(LOWER)).by_word


def test_files_are_arrow_files_that_can_be_mapped(spark):
    rows = [(1, "one two " * 900), (2, "three")]
    path, got = round_trip(spark, documents(spark, rows).coalesce(1), LOWER)
    files = [f for f in Path(path.removeprefix("file:")).iterdir() if f.name.startswith("part-") and f.stat().st_size > 0]
    assert all(f.read_bytes().startswith(MAGIC) and f.read_bytes().endswith(MAGIC) for f in files)
    found = [s for f in sorted(files) for s in sequences(str(f))]
    assert all(len(ids) == len(mask) == SEQUENCE_IDS for ids, mask in found)
    ids = np.concatenate([ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in found])
    assert [zlib.crc32(ids[s : s + n].astype("<u4")) for _, s, n, _ in got] == [r[3] for r in got]


def test_new_words_of_a_text_are_encoded_together():
    coder = Tokenizer.from_str(tokenizer(LOWER))
    encoder, calls = TextEncoder(coder), []
    whole = encoder.words.encode
    encoder.words.encode = lambda text: calls.append(text) or whole(text)
    texts = [" ".join(f"{a}{b}q{end}" for a in "aeioué" for b in "xyzß" for end in ("", ".", "$$", "?!")), "~ new ~~ it~ words~", "newer words"]
    for text in texts:
        got = np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist()
        assert got == coder.encode(text, add_special_tokens=False).ids
    assert len(calls) < 12
