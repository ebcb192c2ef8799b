"""Planted passages in made-up texts, and signatures against exact similarity."""

import random
import time

import pyarrow as pa

from tests.llm.rows import documents
from tributary.llm.passages import (
    BAND_ROWS,
    joined_units,
    repeated_anchors,
    repeated_passages,
    shared_buckets,
    shingle_hashes,
    tuned_bands,
)
from tributary.llm.rows import key_columns


def prose(rng, words):
    out = []
    for i in range(words):
        out.append("".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) + (". " if i % 11 == 10 else " "))
    return "".join(out)


def test_planted_passages_and_clean_texts(spark):
    rng = random.Random(12)
    passage = prose(rng, 60)
    edited = passage.replace(passage.split(". ")[2], passage.split(". ")[2] + " more")
    rows = [(i, prose(rng, 120)) for i in range(30)]
    for i in range(10):
        rows.append((100 + i, prose(rng, 5 + i) + passage + prose(rng, 17)))
    rows += [(200, prose(rng, 7) + edited + prose(rng, 7)), (201, None), (202, ""), (203, rows[0][1]), (203, rows[0][1])]
    rows += [(None, rows[1][1]), (300 + 1, "one shared sentence of nine words is here now. " + prose(rng, 90)),
             (302, "one shared sentence of nine words is here now. " + prose(rng, 90))]
    got = repeated_passages(documents(spark, rows, extra=True)).collect()
    assert {r.doc_id for r in got} == {0, 1, None, 203, 200, *range(100, 110)}
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].removed == (i != 100) and 100 in by_id[i].kept_in for i in range(100, 110))
    assert len(set(by_id[200].clusters) & set(by_id[100].clusters)) == len(by_id[200].clusters) >= 4
    assert (by_id[0].start, by_id[0].words) == (0, 120)
    text = dict(rows)[105].encode()
    assert text[by_id[105].start : by_id[105].end].decode().strip() in passage


def test_passages_of_short_and_cut_sentences(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(n)]
    short = " ".join(w + "." * (i % 5 == 4) for i, w in enumerate(words(60)))
    endless = " ".join(words(55))
    rows = [(10 * k + i, " ".join([*words(9 + i), passage, *words(12)]))
            for k, passage in enumerate([short, endless]) for i in range(3)]
    got = {r.doc_id: r for r in repeated_passages(documents(spark, rows)).collect()}
    assert set(got) == {0, 1, 2, 10, 11, 12}
    for i, r in got.items():
        passage = (short, endless)[i // 10]
        found = dict(rows)[i][r.start : r.end]
        assert found in passage and len(found.split()) == r.words >= len(passage.split()) - 14
    assert got[2].kept_in[0] == 0 and got[2].removed and not got[0].removed


def test_empty_table_and_long_text(spark):
    assert repeated_passages(documents(spark, [])).count() == 0
    rng = random.Random(1)
    assert repeated_passages(documents(spark, ["word " * 200_000, prose(rng, 30)])).count() == 0


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_staged_tables_leave_no_shuffle_files(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(5)]
    before = shuffle_files(spark)
    found = repeated_passages(documents(spark, texts + texts[:2]))
    for _ in range(40):  # Spark removes them in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.25)
    assert not left
    assert {r.doc_id for r in found.collect()} == {0, 1, 5, 6}


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), plan.count("MapInArrow")


def test_anchors_and_buckets_are_found_in_one_shuffle(spark):
    rng = random.Random(4)
    shared = prose(rng, 30)
    rows = [(1, shared + prose(rng, 9)), (2, shared), (3, prose(rng, 20) * 2), (4, None), (5, shared), (5, shared)]
    anchors = repeated_anchors(documents(spark, rows).select("text", *key_columns()))
    assert shuffles(anchors) == (1, 1)
    found = anchors.collect()
    assert {r["_id"] for r in found} == {1, 2, 5} and {r.keeper["_id"] for r in found} == {1}
    assert len(found) == len(set(found))
    units = spark.createDataFrame([(1, [10, 20]), (2, [10, 30]), (2, [10, 30]), (3, [40, 50]), (3, [40, 50]), (4, [60, 30])],
                                  "digest bigint, bands array<bigint>")
    buckets = shared_buckets(units)
    assert shuffles(buckets) == (1, 0)
    assert sorted((r.digest, r.bucket, r.a) for r in buckets.collect()) == [(1, 10, 1), (2, 10, 1), (2, 30, 2), (4, 30, 2)]


def passages_one_by_one(doc_id, units, min_words):
    passages = []
    for unit in units:
        reach = max((u["word"] + u["words"] for u in passages[-1]), default=0) if passages else 0
        places = [u["place"] for u in passages[-1] if u["place"] is not None] if passages else []
        if not passages or unit["word"] > reach and not (places and unit["place"] == places[-1] + 1):
            passages.append([])
        passages[-1].append(unit)
    for p in passages:
        words = len({w for u in p for w in range(u["word"], u["word"] + u["words"])})
        if words >= min_words:
            yield {"doc_id": doc_id, "start": p[0]["start"], "end": max(u["end"] for u in p), "words": words,
                   "clusters": [u["cluster"] for u in p if u["cluster"] is not None],
                   "kept_in": sorted({u["kept_in"] for u in p}), "removed": any(u["removed"] for u in p)}


def test_units_join_to_passages():
    rng = random.Random(6)
    ids, found = [], []
    for i in range(400):
        units, word, place = [], 0, 0
        for _ in range(rng.randrange(12)):
            word += rng.choice([0, 1, 5, 8, 9, 12])
            paragraph = rng.random() < 0.5
            place += rng.choice([1, 1, 2]) * paragraph
            words = rng.randrange(8, 14) if paragraph else 8
            units.append({"word": word, "place": place if paragraph else None, "start": 5 * word, "end": 5 * (word + words) - 1,
                          "words": words, "cluster": rng.randrange(-9, 9) if paragraph else None,
                          "kept_in": rng.randrange(-1, 4), "removed": rng.random() < 0.3})
        ids.append(None if i == 7 else i)
        found.append(units)
    fields = [(n, pa.bool_() if n == "removed" else pa.int64())
              for n in ("word", "place", "start", "end", "words", "cluster", "kept_in", "removed")]
    column = pa.array(found, pa.list_(pa.struct(fields)))
    for part in (slice(0, 0), slice(0, 150), slice(150, 400)):
        got = joined_units(pa.array(ids[part], pa.int64()), column[part], 20).to_pylist()
        assert got == [p for i, units in zip(ids[part], found[part]) for p in passages_one_by_one(i, units, 20)]
    assert len(got) > 100


def test_bands_reach_their_recall():
    assert all(1 - (1 - 0.8**rows) ** tuned_bands(0.8, rows) >= 0.95 for rows in (1, 3, BAND_ROWS))
    assert len(shingle_hashes(b"a b c d e f")) == 2 and len(shingle_hashes(b"a b")) == 1
