"""The pipeline over small tables that the test writes."""

import random
import uuid

import corpus_pipeline
from tests.llm.rows import documents
from tributary.streaming.checkpoints import checkpoint_dir


def test_each_stage_takes_what_it_should(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    item = text(30)
    rows = [(i, text()) for i in range(60)]
    rows += [(100 + i, f"{text(20)} dunce {text(20)} nitwit") for i in range(20)]  # made-up insults
    rows += [(200, rows[5][1]), (201, f"{text(10)} {item} {text(10)}"), (202, f"{text(30)} al@x.org {text(10)}"), (203, None)]
    folder = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 120)) for i in [*range(40), *range(100, 115)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == {*range(60), 202, 203}
    assert "al@x.org" not in out[202].text and out[7].text == rows[7][1]
    assert all(r.rate >= 0 and r.copies >= 0 for r in out.values())
