"""Every stage of the corpus pipeline, on the tables that the stage before it leaves."""

import random

import pytest

import corpus_pipeline
from fleetwatch.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark):
    """Made-up documents: clean ones, copies, a benchmark passage, an address, nulls, and rows that repeat."""
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60))
    passage = prose()
    texts = [prose(), prose(), passage, f"{prose()} write to some.one@mail.example now", None, "", "too short"]
    rows = [(i, text, None if i % 2 else "en", None if i % 3 else "a.org", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[0], (50, texts[1], None, None, 1), (None, prose(), None, None, None)]
    path = scratch_path(spark, "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_each_stage_decides_on_what_the_last_one_kept(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        out = scratch_path(spark, "stage")
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
        ids.append(sorted((r.doc_id for r in docs.collect()), key=str))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        if name == "personal data":
            kept = {r.doc_id: r.text for r in docs.collect()}
            assert kept[0] == texts[0] and kept[3] == texts[3].replace("some.one@mail.example", "[EMAIL]")
    quality, distinct, clean = ids[0], ids[1], ids[2]
    assert quality == [0, 0, 1, 2, 3, 50, None]
    assert distinct == [0, 1, 2, 3, None]
    assert clean == ids[3] == ids[4] == [0, 1, 3, None]


def test_pipeline_of_an_empty_table(spark, folder):
    path, _ = folder
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        assert docs.collect() == []
