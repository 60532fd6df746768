"""The corpus pipeline on a folder made up for this test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(80)) + "."
    item, copied, near = text(), text(), text()
    good = [text() for _ in range(60)]
    rows = [*enumerate(good), (100, copied), (101, copied.replace(" ", "\n", 3)), (102, near), (103, near + " more"),
            (104, text() + " " + item)] + [(200 + i, "$$ %% !! " * 40) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, good_chance double")
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in rows], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept - {102, 103} == {*range(60), 100} and len(kept & {102, 103}) == 1
    stage = dict(corpus_pipeline.STAGES)["quality"](spark, docs, scratch)
    assert stage.columns == docs.columns and {r.good_chance for r in stage.collect()} == {0.5}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).collect() == []
