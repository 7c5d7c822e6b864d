"""The pipeline on made-up documents: each stage removes or changes what it should, and nothing else."""

import os

import corpus_pipeline

CLEAN = " ".join(f"clean{i} sentence" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(20))


def test_stages_and_run(spark, tmp_path):
    # The key below is made up.
    rows = [(1, CLEAN), (2, CLEAN), (3, f"you idiot, you stupid idiot {CLEAN} again"), (4, ITEM), (5, f"{ITEM} " + "filler text here " * 200),
            (6, 'fine prose with a token = "0123456789abcdef01234567" in it'), (7, None), (8, "")]
    rows += [(100 + i, f"you idiot, what stupid scum number {i} " + f"other{i} " * i) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, left = [], docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.schema.names == docs.schema.names
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    assert kept == [{1, 2, 4, 5, 6, 7, 8}, {1, 4, 5, 6, 7}, {1, 5, 6, 7}, {1, 5, 6, 7}]
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[1] == CLEAN and texts[6] == 'fine prose with a [redacted]" in it'
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 5, 6, 7} and os.path.isdir(tmp_path)
