"""The whole pipeline on a few invented documents."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    clean = [(i, " ".join(f"word{i}x{k}" for k in range(60)), "en", "s", 0) for i in range(6)]
    copy = (50, clean[0][1], "en", "s", 0)
    odd = [(60, None, None, None, None), (61, "too short", "en", "s", 9)]
    docs = spark.createDataFrame([*clean, copy, *odd], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for (name, stage), _ in zip(corpus_pipeline.STAGES[:-1], range(9), strict=False):
        columns = docs.columns
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns, name
    assert sorted(row.doc_id for row in docs.collect()) == list(range(6))
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.collect()} == set(range(6))
