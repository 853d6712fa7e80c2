"""The corpus pipeline on rows without a doc_id and on rows that share one."""

import corpus_pipeline


def test_rows_are_told_apart_without_doc_ids(spark, scratch):
    # Made up: plain texts of 60 words, five of them without a doc_id, one delivered twice and one with an address.
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(60))
    rows = [(i, text(i), "en", "a", 0) for i in range(40)] + [(None, text(100 + i), "en", "a", 0) for i in range(4)]
    rows += [(7, text(7), "en", "a", 0), (None, text(8), "en", "a", 0), (None, text(200) + " a.b@c.org", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 50 == 49) for i in range(40)], "doc_id long, toxic boolean").selectExpr("doc_id", "int(toxic) as toxic").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, text(100))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in got.collect())
    wanted = [(False, i, text(i)) for i in range(40)] + [(True, 0, text(100 + i)) for i in range(1, 4)] + [(True, 0, text(200) + " [email]")]
    assert kept == sorted(wanted)


def test_documents_keep_columns_of_any_name(spark, scratch):
    # Made up: further columns named like those that the stages work with.
    names = ["score", "row_id", "copies", "own_id", "row", "spans", "_key", "a.b", "size", "s"]
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(60)), "en", "a", *(f"{name}{i}" for name in names)) for i in range(40)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 50 == 49)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "no such words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*table.columns, "copies_"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(rows)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
