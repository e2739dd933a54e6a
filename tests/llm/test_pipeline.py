"""The whole way from documents to packed sequences, on small made-up tables."""

import corpus_pipeline


def test_stages_keep_one_clean_copy_and_columns_of_any_name(spark, tmp_path, monkeypatch):
    """Columns named like those that stages add survive; junk and a near copy go."""
    topics = ["harbour", "garden", "library", "kitchen", "railway", "orchard", "theatre", "museum"]
    texts = [
        f"The {t} opens early on most days and its keeper greets every visitor who comes through the old green door "
        f"near the {t} wall before walking on towards the quiet square behind number {i} of the street."
        for i, t in enumerate(topics * 5)
    ]
    texts = [" ".join(w if k % 3 else f"{w}{i}" for k, w in enumerate(t.split())) for i, t in enumerate(texts)]
    texts += [texts[0] + " Truly.", "### *** $$$", None, ""]
    rows = [(i, t, "en", True, 1.5, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, kept boolean, log_ratio double, rank_key string"
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", filters)
    docs = corpus_pipeline.run(spark, str(tmp_path))
    assert docs.schema == documents.schema
    left = docs.collect()
    assert {r["doc_id"] for r in left} in ({*range(40)}, {*range(1, 41)})
    assert {(r["kept"], r["log_ratio"], r["rank_key"]) for r in left} == {(True, 1.5, "x")}
    packed = pack(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in left}
