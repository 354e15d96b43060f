import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them_all(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small).toPandas()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert 0.7 * docs < packed["doc_id"].nunique() < docs
    whole = packed.groupby("sequence_id")["length"].sum()
    assert whole.max() <= 1024 and whole.mean() > 0.98 * 1024
