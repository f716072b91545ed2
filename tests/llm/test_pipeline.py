"""The whole pipeline on small and empty tables."""

import corpus_pipeline


def test_pipeline_on_odd_and_empty_documents(spark, odd_docs, tmp_path):
    # made-up benchmark item
    spark.createDataFrame([(1, "what is it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, docs in (("some", odd_docs.withColumn("lang", odd_docs.row)), ("none", odd_docs.limit(0))):
        base = tmp_path / name
        docs.withColumn("n_chars", odd_docs.key.cast("long")).drop("row", "key", "shard").write.parquet(f"{base}/documents.parquet")
        (base / "benchmark.parquet").symlink_to(tmp_path / "benchmark.parquet")
        assert (corpus_pipeline.run(spark, str(base)).count() > 0) == (name == "some")
