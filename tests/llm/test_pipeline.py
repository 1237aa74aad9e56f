import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "packing":
            assert after.columns == docs.columns
            assert 0.7 * kept < after.count() <= kept
            assert after.count() == after.select("doc_id").distinct().count()
            kept = after.count()
            docs = after
    assert after.select("doc_id").distinct().count() == kept


def test_empty_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
