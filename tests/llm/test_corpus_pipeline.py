"""The corpus pipeline on the smallest stored tables: each stage hands on whole documents."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_only_filter(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and now <= ids, name
        if name in ("line dedup", "personal data", "packing"):
            assert now == ids, name
        if name != "packing":
            assert docs.columns == columns, name
        ids = now
