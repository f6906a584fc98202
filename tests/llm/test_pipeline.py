from pyspark.sql import functions as F

import corpus_pipeline
from strata.session import read_table


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    docs = docs.unionByName(docs.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000))  # exact copies
    columns, left = docs.columns, {"all": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
        left[name] = docs.count()
        if name != "encoding":
            assert docs.columns == columns
    assert left["all"] > left["toxicity"] > left["exact copies"] >= left["near duplicates"] > 0
    assert left["encoding"] == left["mixing"] and docs.where("tokens IS NULL").count() == 0


def test_run_returns_the_last_stage(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "source", "tokens"]
