"""The corpus pipeline over a small folder with odd rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import jobs, pii

PASSAGE = "which of these thirteen invented words stands in the passage of our benchmark item today"


@pytest.fixture(scope="module")
def folder(spark, data_root):
    """Good and bad texts of the odd table, and rows that are null, empty, repeated, very long, copied or taken from the benchmark."""
    path = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/odd/labels.parquet")
    good = labels.where("quality = 1").join(docs, "doc_id").where("length(text) > 500").orderBy("doc_id").first()["text"]
    made = [(10**9 + i, t) for i, t in enumerate([None, "", good * 40, f"{good} {good}", f"{PASSAGE} {PASSAGE}"])]
    made += [(10**9, None), (10**9 + 3, f"{good} {good}"), (10**9 + 9, f"{good} {good}")]
    made = spark.createDataFrame(made, "doc_id long, text string").withColumn("lang", F.lit("en"))
    own = docs.select("doc_id", "text", "lang").unionByName(made).select("*", F.lit(777).cast("long").alias("n_words"), F.lit("mine").alias("items"), F.lit("own").alias("token_ids"))
    own.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.where("n_words != 777 or items != 'mine' or token_ids != 'own'").isEmpty(), name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty(), name
    contaminated = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert {r[0] - 10**9 for r in docs.subtract(contaminated).select("doc_id").collect()} == {4}


def test_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder).persist()
    assert set(out.columns) == {"doc_id", "text", "lang", "n_words", "items", "token_ids", "n_tokens", "token_ends"}
    assert out.count() == out.select("doc_id").distinct().count() > 20
    assert out.where("length(token_ids) != 4 * n_tokens or (coalesce(text, '') = '') != (n_tokens = 0)").isEmpty()
    made = {r["doc_id"] - 10**9 for r in out.where(F.col("doc_id") >= 10**9).collect()}
    assert 4 not in made and 9 not in made


def test_empty_tables(spark, folder):
    path = tempfile.mkdtemp(prefix="corpus-")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{path}/{table}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


def test_surrogates_follow_their_key(spark):
    # A person made up for the test.
    docs = spark.createDataFrame([(1, "Mr. Weber")], "doc_id long, text string")
    texts = {key: pii.replace_entities(docs, key).first()["text"] for key in ("a", "b")}
    assert texts["a"] != texts["b"] and (len(jobs.SURROGATE_KEY) >= 32 or "KILN_SURROGATE_KEY" in os.environ)
