"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from deskflow.session import run_folder


def test_stages_in_order(spark):
    rng = np.random.default_rng(9)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "paper", "green") for b in ("s", "ing", "ed", "ly", "")]
    texts = {i: " ".join([*rng.choice(words, 60), *(["vilebad"] * 3 if i % 4 == 0 else [])]) for i in range(120)}
    texts[201] = texts[1]                                # an exact copy; the larger id stays
    texts[202] = texts[2] + " end"                       # a near copy; the smaller id stays
    texts[203] = texts[3][::-1] + " password=made-up-123456"
    texts |= {204: None, 205: ""}
    rows = [(i, text, "en", None, 1) for i, text in texts.items()]
    folder = run_folder(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), f"test-{name}")
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name == "secrets":
            assert "made-up-123456" not in docs.filter("doc_id = 203").first().text
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    civil = {i for i in texts if i > 200 or i % 4}
    assert kept["toxicity"] == civil
    assert kept["exact_dedup"] == civil - {1, 204}
    assert kept["near_dedup"] == kept["secrets"] == kept["packing"] == civil - {1, 202, 204}
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
