"""The corpus pipeline, stage by stage, over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from decimal_analytics.llm.common import materialize, read_table


def test_each_stage_keeps_documents_and_the_last_packs_them(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, kept = docs.columns, {"documents": {r.doc_id for r in docs.select("doc_id").collect()}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf0001), name)
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        before = list(kept.values())[-1]
        assert docs.columns == columns and len(ids) == len(set(ids)) and set(ids) <= before
        kept[name] = set(ids)
    assert kept["line_dedup"] == kept["toxicity"] < kept["documents"]
    assert kept["near_duplicates"] < kept["line_dedup"]
    changed = docs.join(read_table(spark, sf0001, "documents").select("doc_id", F.col("text").alias("old")), "doc_id")
    assert changed.filter("text <> old and n_chars <> length(text)").count() == 0
    name, stage = corpus_pipeline.STAGES[-1]
    packed = materialize(stage(spark, docs, sf0001), name)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["decontamination"]
    windows = packed.filter("bin_id is not null").groupBy("bin_id").agg(F.sum("n_tokens").alias("n"), F.max(F.col("bin_offset") + F.col("n_tokens")).alias("end"))
    assert windows.filter("n > 2048 or end <> n").count() == 0
