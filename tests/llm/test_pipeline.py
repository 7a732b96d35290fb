"""The corpus pipeline, stage by stage, over delivered documents and some made up for the test."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_keeps_what_it_should(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    words = [[f"{k}{i}" for i in range(40)] for k in "xyz"]
    # Documents without an id: three unlike ones and a copy. The credential is made up.
    texts = [" ".join(w) for w in words] + [" ".join(words[0]), "password = abcdefgh12 " + " ".join(words[1][::-1]), None]
    own = spark.createDataFrame([(None, t, "en", "web", len(t or "")) for t in texts], docs.schema)
    docs.unionByName(own).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    now = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, now, scratch)
        result.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        before, now = now, spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == docs.columns and 0 < now.count() <= before.count()
            kept[name] = sorted(r["text"] or "" for r in now.where("doc_id is null").collect())
    assert len(kept["toxicity"]) == len(kept["line dedup"]) == 6
    assert all(sum(t.startswith(f"{k}0 ") for t in kept["near-duplicates"]) == 1 for k in "xyz")
    assert sum("[secret]" in t for t in kept["secret scans"]) == 1 and not any("abcdefgh12" in t for t in kept["secret scans"])
    full = now.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert full.where("tokens > 1024 or tokens != end").isEmpty() and now.where("piece = 0").count() == before.count()
