"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_encoded_documents_keep_the_order_of_the_mix(spark, tmp_path):
    # made-up texts; the later ones are longer, so that the last file is the largest
    made = [(i, "word " * (1 + i * 20), "en", f"s{i % 3}", None) for i in range(200)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.order_by_target_mix(spark, docs, "")
    mixed.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    slots = {r.doc_id: r.slot for r in stored.select("doc_id", "slot").collect()}
    encoded = corpus_pipeline.encode(spark, stored, "").select("slot", "doc_id").collect()
    assert [r.slot for r in encoded] == sorted(slots.values()) and {r.doc_id: r.slot for r in encoded} == slots


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in ("made", "up", "words"))
    made = [(1, one), (1, one), (1, one.upper()), (2, one), (None, one), (None, two), (None, two), (None, two.upper()), (7, three)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in made], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, two), (1, one), (7, three)]
