"""The whole pipeline on the smallest corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_shards(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*docs.columns, "shard"]
    rows = result.collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 0.6 * docs.count()
    assert all(0 <= r.shard < corpus_pipeline.SHARDS for r in rows)
