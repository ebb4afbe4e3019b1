"""The corpus pipeline end to end on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from hapstats.llm import packing
from tests.llm.conftest import prose


def test_stages_take_effect(spark, docs_of, scratch):
    good = [prose(150, i) for i in range(30)]
    item = prose(20, 99).replace("\n", " ")
    docs = docs_of([*good, good[3], "too short", good[5] + " " + item + " " + prose(100, 77), None])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({d for b in packed for d in b.doc_ids}) == list(range(30))
    texts = b"".join(bytes(b.tokens) for b in packed).split(packing.END)
    assert sorted(texts) == sorted([b"", *(t.encode() for t in good)])


def test_all_stages_but_the_last_keep_the_columns(spark, odd, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, scratch).columns == odd.columns
        assert stage(spark, docs, scratch).count() <= docs.count()
