"""The stages chained over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from babelstream.sources.tables import read_table


def test_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
