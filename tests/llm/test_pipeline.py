"""The whole corpus pipeline over the smallest stored tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from trendlake.llm import mixing
from trendlake.sources.lake import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_stages_take_effect_and_tokens_follow_the_mixed_order(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept
    placed = {r.doc_id: r.position for r in mixing.mix(docs).select("doc_id", "position").collect()}
    rows = sorted(corpus_pipeline.run(spark, sf0001).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(placed, key=placed.get)
    assert 0 < len(rows) < read_table(spark, sf0001, "documents").count()
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens, r.ids[-1]) == (start, len(r.ids), 1)
        start += r.n_tokens
