"""Retrieval jobs: exact ranking, approximate recall, prompts and index sync."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trendlake.operators import retrieval as ops
from trendlake.plans import retrieval, retrieval_sql


@pytest.mark.parametrize("name", sorted(retrieval_sql.DECLARED))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(retrieval, name)(spark, sf001)
    assert_matches(df, retrieval_sql.DECLARED[name], sf001, digits=9)


def test_approximate_returns_exact_top3_for_nine_in_ten(spark, sf001):
    exact = {}
    for r in retrieval.trend_retrieval_topk(spark, sf001).collect():
        exact.setdefault(r.request_id, []).append(r)
    got = {}
    for r in retrieval.trend_retrieval_ann(spark, sf001).collect():
        got.setdefault(r.request_id, {})[r.document_id] = r.score
    recalls = []
    for q, rows in exact.items():
        third = min(round(r.score, 9) for r in rows)
        mine = got.get(q, {})
        hits = sum(1 for r in rows if r.document_id in mine)
        ties = sum(1 for d, s in mine.items() if round(s, 9) == third and d not in {r.document_id for r in rows})
        recalls.append(min(len(rows), hits + ties) / len(rows))
    assert sum(recalls) / len(recalls) >= 0.9


def test_approximate_scores_are_exact(spark, sf001):
    exact_all = retrieval.trend_retrieval_topk(spark, sf001, k=10_000)
    ann = retrieval.trend_retrieval_ann(spark, sf001)
    joined = ann.alias("a").join(
        exact_all.alias("e"), ["request_id", "document_id"]
    ).select(F.max(F.abs(F.col("a.score") - F.col("e.score"))).alias("err"), F.count("*").alias("n"))
    row = joined.first()
    assert row.n == ann.count()
    assert row.err < 1e-9


def test_zero_word_brief_ranks_documents_by_id(spark):
    docs = spark.createDataFrame(
        [("b", "Season: x."), ("a", "Season: y."), ("c", "Season: z.")], "document_id string, document_text string"
    )
    queries = spark.createDataFrame([("q1", "!!!"), ("q2", "season y")], "request_id string, brief_clean string")
    rows = {(r.request_id, r.rank): r for r in ops.top_k_exact(queries, docs, k=2).collect()}
    assert [rows[("q1", 1)].document_id, rows[("q1", 2)].document_id] == ["a", "b"]
    assert rows[("q1", 1)].score == 0.0
    assert rows[("q2", 1)].document_id == "a"


def test_incremental_sync_equals_full_rebuild(spark, sf001, lake):
    raw = spark.read.parquet(f"{sf001}/trend_signals_raw.parquet")
    previous, current = retrieval.previous_and_current(raw)
    changes = retrieval.sync_document_index(lake, previous, current)
    counts = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    assert counts.get("update", 0) + counts.get("insert", 0) > 0
    synced = lake.read("index", "documents")
    rebuilt = ops.build_index(current)
    cols = ["document_id", "document_text", "text_hash", "embedding"]
    assert sorted(map(tuple, synced.select(cols).collect())) == sorted(map(tuple, rebuilt.select(cols).collect()))
    assert synced.count() == synced.select("document_id").distinct().count()


def test_ranking_equals_brute_force_with_common_rare_and_repeated_documents(spark):
    """Made-up documents: two words in all, some in few, equal texts, equal ids and no words."""
    import math
    import random
    from collections import Counter

    rng = random.Random(5)
    common, rare = ["trend", "season"], [f"w{i}" for i in range(300)]
    mid = ["red", "blue", "wide", "slim"]
    docs = [("d%03d" % (i // 2 if i % 9 == 0 else i),
             " ".join(common + rng.choices(mid, k=2) + rng.choices(rare, k=rng.choice([0, 0, 1, 3]))))
            for i in range(400)]
    docs += [docs[0], docs[0], ("a", ""), ("b", "--"), ("c", None)]
    briefs = [(f"q{i}", " ".join(rng.choices(common + mid, k=2) + rng.choices(rare + ["other"], k=2))) for i in range(40)]
    briefs += [("none", "nothing shared"), ("blank", ""), ("all", "trend season")]
    found = ops.top_k_exact(
        spark.createDataFrame(briefs, "request_id string, brief_clean string"),
        spark.createDataFrame(docs, "document_id string, document_text string"), k=4,
    )
    got = {}
    for r in found.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.document_id, r.document_text, round(r.score, 9)))

    def count(text):
        return Counter(w for w in (text or "").split() if w != "--")

    def norm(c):
        return math.sqrt(sum(v * v for v in c.values()))

    for q, text in briefs:
        a = count(text)
        scored = []
        for d, t in docs:
            b = count(t)
            size = norm(a) * norm(b)
            scored.append((-round(sum(v * b[w] for w, v in a.items()) / size, 9) if size else 0.0, d, t or ""))
        want = [(d, t, -s) for s, d, t in sorted(scored)[:4]]
        assert [(d, t or "", s) for d, t, s in got[q]] == want


def test_brief_changes_follow_both_index_states(spark, sf001, lake):
    rows = retrieval.brief_retrieval_changes(spark, sf001, lake).collect()
    now = {}
    for r in retrieval.trend_retrieval_topk(spark, sf001).orderBy("request_id", "rank").collect():
        now.setdefault(r.request_id, []).append(r.document_id)
    assert {r.request_id: r.ids_after for r in rows} == now
    assert all(r.changed == (r.ids_before != r.ids_after) for r in rows)
    assert any(r.changed for r in rows) and not all(r.changed for r in rows)


def test_compared_groups_hardly_grow_with_the_documents(spark):
    """Made-up trend documents with more and more rare words: bounds skip what can't be among the best."""
    import random

    rng = random.Random(3)
    words = {"season": ["spring", "fall", "resort"], "colour": ["red", "blue", "neon", "pastel"], "cut": ["boxy", "wide", "slim"]}

    def text() -> str:
        slots = " ".join(f"{slot} {rng.choice(options)}" for slot, options in words.items())
        return f"{slots} " + " ".join(f"n{rng.randrange(10**6)}" for _ in range(rng.randint(1, 40)))

    docs = [(f"d{i}", text()) for i in range(6000)]
    asked = [(f"q{i}", f"season {rng.choice(words['season'])} {rng.choice(words['colour'])}") for i in range(20)]
    briefs = ops.brief_vectors(spark.createDataFrame(asked, "request_id string, brief_clean string"))

    def compared(n: int) -> int:
        found = ops.document_vectors(spark.createDataFrame(docs[:n], "document_id string, document_text string"))
        entries, vocabulary, postings = ops.indexed(found, k=3)
        profiles = ops.distinct_profiles(ops._profiles(briefs, vocabulary, with_norm=True))
        return ops.compared_groups(profiles, postings, entries, k=3)[0].count()

    small, large = compared(1000), compared(6000)
    assert 0 < large <= 1.2 * small
