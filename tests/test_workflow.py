"""The bucketed approval replay equals a plain fold, for fixed and random decision logs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from trendlake.operators import workflow

SCHEMA = "decision_id string, collection_id string, decision_type string, decided_at timestamp"
BASE = datetime(2026, 1, 5, tzinfo=timezone.utc)


def replay_stage(decision_types: list[str | None], start: int = 0) -> int:
    """Plain fold of an ordered list of decision types."""
    stage = start
    for kind in decision_types:
        if stage == workflow.FINAL_STAGE:
            break
        if kind == workflow.APPROVE:
            stage += 1
        elif kind == workflow.ESCALATE:
            stage = 0
    return stage


def log(spark, collections):
    """A decision log made up for the test from (minutes, decision type) steps per collection."""
    rows = []
    n = 0
    for cid, steps in collections.items():
        for minutes, kind in steps:
            n += 1
            rows.append((f"DEC-{n:06d}", cid, kind, BASE + timedelta(minutes=minutes)))
    return spark.createDataFrame(rows, SCHEMA)


def fold(steps):
    ordered = sorted(steps, key=lambda s: (s[0], s[2]))
    return replay_stage([k for _, k, _ in ordered])


def test_examples(spark):
    d = log(spark, {
        "A": [(0, "approve"), (1, "approve"), (2, "escalate"), (3, "approve")],
        "B": [(0, "approve"), (90, "approve"), (200, "approve"), (300, "approve"), (400, "escalate")],
        "C": [(0, "modify"), (1, "APPROVE"), (2, None), (3, " approve"), (4, "approved")],
    })
    got = {r.collection_id: (r.stage, r.stage_name, r.decisions) for r in workflow.approval_stage(d).collect()}
    assert got == {"A": (1, "buyer_review", 4), "B": (4, "export", 5), "C": (0, "awaiting_designer_submission", 5)}
    timeline = {r.decision_id: (r.stage_before, r.stage_after) for r in workflow.approval_stage_timeline(d).collect()}
    assert [timeline[f"DEC-{i:06d}"] for i in range(5, 10)] == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 4)]


def test_repeated_decisions_count_once(spark):
    rows = [("D1", "A", "approve", BASE), ("D1", "A", "approve", BASE), ("D2", "A", "approve", BASE)]
    d = spark.createDataFrame(rows, SCHEMA)
    got = workflow.approval_stage(d).first()
    assert (got.stage, got.decisions) == (2, 2)


kinds = st.sampled_from(["approve", "approve", "escalate", "modify", None, "APPROVE"])
steps = st.lists(st.tuples(st.integers(0, 600), kinds), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(list("ABCDEFG")), steps, min_size=1, max_size=5))
def test_replay_equals_fold(spark, collections):
    d = log(spark, collections)
    expected = {}
    n = 0
    for cid, s in collections.items():
        with_ids = []
        for minutes, kind in s:
            n += 1
            with_ids.append((minutes, kind, f"DEC-{n:06d}"))
        expected[cid] = fold(with_ids)
    got = {r.collection_id: r.stage for r in workflow.approval_stage(d).collect()}
    assert got == expected
    last_after = {}
    for r in workflow.approval_stage_timeline(d).orderBy("decided_at", "decision_id").collect():
        last_after[r.collection_id] = r.stage_after
    assert last_after == expected


def test_result_does_not_depend_on_partitioning(spark, sf001):
    d = spark.read.parquet(f"{sf001}/decisions.parquet")
    rows = d.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, d.schema).repartition(7)
    a = sorted(map(tuple, workflow.approval_stage(d).collect()))
    b = sorted(map(tuple, workflow.approval_stage(shuffled).collect()))
    assert a == b


def test_stage_entries(spark):
    d = log(spark, {"A": [(0, "approve"), (1, "approve"), (2, "escalate"), (3, "approve"), (4, "modify")]})
    got = {r.stage: (r.times_entered, r.first_entered_at == r.last_entered_at)
           for r in workflow.approval_stage_entries(workflow.approval_stage_timeline(d)).collect()}
    assert got == {0: (2, False), 1: (2, False), 2: (1, True)}


def test_hot_collection_is_spread_and_exact(spark):
    rng = random.Random(3)
    kinds_pool = ["approve", "modify", "escalate", "approve", None]
    collections = {"HOT": [(rng.randint(0, 6000), rng.choice(kinds_pool)) for _ in range(1500)]}
    for c in range(30):
        collections[f"C{c}"] = [(rng.randint(0, 6000), rng.choice(kinds_pool)) for _ in range(100)]
    d = log(spark, collections)
    expected = {}
    n = 0
    for cid, steps in collections.items():
        with_ids = []
        for minutes, kind in steps:
            n += 1
            with_ids.append((minutes, kind, f"DEC-{n:06d}"))
        expected[cid] = fold(with_ids)
    got = {r.collection_id: r.stage for r in workflow.approval_stage(d).collect()}
    assert got == expected
    groups = workflow.distinct_decisions(d).filter("collection_id = 'HOT'").select("_bucket").distinct().count()
    assert groups >= 90
