"""Open modification requests against a plain replay, and how often the model is asked."""

from __future__ import annotations

from collections import defaultdict

import pytest

from trendlake.operators import workflow
from trendlake.plans import agents
from trendlake.sources.lake import Lake, read_table


def replayed(rows) -> dict:
    """Stage, number of open requests and their joined comments per collection."""
    log = defaultdict(dict)
    for r in rows:
        log[r.collection_id][r.decision_id] = r
    out = {}
    for collection, found in log.items():
        stage, pending = 0, []
        for r in sorted(found.values(), key=lambda r: (r.decided_at, r.decision_id)):
            if r.decision_type in ("approve", "escalate"):
                stage, pending = stage if stage == 4 else stage + 1 if r.decision_type == "approve" else 0, []
            elif r.decision_type == "modify":
                pending.append(r.comment)
        if pending and stage < 4:
            texts = [c.replace("\0", "").replace("\r", " ").replace("\n", " ")[:2000] for c in pending if c and c.strip()]
            out[collection] = (dict(workflow.STAGES)[stage], len(pending), "\n".join(texts))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_open_requests_equal_a_plain_replay(spark, data_dir, tables):
    decisions = read_table(spark, f"{data_dir}/{tables}", "decisions")
    got = {r.collection_id: (r.stage_name, r.requests, r.request_text) for r in workflow.open_modifications(decisions).collect()}
    assert got == replayed(decisions.collect())


def test_reruns_ask_only_for_new_requests_and_failed_calls(spark, tmp_path):
    # Made-up decisions; the model below notes each call and fails for one collection.
    rows = [("d1", "a", "modify", "wider\nsleeves", 1), ("d2", "a", "modify", " ", 2), ("d3", "b", "modify", "fail", 1),
            ("d4", "c", "modify", "old", 1), ("d5", "c", "approve", None, 2)]
    schema = "decision_id string, collection_id string, decision_type string, comment string, t int"

    def store(rows, name):
        log = spark.createDataFrame(rows, schema).selectExpr("* except (t)", "timestamp_seconds(t) as decided_at")
        log.write.parquet(f"{tmp_path}/{name}/decisions.parquet")
        return f"{tmp_path}/{name}"

    calls = tmp_path / "calls"
    calls.mkdir()

    def factory():
        def model(prompts):
            if len(prompts) > 1 or "fail" in prompts[0]:
                (calls / f"{len(list(calls.iterdir()))}-failed").touch()
                raise ValueError("no answer")
            (calls / f"{len(list(calls.iterdir()))}-answered").touch()
            return ["done: " + prompts[0]]

        return model

    def answered():
        return sum(c.name.endswith("answered") for c in calls.iterdir())

    lake, first = Lake(spark, str(tmp_path / "lake")), store(rows, "first")
    got = {r.collection_id: r for r in agents.modification_rework(spark, first, factory, lake).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].agent, got["a"].requests, got["a"].request_text) == ("trend", 2, "wider sleeves")
    assert got["a"].answer.endswith("wider sleeves") and got["a"].error is None
    assert got["b"].answer is None and "no answer" in got["b"].error
    assert answered() == 1
    again = agents.modification_rework(spark, first, factory, lake).collect()
    assert {r.collection_id: r.answer for r in again} == {k: r.answer for k, r in got.items()} and answered() == 1
    second = store([*rows, ("d6", "c", "modify", "old", 3)], "second")
    new = {r.collection_id: r for r in agents.modification_rework(spark, second, factory, lake).collect()}
    assert (new["c"].agent, new["c"].stage_name, answered()) == ("buyer", "buyer_review", 2)
