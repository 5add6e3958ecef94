"""Streams over made-up files that arrive one by one: order, late rows, retries and expiry."""

from __future__ import annotations

import json
import time
from datetime import datetime, timedelta

import pytest
from trendlake.streaming import approvals, tasks


@pytest.fixture()
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("landing", "checkpoint", "output")]


def event(seq: int, text: str | None = None, context: str | None = "ctx", final: bool = False) -> tuple:
    # Made-up events in the gateway's envelope.
    said = {"type": "llm_response", "data": {"content": {"parts": [{"text": text}]}}}
    parts = [{"kind": "data", "data": said}] if text else []
    data = {"result": {"contextId": context, "status": {"message": {"parts": parts}}}}
    return ("t", seq, "final_response" if final else "status_update", json.dumps(data))


def answers(spark, folders, *batches, **options) -> tuple:
    """Land each batch, run the stream after it, and return the answer of the only task."""
    for rows in batches:
        spark.createDataFrame(rows, tasks.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
        tasks.run_answer_stream(spark, *folders, **options)
    (row,) = tasks.current_answers(spark, folders[2]).collect()
    return row.context_id, row.final_text, row.has_final


def test_task_answer_handles_out_of_order_and_late_final(spark, folders):
    assert answers(spark, folders, [event(3, "C"), event(1, "A")]) == ("ctx", "C", False)
    broken = ("t", 4, "final_response", "{")
    assert answers(spark, folders, [event(2, final=True), broken]) == ("ctx", "A", True)
    assert answers(spark, folders, [event(5, "D", "ctx2")]) == ("ctx", "A", True)


def state_rows(spark, checkpoint: str) -> int:
    reader = spark.read.format("statestore").option("stateVarName", "events").option("flattenCollectionTypes", "true")
    return reader.load(checkpoint).count()


def test_an_idle_task_loses_its_state_and_keeps_its_answer(spark, folders):
    idle = timedelta(milliseconds=1)
    before = answers(spark, folders, [event(1, "A"), event(2, "B"), event(3, final=True)], idle=idle)
    assert before == ("ctx", "B", True) and state_rows(spark, folders[1]) == 3
    time.sleep(0.1)
    other = [("u", *event(1, "X")[1:])]
    spark.createDataFrame(other, tasks.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
    tasks.run_answer_stream(spark, *folders, idle=idle)
    assert state_rows(spark, folders[1]) == 1
    # Events that arrive after that don't change a finished answer.
    spark.createDataFrame([event(4, "late")], tasks.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
    tasks.run_answer_stream(spark, *folders, idle=idle)
    found = {r.task_id: (r.context_id, r.final_text, r.has_final) for r in tasks.current_answers(spark, folders[2]).collect()}
    assert found == {"t": before, "u": ("ctx", "X", False)}


START = datetime(2026, 3, 1)


def stages(spark, folders, *batches, **options) -> dict:
    """Land made-up decisions of (minute, id, type), run the stream, and return stage by collection."""
    for rows in batches:
        landed = [(i, "C", None, kind, None, START + timedelta(minutes=at)) for at, i, kind in rows]
        spark.createDataFrame(landed, approvals.DECISION_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
        approvals.run_approval_stream(spark, *folders, **options)
    return {r.collection_id: (r.stage, r.stage_name) for r in approvals.current_stages(spark, folders[2]).collect()}


def test_approval_state_places_late_decisions_in_time_order_and_applies_retries_once(spark, folders):
    assert stages(spark, folders, [(10, "d2", "approve"), (300, "d4", "approve")])["C"][0] == 2
    # A late escalation dated between the two approvals resets the first one.
    assert stages(spark, folders, [(20, "d3", "escalate")])["C"][0] == 1
    # A retried copy of d4 changes nothing.
    assert stages(spark, folders, [(300, "d4", "approve")])["C"][0] == 1
    more = [(400, "d5", "approve"), (401, "d6", "approve"), (600, "d7", "approve"), (700, "d8", "escalate"), (701, "d9", None)]
    assert stages(spark, folders, more)["C"] == (4, "export")


def test_lateness_bounds_state_and_keeps_in_order_results(spark, folders):
    rows = [[(0, "d1", "approve")], [(60, "d2", "approve")], [(300, "d3", "escalate")], [(360, "d4", "approve")], [(361, "d5", "x")]]
    assert stages(spark, folders, *rows, lateness="2 hours")["C"][0] == 1
    kept = spark.read.format("statestore").load(folders[1])
    assert sorted(r.start.hour for r in kept.select("key.window.start").collect()) == [5, 6]
