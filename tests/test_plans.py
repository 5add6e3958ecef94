"""Plan checks: table jobs stay in the JVM, and every window is partitioned by a key."""

from __future__ import annotations

import re

import pytest

from trendlake.plans import layers, layers_sql, reviews, reviews_sql

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
# Position numbering windows over one row per shuffle partition (the offsets), not over data.
WINDOW_OVER_PARTITION_COUNTS = {"sentiment_ranked"}

JOBS = [(layers, n) for n in sorted(layers_sql.DECLARED)] + [(reviews, n) for n in sorted(reviews_sql.DECLARED)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    found = []
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        first = spec.split(",")[0].strip()
        if first == "" or " ASC" in first or " DESC" in first:
            found.append(spec)
    return found


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_table_jobs_have_no_python_and_no_global_window(spark, sf0001, module, name):
    plan = plan_text(getattr(module, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]
    if name not in WINDOW_OVER_PARTITION_COUNTS:
        assert unpartitioned_windows(plan) == []


def test_deduplication_limits_before_the_shuffle(spark, sf0001):
    plan = plan_text(layers.latest_per_key(spark, sf0001))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = reviews.classify_materials(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan) or re.search(r"struct<([^>]*)>", plan)
    assert read is not None and "brief" not in read.group(1)
    assert "EqualTo(agent,sustainability)" in plan


def test_detector_sees_the_offset_window(spark, sf0001):
    assert unpartitioned_windows(plan_text(layers.sentiment_ranked(spark, sf0001)))
