"""Applying landing runs one by one against full rebuilds of every table."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import canonical
from trendlake.operators import gold, silver
from trendlake.plans import incremental
from trendlake.plans.layers import DEFAULT_AS_OF, raw_source
from trendlake.sources.lake import Lake


def rebuilt(source, runs: list[str]) -> dict[str, list[tuple]]:
    """Every table, built anew from the raw rows of the given runs."""
    tables = {s.table: silver.clean(s, source(s.raw).filter(F.col("ingestion_run_id").isin(runs))) for s in silver.FEEDS}
    tables["trends"] = gold.gold_trends(tables["trend_signals"])
    tables["social_sentiment"] = gold.gold_social_sentiment(tables["social_listening"], DEFAULT_AS_OF)
    return {name: canonical(df.collect()) for name, df in tables.items()}


def stored(lake: Lake) -> dict[str, list[tuple]]:
    return {name: canonical(incremental.current_table(lake, name).collect()) for name in incremental.KEYS}


def key_changes(table: str, before: list[tuple], after: list[tuple]) -> tuple[int, int, int]:
    """Inserted, updated and deleted rows between two states of a table, compared by key."""
    width = {"trend_signals": slice(0, 1), "inventory": slice(0, 2), "trends": slice(1, 4), "social_sentiment": slice(0, 3)}.get(table)
    if width is None:
        return len(after) - len(before), 0, 0
    end = 4 if table == "social_sentiment" else None
    old, new = ({r[width]: r[:end] for r in rows} for rows in (before, after))
    return len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()), len(old.keys() - new.keys())


def follow(lake: Lake, source, runs: list[str]) -> None:
    """Apply runs and compare tables and counts with a rebuild after each."""
    before = {name: [] for name in incremental.KEYS}
    for i, run in enumerate(runs):
        assert incremental.apply_run(lake, source, run)
        want = rebuilt(source, runs[: i + 1])
        assert stored(lake) == want
        log = {r.table_name: r for r in incremental.applied_runs(lake).filter(F.col("ingestion_run_id") == run).collect()}
        for name, r in log.items():
            assert (r.inserted, r.updated, r.deleted) == key_changes(name, before[name], want[name]), name
            assert r.row_count == len(want[name])
        before = want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_equal_a_rebuild_after_each_run(spark, data_dir, lake, tables):
    source = raw_source(spark, f"{data_dir}/{tables}")
    runs = incremental.landing_runs(source)
    follow(lake, source, runs)
    log = sorted(incremental.applied_runs(lake).collect())
    assert not any(incremental.apply_run(lake, source, r) for r in runs)
    assert sorted(incremental.applied_runs(lake).collect()) == log


@pytest.fixture()
def made_up(spark):
    """Small feeds in which signals change trends, lose their season, return, and land late."""
    rng = random.Random(8)
    start = datetime(2026, 1, 1)
    signals, stock, posts = [], [], []
    for run in range(5):
        for _ in range(14):
            at = start + timedelta(days=[1, 5, 3, 8, 9][run])
            signals.append((rng.choice(["a", "b", "c", "d"]), None, rng.choice(["S", "S", "F", None]), rng.choice(["red", "Red"]),
                            rng.choice([None, "na"]), rng.choice(["2026-01-01T00:00:00", "2026-01-02T00:00:00", "x", None]), None, str(run), at))
            stock.append((rng.choice(["k", None]), rng.choice(["MAD", None]), rng.choice(["1", "2", "x"]), "2026-01-01", None, str(run), at))
            posts.append(("p", rng.choice(["L", None]), "x", rng.choice(["0.5", "NaN", "-1", "x"]), '{"language": "en"}', str(run), at))
    lineage = "payload string, ingestion_run_id string, ingested_at timestamp"
    tables = {
        "trend_signals_raw": (signals, f"signal_id string, source string, season string, colour string, silhouette string, captured_at string, {lineage}"),
        "inventory_raw": (stock, f"sku string, warehouse string, quantity_on_hand string, as_of_date string, {lineage}"),
        "social_listening_raw": (posts, f"post_id string, platform string, captured_at string, sentiment_score string, {lineage}"),
        "sales_history_raw": ([("o", "s", "m", "1", "x", None, "0", start)],
                              f"order_id string, sku string, market string, units_sold string, sale_date string, {lineage}"),
        "climate_raw": ([("N", "S", "1", None, "x", None, "0", start)],
                        f"region string, season string, avg_temp_c string, avg_rainfall_mm string, captured_at string, {lineage}"),
    }
    frames = {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}
    return frames.__getitem__


def test_signals_that_move_between_trends(made_up, lake):
    follow(lake, made_up, ["0", "1", "2", "3", "4"])


def test_a_stopped_run_is_applied_again(made_up, lake, monkeypatch):
    incremental.apply_run(lake, made_up, "0")
    before = stored(lake)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental.increments, "sentiment_changes", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.apply_run(lake, made_up, "1")
    assert stored(lake) == before
    assert incremental.apply_run(lake, made_up, "1")
    assert stored(lake) == rebuilt(made_up, ["0", "1"])


def test_a_new_base_changes_no_table(made_up, lake):
    for run in "012":
        incremental.apply_run(lake, made_up, run)
    before, log = stored(lake), sorted(incremental.applied_runs(lake).collect())
    assert set(incremental.compact(lake, after=2)) == {"trend_signals", "inventory", "social_listening", "trends", "social_sentiment"}
    assert stored(lake) == before and sorted(incremental.applied_runs(lake).collect()) == log
    for run in "34":
        incremental.apply_run(lake, made_up, run)
    assert stored(lake) == rebuilt(made_up, list("01234"))
