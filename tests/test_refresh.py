"""End-to-end refresh: reruns and restarts after a stop reach the same tables."""

from __future__ import annotations

from trendlake.plans import layers
from trendlake.sources.lake import Lake

TABLES = [("bronze", "trend_signals_raw"), ("silver", "trend_signals"), ("silver", "inventory_rejected"),
          ("gold", "trends"), ("gold", "trend_documents"), ("gold", "social_sentiment")]


def snapshot(lake):
    return {t: sorted(map(repr, lake.read(*t).collect())) for t in TABLES}


def test_rerun_after_a_stop_gives_the_same_tables(spark, sf0001, tmp_path):
    source = layers.raw_source(spark, sf0001)
    run_id = layers.default_run_id(layers.DEFAULT_AS_OF)
    clean = Lake(spark, str(tmp_path / "clean"))
    counts = layers.refresh_layers(clean, source, run_id, layers.DEFAULT_AS_OF).collect()

    stopped = Lake(spark, str(tmp_path / "stopped"))
    layers.land_all_feeds(stopped, source, run_id, layers.DEFAULT_AS_OF)
    layers.refresh_silver(stopped, layers.bronze_source(stopped))
    again = layers.refresh_layers(stopped, source, run_id, layers.DEFAULT_AS_OF).collect()

    assert sorted(map(tuple, counts)) == sorted(map(tuple, again))
    assert snapshot(clean) == snapshot(stopped)
    twice = layers.refresh_layers(stopped, source, run_id, layers.DEFAULT_AS_OF).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, counts))
