"""Fact sheets, trend momentum, the demand audit and long tasks, on small rows made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from trendlake.operators import gold, rules

REQUEST = ("request_id string, agent string, brief string, concept string, target_audience string, "
           "materials array<string>, target_markets array<string>, forecast_summary string, inventory_summary string")


def test_fact_sheets_follow_each_agents_check(spark):
    rows = [
        ("t1", "trend", " tiny ", None, None, None, None, None, None),
        ("t2", "trend", None, None, None, None, None, None, None),
        ("s1", "storytelling", None, " Dune ", " ", None, None, None, None),
        ("m1", "sustainability", None, "Dune", None, ["Polyester"], ["EU", "UK"], None, None),
        ("m2", "sustainability", None, None, None, [], None, None, None),
        ("b1", "buyer", None, "Dune", None, None, None, "4200 units", "1800 in stock"),
        ("b2", "buyer", None, "Dune", None, None, None, "many", None),
        ("u1", "pilot", "x", None, None, None, None, None, None),
    ]
    got = {r.request_id: r for r in rules.agent_fact_sheets(spark.createDataFrame(rows, REQUEST)).collect()}
    assert {k: r.facts for k, r in got.items()} == {
        "t1": "Brief received: tiny",
        "t2": "",
        "s1": "Concept: Dune",
        "m1": "Concept: Dune\nTarget markets: EU, UK\nMaterial classification:\n  Polyester: synthetic\n"
              "Synthetic materials: 1\nNatural materials: 0",
        "m2": "Concept: ",
        "b1": "Concept: Dune\nForecast demand: 4200.0 units\nCommitted inventory: 1800.0 units\n"
              "Demand-to-inventory ratio: 2.33\nRisk band: high",
        "b2": "Concept: Dune\nForecast summary: many\nInventory summary: ",
        "u1": "",
    }
    assert {k for k, r in got.items() if r.note is None} == {"m1", "b1"}


def test_momentum_compares_shares_of_two_periods(spark):
    end = datetime(2026, 3, 1)
    ages = [("a", 0), ("a", 27), ("b", 1), ("b", 28), ("b", 55), ("c", 56), ("c", None), ("a", -1)]
    rows = [("s", c, None, None if d is None else end - timedelta(days=d)) for c, d in ages]
    signals = spark.createDataFrame(rows, "season string, colour string, silhouette string, captured_at timestamp")
    got = {r.colour: (r.recent_signals, r.previous_signals, round(r.share_change, 6))
           for r in gold.trend_momentum(signals, end).collect()}
    assert got == {"a": (2, 0, round(2 / 3, 6)), "b": (1, 2, round(1 / 3 - 1, 6)), "c": (0, 0, 0.0)}
