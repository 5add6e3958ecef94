"""Edge cases of the column rules, cleaning and curation, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from trendlake.functions import parse, text
from trendlake.operators import gold, prompts, rules, silver


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    got = one_col(spark, [" 12 ", "abc", "3.7", "3000000000", "-3", "+5", "１２", "", None, "1e2", "٤"], parse.to_int_strict)
    assert got == [12, None, None, None, -3, 5, None, None, None, None, None]


def test_double_text(spark):
    got = one_col(spark, ["NaN", " 14.5", "0,35", "", "n/a", "1e2", "-0", "1.5", None], parse.to_double_strict)
    assert math.isnan(got[0])
    assert got[1:] == [14.5, None, None, None, 100.0, -0.0, 1.5, None]


def test_date_text(spark):
    got = one_col(spark, ["2026-01-05", "2026/01/05", "2026-02-30", "05-01-2026", ""], parse.to_date_strict)
    assert [d.isoformat() if d else None for d in got] == ["2026-01-05", None, None, None, None]


def test_timestamp_text(spark):
    vals = ["2026-05-03T10:22:01.123456", "2026-05-03 10:22:01", "2026-05-03T10:22:01+02:00",
            "03/05/2026 10:22", "n/a", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(F.date_format(parse.to_utc_timestamp_strict("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got[:3] == ["2026-05-03 10:22:01.123456", "2026-05-03 10:22:01.000000", "2026-05-03 08:22:01.000000"]
    assert got[3:] == [None, None, None, None]


def test_unicode_strip(spark):
    got = one_col(spark, ["　 a b\t", "\xa0 x\n", "\x1c y \x1f", None], text.ustrip)
    assert got == ["a b", "x", "y", None]


def test_sanitize_comment(spark):
    # Comments with control characters and emoji, made up for the test.
    long = "é" * 1999 + "😀" + "z" * 10
    got = one_col(spark, ["a\r\n\x00b", "it's\tfine", "", None, long], text.sanitize_comment)
    assert got[:4] == ["a  b", "it's\tfine", "", None]
    assert len(got[4]) == 2000 and got[4].endswith("😀")


def test_first_number(spark):
    vals = ["4,200", "AW26: 4200", "-5", "3.5k", "none", ".5", "1e3", "１２ units", None, "0 units"]
    assert one_col(spark, vals, text.first_number) == [4.0, 26.0, 5.0, 3.5, None, 5.0, 1.0, None, None, 0.0]


def test_supply_risk_rounding_and_bands(spark):
    pairs = [(4200.0, 1800.0), (399.0, 200.0), (999.0, 1000.0), (199.0, 200.0), (0.0, 0.0), (5.0, None)]
    df = spark.createDataFrame(pairs, "d double, i double")
    ratio = rules.demand_ratio(F.col("d"), F.col("i"))
    got = [(r.r, r.b) for r in df.select(ratio.alias("r"), rules.risk_band(ratio).alias("b")).collect()]
    assert got == [(2.33, "high"), (2.0, "high"), (1.0, "moderate"), (0.99, "low"), (float("inf"), "high"), (None, None)]


def test_materials(spark):
    got = one_col(spark, [" PVC ", "recycled nylon", "Down", "　Organic Cotton", None, ""], rules.material_class)
    assert got == ["synthetic", "unclassified", "natural", "natural", "unclassified", "unclassified"]


def _requests(spark, rows):
    schema = (
        "request_id string, agent string, brief string, concept string, materials array<string>, "
        "target_markets array<string>, forecast_summary string, inventory_summary string, "
        "target_audience string"
    )
    return spark.createDataFrame(rows, schema)


def test_material_assessment(spark):
    reqs = _requests(spark, [
        ("r1", "sustainability", None, "c", ["recycled polyester", "organic cotton", "down"], ["EU", None, "US"], None, None, None),
        ("r2", "sustainability", None, "c", [], None, None, None, None),
        ("r3", "sustainability", None, "c", None, [], None, None, None),
        ("r4", "sustainability", None, "c", ["wool", "wool", None], ["JP"], None, None, None),
    ])
    got = {r.request_id: r for r in rules.material_assessment(reqs).collect()}
    assert (got["r1"].synthetic_count, got["r1"].natural_count, got["r1"].unclassified_count) == (1, 2, 0)
    assert got["r1"].markets == "EU, US"
    assert got["r2"].status == "missing_materials" and got["r2"].synthetic_count is None
    assert got["r3"].markets == "not specified"
    assert (got["r4"].natural_count, got["r4"].unclassified_count) == (2, 1)
    rows = rules.classify_materials(reqs).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.position) for r in rows if r.request_id == "r4"] == [("r4", 0), ("r4", 1), ("r4", 2)]
    assert not [r for r in rows if r.request_id in ("r2", "r3")]


def test_brief_and_story_checks(spark):
    reqs = _requests(spark, [
        ("t1", "trend", None, None, None, None, None, None, None),
        ("t2", "trend", "\t", None, None, None, None, None, None),
        ("t3", "trend", " " + "a" * 14 + " ", None, None, None, None, None, None),
        ("t4", "trend", "a" * 15, None, None, None, None, None, None),
        ("t5", "trend", "　", None, None, None, None, None, None),
        ("s1", "storytelling", None, " ", None, None, None, None, ""),
        ("s2", "storytelling", None, "coat", None, None, None, None, " "),
        ("s3", "storytelling", None, " coat ", None, None, None, None, "teens"),
        ("x1", "other", None, None, None, None, None, None, None),
    ])
    briefs = {r.request_id: (r.brief_status, r.brief_clean) for r in rules.validate_brief(reqs).collect()}
    assert briefs == {"t1": ("missing", None), "t2": ("missing", None), "t3": ("short", "a" * 14),
                      "t4": ("ok", "a" * 15), "t5": ("missing", None)}
    stories = {r.request_id: (r.status, r.concept_clean, r.audience_clean) for r in rules.validate_story_input(reqs).collect()}
    assert stories == {"s1": ("missing_concept", None, None), "s2": ("missing_audience", "coat", None),
                       "s3": ("ok", "coat", "teens")}
    triage = {r.request_id: r.status for r in rules.request_triage(reqs).collect()}
    assert triage["x1"] == "unknown_agent" and triage["t3"] == "short"


def test_prompts(spark):
    reqs = _requests(spark, [
        ("b1", "buyer", None, None, None, None, "f", None, None),
        ("s1", "sustainability", None, "c", ["a", None, "b"], None, None, None, None),
        ("t1", "trend", "brief", None, None, None, None, None, None),
        ("t2", "trend", None, None, None, None, None, None, None),
    ])
    assert prompts.prompt_buyer(reqs, "Go.").first().prompt == (
        "Concept: \nDemand forecast summary: f\nInventory and supply summary: \nGo."
    )
    assert prompts.prompt_sustainability(reqs).first().prompt == "Concept: c\nMaterials: a, b\nTarget markets: \n"
    found = spark.createDataFrame([("t1", 2, "second"), ("t1", 1, "first")], "request_id string, rank int, document_text string")
    got = {r.request_id: r.prompt for r in prompts.prompt_trend(reqs, found).collect()}
    assert got["t1"] == "Brief: brief\nRelevant trend signals:\nfirst\nsecond\n"
    assert got["t2"] == "Brief: \nRelevant trend signals:\nNo prior signals retrieved.\n"


RAW_SIGNAL = (
    "signal_id string, source string, season string, colour string, silhouette string, "
    "captured_at string, payload string, ingestion_run_id string, ingested_at timestamp"
)


def ts(day):
    return datetime(2026, 3, day, tzinfo=timezone.utc)


def test_newest_invalid_row_removes_the_key(spark):
    # Made-up trend signals: an older valid row, a newer row without colour, a repeated row.
    raw = spark.createDataFrame([
        ("TR-1", "s", "Resort", "Neon", None, "2026-01-01T00:00:00", None, "r1", ts(1)),
        ("TR-1", "s", "Resort", None, None, "2026-01-02T00:00:00", None, "r2", ts(2)),
        ("TR-2", "s", "Resort", "Neon", None, "junk", None, "r2", ts(2)),
        ("TR-2", "s", "Resort", "Neon", None, "junk", None, "r2", ts(2)),
    ], RAW_SIGNAL)
    clean = silver.silver_trend_signals(raw).collect()
    assert [(r.signal_id, r.captured_at) for r in clean] == [("TR-2", None)]
    rejected = silver.rejected(silver.TREND_SIGNALS, raw).collect()
    assert [(r.signal_id, r.failed_rules) for r in rejected] == [("TR-1", ["has_colour"])]
    trends = gold.gold_trends(silver.silver_trend_signals(raw)).collect()
    assert [(t.trend_id, t.silhouette, t.signal_count) for t in trends] == [("Resort-Neon-na", None, 1)]
    doc = gold.gold_trend_documents(gold.gold_trends(silver.silver_trend_signals(raw)), ts(9)).first()
    assert doc.document_text == "Season: Resort. Colour: Neon. Silhouette: unspecified. Observed in 1 signals."
    # Without deduplication every raw row with a colour counts: TR-1's older row and TR-2 twice.
    declared = gold.declared_trend_counts(raw.filter(F.col("colour").isNotNull()), ts(9)).first()
    assert declared.signal_count == 3


def test_climate_bands(spark):
    temps = [9.9, 10.0, 18.0, 26.0, None, float("nan")]
    got = one_col(spark, temps, lambda c: gold.climate_band(c), "double")
    assert got == ["Cold", "Mild", "Warm", "Hot", "Hot", "Hot"]
    assert one_col(spark, temps, lambda c: gold.climate_band(c, "Unknown"), "double")[4:] == ["Unknown", "Unknown"]


def test_json_payload_fields(spark):
    raw = spark.createDataFrame(
        [("p1", '{"hashtags": ["#a", "#b"], "language": "en"}'), ("p2", '{"hashtags": [], "language": "es"}'),
         ("p3", '{"hashtags": ["#x"'), ("p4", None), ("p5", '{"hashtags": ["#ootd "]}')],
        "post_id string, payload string",
    )
    got = {r.post_id: (r.language, r.hashtag) for r in silver.json_payload_fields(raw).collect()}
    assert got == {"p1": ("en", "#a"), "p2": ("es", None), "p3": (None, None), "p4": (None, None), "p5": (None, "#ootd ")}


# Task events below are made up for the test; some are deliberately truncated JSON.
def _event(parts, ctx="ctx-1"):
    import json

    body = {"result": {"status": {"message": {"parts": parts}}}}
    if ctx is not None:
        body["result"]["contextId"] = ctx
    return json.dumps(body, ensure_ascii=False)


def _llm(*texts):
    return {"kind": "data", "data": {"type": "llm_response", "data": {"content": {"parts": [{"text": t} for t in texts]}}}}


def _progress(t):
    return {"kind": "data", "data": {"type": "agent_progress_update", "status_text": t}}


def test_valid_and_rejected_partition_the_candidates(spark, sf001):
    for spec in silver.FEEDS:
        raw = spark.read.parquet(f"{sf001}/{spec.raw}.parquet")
        cand = silver.candidates(spec, raw).count()
        kept = silver.clean(spec, raw).count()
        bad = silver.rejected(spec, raw)
        assert kept + bad.count() == cand
        assert bad.filter(F.size("failed_rules") == 0).count() == 0
    raw = spark.read.parquet(f"{sf001}/trend_signals_raw.parquet")
    keys_ok = silver.silver_trend_signals(raw).select("signal_id")
    keys_bad = silver.rejected(silver.TREND_SIGNALS, raw).select("signal_id")
    assert keys_ok.intersect(keys_bad).count() == 0


def test_python_float_text(spark):
    values = [4200.0, 78.52, 0.5, 1e7, 12345678.9, 3e9, 1e16, 1.5e16, 0.0001, 0.00015, 1e-05, -2.5, None,
              float("inf"), float("nan"), 0.0, 123456789012345.0]
    got = one_col(spark, values, text.python_float_text, "double")
    assert got == [repr(v) if v is not None and v == v and v != float("inf") else
                   ("None" if v is None else ("inf" if v == float("inf") else "nan")) for v in values]


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    import random

    for spec in (silver.TREND_SIGNALS, silver.INVENTORY):
        raw = spark.read.parquet(f"{sf001}/{spec.raw}.parquet")
        rows = raw.collect()
        random.Random(11).shuffle(rows)
        shuffled = spark.createDataFrame(rows, raw.schema).repartition(5)
        a = sorted(map(repr, silver.clean(spec, raw).collect()))
        b = sorted(map(repr, silver.clean(spec, shuffled).collect()))
        assert a == b
