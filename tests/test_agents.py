"""Model application and agent batches: one model per partition, errors per row."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators import models
from trendlake.plans import agents


class Picky:
    """A made-up model that refuses prompts mentioning 'boom'."""

    def __call__(self, prompts):
        out = []
        for p in prompts:
            if "boom" in p:
                raise RuntimeError("refused")
            out.append(p.upper())
        return out


def test_failing_prompt_becomes_one_error_row(spark):
    df = spark.createDataFrame([("a", "hello"), ("b", "boom"), ("c", "world"), ("d", None)], "request_id string, prompt string")
    rows = {r.request_id: r for r in models.model_apply(df.repartition(1), Picky).collect()}
    assert rows["a"].answer == "HELLO" and rows["a"].error is None
    assert rows["b"].answer is None and "refused" in rows["b"].error
    assert rows["c"].answer == "WORLD"
    assert rows["d"].answer is None and rows["d"].error == "no prompt"


def test_draft_model_is_deterministic(spark):
    df = spark.createDataFrame([("a", "x\ny")], "request_id string, prompt string")
    first = models.model_apply(df).collect()[0].answer
    assert first == models.model_apply(df).collect()[0].answer
    assert first.endswith(": x")


def test_blocked_requests_never_reach_the_model(spark, sf001, lake):
    out = agents.agent_request_batch(spark, sf001, lake=lake)
    blocked = out.filter(F.col("status").isin(*agents.BLOCKED))
    assert blocked.filter(F.col("answer").isNotNull()).count() == 0
    assert blocked.filter(~F.col("error").startswith("input check: ")).count() == 0
    passed = out.filter(~F.col("status").isin(*agents.BLOCKED))
    assert passed.filter(F.col("answer").isNull()).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/agent_requests.parquet").count()


def test_review_flow_passes_answers_on(spark, sf001, lake):
    out = agents.collection_review_flow(spark, sf001, lake=lake).collect()
    assert out and all(r.story_answer is not None for r in out)
    steps = lake.read("agents", "review_story_answer").select("concept").distinct().count()
    assert steps == len(out)


def test_trend_proposals_follow_brief_checks(spark, sf001, lake):
    out = agents.trend_proposal_batch(spark, sf001, lake=lake)
    trend = spark.read.parquet(f"{sf001}/agent_requests.parquet").filter("agent = 'trend'").count()
    assert out.count() == trend
    assert out.filter("brief_status = 'missing' AND answer IS NOT NULL").count() == 0
    assert out.filter("brief_status <> 'missing' AND answer IS NULL").count() == 0
    assert out.filter("brief_status <> 'missing' AND NOT prompt LIKE '%Relevant trend signals:%'").count() == 0


def test_buyer_commentary_carries_the_risk_facts(spark, sf001, lake):
    out = agents.buyer_commentary_batch(spark, sf001, lake=lake)
    buyers = spark.read.parquet(f"{sf001}/agent_requests.parquet").filter("agent = 'buyer'").count()
    assert out.count() == buyers
    with_band = out.filter(F.col("risk_band").isNotNull())
    assert with_band.filter(~F.col("prompt").contains("Risk band: ")).count() == 0
    assert out.filter(F.col("risk_band").isNull() & ~F.col("prompt").contains("could not be calculated")).count() == 0


def test_short_briefs_are_marked_and_unknown_agents_get_an_error(spark, lake):
    """Made-up requests through the shared answering step."""
    checked = spark.createDataFrame(
        [("a", "ok"), ("b", "short"), ("c", "unknown_agent"), ("d", "missing")], "request_id string, status string"
    )
    built = spark.createDataFrame([("a", "long brief"), ("b", "brief"), ("d", "x")], "request_id string, prompt string")
    got = {r.request_id: r for r in agents._answers(lake, checked, built, Picky, "status").collect()}
    assert got["a"].prompt == "long brief" and got["a"].answer == "LONG BRIEF"
    assert "Note: The brief is short" in got["b"].prompt and got["b"].answer is not None
    assert got["c"].answer is None and got["c"].error == "input check: unknown_agent"
    assert got["d"].prompt is None and got["d"].error == "input check: missing"


def test_equal_prompts_and_reruns_call_the_model_once(spark, lake, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def noted():
        # A made-up model that leaves a file per prompt it is asked, and refuses some at first.
        def answer(prompts):
            if any("boom" in p and not (calls / "calm").exists() for p in prompts):
                raise RuntimeError("refused")
            for p in prompts:
                (calls / f"{p}-{len(list(calls.glob(f'{p}-*')))}").touch()
            return [p.upper() for p in prompts]

        return answer

    rows = [("a", "one"), ("b", "one"), ("c", "two"), ("d", "boom"), ("e", None), (None, "two")]
    df = spark.createDataFrame(rows, "request_id string, prompt string").repartition(3)

    def ask(frame):
        return {(r.request_id, r.prompt): (r.answer, r.error) for r in agents.ask_once(lake, frame, noted).collect()}

    first = ask(df)
    assert first["a", "one"] == first["b", "one"] == ("ONE", None) and first[None, "two"] == ("TWO", None)
    assert first["d", "boom"] == (None, "RuntimeError: refused") and first["e", None] == (None, "no prompt")
    (calls / "calm").touch()
    again = ask(df.union(spark.createDataFrame([("f", "three")], df.schema)))
    assert again["d", "boom"] == ("BOOM", None) and again["f", "three"] == ("THREE", None) and again["a", "one"] == ("ONE", None)
    assert sorted(p.name for p in calls.iterdir()) == ["boom-0", "calm", "one-0", "three-0", "two-0"]
