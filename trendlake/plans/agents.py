"""Agent request jobs: input checks, prompts and model answers for whole request tables.

Requests that fail their agent's input check are answered with an error and never reach
the model. Answers are kept in the lake by model and prompt, so equal prompts, later steps and
reruns don't call the model again; prompts that failed are asked anew by the next run. The text
model is a factory argument; the default is a deterministic stand-in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.text import python_float_text, ustrip
from trendlake.operators import models, prompts, retrieval, rules, silver, workflow
from trendlake.plans.layers import _lake
from trendlake.plans.retrieval import brief_queries, trend_documents
from trendlake.sources.lake import Lake, materialize, read_table

BLOCKED = ("missing", "missing_concept", "missing_audience", "missing_materials", "unknown_agent")


def ask_once(lake: Lake, asked: DataFrame, factory: models.ModelFactory) -> DataFrame:
    """``(request_id, prompt, answer, error)`` for every row, calling the model only for new prompts.

    Answers are kept under the name of the factory's function or class.
    """
    model = F.lit(getattr(factory, "__qualname__", type(factory).__qualname__))
    rows = materialize(asked.select("request_id", "prompt", F.sha2("prompt", 256).alias("prompt_hash")))
    new = rows.groupBy("prompt_hash").agg(F.any_value("prompt").alias("prompt"))
    if lake.exists("agents", "model_answers"):
        known = lake.read("agents", "model_answers").filter(F.col("model") == model)
        new = new.join(known, "prompt_hash", "left_anti")
    # Stored before anything reads it, so that no answer is asked for twice.
    answered = materialize(models.model_apply(new, factory, id_col="prompt_hash")).withColumnRenamed("request_id", "prompt_hash")
    good = answered.filter("error is null").select(model.alias("model"), "prompt_hash", "answer")
    stored = lake.append(good, "agents", "model_answers").filter(F.col("model") == model)
    # Two runs at a time may have asked the same.
    answers = stored.groupBy("prompt_hash").agg(F.min("answer").alias("answer")).withColumn("error", F.lit(None).cast("string"))
    failed = answered.filter("error is not null").select("prompt_hash", "answer", "error")
    found = answers.unionByName(failed).withColumnRenamed("prompt_hash", "_hash")
    return rows.join(found, F.col("prompt_hash").eqNullSafe(F.col("_hash")), "left").select("request_id", "prompt", "answer", "error")


def _answers(lake: Lake, checked: DataFrame, built: DataFrame, factory: models.ModelFactory, status_col: str) -> DataFrame:
    """``checked`` requests with ``prompt``, ``answer`` and ``error``.

    Only requests whose status passes get a prompt, with a note if their brief is short; the others
    get an error that names the status.
    """
    status = F.col(status_col)
    blocked = status.isin(*BLOCKED)
    note = F.when(status == "short", F.concat(F.lit("\nNote: "), rules.status_note(status))).otherwise(F.lit(""))
    asked = checked.filter(~blocked).join(built, "request_id").select(
        "request_id", F.concat("prompt", note).alias("prompt")
    )
    joined = checked.join(ask_once(lake, asked, factory), "request_id", "left")
    return joined.withColumn(
        "error", F.when(blocked, F.concat(F.lit("input check: "), status)).otherwise(F.col("error"))
    )


def request_prompts(requests: DataFrame, signals_raw: DataFrame, instruction: str = "") -> DataFrame:
    """One prompt per request, built by its own agent's rule (trend prompts carry retrieved documents)."""
    found = retrieval.top_k_exact(brief_queries(requests), trend_documents(signals_raw))
    trend = prompts.prompt_trend(requests, found, instruction)
    facts = rules.supply_risk_facts(rules.supply_risk(requests), requests)
    others = requests.filter(F.col("agent") != "trend").join(facts, "request_id", "left").select(
        "request_id",
        F.when(F.col("agent") == "buyer", F.concat(prompts.buyer_prompt(), F.coalesce(F.col("facts"), F.lit("")), F.lit(instruction)))
        .when(F.col("agent") == "sustainability",
              F.concat(prompts.sustainability_prompt(), rules.material_facts(), F.lit(instruction)))
        .when(F.col("agent") == "storytelling", prompts.storytelling_prompt(instruction))
        .alias("prompt"),
    )
    return trend.unionByName(others)


def model_apply(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Every request's prompt run through the text model, with an answer or an error per row.

    Requests for an unknown agent have no prompt, which is their error.
    """
    lake = _lake(spark, lake, "model_apply")
    requests = read_table(spark, root, "agent_requests")
    return ask_once(lake, request_prompts(requests, read_table(spark, root, "trend_signals_raw")), factory)


def agent_request_batch(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Route each queued request by agent, check its input, prompt the model, store answers."""
    lake = _lake(spark, lake, "agent_request_batch")
    requests = read_table(spark, root, "agent_requests")
    status = rules.request_triage(requests)
    built = request_prompts(requests, read_table(spark, root, "trend_signals_raw"))
    out = _answers(lake, status, built, factory, "status").select(
        "request_id", "agent", "status", "prompt", "answer", "error"
    )
    return lake.overwrite(out, "agents", "answers")


def trend_proposal_batch(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Per creative brief: validate, retrieve close trend documents, prompt, ask for directions."""
    lake = _lake(spark, lake, "trend_proposal_batch")
    requests = read_table(spark, root, "agent_requests")
    checked = rules.validate_brief(requests)
    found = retrieval.top_k_exact(brief_queries(requests), trend_documents(read_table(spark, root, "trend_signals_raw")))
    built = prompts.prompt_trend(requests, found, "Propose three concept directions for this brief.")
    out = _answers(lake, checked, built, factory, "brief_status").select(
        "request_id", "brief_status", "prompt", "answer", "error"
    )
    return lake.overwrite(out, "agents", "trend_proposals")


def buyer_commentary_batch(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Per buyer request: supply-risk facts, prompt, and the model's feasibility commentary."""
    lake = _lake(spark, lake, "buyer_commentary_batch")
    requests = read_table(spark, root, "agent_requests")
    risk = rules.supply_risk(requests)
    facts = rules.supply_risk_facts(risk, requests)
    buyer = requests.filter(F.col("agent") == "buyer").join(facts, "request_id").select(
        "request_id",
        F.concat(prompts.buyer_prompt(), F.col("facts"), F.lit("Comment on the feasibility of this plan.")).alias("prompt"),
    )
    answers = ask_once(lake, buyer, factory)
    out = risk.join(answers, "request_id").select("request_id", "ratio", "risk_band", "prompt", "answer", "error")
    return lake.overwrite(out, "agents", "buyer_commentary")


def modification_rework(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Each collection's open modification requests, answered by the agent of its current stage.

    The prompt names the newest request, so a request that repeats an earlier one's words is asked
    again, while a rerun over the same log calls the model only for prompts that failed.
    """
    lake = _lake(spark, lake, "modification_rework")
    pending = materialize(workflow.open_modifications(read_table(spark, root, "decisions")))
    prompt = F.concat(
        F.lit("You are the "), "agent", F.lit(" agent. Revise your last proposal as the reviewers ask.\nCollection: "),
        F.coalesce("collection_id", F.lit("unnamed")), F.lit("\nRequest: "), F.coalesce("last_request", F.lit("unnamed")),
        F.lit("\n"), "request_text",
    )
    answers = ask_once(lake, pending.select(F.col("collection_id").alias("request_id"), prompt.alias("prompt")), factory)
    out = pending.join(answers, F.col("collection_id").eqNullSafe(F.col("request_id")), "left").select(
        "collection_id", "stage_name", "agent", "requests", "request_text", "answer", "error"
    )
    return lake.overwrite(out, "agents", "modification_rework")


def _concepts(requests: DataFrame) -> DataFrame:
    """Collection concepts named in requests, with the materials, markets and audience given for them."""
    named = requests.filter(F.col("concept").isNotNull()).withColumn("concept_key", ustrip(F.col("concept")))
    named = named.filter(F.col("concept_key") != "")
    sus = F.col("agent") == "sustainability"
    story = F.col("agent") == "storytelling"
    return named.groupBy("concept_key").agg(
        F.min_by(F.when(sus, F.col("materials")), F.when(sus, F.col("request_id"))).alias("materials"),
        F.min_by(F.when(sus, F.col("target_markets")), F.when(sus, F.col("request_id"))).alias("target_markets"),
        F.min_by(F.when(story, F.col("target_audience")), F.when(story, F.col("request_id"))).alias("target_audience"),
    ).select(F.sha2(F.col("concept_key"), 256).alias("request_id"), F.col("concept_key").alias("concept"),
             "materials", "target_markets", "target_audience")


def _step(lake: Lake, rows: DataFrame, prompt: Column, factory: models.ModelFactory, name: str) -> DataFrame:
    """Ask the model once per row and store the rows with their answers."""
    answered = ask_once(lake, rows.select("request_id", prompt.alias("prompt")), factory)
    joined = rows.join(
        answered.select("request_id", F.col("answer").alias(name), F.col("error").alias(f"{name}_error")),
        "request_id",
    )
    return lake.overwrite(joined, "agents", f"review_{name}")


def collection_review_flow(
    spark: SparkSession, root: str, factory: models.ModelFactory = models.draft_model, lake: Lake | None = None
) -> DataFrame:
    """Each collection concept through the trend, sustainability, buyer and storytelling agents in turn.

    Every step's prompt carries the previous step's answer. The buyer step reads the
    portfolio's sold demand and stock on hand from the clean sales and inventory tables.
    """
    lake = _lake(spark, lake, "collection_review_flow")
    requests = read_table(spark, root, "agent_requests")
    concepts = _concepts(requests)
    docs = trend_documents(read_table(spark, root, "trend_signals_raw"))
    found = retrieval.top_k_exact(concepts.select("request_id", F.col("concept").alias("brief_clean")), docs)
    signals = prompts.ranked_texts(found)
    rows = lake.overwrite(concepts.join(signals, "request_id", "left"), "agents", "review_concepts")

    demand = silver.silver_sales_history(read_table(spark, root, "sales_history_raw")).agg(F.sum("units_sold")).first()[0]
    stock = silver.silver_inventory(read_table(spark, root, "inventory_raw")).agg(F.sum("quantity_on_hand")).first()[0]

    rows = _step(lake, rows.withColumn("brief", F.col("concept")),
                 prompts.trend_prompt(F.col("signal_texts"), "Propose a concept direction.\n"),
                 factory, "trend_answer")
    no_materials = F.when(F.coalesce(F.size("materials"), F.lit(0)) <= 0,
                          F.lit(f"Note: {rules.STATUS_NOTES['missing_materials']}\n")).otherwise(F.lit(""))
    rows = _step(lake, rows, F.concat(rules.material_facts(), no_materials, F.lit("Trend direction: "),
                                F.coalesce(F.col("trend_answer"), F.lit("")), F.lit("\n")), factory,
                 "sustainability_answer")
    rows = rows.withColumn("forecast_summary", F.lit(f"portfolio demand: {demand} units")).withColumn(
        "inventory_summary", F.lit(f"stock on hand: {stock} units"))
    ratio = rules.demand_ratio(F.lit(demand).cast("double"), F.lit(stock).cast("double"))
    risk = F.coalesce(F.concat(F.lit("Portfolio demand-to-inventory ratio: "), python_float_text(ratio),
                               F.lit("\nRisk band: "), rules.risk_band(ratio), F.lit("\n")), F.lit(""))
    rows = _step(lake, rows, F.concat(prompts.buyer_prompt(), risk, F.lit("Sustainability assessment: "),
                                F.coalesce(F.col("sustainability_answer"), F.lit("")), F.lit("\n")), factory,
                 "buyer_answer")
    rows = _step(lake, rows, F.concat(prompts.storytelling_prompt(), F.lit("Buyer commentary: "),
                                F.coalesce(F.col("buyer_answer"), F.lit("")), F.lit("\n")), factory,
                 "story_answer")
    error = F.coalesce(*[F.col(f"{n}_error") for n in
                         ("trend_answer", "sustainability_answer", "buyer_answer", "story_answer")])
    out = rows.select("concept", "trend_answer", "sustainability_answer", "buyer_answer", "story_answer",
                      error.alias("error"))
    return lake.overwrite(out, "agents", "collection_reviews")
