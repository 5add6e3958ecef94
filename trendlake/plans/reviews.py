"""Jobs over the decision log, task events, artifacts and agent requests (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import events, prompts, rules, silver, workflow
from trendlake.plans.layers import _lake
from trendlake.sources.lake import Lake, read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_requests")


# ---------------------------------------------------------------- approvals


def approval_stage(spark: SparkSession, root: str) -> DataFrame:
    return workflow.approval_stage(read_table(spark, root, "decisions"))


def approval_stage_timeline(spark: SparkSession, root: str) -> DataFrame:
    return workflow.approval_stage_timeline(read_table(spark, root, "decisions"))


def approval_stage_entries(spark: SparkSession, root: str) -> DataFrame:
    return workflow.approval_stage_entries(approval_stage_timeline(spark, root))


def approval_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    return workflow.approval_stage_summary(approval_stage(spark, root))


# ---------------------------------------------------------------- task log


def event_progress(spark: SparkSession, root: str) -> DataFrame:
    return events.event_progress(read_table(spark, root, "task_events"))


def event_llm_text(spark: SparkSession, root: str) -> DataFrame:
    return events.event_llm_text(read_table(spark, root, "task_events"))


def task_final_answer(spark: SparkSession, root: str) -> DataFrame:
    return events.task_final_answer(read_table(spark, root, "task_events"))


def task_progress_timeline(spark: SparkSession, root: str) -> DataFrame:
    return events.task_progress_timeline(read_table(spark, root, "task_events"))


def new_artifacts(spark: SparkSession, root: str, seen: DataFrame | None = None) -> DataFrame:
    return events.new_artifacts(read_table(spark, root, "artifacts"), seen)


def artifact_kind(spark: SparkSession, root: str) -> DataFrame:
    return events.artifact_kind(read_table(spark, root, "artifacts"))


def artifact_render_batch(spark: SparkSession, root: str) -> DataFrame:
    return events.artifact_render_batch(read_table(spark, root, "artifacts"))


def task_log_digest(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Digest per conversation; final answers and rendered artifacts are written as tables."""
    lake = _lake(spark, lake, "task_log_digest")
    answers = lake.overwrite(task_final_answer(spark, root), "tasks", "final_answers")
    rendered = lake.overwrite(artifact_render_batch(spark, root), "tasks", "rendered_artifacts")
    return events.task_log_digest(answers, rendered, read_table(spark, root, "artifacts"))


# ---------------------------------------------------------------- requests


def extract_first_number(spark: SparkSession, root: str) -> DataFrame:
    return rules.extract_first_number(_requests(spark, root))


def supply_risk(spark: SparkSession, root: str) -> DataFrame:
    return rules.supply_risk(_requests(spark, root))


def classify_materials(spark: SparkSession, root: str) -> DataFrame:
    return rules.classify_materials(_requests(spark, root))


def material_assessment(spark: SparkSession, root: str) -> DataFrame:
    return rules.material_assessment(_requests(spark, root))


def validate_brief(spark: SparkSession, root: str) -> DataFrame:
    return rules.validate_brief(_requests(spark, root))


def validate_story_input(spark: SparkSession, root: str) -> DataFrame:
    return rules.validate_story_input(_requests(spark, root))


def request_triage(spark: SparkSession, root: str) -> DataFrame:
    return rules.request_triage(_requests(spark, root))


def agent_fact_sheets(spark: SparkSession, root: str) -> DataFrame:
    return rules.agent_fact_sheets(_requests(spark, root))


def prompt_buyer(spark: SparkSession, root: str, instruction: str = "") -> DataFrame:
    return prompts.prompt_buyer(_requests(spark, root), instruction)


def prompt_storytelling(spark: SparkSession, root: str, instruction: str = "") -> DataFrame:
    return prompts.prompt_storytelling(_requests(spark, root), instruction)


def prompt_sustainability(spark: SparkSession, root: str, instruction: str = "") -> DataFrame:
    return prompts.prompt_sustainability(_requests(spark, root), instruction)


def sku_supply_risk(spark: SparkSession, root: str, from_date: str = "2000-01-01") -> DataFrame:
    sales = silver.silver_sales_history(read_table(spark, root, "sales_history_raw"))
    stock = silver.silver_inventory(read_table(spark, root, "inventory_raw"))
    return rules.sku_supply_risk(sales, stock, from_date)
