"""Deterministic business rules applied to whole request and table frames.

Every rule is a row-level expression over a request's own columns, so applying it to a
table is a single projection with no shuffle. ``sku_supply_risk`` is the one table-level
rule: it totals demand and stock per SKU (partial aggregation absorbs hot SKUs) and joins
the two totals on the SKU.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import (
    first_number,
    python_float_text,
    round2_exact,
    ustrip,
    ustrip_or_empty,
)

# Material vocabularies, compared after stripping and lower-casing.
SYNTHETIC_MATERIALS = (
    "polyester", "recycled polyester", "nylon", "acrylic", "elastane", "spandex",
    "polyamide", "pvc", "acetate",
)
NATURAL_MATERIALS = (
    "cotton", "organic cotton", "wool", "merino wool", "linen", "silk", "hemp", "down",
    "leather", "cashmere",
)

MIN_BRIEF_CHARS = 15
HIGH_RISK_RATIO = 2.0
MODERATE_RISK_RATIO = 1.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- supply risk


def demand_ratio(demand: Column, inventory: Column) -> Column:
    """Demand over inventory rounded to two places; +Infinity for zero inventory.

    NULL when either figure is missing. Rounding happens before banding, from the double's
    exact value.
    """
    raw = F.try_divide(demand.cast("double"), inventory.cast("double"))
    return (
        F.when(demand.isNull() | inventory.isNull(), F.lit(None).cast("double"))
        .when(inventory == 0, F.lit(float("inf")))
        .otherwise(round2_exact(raw))
    )


def risk_band(ratio: Column) -> Column:
    return (
        F.when(ratio.isNull(), F.lit(None).cast("string"))
        .when(ratio >= HIGH_RISK_RATIO, F.lit("high"))
        .when(ratio >= MODERATE_RISK_RATIO, F.lit("moderate"))
        .otherwise(F.lit("low"))
    )


def extract_first_number(requests: DataFrame) -> DataFrame:
    """First number in the forecast and inventory summaries of each buyer request."""
    return requests.filter(F.col("agent") == "buyer").select(
        "request_id",
        first_number("forecast_summary").alias("forecast_units"),
        first_number("inventory_summary").alias("inventory_units"),
    )


def supply_risk(requests: DataFrame) -> DataFrame:
    """Ratio and risk band of each buyer request, from its two text summaries."""
    nums = requests.filter(F.col("agent") == "buyer").select(
        "request_id",
        "concept",
        first_number("forecast_summary").alias("demand_units"),
        first_number("inventory_summary").alias("inventory_units"),
    )
    ratio = demand_ratio(F.col("demand_units"), F.col("inventory_units"))
    return nums.select("*", ratio.alias("ratio")).withColumn("risk_band", risk_band(F.col("ratio")))


def supply_risk_facts(risk: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact block a buyer model reads, one line per figure, from ``supply_risk`` rows."""
    joined = risk.join(
        requests.select("request_id", "forecast_summary", "inventory_summary"), "request_id"
    )
    concept = F.coalesce(F.col("concept"), F.lit(""))
    with_figures = F.concat(
        F.lit("Concept: "), concept, F.lit("\n"),
        F.lit("Forecast demand: "), python_float_text(F.col("demand_units")), F.lit(" units\n"),
        F.lit("Committed inventory: "), python_float_text(F.col("inventory_units")),
        F.lit(" units\n"),
        F.lit("Demand-to-inventory ratio: "), python_float_text(F.col("ratio")), F.lit("\n"),
        F.lit("Risk band: "), F.col("risk_band"), F.lit("\n"),
    )
    without = F.concat(
        F.lit("Concept: "), concept, F.lit("\n"),
        F.lit("Forecast summary: "), F.coalesce(F.col("forecast_summary"), F.lit("")), F.lit("\n"),
        F.lit("Inventory summary: "), F.coalesce(F.col("inventory_summary"), F.lit("")),
        F.lit("\n"),
        F.lit("Note: the demand-to-inventory ratio could not be calculated from these summaries.\n"),
    )
    return joined.select(
        "request_id", F.when(F.col("ratio").isNull(), without).otherwise(with_figures).alias("facts")
    )


def sku_supply_risk(
    sales: DataFrame, inventory: DataFrame, from_date: date | str = "2000-01-01"
) -> DataFrame:
    """Per SKU: units sold since ``from_date`` against stock on hand over all warehouses."""
    demand = (
        sales.filter(F.col("sale_date") >= F.lit(from_date).cast("date"))
        .groupBy("sku")
        .agg(F.sum("units_sold").cast("bigint").alias("demand_units"))
    )
    stock = inventory.groupBy("sku").agg(
        F.sum("quantity_on_hand").cast("bigint").alias("_stock")
    )
    joined = demand.join(stock, "sku", "left").select(
        "sku", "demand_units", F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint").alias("inventory_units")
    )
    ratio = demand_ratio(F.col("demand_units"), F.col("inventory_units"))
    return joined.select("*", ratio.alias("ratio")).withColumn("risk_band", risk_band(F.col("ratio")))


# ---------------------------------------------------------------- materials


def material_class(m: Column) -> Column:
    """synthetic, natural or unclassified, after stripping and lower-casing; NULL is unclassified."""
    key = F.lower(ustrip_or_empty(m))
    return (
        F.when(key.isin(*SYNTHETIC_MATERIALS), F.lit("synthetic"))
        .when(key.isin(*NATURAL_MATERIALS), F.lit("natural"))
        .otherwise(F.lit("unclassified"))
    )


def classify_materials(requests: DataFrame) -> DataFrame:
    """One row per listed material of each sustainability request, with its class."""
    return (
        requests.filter(F.col("agent") == "sustainability")
        .select("request_id", F.posexplode("materials").alias("position", "material"))
        .select(
            "request_id",
            F.col("position").cast("int").alias("position"),
            "material",
            material_class(F.col("material")).alias("material_class"),
        )
    )


def _count_class(materials: Column, cls: str) -> Column:
    return F.size(F.filter(materials, lambda m: material_class(m) == cls))


def markets_text(markets: Column) -> Column:
    return F.when(F.coalesce(F.size(markets), F.lit(0)) <= 0, F.lit("not specified")).otherwise(
        F.array_join(markets, ", ")
    )


def material_assessment(requests: DataFrame) -> DataFrame:
    """Per sustainability request: class counts, markets and whether materials are missing."""
    mats = F.col("materials")
    missing = mats.isNull() | (F.size(mats) == 0)
    return requests.filter(F.col("agent") == "sustainability").select(
        "request_id",
        "concept",
        F.when(missing, F.lit("missing_materials")).otherwise(F.lit("ok")).alias("status"),
        F.when(~missing, _count_class(mats, "synthetic")).cast("int").alias("synthetic_count"),
        F.when(~missing, _count_class(mats, "natural")).cast("int").alias("natural_count"),
        F.when(~missing, _count_class(mats, "unclassified")).cast("int").alias("unclassified_count"),
        markets_text(F.col("target_markets")).alias("markets"),
    )


def material_facts() -> Column:
    """Fact block of a sustainability request (a column over the request row)."""
    mats = F.coalesce(F.col("materials"), F.array().cast("array<string>"))
    lines = F.array_join(
        F.transform(
            mats,
            lambda m: F.concat(F.lit("  "), F.coalesce(m, F.lit("")), F.lit(": "), material_class(m)),
        ),
        "\n",
    )
    return F.concat(
        F.lit("Concept: "), F.coalesce(F.col("concept"), F.lit("")), F.lit("\n"),
        F.lit("Target markets: "), markets_text(F.col("target_markets")), F.lit("\n"),
        F.lit("Material classification:\n"), lines, F.lit("\n"),
        F.lit("Synthetic materials: "), _count_class(mats, "synthetic").cast("string"), F.lit("\n"),
        F.lit("Natural materials: "), _count_class(mats, "natural").cast("string"), F.lit("\n"),
    )


# ---------------------------------------------------------------- input checks


def brief_status(brief: Column) -> Column:
    clean = ustrip_or_empty(brief)
    return (
        F.when(clean == "", F.lit("missing"))
        .when(F.char_length(clean) < MIN_BRIEF_CHARS, F.lit("short"))
        .otherwise(F.lit("ok"))
    )


def validate_brief(requests: DataFrame) -> DataFrame:
    """Status and stripped text of each creative brief."""
    clean = ustrip_or_empty(F.col("brief"))
    return requests.filter(F.col("agent") == "trend").select(
        "request_id",
        brief_status(F.col("brief")).alias("brief_status"),
        F.when(clean != "", clean).alias("brief_clean"),
    )


def story_status(concept: Column, audience: Column) -> Column:
    return (
        F.when(ustrip_or_empty(concept) == "", F.lit("missing_concept"))
        .when(ustrip_or_empty(audience) == "", F.lit("missing_audience"))
        .otherwise(F.lit("ok"))
    )


def validate_story_input(requests: DataFrame) -> DataFrame:
    concept = ustrip(F.col("concept"))
    audience = ustrip(F.col("target_audience"))
    return requests.filter(F.col("agent") == "storytelling").select(
        "request_id",
        story_status(F.col("concept"), F.col("target_audience")).alias("status"),
        F.when(concept != "", concept).alias("concept_clean"),
        F.when(audience != "", audience).alias("audience_clean"),
    )


def request_status(agent: Column | None = None) -> Column:
    """The input check of each request's own agent, as one status value."""
    agent = F.col("agent") if agent is None else agent
    mats = F.col("materials")
    missing_materials = mats.isNull() | (F.size(mats) == 0)
    ratio = demand_ratio(first_number("forecast_summary"), first_number("inventory_summary"))
    return (
        F.when(agent == "trend", brief_status(F.col("brief")))
        .when(agent == "storytelling", story_status(F.col("concept"), F.col("target_audience")))
        .when(
            agent == "sustainability",
            F.when(missing_materials, F.lit("missing_materials")).otherwise(F.lit("ok")),
        )
        .when(agent == "buyer", F.coalesce(risk_band(ratio), F.lit("no_figures")))
        .otherwise(F.lit("unknown_agent"))
    )


def request_triage(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "agent", request_status().alias("status"))


# ---------------------------------------------------------------- fact sheets

# What a model is told when a request fails, or only just passes, its input check.
STATUS_NOTES = {
    "short": "The brief is short; ask for more detail or state your assumptions.",
    "missing": "No brief was given.",
    "missing_concept": "No concept was given.",
    "missing_audience": "No target audience was given.",
    "missing_materials": "No materials were listed.",
    "no_figures": "The demand-to-inventory ratio could not be calculated from the summaries.",
    "unknown_agent": "No agent of this name exists.",
}


def status_note(status: Column) -> Column:
    """The note for a triage status; NULL where nothing is short or missing."""
    notes = F.create_map(*[F.lit(x) for pair in STATUS_NOTES.items() for x in pair])
    return F.try_element_at(notes, status)


def _lines(*parts: tuple[str, Column]) -> Column:
    return F.concat_ws("\n", *[F.concat(F.lit(label), F.coalesce(value, F.lit(""))) for label, value in parts])


def agent_fact_sheets(requests: DataFrame) -> DataFrame:
    """Per request: its triage status, the checked facts its agent reads, and a note on gaps."""
    status = F.col("status")
    brief, story = ustrip_or_empty(F.col("brief")), ustrip_or_empty(F.col("concept"))
    concept = ("Concept: ", F.col("concept"))
    units = first_number("forecast_summary"), first_number("inventory_summary")
    trend = F.when(status == "ok", _lines(("Creative brief: ", brief))).when(
        status == "short", _lines(("Brief received: ", brief))
    )
    storytelling = F.when(status == "missing_audience", _lines(("Concept: ", story))).when(
        status == "ok", _lines(("Concept: ", story), ("Target audience: ", ustrip_or_empty(F.col("target_audience"))))
    )
    sustainability = F.when(status == "missing_materials", _lines(concept)).otherwise(
        F.regexp_replace(material_facts(), r"\n\z", "")
    )
    buyer = F.when(
        status == "no_figures",
        _lines(concept, ("Forecast summary: ", F.col("forecast_summary")),
               ("Inventory summary: ", F.col("inventory_summary"))),
    ).otherwise(
        _lines(
            concept,
            ("Forecast demand: ", F.concat(python_float_text(units[0]), F.lit(" units"))),
            ("Committed inventory: ", F.concat(python_float_text(units[1]), F.lit(" units"))),
            ("Demand-to-inventory ratio: ", python_float_text(demand_ratio(*units))),
            ("Risk band: ", status),
        )
    )
    agent = F.col("agent")
    facts = (
        F.when(agent == "trend", trend)
        .when(agent == "storytelling", storytelling)
        .when(agent == "sustainability", sustainability)
        .when(agent == "buyer", buyer)
    )
    return requests.withColumn("status", request_status()).select(
        "request_id", "agent", "status", F.coalesce(facts, F.lit("")).alias("facts"), status_note(status).alias("note")
    )
