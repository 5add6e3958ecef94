"""Prompts for the four specialist agents, built as native string expressions.

A prompt is a set of ``Label: value`` lines, each ending in a newline, followed by a caller's
instruction. NULL values print as empty text; values are used as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_SIGNALS = "No prior signals retrieved."


def _v(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _joined(c: str) -> Column:
    return F.coalesce(F.array_join(F.col(c), ", "), F.lit(""))


def _lines(*parts: tuple[str, Column]) -> Column:
    pieces: list[Column] = []
    for label, value in parts:
        pieces += [F.lit(label), value, F.lit("\n")]
    return F.concat(*pieces)


def buyer_prompt(instruction: str = "") -> Column:
    return F.concat(
        _lines(
            ("Concept: ", _v("concept")),
            ("Demand forecast summary: ", _v("forecast_summary")),
            ("Inventory and supply summary: ", _v("inventory_summary")),
        ),
        F.lit(instruction),
    )


def storytelling_prompt(instruction: str = "") -> Column:
    return F.concat(
        _lines(("Concept: ", _v("concept")), ("Target audience: ", _v("target_audience"))),
        F.lit(instruction),
    )


def sustainability_prompt(instruction: str = "") -> Column:
    return F.concat(
        _lines(
            ("Concept: ", _v("concept")),
            ("Materials: ", _joined("materials")),
            ("Target markets: ", _joined("target_markets")),
        ),
        F.lit(instruction),
    )


def trend_prompt(signal_texts: Column, instruction: str = "") -> Column:
    """Brief line, then the retrieved document texts in rank order, one per line."""
    signals = F.when(
        F.coalesce(F.size(signal_texts), F.lit(0)) > 0,
        F.concat(F.array_join(signal_texts, "\n"), F.lit("\n")),
    ).otherwise(F.lit(NO_SIGNALS + "\n"))
    return F.concat(
        F.lit("Brief: "), _v("brief"), F.lit("\n"), F.lit("Relevant trend signals:\n"), signals,
        F.lit(instruction),
    )


def prompt_buyer(requests: DataFrame, instruction: str = "") -> DataFrame:
    return requests.filter(F.col("agent") == "buyer").select(
        "request_id", buyer_prompt(instruction).alias("prompt")
    )


def prompt_storytelling(requests: DataFrame, instruction: str = "") -> DataFrame:
    return requests.filter(F.col("agent") == "storytelling").select(
        "request_id", storytelling_prompt(instruction).alias("prompt")
    )


def prompt_sustainability(requests: DataFrame, instruction: str = "") -> DataFrame:
    return requests.filter(F.col("agent") == "sustainability").select(
        "request_id", sustainability_prompt(instruction).alias("prompt")
    )


def ranked_texts(retrieved: DataFrame) -> DataFrame:
    """Per request, the retrieved document texts in rank order (at most k per request)."""
    return retrieved.groupBy("request_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "document_text"))),
            lambda x: x["document_text"],
        ).alias("signal_texts")
    )


def prompt_trend(requests: DataFrame, retrieved: DataFrame, instruction: str = "") -> DataFrame:
    """Trend prompts from each brief and its ranked retrieval rows (request_id, rank, document_text)."""
    trend = requests.filter(F.col("agent") == "trend").select("request_id", "brief")
    joined = trend.join(ranked_texts(retrieved), "request_id", "left")
    return joined.select("request_id", trend_prompt(F.col("signal_texts"), instruction).alias("prompt"))
