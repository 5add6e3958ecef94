"""Cleaning the five landed feeds into silver tables.

Each feed has a ``FeedCleaning`` spec: an optional deduplication key with its tie-break, the
typed output columns, and the rules that a row must pass. Deduplication runs first and
validation second, so when a key's newest row is invalid the key disappears instead of
falling back to an older valid row. Rejected rows keep their raw values and the names of the
rules they broke.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.parse import (
    is_valid_json,
    to_date_strict,
    to_double_strict,
    to_int_strict,
    to_utc_timestamp_strict,
)
from trendlake.operators.quality import failed_rules, latest_per_key, newest_first, passes

LANDED_AT = "ingested_at"


@dataclass(frozen=True)
class FeedCleaning:
    table: str
    raw: str
    typed: Callable[[], dict[str, Column]]
    rules: tuple[tuple[str, str], ...]
    keys: tuple[str, ...] = ()
    tie_break: Callable[[], list[Column]] | None = None

    def expectations(self, prefix: str = "") -> list[tuple[str, Column]]:
        return [(rule, F.col(prefix + column).isNotNull()) for rule, column in self.rules]


def _json_language() -> Column:
    return F.when(is_valid_json("payload"), F.get_json_object("payload", "$.language"))


def _json_first_hashtag() -> Column:
    return F.when(is_valid_json("payload"), F.get_json_object("payload", "$.hashtags[0]"))


TREND_SIGNALS = FeedCleaning(
    table="trend_signals",
    raw="trend_signals_raw",
    typed=lambda: {
        "signal_id": F.col("signal_id"),
        "source": F.col("source"),
        "season": F.col("season"),
        "colour": F.col("colour"),
        "silhouette": F.col("silhouette"),
        "captured_at": to_utc_timestamp_strict("captured_at"),
    },
    rules=(("has_season", "season"), ("has_colour", "colour")),
    keys=("signal_id",),
    tie_break=lambda: newest_first(
        LANDED_AT, ["source", "season", "colour", "silhouette", "captured_at", "payload"]
    ),
)

INVENTORY = FeedCleaning(
    table="inventory",
    raw="inventory_raw",
    typed=lambda: {
        "sku": F.col("sku"),
        "warehouse": F.col("warehouse"),
        "quantity_on_hand": to_int_strict("quantity_on_hand"),
        "as_of_date": to_date_strict("as_of_date"),
    },
    rules=(("has_quantity", "quantity_on_hand"),),
    keys=("sku", "warehouse"),
    tie_break=lambda: [
        F.col(LANDED_AT).desc(),
        to_int_strict("quantity_on_hand").desc_nulls_last(),
        to_date_strict("as_of_date").desc_nulls_last(),
    ],
)

SALES_HISTORY = FeedCleaning(
    table="sales_history",
    raw="sales_history_raw",
    typed=lambda: {
        "order_id": F.col("order_id"),
        "sku": F.col("sku"),
        "market": F.col("market"),
        "units_sold": to_int_strict("units_sold"),
        "sale_date": to_date_strict("sale_date"),
    },
    rules=(("has_units", "units_sold"),),
)

CLIMATE = FeedCleaning(
    table="climate",
    raw="climate_raw",
    typed=lambda: {
        "region": F.col("region"),
        "season": F.col("season"),
        "avg_temp_c": to_double_strict("avg_temp_c"),
        "avg_rainfall_mm": to_double_strict("avg_rainfall_mm"),
        "captured_at": to_utc_timestamp_strict("captured_at"),
    },
    rules=(("has_region", "region"), ("has_season", "season")),
)

SOCIAL_LISTENING = FeedCleaning(
    table="social_listening",
    raw="social_listening_raw",
    typed=lambda: {
        "post_id": F.col("post_id"),
        "platform": F.col("platform"),
        "captured_at": to_utc_timestamp_strict("captured_at"),
        "sentiment_score": to_double_strict("sentiment_score"),
        "language": _json_language(),
        "hashtag": _json_first_hashtag(),
    },
    rules=(("has_score", "sentiment_score"),),
)

FEEDS = (TREND_SIGNALS, INVENTORY, SALES_HISTORY, CLIMATE, SOCIAL_LISTENING)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

TYPED_PREFIX = "_typed_"


def candidates(spec: FeedCleaning, raw: DataFrame) -> DataFrame:
    """Rows that validation sees: the newest row per key, or every raw row."""
    if not spec.keys:
        return raw
    return latest_per_key(raw, spec.keys, spec.tie_break())


def with_typed(spec: FeedCleaning, rows: DataFrame) -> DataFrame:
    typed = spec.typed()
    return rows.select("*", *[expr.alias(TYPED_PREFIX + name) for name, expr in typed.items()])


def clean(spec: FeedCleaning, raw: DataFrame) -> DataFrame:
    """The silver rows of one feed."""
    typed = with_typed(spec, candidates(spec, raw))
    names = list(spec.typed())
    return typed.filter(passes(spec.expectations(TYPED_PREFIX))).select(
        *[F.col(TYPED_PREFIX + n).alias(n) for n in names]
    )


def rejected(spec: FeedCleaning, raw: DataFrame) -> DataFrame:
    """Candidate rows failing a rule: raw columns unchanged, plus ``failed_rules``."""
    typed = with_typed(spec, candidates(spec, raw))
    exp = spec.expectations(TYPED_PREFIX)
    return typed.filter(~passes(exp)).select(*raw.columns, failed_rules(exp).alias("failed_rules"))


def rule_failures(spec: FeedCleaning, raw: DataFrame) -> DataFrame:
    """(table_name, rule, failed_rows) for every rule of the feed, in one pass."""
    typed = with_typed(spec, candidates(spec, raw))
    exp = spec.expectations(TYPED_PREFIX)
    agg = typed.agg(*[F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in exp])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(spec.table).alias("table_name"),
                        F.lit(n).alias("rule"),
                        F.col(n).cast("bigint").alias("failed_rows"),
                    )
                    for n, _ in exp
                ]
            )
        )
    )


def silver_trend_signals(raw: DataFrame) -> DataFrame:
    return clean(TREND_SIGNALS, raw)


def silver_inventory(raw: DataFrame) -> DataFrame:
    return clean(INVENTORY, raw)


def silver_sales_history(raw: DataFrame) -> DataFrame:
    return clean(SALES_HISTORY, raw)


def silver_climate(raw: DataFrame) -> DataFrame:
    return clean(CLIMATE, raw)


def silver_social_listening(raw: DataFrame) -> DataFrame:
    return clean(SOCIAL_LISTENING, raw)


def typed_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed sales lines with no filter: one row per raw row."""
    typed = SALES_HISTORY.typed()
    return raw.select(*[expr.alias(name) for name, expr in typed.items()])


def json_payload_fields(raw: DataFrame) -> DataFrame:
    """Language and first hashtag of each social post's JSON payload."""
    return raw.select(
        "post_id", _json_language().alias("language"), _json_first_hashtag().alias("hashtag")
    )


def latest_sales_orders(raw: DataFrame) -> DataFrame:
    """Newest landed version of each sales order, raw columns unchanged."""
    order = newest_first(LANDED_AT, ["units_sold", "sku", "market", "sale_date", "payload"])
    return latest_per_key(raw, ["order_id"], order)
