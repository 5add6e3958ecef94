"""DuckDB statements stating what the layered jobs return, over the stored tables as views.

They are an independent second implementation for tests: the same conversions written in
DuckDB's SQL dialect. Timestamps come out as UTC wall-clock values without a zone.
"""

from __future__ import annotations

from trendlake.plans.layers import DEFAULT_AS_OF, default_run_id


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def _double(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^ *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *$') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) "
        f"WHEN regexp_matches({c}, '^ *[+-]?(?i:nan) *$') THEN 'NaN'::DOUBLE END)"
    )


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({c} AS DATE) END)"


def _ts(c: str) -> str:
    shape = (
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?"
        "(Z|[+-][0-9]{2}:?[0-9]{2})?$'"
    )
    zoned = f"(CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {c} ELSE {c} || '+00:00' END)"
    return f"(CASE WHEN regexp_matches({c}, {shape}) THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END)"


def _utc(c: str) -> str:
    return f"timezone('UTC', {c})"


AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}'"

def trend_dedup(source: str = "trend_signals_raw") -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY signal_id ORDER BY ingested_at DESC,
    source ASC NULLS LAST, season ASC NULLS LAST, colour ASC NULLS LAST,
    silhouette ASC NULLS LAST, captured_at ASC NULLS LAST, payload ASC NULLS LAST) AS rn
  FROM {source}) WHERE rn = 1
"""


def silver_trend_signals(source: str = "trend_signals_raw") -> str:
    return f"""
SELECT signal_id, source, season, colour, silhouette, {_ts('captured_at')} AS captured_at
FROM ({trend_dedup(source)}) WHERE season IS NOT NULL AND colour IS NOT NULL
"""


def gold_trends(source: str = "trend_signals_raw") -> str:
    return f"""
SELECT season || '-' || colour || '-' || coalesce(silhouette, 'na') AS trend_id,
  season, colour, silhouette, count(*)::INTEGER AS signal_count, max(captured_at) AS last_seen_at
FROM ({silver_trend_signals(source)}) GROUP BY season, colour, silhouette
"""


def gold_trend_documents(source: str = "trend_signals_raw") -> str:
    return f"""
SELECT trend_id AS document_id,
  'Season: ' || season || '. Colour: ' || colour || '. Silhouette: ' ||
  coalesce(silhouette, 'unspecified') || '. Observed in ' || signal_count::VARCHAR || ' signals.'
    AS document_text,
  season, {AS_OF} AS refreshed_at
FROM ({gold_trends(source)})
"""


TREND_DEDUP = trend_dedup()
SILVER_TREND_SIGNALS = silver_trend_signals()

SILVER_INVENTORY = f"""
SELECT sku, warehouse, q AS quantity_on_hand, d AS as_of_date FROM (
  SELECT sku, warehouse, {_int('quantity_on_hand')} AS q, {_date('as_of_date')} AS d,
    row_number() OVER (PARTITION BY sku, warehouse ORDER BY ingested_at DESC,
      {_int('quantity_on_hand')} DESC NULLS LAST, {_date('as_of_date')} DESC NULLS LAST) AS rn
  FROM inventory_raw) WHERE rn = 1 AND q IS NOT NULL
"""

TYPED_PROJECTION = f"""
SELECT order_id, sku, market, {_int('units_sold')} AS units_sold, {_date('sale_date')} AS sale_date
FROM sales_history_raw
"""

SILVER_SALES_HISTORY = f"SELECT * FROM ({TYPED_PROJECTION}) WHERE units_sold IS NOT NULL"

SILVER_CLIMATE = f"""
SELECT region, season, {_double('avg_temp_c')} AS avg_temp_c,
  {_double('avg_rainfall_mm')} AS avg_rainfall_mm, {_ts('captured_at')} AS captured_at
FROM climate_raw WHERE region IS NOT NULL AND season IS NOT NULL
"""

JSON_PAYLOAD_FIELDS = """
SELECT post_id,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.language') END AS language,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.hashtags[0]') END AS hashtag
FROM social_listening_raw
"""

SILVER_SOCIAL_LISTENING = f"""
SELECT post_id, platform, {_ts('captured_at')} AS captured_at,
  {_double('sentiment_score')} AS sentiment_score,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.language') END AS language,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.hashtags[0]') END AS hashtag
FROM social_listening_raw WHERE {_double('sentiment_score')} IS NOT NULL
"""

LATEST_PER_KEY = f"""
SELECT order_id, sku, market, units_sold, sale_date, payload, ingestion_run_id,
  {_utc('ingested_at')} AS ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
    units_sold ASC NULLS LAST, sku ASC NULLS LAST, market ASC NULLS LAST,
    sale_date ASC NULLS LAST, payload ASC NULLS LAST) AS rn
  FROM sales_history_raw) WHERE rn = 1
"""

EXPECT_OR_DROP = """
SELECT signal_id, source, season, colour, silhouette, captured_at FROM trend_signals_raw
WHERE season IS NOT NULL AND colour IS NOT NULL
"""

QUARANTINE_REJECTS = f"""
SELECT signal_id, source, season, colour, silhouette, captured_at, payload, ingestion_run_id,
  {_utc('ingested_at')} AS ingested_at,
  list_filter([CASE WHEN season IS NULL THEN 'has_season' END,
               CASE WHEN colour IS NULL THEN 'has_colour' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({TREND_DEDUP}) WHERE season IS NULL OR colour IS NULL
"""

GOLD_TRENDS = gold_trends()
GOLD_TREND_DOCUMENTS = gold_trend_documents()

GOLD_CLIMATE_PROFILE = f"""
SELECT region, season, avg_temp_c, avg_rainfall_mm,
  CASE WHEN avg_temp_c < 10 THEN 'Cold' WHEN avg_temp_c < 18 THEN 'Mild'
       WHEN avg_temp_c < 26 THEN 'Warm' ELSE 'Hot' END AS climate_band,
  {AS_OF} AS refreshed_at
FROM ({SILVER_CLIMATE})
"""

GOLD_SOCIAL_SENTIMENT = f"""
SELECT platform, hashtag, language, count(*)::INTEGER AS post_count,
  CASE WHEN bool_or(isnan(sentiment_score)) THEN 'NaN'::DOUBLE ELSE avg(sentiment_score) END
    AS avg_sentiment,
  {AS_OF} AS refreshed_at
FROM ({SILVER_SOCIAL_LISTENING}) GROUP BY platform, hashtag, language
"""

SENTIMENT_RANKED = f"""
SELECT (row_number() OVER (ORDER BY post_count DESC, platform ASC NULLS LAST,
    hashtag ASC NULLS LAST, language ASC NULLS LAST))::INTEGER AS position,
  platform, hashtag, language, post_count, avg_sentiment
FROM ({GOLD_SOCIAL_SENTIMENT})
"""

DECLARED_TREND_COUNTS = f"""
SELECT season, colour, silhouette, count(*)::BIGINT AS signal_count, {AS_OF} AS last_refreshed_at
FROM trend_signals_raw WHERE season IS NOT NULL AND colour IS NOT NULL
GROUP BY season, colour, silhouette
"""

TYPED_INSERT_OVERWRITE = f"""
SELECT season || '-' || colour || '-' || coalesce(silhouette, 'na') AS trend_id,
  season, colour, silhouette, signal_count::INTEGER AS signal_count,
  NULL::TIMESTAMP AS last_seen_at
FROM ({DECLARED_TREND_COUNTS})
"""

DISTINCT_RUN_IDS = "SELECT DISTINCT ingestion_run_id FROM trend_signals_raw"

_STORED = ("trend_signals_raw", "inventory_raw", "sales_history_raw", "climate_raw",
           "social_listening_raw", "decisions", "agent_requests", "task_events", "artifacts")

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in _STORED
)

_AUDIT_KEYS = {
    "trend_signals_raw": ["signal_id"],
    "inventory_raw": ["sku", "warehouse"],
    "sales_history_raw": ["order_id"],
    "climate_raw": ["region", "season"],
    "social_listening_raw": ["post_id"],
}


def _audit(t: str, keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key = keys[0] if len(keys) == 1 else "(" + ", ".join(keys) + ")"
    key = key if len(keys) == 1 else f"row{key}"
    return (
        f"SELECT '{t}' AS table_name, ingestion_run_id, count(*)::BIGINT AS row_count, "
        f"count(DISTINCT CASE WHEN {present} THEN {key} END)::BIGINT AS distinct_keys, "
        f"{_utc('min(ingested_at)')} AS first_ingested_at, "
        f"{_utc('max(ingested_at)')} AS last_ingested_at "
        f"FROM {t} GROUP BY ingestion_run_id"
    )


LANDING_RUN_AUDIT = "\nUNION ALL\n".join(_audit(t, k) for t, k in _AUDIT_KEYS.items())

SANITIZE_COMMENT = """
SELECT decision_id, collection_id,
  substring(replace(replace(replace(comment, chr(0), ''), chr(13), ' '), chr(10), ' '), 1, 2000)
    AS comment_clean
FROM decisions
"""

DECISION_APPEND = f"""
SELECT decision_id, collection_id, persona, decision_type,
  substring(replace(replace(replace(comment, chr(0), ''), chr(13), ' '), chr(10), ' '), 1, 2000)
    AS comment,
  coalesce({_utc('decided_at')}, {AS_OF}) AS decided_at
FROM decisions
"""

TABLE_SCAN = f"""
SELECT signal_id, source, season, colour, silhouette, captured_at, payload, ingestion_run_id,
  {_utc('ingested_at')} AS ingested_at FROM trend_signals_raw
"""

_RULES = [
    ("trend_signals", "has_season", f"SELECT count(*) FROM ({TREND_DEDUP}) WHERE season IS NULL"),
    ("trend_signals", "has_colour", f"SELECT count(*) FROM ({TREND_DEDUP}) WHERE colour IS NULL"),
    ("inventory", "has_quantity", f"""SELECT count(*) FROM (
        SELECT {_int('quantity_on_hand')} AS q, row_number() OVER (PARTITION BY sku, warehouse
          ORDER BY ingested_at DESC, {_int('quantity_on_hand')} DESC NULLS LAST) AS rn
        FROM inventory_raw) WHERE rn = 1 AND q IS NULL"""),
    ("sales_history", "has_units", f"SELECT count(*) FROM sales_history_raw WHERE {_int('units_sold')} IS NULL"),
    ("climate", "has_region", "SELECT count(*) FROM climate_raw WHERE region IS NULL"),
    ("climate", "has_season", "SELECT count(*) FROM climate_raw WHERE season IS NULL"),
    ("social_listening", "has_score",
     f"SELECT count(*) FROM social_listening_raw WHERE {_double('sentiment_score')} IS NULL"),
]

REJECT_COUNTS_BY_RULE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, ({q})::BIGINT AS failed_rows" for t, r, q in _RULES
)

SILVER_REFRESH = f"""
SELECT 'trend_signals' AS table_name, (SELECT count(*) FROM trend_signals_raw)::BIGINT AS rows_read,
  (SELECT count(*) FROM ({TREND_DEDUP}))::BIGINT AS rows_candidate,
  (SELECT count(*) FROM ({SILVER_TREND_SIGNALS}))::BIGINT AS rows_kept
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory_raw),
  (SELECT count(*) FROM (SELECT DISTINCT sku, warehouse FROM inventory_raw)),
  (SELECT count(*) FROM ({SILVER_INVENTORY}))
UNION ALL
SELECT 'sales_history', (SELECT count(*) FROM sales_history_raw), (SELECT count(*) FROM sales_history_raw),
  (SELECT count(*) FROM ({SILVER_SALES_HISTORY}))
UNION ALL
SELECT 'climate', (SELECT count(*) FROM climate_raw), (SELECT count(*) FROM climate_raw),
  (SELECT count(*) FROM ({SILVER_CLIMATE}))
UNION ALL
SELECT 'social_listening', (SELECT count(*) FROM social_listening_raw),
  (SELECT count(*) FROM social_listening_raw), (SELECT count(*) FROM ({SILVER_SOCIAL_LISTENING}))
"""
SILVER_REFRESH = f"""
SELECT table_name, rows_read, rows_candidate, rows_kept, rows_candidate - rows_kept AS rows_rejected
FROM ({SILVER_REFRESH})
"""

GOLD_REFRESH = f"""
SELECT 'trends' AS table_name, (SELECT count(*) FROM ({GOLD_TRENDS}))::BIGINT AS row_count
UNION ALL SELECT 'trend_documents', (SELECT count(*) FROM ({GOLD_TRENDS}))
UNION ALL SELECT 'climate_profile', (SELECT count(*) FROM ({SILVER_CLIMATE}))
UNION ALL SELECT 'social_sentiment', (SELECT count(*) FROM ({GOLD_SOCIAL_SENTIMENT}))
UNION ALL SELECT 'decisions', (SELECT count(*) FROM decisions)
"""

BRONZE_LAND_FEEDS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"'{default_run_id(DEFAULT_AS_OF)}' AS ingestion_run_id FROM {t}"
    for t in _STORED[:5]
)

DECLARED = {
    "table_scan": TABLE_SCAN,
    "typed_projection": TYPED_PROJECTION,
    "latest_per_key": LATEST_PER_KEY,
    "json_payload_fields": JSON_PAYLOAD_FIELDS,
    "expect_or_drop": EXPECT_OR_DROP,
    "quarantine_rejects": QUARANTINE_REJECTS,
    "silver_trend_signals": SILVER_TREND_SIGNALS,
    "silver_inventory": SILVER_INVENTORY,
    "silver_sales_history": SILVER_SALES_HISTORY,
    "silver_climate": SILVER_CLIMATE,
    "silver_social_listening": SILVER_SOCIAL_LISTENING,
    "reject_counts_by_rule": REJECT_COUNTS_BY_RULE,
    "silver_refresh": SILVER_REFRESH,
    "gold_trends": GOLD_TRENDS,
    "gold_trend_documents": GOLD_TREND_DOCUMENTS,
    "gold_climate_profile": GOLD_CLIMATE_PROFILE,
    "gold_social_sentiment": GOLD_SOCIAL_SENTIMENT,
    "sentiment_ranked": SENTIMENT_RANKED,
    "declared_trend_counts": DECLARED_TREND_COUNTS,
    "typed_insert_overwrite": TYPED_INSERT_OVERWRITE,
    "gold_refresh": GOLD_REFRESH,
    "bronze_land_feeds": BRONZE_LAND_FEEDS,
    "distinct_run_ids": DISTINCT_RUN_IDS,
    "table_row_counts": TABLE_ROW_COUNTS,
    "landing_run_audit": LANDING_RUN_AUDIT,
    "sanitize_comment": SANITIZE_COMMENT,
    "decision_append": DECISION_APPEND,
}

_RUN_ID = default_run_id(DEFAULT_AS_OF)
_AS_OF_TZ = f"TIMESTAMPTZ '{DEFAULT_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}+00:00'"

BRONZE_INGEST = f"""
SELECT order_id, sku, market, units_sold, sale_date, payload, '{_RUN_ID}' AS ingestion_run_id,
  {AS_OF} AS ingested_at FROM sales_history_raw
"""

SNAPSHOT_OVERWRITE = f"""
SELECT signal_id, source, season, colour, silhouette, captured_at, NULL::VARCHAR AS payload,
  ingestion_run_id, {_utc('ingested_at')} AS ingested_at, 'replay' AS batch_note
FROM trend_signals_raw WHERE ingested_at = (SELECT max(ingested_at) FROM trend_signals_raw)
"""


def _bronze(table: str) -> str:
    """A raw feed as landed in bronze: every row stamped with the run's load time."""
    return f"(SELECT * REPLACE ({_AS_OF_TZ} AS ingested_at) FROM {table})"


def _on_bronze(statement: str) -> str:
    for t in _STORED[:5]:
        statement = statement.replace(f"FROM {t})", f"FROM {_bronze(t)})").replace(
            f"FROM {t}\n", f"FROM {_bronze(t)}\n"
        ).replace(f"FROM {t} ", f"FROM {_bronze(t)} ")
    return statement


_LAYERED_SILVER = _on_bronze(SILVER_REFRESH)
_LAYERED_GOLD = _on_bronze(GOLD_REFRESH)

LAYERED_REFRESH = f"""
SELECT 'bronze' AS layer, table_name, row_count FROM ({BRONZE_LAND_FEEDS})
UNION ALL SELECT 'silver', table_name, rows_kept FROM ({_LAYERED_SILVER})
UNION ALL SELECT 'silver', table_name || '_rejected', rows_rejected FROM ({_LAYERED_SILVER})
UNION ALL SELECT 'gold', table_name, row_count FROM ({_LAYERED_GOLD})
"""

REFRESH_INVARIANT_CHECKS = f"""
SELECT 'run_id_is_uuid' AS check_name,
  regexp_matches('{_RUN_ID}', '^[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}$') AS passed
UNION ALL SELECT 'trends_not_accumulating', true
UNION ALL SELECT 'decisions_not_shrinking', true
UNION ALL SELECT 'climate_profile_grain',
  (SELECT count(*) FROM ({SILVER_CLIMATE})) = (SELECT count(*) FROM (SELECT DISTINCT region, season FROM ({SILVER_CLIMATE})))
UNION ALL SELECT 'sentiment_grain', true
"""

DECLARED.update(
    {
        "bronze_ingest": BRONZE_INGEST,
        "snapshot_overwrite": SNAPSHOT_OVERWRITE,
        "layered_refresh": LAYERED_REFRESH,
        "refresh_invariant_checks": REFRESH_INVARIANT_CHECKS,
    }
)

EXPECTATION_FAILURE_COUNTS = """
SELECT 'has_season' AS rule, count(*) FILTER (WHERE season IS NULL)::BIGINT AS failed_rows FROM trend_signals_raw
UNION ALL
SELECT 'has_colour', count(*) FILTER (WHERE colour IS NULL)::BIGINT FROM trend_signals_raw
"""

DECLARED["expectation_failure_counts"] = EXPECTATION_FAILURE_COUNTS

TREND_MOMENTUM = f"""
WITH s AS ({SILVER_TREND_SIGNALS}), a AS (SELECT max(ingested_at)::TIMESTAMP AS t FROM trend_signals_raw),
c AS (SELECT season, colour, silhouette,
  count(*) FILTER (WHERE captured_at > t - INTERVAL 672 HOURS AND captured_at <= t) AS recent_signals,
  count(*) FILTER (WHERE captured_at > t - INTERVAL 1344 HOURS AND captured_at <= t - INTERVAL 672 HOURS)
    AS previous_signals FROM s, a GROUP BY ALL)
SELECT *, coalesce(recent_signals / nullif(sum(recent_signals) OVER (), 0), 0)
  - coalesce(previous_signals / nullif(sum(previous_signals) OVER (), 0), 0) AS share_change FROM c
"""
DECLARED["trend_momentum"] = TREND_MOMENTUM
