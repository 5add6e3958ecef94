"""Layered table jobs: land raw feeds (bronze), clean them (silver), curate them (gold).

Each job reads its inputs from a folder of landed tables (``root``) and writes to a ``Lake``.
Jobs that only need somewhere to write take ``lake=None`` and then use a fresh folder under
the cluster's shared folder. Every written table is a snapshot replaced whole, except the
decision log, which only grows. One ``as_of`` stamps every refresh time of a run, so reruns
with the same parameters give the same tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.text import sanitize_comment as sanitize_comment_col
from trendlake.operators import gold, silver
from trendlake.operators.quality import expect_or_drop as expect_rows
from trendlake.operators.quality import expectation_failures
from trendlake.sources.lake import RAW_FEEDS, STORED_TABLES, Lake, new_workspace, path_exists, read_table

DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)
UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
LINEAGE = ("ingestion_run_id", "ingested_at")

# Natural key of each landed feed, for auditing what a landing run delivered.
FEED_KEYS = {
    "trend_signals_raw": ("signal_id",),
    "inventory_raw": ("sku", "warehouse"),
    "sales_history_raw": ("order_id",),
    "climate_raw": ("region", "season"),
    "social_listening_raw": ("post_id",),
}

SIGNAL_RULES = ("has_season", "has_colour")


def signal_expectations() -> list[tuple[str, Column]]:
    """The expectations on raw trend signals: a season and a colour are present."""
    return [
        ("has_season", F.col("season").isNotNull()),
        ("has_colour", F.col("colour").isNotNull()),
    ]

Source = Callable[[str], DataFrame]


def default_run_id(as_of: datetime) -> str:
    """A run id derived from the refresh time, so a rerun reuses it."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"trendlake-run:{as_of.isoformat()}"))


def _lake(spark: SparkSession, lake: Lake | None, label: str) -> Lake:
    return lake if lake is not None else Lake(spark, new_workspace(spark, label))


def raw_source(spark: SparkSession, root: str) -> Source:
    return lambda name: read_table(spark, root, name)


def bronze_source(lake: Lake) -> Source:
    return lambda name: lake.read("bronze", name)


def _counts(rows: list[tuple], schema: str, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _each(items: Iterable, work: Callable) -> list:
    """Run independent per-table jobs concurrently; results come back in input order.

    Each table is its own Spark job, so the scheduler can run small tables side by side
    instead of leaving the cluster idle between them.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(len(items), 5))) as pool:
        return list(pool.map(work, items))


# ---------------------------------------------------------------- scans and landing


def table_scan(spark: SparkSession, root: str, name: str = "trend_signals_raw") -> DataFrame:
    """One stored table by name, with its stored schema and every row."""
    return read_table(spark, root, name)


def stamp(df: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Business columns unchanged, then the run id and load time of this landing."""
    business = [c for c in df.columns if c not in LINEAGE]
    return df.select(
        *business,
        F.lit(run_id).alias("ingestion_run_id"),
        F.lit(as_of).cast("timestamp").alias("ingested_at"),
    )


def land_feed(lake: Lake, feed: DataFrame, name: str, run_id: str, as_of: datetime) -> DataFrame:
    """Replace one bronze table with the stamped feed and return the stored table."""
    return lake.overwrite(stamp(feed, run_id, as_of), "bronze", name)


def bronze_ingest(
    spark: SparkSession,
    root: str,
    feed: str = "sales_history_raw",
    run_id: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lake: Lake | None = None,
) -> DataFrame:
    lake = _lake(spark, lake, "bronze_ingest")
    return land_feed(lake, read_table(spark, root, feed), feed, run_id or default_run_id(as_of), as_of)


def land_all_feeds(
    lake: Lake, source: Source, run_id: str, as_of: datetime
) -> DataFrame:
    """Land the five feeds under one run id and load time; one count row per feed."""
    def land(name: str) -> tuple:
        stored = land_feed(lake, source(name), name, run_id, as_of)
        return (name, stored.count(), run_id)

    rows = _each(RAW_FEEDS, land)
    return _counts(rows, "table_name string, row_count bigint, ingestion_run_id string", lake.spark)


def bronze_land_feeds(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lake: Lake | None = None,
) -> DataFrame:
    lake = _lake(spark, lake, "bronze_land_feeds")
    return land_all_feeds(lake, raw_source(spark, root), run_id or default_run_id(as_of), as_of)


def snapshot_overwrite(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Replace a table with a narrower, newer frame while widening, never narrowing, its schema.

    The table starts as a copy of the raw trend signals; the new frame is its newest landing
    run without ``payload`` and with a ``batch_note``. The frame reads the table it replaces.
    """
    lake = _lake(spark, lake, "snapshot_overwrite")
    if not lake.exists("bronze", "trend_signals_raw"):
        lake.overwrite(read_table(spark, root, "trend_signals_raw"), "bronze", "trend_signals_raw")
    current = lake.read("bronze", "trend_signals_raw")
    newest = current.agg(F.max("ingested_at").alias("_newest"))
    frame = (
        current.join(F.broadcast(newest), current["ingested_at"] == newest["_newest"])
        .drop("_newest", "payload")
        .withColumn("batch_note", F.lit("replay"))
    )
    return lake.overwrite(frame, "bronze", "trend_signals_raw", merge_schema=True)


def typed_insert_overwrite(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """Fill the fixed-schema trends table by position from the declared trend counts."""
    lake = _lake(spark, lake, "typed_insert_overwrite")
    kept, _ = expect_rows(read_table(spark, root, "trend_signals_raw"), signal_expectations())
    counts = gold.declared_trend_counts(kept, as_of)
    frame = counts.select(
        gold.trend_id(F.col("season"), F.col("colour"), F.col("silhouette")).alias("trend_id"),
        "season",
        "colour",
        "silhouette",
        "signal_count",
        F.lit(None).cast("timestamp").alias("last_seen_at"),
    )
    return lake.insert_overwrite_typed(frame, "gold", "trends", gold.GOLD_TRENDS_SCHEMA)


# ---------------------------------------------------------------- audits


def distinct_run_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_signals_raw").select("ingestion_run_id").distinct()


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per frame, as one union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts({name: read_table(spark, root, name) for name in STORED_TABLES})


def landing_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct natural keys and load-time range per feed and landing run."""
    parts = []
    for name, keys in FEED_KEYS.items():
        df = read_table(spark, root, name)
        key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        parts.append(
            df.groupBy("ingestion_run_id").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.when(present, key)).alias("distinct_keys"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- silver


def typed_projection(spark: SparkSession, root: str) -> DataFrame:
    return silver.typed_sales_lines(read_table(spark, root, "sales_history_raw"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return silver.latest_sales_orders(read_table(spark, root, "sales_history_raw"))


def json_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return silver.json_payload_fields(read_table(spark, root, "social_listening_raw"))


def expect_or_drop(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Raw trend signals passing every expectation; failure counts go to a quality table."""
    lake = _lake(spark, lake, "expect_or_drop")
    raw = read_table(spark, root, "trend_signals_raw")
    kept, obs = expect_rows(raw, signal_expectations(), "trend_signals")
    cols = ["signal_id", "source", "season", "colour", "silhouette", "captured_at"]
    stored = lake.overwrite(kept.select(*cols), "silver", "trend_signals_expected")
    _write_observed_failures(lake, obs.get, "trend_signals", list(SIGNAL_RULES))
    return stored


def _write_observed_failures(lake: Lake, metrics: dict, table: str, rules: list[str]) -> None:
    rows = [(table, r, int(metrics.get(r, 0))) for r in rules]
    lake.overwrite(
        lake.spark.createDataFrame(rows, "table_name string, rule string, failed_rows bigint"),
        "quality",
        f"{table}_expectations",
    )


def _clean_job(spark: SparkSession, root: str, table: str, lake: Lake | None) -> DataFrame:
    spec = silver.FEEDS_BY_TABLE[table]
    lake = _lake(spark, lake, f"silver_{table}")
    return lake.overwrite(silver.clean(spec, read_table(spark, root, spec.raw)), "silver", table)


def silver_trend_signals(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _clean_job(spark, root, "trend_signals", lake)


def silver_inventory(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _clean_job(spark, root, "inventory", lake)


def silver_sales_history(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _clean_job(spark, root, "sales_history", lake)


def silver_climate(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _clean_job(spark, root, "climate", lake)


def silver_social_listening(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    return _clean_job(spark, root, "social_listening", lake)


def quarantine_rejects(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Deduplicated trend signals failing validation, written to ``trend_signals_rejected``."""
    lake = _lake(spark, lake, "quarantine_rejects")
    raw = read_table(spark, root, "trend_signals_raw")
    return lake.overwrite(
        silver.rejected(silver.TREND_SIGNALS, raw), "silver", "trend_signals_rejected"
    )


def reject_counts(source: Source) -> DataFrame:
    parts = [silver.rule_failures(spec, source(spec.raw)) for spec in silver.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_counts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return reject_counts(raw_source(spark, root))


def refresh_silver(lake: Lake, source: Source) -> DataFrame:
    """Write every silver table and its reject table; one count row per silver table.

    The typed candidate rows of a feed are computed once and kept for both outputs.
    """
    def clean_feed(spec: silver.FeedCleaning) -> tuple:
        raw = source(spec.raw)
        cand = silver.with_typed(spec, silver.candidates(spec, raw)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            exp = spec.expectations(silver.TYPED_PREFIX)
            names = list(spec.typed())
            valid = cand.filter(silver.passes(exp)).select(
                *[F.col(silver.TYPED_PREFIX + n).alias(n) for n in names]
            )
            bad = cand.filter(~silver.passes(exp)).select(
                *raw.columns, silver.failed_rules(exp).alias("failed_rules")
            )
            kept = lake.overwrite(valid, "silver", spec.table).count()
            rejected = lake.overwrite(bad, "silver", f"{spec.table}_rejected").count()
        finally:
            cand.unpersist()
        return (spec.table, raw.count(), kept + rejected, kept, rejected)

    rows = _each(silver.FEEDS, clean_feed)
    return _counts(
        rows,
        "table_name string, rows_read bigint, rows_candidate bigint, rows_kept bigint, "
        "rows_rejected bigint",
        lake.spark,
    )


def silver_refresh(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = _lake(spark, lake, "silver_refresh")
    return refresh_silver(lake, raw_source(spark, root))


# ---------------------------------------------------------------- gold


def _silver_from_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    spec = silver.FEEDS_BY_TABLE[table]
    return silver.clean(spec, read_table(spark, root, spec.raw))


def gold_trends(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = _lake(spark, lake, "gold_trends")
    trends = gold.gold_trends(_silver_from_raw(spark, root, "trend_signals"))
    return lake.overwrite(trends, "gold", "trends")


def trend_momentum(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Rising and fading trends up to ``as_of``, by default the newest landing."""
    if as_of is None:
        as_of = read_table(spark, root, "trend_signals_raw").agg(F.max("ingested_at")).scalar()
    return gold.trend_momentum(_silver_from_raw(spark, root, "trend_signals"), as_of)


def gold_trend_documents(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    lake = _lake(spark, lake, "gold_trend_documents")
    trends = gold.gold_trends(_silver_from_raw(spark, root, "trend_signals"))
    return lake.overwrite(gold.gold_trend_documents(trends, as_of), "gold", "trend_documents")


def gold_climate_profile(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    lake = _lake(spark, lake, "gold_climate_profile")
    profile = gold.gold_climate_profile(_silver_from_raw(spark, root, "climate"), as_of)
    return lake.overwrite(profile, "gold", "climate_profile")


def gold_social_sentiment(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    lake = _lake(spark, lake, "gold_social_sentiment")
    sentiment = gold.gold_social_sentiment(_silver_from_raw(spark, root, "social_listening"), as_of)
    return lake.overwrite(sentiment, "gold", "social_sentiment")


def sentiment_ranked(spark: SparkSession, root: str) -> DataFrame:
    sentiment = gold.gold_social_sentiment(
        _silver_from_raw(spark, root, "social_listening"), DEFAULT_AS_OF
    )
    return gold.sentiment_ranked(sentiment)


def refresh_gold(
    lake: Lake, silver_source: Source, as_of: datetime, decisions_path: str | None = None
) -> DataFrame:
    """Write the four curated snapshots and make sure the decision log exists.

    The log is created empty when absent and never rewritten. ``decisions_path`` holds
    landed decisions that a new log starts with.
    """
    def trends_and_documents() -> list[tuple]:
        trends = lake.overwrite(gold.gold_trends(silver_source("trend_signals")), "gold", "trends")
        docs = lake.overwrite(gold.gold_trend_documents(trends, as_of), "gold", "trend_documents")
        return [("trends", trends.count()), ("trend_documents", docs.count())]

    def climate() -> list[tuple]:
        out = lake.overwrite(
            gold.gold_climate_profile(silver_source("climate"), as_of), "gold", "climate_profile"
        )
        return [("climate_profile", out.count())]

    def sentiment() -> list[tuple]:
        out = lake.overwrite(
            gold.gold_social_sentiment(silver_source("social_listening"), as_of),
            "gold",
            "social_sentiment",
        )
        return [("social_sentiment", out.count())]

    def decisions() -> list[tuple]:
        return [("decisions", decision_log(lake, decisions_path).count())]

    parts = _each([trends_and_documents, climate, sentiment, decisions], lambda step: step())
    rows = [row for part in parts for row in part]
    return _counts(rows, "table_name string, row_count bigint", lake.spark)


def decision_log(lake: Lake, decisions_path: str | None = None) -> DataFrame:
    """The lake's decision log, which ``append_decisions`` adds to.

    A lake without a log starts with the rows landed at ``decisions_path``, if there are any.
    """
    if not lake.exists("gold", "decisions") and decisions_path is not None and path_exists(lake.spark, decisions_path):
        return lake.append(lake.spark.read.parquet(decisions_path), "gold", "decisions")
    return lake.create_if_absent("gold", "decisions", gold.DECISIONS_SCHEMA)


def gold_refresh(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    lake = _lake(spark, lake, "gold_refresh")
    return refresh_gold(
        lake,
        lambda table: _silver_from_raw(spark, root, table),
        as_of,
        decisions_path=f"{root.rstrip('/')}/decisions.parquet",
    )


def refresh_layers(
    lake: Lake,
    source: Source,
    run_id: str,
    as_of: datetime,
    decisions_path: str | None = None,
) -> DataFrame:
    """Land, clean and curate in order; each layer reads the layer written before it.

    Every step replaces whole tables from the layer below, so rerunning after a stop at any
    point reaches the same state.
    """
    landed = land_all_feeds(lake, source, run_id, as_of).collect()
    cleaned = refresh_silver(lake, bronze_source(lake)).collect()
    curated = refresh_gold(
        lake, lambda table: lake.read("silver", table), as_of, decisions_path
    ).collect()
    rows = [("bronze", r["table_name"], r["row_count"]) for r in landed]
    for r in cleaned:
        rows.append(("silver", r["table_name"], r["rows_kept"]))
        rows.append(("silver", f"{r['table_name']}_rejected", r["rows_rejected"]))
    rows += [("gold", r["table_name"], r["row_count"]) for r in curated]
    return _counts(rows, "layer string, table_name string, row_count bigint", lake.spark)


def layered_refresh(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lake: Lake | None = None,
) -> DataFrame:
    lake = _lake(spark, lake, "layered_refresh")
    return refresh_layers(
        lake,
        raw_source(spark, root),
        run_id or default_run_id(as_of),
        as_of,
        decisions_path=f"{root.rstrip('/')}/decisions.parquet",
    )


def refresh_invariant_checks(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    lake: Lake | None = None,
) -> DataFrame:
    """Run two refreshes back to back and report every stated invariant as passed or not."""
    lake = _lake(spark, lake, "refresh_invariant_checks")
    run_id = run_id or default_run_id(as_of)
    decisions_path = f"{root.rstrip('/')}/decisions.parquet"
    source = raw_source(spark, root)
    first = {(r["layer"], r["table_name"]): r["row_count"]
             for r in refresh_layers(lake, source, run_id, as_of, decisions_path).collect()}
    second = {(r["layer"], r["table_name"]): r["row_count"]
              for r in refresh_layers(lake, source, run_id, as_of, decisions_path).collect()}

    def run_ids_are_uuids(name: str) -> bool:
        bad = lake.read("bronze", name).agg(
            F.count_if(~F.coalesce(F.col("ingestion_run_id").rlike(UUID_TEXT), F.lit(False)))
        )
        return bad.first()[0] == 0

    run_ids_ok = all(_each(RAW_FEEDS, run_ids_are_uuids))
    climate_in = lake.read("silver", "climate")
    climate_out = lake.read("gold", "climate_profile")
    climate_grain = (
        climate_out.count() == climate_in.select("region", "season").distinct().count()
        and climate_out.select("region", "season").distinct().count() == climate_out.count()
    )
    sentiment = lake.read("gold", "social_sentiment")
    sentiment_in = lake.read("silver", "social_listening")
    sentiment_grain = (
        sentiment.count()
        == sentiment.select(*gold.SENTIMENT_KEYS).distinct().count()
        == sentiment_in.select(*gold.SENTIMENT_KEYS).distinct().count()
    )
    rows = [
        ("run_id_is_uuid", run_ids_ok),
        ("trends_not_accumulating", first[("gold", "trends")] == second[("gold", "trends")]),
        ("decisions_not_shrinking", second[("gold", "decisions")] >= first[("gold", "decisions")]),
        ("climate_profile_grain", climate_grain),
        ("sentiment_grain", sentiment_grain),
    ]
    return _counts(rows, "check_name string, passed boolean", spark)


# ---------------------------------------------------------------- declarative trend flow


def declared_trend_flow(lake: Lake, source: Source, as_of: datetime) -> DataFrame:
    """Copy the raw signal and social feeds, validate signals by expectation, count trends.

    There is no deduplication and no time parsing, so a signal landed twice counts twice.
    """
    signals = lake.overwrite(source("trend_signals_raw"), "declared", "trend_signals_bronze")
    lake.overwrite(source("social_listening_raw"), "declared", "social_listening_bronze")
    kept, obs = expect_rows(signals, signal_expectations(), "trend_signals_silver")
    kept = lake.overwrite(kept, "declared", "trend_signals_silver")
    _write_observed_failures(lake, obs.get, "trend_signals_silver", list(SIGNAL_RULES))
    return lake.overwrite(gold.declared_trend_counts(kept, as_of), "declared", "trends_gold")


def declared_trend_counts(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    lake = _lake(spark, lake, "declared_trend_counts")
    return declared_trend_flow(lake, raw_source(spark, root), as_of)


def expectation_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failures per signal expectation over every raw row, as a plain aggregate."""
    return expectation_failures(read_table(spark, root, "trend_signals_raw"), signal_expectations())


# ---------------------------------------------------------------- decision log


def sanitize_comment(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "decisions")
    return d.select("decision_id", "collection_id", sanitize_comment_col("comment").alias("comment_clean"))


def sanitized_decisions(batch: DataFrame, as_of: datetime) -> DataFrame:
    """A batch of decisions shaped for the log: sanitised comments, missing times filled."""
    return batch.select(
        "decision_id",
        "collection_id",
        "persona",
        "decision_type",
        sanitize_comment_col("comment").alias("comment"),
        F.coalesce(F.col("decided_at").cast("timestamp"), F.lit(as_of).cast("timestamp"))
        .alias("decided_at"),
    )


def append_decisions(lake: Lake, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Append a batch to the lake's decision log, creating the log if absent."""
    lake.create_if_absent("gold", "decisions", gold.DECISIONS_SCHEMA)
    return lake.append(sanitized_decisions(batch, as_of), "gold", "decisions")


def decision_append(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, lake: Lake | None = None
) -> DataFrame:
    """Append the stored decisions, as one batch, to a new, empty log."""
    lake = _lake(spark, lake, "decision_append")
    return append_decisions(lake, read_table(spark, root, "decisions"), as_of)

