"""Keep the silver and gold tables up to date by applying each landing run as it arrives.

Every run writes one change set per table, in a folder of its own, and is then entered in the
ledger with all its tables at once. Readers use only what the ledger lists, so a run is either
applied to all tables or to none: after a stop, the run is applied again from its start, and a run
that the ledger already lists is left alone. One job may apply runs at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold, increments, silver
from trendlake.plans.layers import DEFAULT_AS_OF, Source, _each, _lake, raw_source
from trendlake.sources.lake import RAW_FEEDS, Lake

KEYS = {spec.table: list(spec.keys) for spec in silver.FEEDS} | {
    "trends": gold.TREND_KEYS,
    "social_sentiment": gold.SENTIMENT_KEYS,
}
LEDGER_SCHEMA = (
    "seq bigint, ingestion_run_id string, table_name string, path string, inserted bigint, updated bigint, "
    "deleted bigint, row_count bigint, is_base boolean"
)
#: After this many change sets, a table's newest rows are written together as a new base to read from.
COMPACT_AFTER = 50


def landing_runs(source: Source) -> list[str]:
    """Ids of the landing runs in all feeds, in the order of their first load time and then id."""
    loads = [source(name).groupBy("ingestion_run_id").agg(F.min("ingested_at").alias("at")) for name in RAW_FEEDS]
    every = loads[0]
    for more in loads[1:]:
        every = every.union(more)
    order = every.groupBy("ingestion_run_id").agg(F.min("at").alias("at")).orderBy("at", "ingestion_run_id")
    return [r["ingestion_run_id"] for r in order.collect()]


def ledger(lake: Lake) -> list[Row]:
    """One entry per table and applied run, and one per base, oldest first."""
    if not lake.exists("incremental", "ledger"):
        return []
    return lake.read("incremental", "ledger").orderBy("seq", "is_base").collect()


def _paths(entries: list[Row], table: str) -> list[str]:
    """The change sets to read for a table: the newest base and all sets after it."""
    mine = [e for e in entries if e["table_name"] == table]
    bases = [i for i, e in enumerate(mine) if e["is_base"]]
    return [e["path"] for e in mine[bases[-1] if bases else 0 :]]


def _changes(lake: Lake, paths: list[str]) -> DataFrame | None:
    return lake.spark.read.parquet(*paths) if paths else None


def _write(lake: Lake, changes: DataFrame, table: str, seq: int) -> str:
    path = lake.path("incremental", f"{table}/{seq:06d}-{uuid.uuid4().hex[:8]}")
    changes.withColumn("seq", F.lit(seq).cast("bigint")).write.parquet(path)
    return path


def current_table(lake: Lake, table: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A table as it stands after all applied runs."""
    changes = _changes(lake, _paths(ledger(lake), table))
    if changes is None:
        raise ValueError(f"no run has been applied to {table}")
    rows = increments.current_rows(changes, KEYS[table])
    if table != "social_sentiment":
        return rows
    return rows.select(
        *gold.SENTIMENT_KEYS, "post_count", (F.col("score_sum") / F.col("post_count")).alias("avg_sentiment"),
        gold.as_of_col(as_of).alias("refreshed_at"),
    )


def apply_run(lake: Lake, source: Source, run_id: str) -> bool:
    """Apply one landing run to all tables; False if it was applied before."""
    entries = ledger(lake)
    if any(e["ingestion_run_id"] == run_id for e in entries):
        return False
    seq = 1 + max((e["seq"] for e in entries), default=0)

    def entry(table: str, changes: DataFrame) -> tuple:
        path = _write(lake, changes, table, seq)
        n = increments.change_counts(lake.spark.read.parquet(path)).first()
        before = next((e["row_count"] for e in reversed(entries) if e["table_name"] == table), 0)
        return (seq, run_id, table, path, *n, before + n["inserted"] - n["deleted"], False)

    def held(table: str) -> DataFrame | None:
        return _changes(lake, _paths(entries, table))

    def refresh(spec: silver.FeedCleaning) -> list[tuple]:
        landed = source(spec.raw).filter(F.col("ingestion_run_id") == run_id)
        if landed.isEmpty():
            return []
        if spec.keys:
            done = [entry(spec.table, increments.upserted_rows(spec, landed, held(spec.table)))]
        else:
            done = [entry(spec.table, increments.added_rows(spec, landed))]
        changed = lake.spark.read.parquet(done[0][3])
        if spec is silver.TREND_SIGNALS:
            signals = lake.spark.read.parquet(*_paths(entries, spec.table), done[0][3])
            done.append(entry("trends", increments.trend_changes(changed, signals, spec.keys, held("trends"))))
        if spec is silver.SOCIAL_LISTENING:
            done.append(entry("social_sentiment", increments.sentiment_changes(changed, held("social_sentiment"))))
        return done

    rows = [row for part in _each(silver.FEEDS, refresh) for row in part]
    if rows:
        lake.append(lake.spark.createDataFrame(rows, LEDGER_SCHEMA), "incremental", "ledger")
    return True


def compact(lake: Lake, after: int = COMPACT_AFTER) -> list[str]:
    """Write a new base for each table with more than ``after`` change sets to read; returns their names.

    Only the way to the tables gets shorter. Their rows and the log of runs stay the same.
    """
    entries = ledger(lake)

    def rebase(table: str) -> tuple | None:
        paths = _paths(entries, table)
        if len(paths) <= after:
            return None
        changes, last = _changes(lake, paths), [e for e in entries if e["table_name"] == table][-1]
        rows = increments.newest(changes, KEYS[table]) if KEYS[table] else changes
        kind = changes.schema["before"].dataType
        path = _write(lake, rows.withColumn("before", F.lit(None).cast(kind)), table, last["seq"])
        return (last["seq"], None, table, path, 0, 0, 0, last["row_count"], True)

    rows = [row for row in _each(KEYS, rebase) if row]
    if rows:
        lake.append(lake.spark.createDataFrame(rows, LEDGER_SCHEMA), "incremental", "ledger")
    return [row[2] for row in rows]


def applied_runs(lake: Lake) -> DataFrame:
    """What every applied run changed, one row per table and run."""
    return lake.read("incremental", "ledger").filter("not is_base").select(
        "table_name", "ingestion_run_id", "inserted", "updated", "deleted", "row_count"
    )


def incremental_refresh(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Apply every landed run that the lake doesn't have yet, in landing order, and return the log."""
    lake = _lake(spark, lake, "incremental_refresh")
    source = raw_source(spark, root)
    for run_id in landing_runs(source):
        apply_run(lake, source, run_id)
    compact(lake)
    return applied_runs(lake)
