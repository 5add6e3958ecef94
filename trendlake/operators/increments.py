"""Change sets: what one landing run changes in a stored table.

A change set has one row per touched key, with the key's columns, its table row ``before`` and
``after`` the run (null where the key is absent), and the run's number ``seq``. The table itself is
the newest ``after`` of every key, so applying a run writes only what it touches and reads only
the stored rows of those keys. Tables without a key just gain rows: their change sets have no
``before``.

Derived tables follow from the change set of the table they summarise: each row that left a group
counts down and each row that joined one counts up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.operators.gold import SENTIMENT_KEYS, TREND_KEYS, trend_id
from trendlake.operators.quality import latest_per_key, passes
from trendlake.operators.silver import FeedCleaning
from trendlake.sources.lake import materialize


def _same_key(keys: Sequence[str], other: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(o)) for k, o in zip(keys, other, strict=True)])


def with_keys_of(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in ``touched``; null is a value."""
    names = [f"_touched_{k}" for k in keys]
    wanted = touched.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)]).distinct()
    return rows.join(wanted, _same_key(keys, names), "left_semi")


def newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest change of every key."""
    return latest_per_key(changes, keys, [F.col("seq").desc()])


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table that a series of change sets leads to."""
    rows = newest(changes, keys) if keys else changes
    return rows.filter("after is not null").select("after.*")


def change_counts(changes: DataFrame) -> DataFrame:
    """One row with the numbers of ``inserted``, ``updated`` and ``deleted`` table rows."""
    was, now = F.col("before").isNotNull(), F.col("after").isNotNull()
    return changes.agg(
        F.count_if(~was & now).alias("inserted"),
        F.count_if(was & now & ~F.col("before").eqNullSafe(F.col("after"))).alias("updated"),
        F.count_if(was & ~now).alias("deleted"),
    )


def _cleaned(spec: FeedCleaning, rows: DataFrame) -> DataFrame:
    """Raw rows with their silver row as ``after``, null where a rule is broken."""
    typed = F.struct(*[expr.alias(name) for name, expr in spec.typed().items()])
    judged = rows.withColumn("after", typed)
    return judged.withColumn("after", F.when(passes(spec.expectations("after.")), F.col("after")))


def added_rows(spec: FeedCleaning, landed: DataFrame) -> DataFrame:
    """The change set of a run in a table without a key."""
    rows = _cleaned(spec, landed).filter("after is not null").select("after")
    return rows.select(F.lit(None).cast(rows.schema["after"].dataType).alias("before"), "after")


def upserted_rows(spec: FeedCleaning, landed: DataFrame, held: DataFrame | None) -> DataFrame:
    """The change set of a run in a table that keeps the newest landed row of each key.

    ``held`` has the earlier change sets. Change sets keep the raw row that a key stands for, also
    when it is invalid, because it decides which later rows replace it. A run that lands late
    changes nothing for keys with a newer row.
    """
    new = _cleaned(spec, latest_per_key(landed, spec.keys, spec.tie_break())).withColumn("_held", F.lit(False))
    if held is None:
        return new.drop("_held").withColumn("before", F.lit(None).cast(new.schema["after"].dataType))
    old = newest(with_keys_of(held, new, spec.keys), spec.keys).drop("before", "seq").withColumn("_held", F.lit(True))
    key = Window.partitionBy(*spec.keys)
    both = old.unionByName(new, allowMissingColumns=True).select(
        "*",
        F.max(F.when(F.col("_held"), F.col("after"))).over(key).alias("before"),
        F.row_number().over(key.orderBy(*spec.tie_break(), F.col("_held").desc())).alias("_row"),
    )
    return both.filter("_row = 1 and not _held").drop("_row", "_held")


def _trend_row(count: Column, last: Column) -> Column:
    keys = [F.col(k) for k in TREND_KEYS]
    row = F.struct(trend_id(*keys).alias("trend_id"), *keys, count.cast("int").alias("signal_count"), last.alias("last_seen_at"))
    return F.when(count > 0, row)


def trend_changes(signals: DataFrame, all_signals: DataFrame, signal_keys: Sequence[str], held: DataFrame | None) -> DataFrame:
    """The change set of the trend counts, from that of the clean signals.

    A trend's last sighting only has to be looked up again in ``all_signals`` (every change set of
    the signals, with this one) if the signal that set it has changed or gone.
    """
    moves = F.array(
        F.struct(F.lit(-1).alias("n"), F.col("before").alias("signal")), F.struct(F.lit(1).alias("n"), F.col("after").alias("signal"))
    )
    moved = signals.select(F.inline(moves)).filter("signal is not null").select("n", "signal.*")
    touched = moved.groupBy(*TREND_KEYS).agg(
        F.sum("n").alias("change"),
        F.max(F.when(F.col("n") > 0, F.col("captured_at"))).alias("joined"),
        F.max(F.when(F.col("n") < 0, F.col("captured_at"))).alias("left"),
    )
    if held is None:
        after = _trend_row(F.col("change"), F.col("joined"))
        fresh = touched.select(*TREND_KEYS, after.alias("after"))
        return fresh.withColumn("before", F.lit(None).cast(fresh.schema["after"].dataType))
    names = [f"_held_{k}" for k in TREND_KEYS]
    old = newest(with_keys_of(held, touched, TREND_KEYS), TREND_KEYS).select(
        *[F.col(k).alias(n) for k, n in zip(TREND_KEYS, names, strict=True)], F.col("after").alias("before")
    )
    merged = materialize(touched.join(old, _same_key(TREND_KEYS, names), "left").drop(*names))
    last = F.greatest(F.col("before.last_seen_at"), F.col("joined"))
    unsure = merged.filter(F.col("left") >= last)
    if not unsure.isEmpty():
        once_there = with_keys_of(
            all_signals.filter("after is not null").select(*signal_keys, *[F.col("after")[k].alias(k) for k in TREND_KEYS]),
            unsure, TREND_KEYS,
        )
        now_there = current_rows(with_keys_of(all_signals, once_there, signal_keys), signal_keys)
        seen = with_keys_of(now_there, unsure, TREND_KEYS).groupBy(*[F.col(k).alias(n) for k, n in zip(TREND_KEYS, names, strict=True)])
        merged = merged.join(seen.agg(F.max("captured_at").alias("seen")), _same_key(TREND_KEYS, names), "left").drop(*names)
        last = F.when(F.col("left") >= last, F.col("seen")).otherwise(last)
    count = F.coalesce("before.signal_count", F.lit(0)) + F.col("change")
    return merged.select(*TREND_KEYS, "before", _trend_row(count, last).alias("after"))


def sentiment_changes(posts: DataFrame, held: DataFrame | None) -> DataFrame:
    """The change set of the post counts and score sums, from that of the clean posts."""
    added = posts.select("after.*").groupBy(*SENTIMENT_KEYS).agg(
        F.count("*").cast("int").alias("post_count"), F.sum("sentiment_score").alias("score_sum")
    )
    if held is None:
        fresh = added.select(*SENTIMENT_KEYS, F.struct(*added.columns).alias("after"))
        return fresh.withColumn("before", F.lit(None).cast(fresh.schema["after"].dataType))
    names = [f"_held_{k}" for k in SENTIMENT_KEYS]
    old = newest(with_keys_of(held, added, SENTIMENT_KEYS), SENTIMENT_KEYS).select(
        *[F.col(k).alias(n) for k, n in zip(SENTIMENT_KEYS, names, strict=True)], F.col("after").alias("before")
    )
    after = F.struct(
        *SENTIMENT_KEYS,
        (F.col("post_count") + F.coalesce("before.post_count", F.lit(0))).alias("post_count"),
        (F.col("score_sum") + F.coalesce("before.score_sum", F.lit(0.0))).alias("score_sum"),
    )
    return added.join(old, _same_key(SENTIMENT_KEYS, names), "left").select(*SENTIMENT_KEYS, "before", after.alias("after"))
