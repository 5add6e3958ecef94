"""Curated (gold) tables built from silver.

Every operator takes its silver input and an ``as_of`` timestamp, so one refresh stamps all
of its tables with the same time. Grouping keys compare as exact text; NULL forms a group of
its own. Aggregations run as partial-then-final hash aggregates, so a hot group is combined
map-side before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sources.lake import materialize

TREND_KEYS = ["season", "colour", "silhouette"]
SENTIMENT_KEYS = ["platform", "hashtag", "language"]

# Upper bounds (exclusive) of the temperature bands, in degrees Celsius.
CLIMATE_BANDS = (("Cold", 10.0), ("Mild", 18.0), ("Warm", 26.0))
TOP_BAND = "Hot"

GOLD_TRENDS_SCHEMA = T.StructType(
    [
        T.StructField("trend_id", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("silhouette", T.StringType()),
        T.StructField("signal_count", T.IntegerType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)

DECISIONS_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.StringType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("decision_type", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)


def as_of_col(as_of: datetime | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def trend_id(season: Column, colour: Column, silhouette: Column) -> Column:
    """``season-colour-silhouette`` with ``na`` standing in for a NULL silhouette."""
    return F.concat(season, F.lit("-"), colour, F.lit("-"), F.coalesce(silhouette, F.lit("na")))


def gold_trends(silver_signals: DataFrame) -> DataFrame:
    """Signal count and last sighting per (season, colour, silhouette)."""
    agg = silver_signals.groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("signal_count"),
        F.max("captured_at").alias("last_seen_at"),
    )
    return agg.select(
        trend_id(F.col("season"), F.col("colour"), F.col("silhouette")).alias("trend_id"),
        *TREND_KEYS,
        "signal_count",
        "last_seen_at",
    )


def trend_momentum(silver_signals: DataFrame, as_of: datetime | Column, days: int = 28) -> DataFrame:
    """Each trend's share of the signals of the last ``days`` against its share of those before.

    Shares are compared, not counts, because recent signals are still arriving. A share of a
    period without signals is 0.
    """
    seen, end = F.col("captured_at"), as_of_col(as_of)
    length = F.make_dt_interval(hours=F.lit(24 * days))
    counts = silver_signals.groupBy(*TREND_KEYS).agg(
        F.count_if((seen > end - length) & (seen <= end)).alias("recent_signals"),
        F.count_if((seen > end - length - length) & (seen <= end - length)).alias("previous_signals"),
    )

    def share(name: str) -> Column:
        total = counts.agg(F.sum(name)).scalar()
        return F.when(total > 0, F.col(name) / total).otherwise(F.lit(0.0))

    return counts.withColumn("share_change", share("recent_signals") - share("previous_signals"))


def gold_trend_documents(trends: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Retrieval text for each trend row."""
    text = F.concat(
        F.lit("Season: "),
        F.col("season"),
        F.lit(". Colour: "),
        F.col("colour"),
        F.lit(". Silhouette: "),
        F.coalesce(F.col("silhouette"), F.lit("unspecified")),
        F.lit(". Observed in "),
        F.col("signal_count").cast("string"),
        F.lit(" signals."),
    )
    return trends.select(
        F.col("trend_id").alias("document_id"),
        text.alias("document_text"),
        "season",
        as_of_col(as_of).alias("refreshed_at"),
    )


def climate_band(temp: Column, null_band: str | None = None) -> Column:
    """Temperature band; NULL and NaN fall through to the top band unless ``null_band`` is set."""
    expr = None
    for name, upper in CLIMATE_BANDS:
        expr = (F.when(temp < upper, F.lit(name)) if expr is None
                else expr.when(temp < upper, F.lit(name)))
    if null_band is not None:
        expr = F.when(temp.isNull() | F.isnan(temp), F.lit(null_band)).otherwise(
            expr.otherwise(F.lit(TOP_BAND))
        )
        return expr
    return expr.otherwise(F.lit(TOP_BAND))


def gold_climate_profile(
    silver_climate: DataFrame, as_of: datetime | str | Column, null_band: str | None = None
) -> DataFrame:
    """Each silver climate row with its temperature band."""
    return silver_climate.select(
        "region",
        "season",
        "avg_temp_c",
        "avg_rainfall_mm",
        climate_band(F.col("avg_temp_c"), null_band).alias("climate_band"),
        as_of_col(as_of).alias("refreshed_at"),
    )


def gold_social_sentiment(silver_posts: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Post count and mean sentiment per (platform, hashtag, language)."""
    return silver_posts.groupBy(*SENTIMENT_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("post_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        as_of_col(as_of).alias("refreshed_at"),
    ).select(*SENTIMENT_KEYS, "post_count", "avg_sentiment", "refreshed_at")


def declared_trend_counts(kept_signals: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Row counts per (season, colour, silhouette) over validated but undeduplicated signals."""
    return kept_signals.groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("signal_count"),
        as_of_col(as_of).alias("last_refreshed_at"),
    )


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving every row into one task.

    Rows are range-partitioned on the order and sorted within each partition; each
    partition's row count (one small row per partition) gives its starting offset. The
    numbered partitions are checkpointed so that both uses see the same numbering.
    """
    num = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(num), *order).sortWithinPartitions(*order)
    ids = materialize(
        ranged.select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_mid"))
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    out = ids.join(F.broadcast(offsets), "_part").select(
        "*", (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int").alias(name)
    )
    return out.drop("_part", "_mid", "_offset")


def sentiment_ranked(sentiment: DataFrame) -> DataFrame:
    """Sentiment groups with position 1..n by post count descending, then keys ascending."""
    order = [F.col("post_count").desc()] + [F.col(k).asc_nulls_last() for k in SENTIMENT_KEYS]
    ranked = ordered_positions(sentiment.drop("refreshed_at"), order)
    return ranked.select("position", *SENTIMENT_KEYS, "post_count", "avg_sentiment").orderBy(
        "position"
    )
