"""Running trend counts over raw signals as they land.

A streaming aggregation: rows without a season or colour are dropped and the rest are
counted per exact (season, colour, silhouette). Spark keeps the partial counts in its
checkpointed state store, so a restarted query neither counts a row twice nor misses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.gold import TREND_KEYS
from trendlake.streaming.sinks import append_updates, current_state, run_available

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("signal_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("silhouette", T.StringType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingestion_run_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def count_updates(signals: DataFrame) -> DataFrame:
    kept = signals.filter(F.col("season").isNotNull() & F.col("colour").isNotNull())
    return kept.groupBy(*TREND_KEYS).agg(F.count(F.lit(1)).alias("signal_count"))


def run_trend_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, max_files_per_trigger: int = 1
) -> None:
    stream = spark.readStream.schema(SIGNAL_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    query = (
        count_updates(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_updates(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return current_state(spark, output_dir, TREND_KEYS)
