"""Approval stages kept up to date as decisions stream in.

State is kept per collection and hour: the hour's distinct decisions, from which follows a move,
the stage that the hour leads to from each stage it could start at. A decision that arrives late
changes only the move of its own hour, a retried append changes nothing, and a busy collection
spreads over as many keys as it has hours. Readers apply a collection's moves in time order.

With ``lateness`` the hours that lie further back than that drop their state. Their moves stay in
the output, and even later decisions are left out, as the query's progress reports say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.workflow import KEY, ORDER, stage_after, stage_moves, stage_name
from trendlake.streaming.sinks import append_updates, current_state, run_available

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.StringType()),
        T.StructField("collection_id", T.StringType()),
        T.StructField("persona", T.StringType()),
        T.StructField("decision_type", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)


def hourly_moves(decisions: DataFrame) -> DataFrame:
    """``collection_id, hour, moves`` for every hour with decisions; works on streams and tables."""
    # Copies of a decision are equal, so a set holds them once.
    distinct = F.collect_set(F.struct(*ORDER, "decision_type"))
    hours = decisions.groupBy(KEY, F.window("decided_at", "1 hour").alias("hour")).agg(F.sort_array(distinct).alias("_decisions"))
    return hours.select(KEY, F.col("hour.start").alias("hour"), stage_moves(F.col("_decisions")).alias("moves"))


def run_approval_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 1,
    lateness: str | None = None,
) -> None:
    """Process every decision file available in ``source_dir``, then stop; resumable.

    ``lateness`` is an interval such as ``7 days``. Without it every decision counts, however late.
    """
    stream = (
        spark.readStream.schema(DECISION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    if lateness is not None:
        stream = stream.withWatermark("decided_at", lateness)
    query = (
        hourly_moves(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_updates(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_stages(spark: SparkSession, output_dir: str) -> DataFrame:
    """``collection_id, stage, stage_name`` from the newest move of every hour."""
    moves = current_state(spark, output_dir, [KEY, "hour"])
    # A collection has at most one move per hour of its life, each of five small numbers.
    ordered = moves.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("hour", "moves"))).alias("_hours"))
    stage = stage_after(F.col("_hours.moves"))
    return ordered.select(KEY, stage.alias("stage"), stage_name(stage).alias("stage_name"))
