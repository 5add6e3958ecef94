"""Final task answers kept up to date as the task-event log streams in.

Events are parsed in the JVM exactly as in the batch reduction. The state of a task is a small
summary (its first final event, and the last text and context up to it) and a map from sequence
number to event. Most micro-batches only compare their own events with the summary. The map is
walked when a final event arrives before others that had counted, and events behind a final event
are dropped from it. Malformed events are never kept, but a task whose events are all malformed
still gets its fallback answer.

A task without news for ``idle`` loses its state. Events that arrive even later start a new state,
and readers combine what both have found, so a finished task keeps its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from trendlake.operators.events import FINAL_EVENT, finish_text, parsed_events
from trendlake.streaming.sinks import append_updates, current_state, run_available

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)
#: What is known of a task: when its state began, its first final event, and its last text and context.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("opened", T.LongType()),
        T.StructField("final_seq", T.LongType()),
        T.StructField("text_seq", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("context_seq", T.LongType()),
        T.StructField("context_id", T.StringType()),
    ]
)
OUTPUT_SCHEMA = T.StructType([T.StructField("task_id", T.StringType()), *SUMMARY_SCHEMA.fields])
#: The summary with the time of the task's last news. Every read or write of state is a call to the JVM, so they share one.
STATE_SCHEMA = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("seen", T.LongType())])
IDLE = timedelta(days=30)
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class AnswerState(StatefulProcessor):
    """Keeps one task's events up to its first final event, and the answer they give."""

    def __init__(self, idle_ms: int):
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.summary = handle.getValueState("summary", STATE_SCHEMA)
        self.events = handle.getMapState("events", "seq bigint", "text string, context_id string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        known = self.summary.get()
        opened, final, text_seq, text, context_seq, context, _ = known or (now, *[None] * 6)
        for r in rows:
            if not r.valid or final is not None and r.seq > final:
                continue
            if r.event_name == FINAL_EVENT:
                final = r.seq
            if r.llm_text is None and not r.context_id:
                continue
            self.events.updateValue((r.seq,), (r.llm_text, r.context_id or None))
            if r.llm_text is not None and (text_seq is None or r.seq > text_seq):
                text_seq, text = r.seq, r.llm_text
            if r.context_id and (context_seq is None or r.seq > context_seq):
                context_seq, context = r.seq, r.context_id
        if final is not None and max(text_seq or 0, context_seq or 0) > final:
            text_seq, text, context_seq, context = self._up_to(final)
        found = (opened, final, text_seq, text, context_seq, context)
        self.summary.update((*found, now))
        if known is None:
            self.handle.registerTimer(now + self.idle_ms)
        yield Row(task_id=key[0], **dict(zip(SUMMARY_SCHEMA.names, found, strict=True)))

    def _up_to(self, final: int) -> tuple:
        """Last text and context up to a final event; later events are dropped."""
        text = context = (None, None)
        for (seq,), (said, of) in sorted(self.events.iterator(), key=lambda e: e[0][0]):
            if seq > final:
                self.events.removeKey((seq,))
                continue
            text = (seq, said) if said is not None else text
            context = (seq, of) if of is not None else context
        return (*text, *context)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due = self.summary.get()[-1] + self.idle_ms
        if due > expiredTimerInfo.getExpiryTimeInMs():
            self.handle.registerTimer(due)
        else:
            self.summary.clear()
            self.events.clear()
        return iter(())

    def close(self) -> None:
        pass


def answer_updates(events: DataFrame, idle: timedelta = IDLE) -> DataFrame:
    """Streaming frame of what is known of each task with new events."""
    parsed = parsed_events(events).select("task_id", "seq", "valid", "event_name", "llm_text", "context_id")
    return parsed.groupBy("task_id").transformWithState(
        AnswerState(idle // timedelta(milliseconds=1)), OUTPUT_SCHEMA, "Update", "ProcessingTime"
    )


def run_answer_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 1,
    idle: timedelta = IDLE,
) -> None:
    """Process every event file available in ``source_dir``, then stop; resumable."""
    # Map state and timers need this state store. A session of its own leaves the caller's settings alone.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Timers would ask for one empty batch after the other and never let the run end.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    stream = session.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    query = (
        answer_updates(stream, idle)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_updates(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest answer per task.

    A task has one row for each time its state began. Texts behind its first final event don't count.
    """
    found = current_state(spark, output_dir, ["task_id", "opened"])
    final = found.groupBy(F.col("task_id").alias("_task")).agg(F.min("final_seq").alias("_final"))
    rows = found.join(final, F.col("task_id").eqNullSafe(F.col("_task")))

    def last(seq: str, value: str):
        counts = F.col("_final").isNull() | (F.col(seq) <= F.col("_final"))
        return F.max(F.when(counts, F.struct(seq, value)))[value]

    return rows.groupBy("task_id").agg(
        last("context_seq", "context_id").alias("context_id"),
        finish_text(last("text_seq", "text")).alias("final_text"),
        F.bool_or(F.col("_final").isNotNull()).alias("has_final"),
    )
