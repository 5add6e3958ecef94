"""Approval workflow replayed from the decision log.

A collection moves through five stages. ``approve`` moves it up one stage, ``escalate``
sends it back to the start, anything else leaves it where it is, and the last stage is
final. Decisions are replayed per collection in (decided_at, decision_id) order; repeated
decision ids are one decision.

The replay never folds a collection's history in one task. Escalations split the history
into epochs; a collection is exported as soon as one epoch holds four approvals, and
otherwise sits at the number of approvals in its last epoch. Running totals are computed
per (collection, time bucket) with a window and stitched together with per-bucket offsets,
so a collection holding a large share of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import sanitize_comment, ustrip_or_empty
from trendlake.operators import prefix
from trendlake.sources.lake import materialize

STAGES = (
    (0, "awaiting_designer_submission"),
    (1, "buyer_review"),
    (2, "sustainability_review"),
    (3, "marketing_review"),
    (4, "export"),
)
FINAL_STAGE = 4
APPROVE = "approve"
ESCALATE = "escalate"
MODIFY = "modify"

ORDER = ["decided_at", "decision_id"]
KEY = "collection_id"


def stage_name(stage: Column) -> Column:
    expr = None
    for num, name in STAGES:
        expr = F.when(stage == num, F.lit(name)) if expr is None else expr.when(stage == num, F.lit(name))
    return expr


def distinct_decisions(decisions: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """One row per decision id (retried appends are exact copies), partitioned for the replay.

    Copies share their collection and time, hence their bucket, so they are removed inside
    the (collection, bucket) partitioning that the running totals use next.
    """
    d = prefix.bucketed(decisions, [KEY], F.date_trunc(bucket_unit, F.col("decided_at")))
    return d.dropDuplicates([KEY, "_bucket", "decision_id"])


def running_aggregate(
    df: DataFrame,
    value: Column,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Running sum or max of ``value`` over a collection's decisions in replay order."""
    bucket = F.date_trunc(bucket_unit, F.col("decided_at"))
    return prefix.running_aggregate(df, [KEY], ORDER, bucket, value, name, how, inclusive)


def _is(kind: str) -> Column:
    return F.when(F.col("decision_type") == kind, 1).otherwise(0)


def approval_stage(decisions: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Current stage of every collection in the log."""
    d = distinct_decisions(decisions, bucket_unit)
    d = running_aggregate(d, _is(ESCALATE), "_epoch", bucket_unit=bucket_unit)
    per_epoch = d.groupBy(KEY, "_epoch").agg(
        F.sum(_is(APPROVE)).alias("_approvals"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("decided_at").alias("_last"),
    )
    per_collection = per_epoch.groupBy(KEY).agg(
        F.max("_approvals").alias("_most"),
        F.max_by("_approvals", "_epoch").alias("_latest"),
        F.sum("_rows").alias("decisions"),
        F.max("_last").alias("last_decided_at"),
    )
    stage = F.when(F.col("_most") >= FINAL_STAGE, F.lit(FINAL_STAGE)).otherwise(F.col("_latest"))
    return per_collection.select(
        KEY,
        stage.cast("int").alias("stage"),
        stage_name(stage).alias("stage_name"),
        F.col("decisions").cast("bigint").alias("decisions"),
        "last_decided_at",
    )


def approval_stage_summary(stages: DataFrame) -> DataFrame:
    """Collections per stage, with all five stages present."""
    spark = stages.sparkSession
    all_stages = spark.createDataFrame(list(STAGES), "stage int, stage_name string")
    counts = stages.groupBy("stage").agg(F.count(F.lit(1)).alias("collections"))
    return all_stages.join(F.broadcast(counts), "stage", "left").select(
        "stage", "stage_name", F.coalesce(F.col("collections"), F.lit(0)).cast("bigint").alias("collections")
    )


def approval_stage_timeline(decisions: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Stage just before and just after every decision of the replay.

    With A the running count of approvals and L the value of A at the latest escalation, the
    approvals of the current epoch are A - L; the stage is final once any row reached four.
    """
    d = distinct_decisions(decisions, bucket_unit).select(
        "decision_id", KEY, "decided_at", "decision_type", "_bucket"
    )
    # Each pass reads its input twice (rows and bucket totals); storing each pass's output
    # stops the next pass from expanding the whole history again.
    d = materialize(running_aggregate(d, _is(APPROVE), "_a", bucket_unit=bucket_unit))
    at_escalation = F.when(F.col("decision_type") == ESCALATE, F.col("_a")).otherwise(0)
    d = materialize(running_aggregate(d, at_escalation, "_l_before", how="max", inclusive=False,
                                      bucket_unit=bucket_unit))
    a_before = F.col("_a") - _is(APPROVE)
    l_after = F.greatest(F.col("_l_before"), at_escalation)
    d = d.withColumn("_n_before", a_before - F.col("_l_before")).withColumn(
        "_n_after", F.col("_a") - l_after
    )
    reached_now = F.when(F.col("_n_after") >= FINAL_STAGE, 1).otherwise(0)
    d = running_aggregate(d, reached_now, "_done_before", how="max", inclusive=False,
                          bucket_unit=bucket_unit)
    done_after = F.greatest(F.col("_done_before"), reached_now)
    before = F.when(F.col("_done_before") == 1, FINAL_STAGE).otherwise(F.col("_n_before"))
    after = F.when(done_after == 1, FINAL_STAGE).otherwise(F.col("_n_after"))
    return d.select(
        "decision_id",
        KEY,
        "decided_at",
        "decision_type",
        before.cast("int").alias("stage_before"),
        after.cast("int").alias("stage_after"),
    )


def approval_stage_entries(timeline: DataFrame) -> DataFrame:
    """Per collection and stage: how often the replay entered it, and when first and last.

    An entry is a decision after which the stage differs from the stage before it. The
    collection's starting stage counts as entered at its first decision.
    """
    first = timeline.groupBy(KEY).agg(F.min(F.struct("decided_at", "decision_id")).alias("_first"))
    starts = first.select(KEY, F.lit(0).alias("stage"), F.col("_first")["decided_at"].alias("entered_at"))
    moves = timeline.filter(F.col("stage_after") != F.col("stage_before")).select(
        KEY, F.col("stage_after").alias("stage"), F.col("decided_at").alias("entered_at")
    )
    entries = starts.unionByName(moves).groupBy(KEY, "stage").agg(
        F.count(F.lit(1)).alias("times_entered"),
        F.min("entered_at").alias("first_entered_at"),
        F.max("entered_at").alias("last_entered_at"),
    )
    return entries.select(
        KEY, F.col("stage").cast("int").alias("stage"), stage_name(F.col("stage")).alias("stage_name"),
        "times_entered", "first_entered_at", "last_entered_at",
    )


#: The agent that works on a collection in each stage before the last.
STAGE_AGENTS = {0: "trend", 1: "buyer", 2: "sustainability", 3: "storytelling"}


def open_modifications(decisions: DataFrame) -> DataFrame:
    """Collections whose latest ``modify`` decisions have not been followed by a move.

    Returns ``collection_id, stage_name, agent, requests, request_text, last_request``. Requests count
    from the last approval or escalation on; exported collections have none. Their comments are
    joined by line feeds in replay order, without missing and blank ones.
    """
    place = F.struct("decided_at", "decision_id")
    d = distinct_decisions(decisions).withColumn("_place", place)
    # Aggregated per task before the shuffle, so a busy collection sends few rows.
    moved = d.filter(F.col("decision_type").isin(APPROVE, ESCALATE)).groupBy(KEY).agg(F.max("_place").alias("_moved"))
    stages = approval_stage(decisions).filter(F.col("stage") != FINAL_STAGE).select(KEY, "stage", "stage_name")
    state = stages.join(moved.withColumnRenamed(KEY, "_key"), F.col(KEY).eqNullSafe(F.col("_key")), "left").drop("_key")
    asked = d.filter(F.col("decision_type") == MODIFY).select(F.col(KEY).alias("_key"), "_place", "comment")
    pending = asked.join(state, F.col(KEY).eqNullSafe(F.col("_key"))).filter("_moved is null or _place > _moved")
    text = F.when(ustrip_or_empty("comment") != "", sanitize_comment("comment"))
    lines = F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct("_place", text.alias("text")))))
    agent = F.element_at(F.create_map(*[F.lit(x) for pair in STAGE_AGENTS.items() for x in pair]), F.col("stage"))
    return pending.groupBy(KEY, "stage", "stage_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array_join(F.transform(lines, lambda x: x["text"]), "\n").alias("request_text"),
        F.max("_place")["decision_id"].alias("last_request"),
    ).select(KEY, "stage_name", agent.alias("agent"), "requests", "request_text", "last_request")


def stage_moves(decisions: Column) -> Column:
    """The stage that a series of decisions leads to, from each stage it could start at.

    ``decisions`` is an array of structs with a ``decision_type``, in replay order. Series put one
    after the other lead to ``later[earlier[start]]``.
    """

    def step(stage: Column, decision: Column) -> Column:
        kind = decision["decision_type"]
        return (
            F.when(stage == FINAL_STAGE, stage).when(kind == APPROVE, stage + 1).when(kind == ESCALATE, F.lit(0)).otherwise(stage)
        )

    return F.array(*[F.aggregate(decisions, F.lit(start), step) for start, _ in STAGES])


def stage_after(moves: Column) -> Column:
    """The stage that follows from an array of ``stage_moves`` in time order, from the first stage on."""
    return F.aggregate(moves, F.lit(0), lambda stage, m: F.get(m, stage))
