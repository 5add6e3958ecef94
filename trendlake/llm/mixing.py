"""Mixing sources to target weights, with proportionate-fair scheduling of blocks.

Each source's documents are dealt into blocks. At weight ``a`` of ``M``, a source's block ``k``
may start at slot ``(k-1)*M/a`` and is due at ``k*M/a``; taking the earliest deadline among the
released blocks keeps every source within one block of its target at every point. Weights are
not rounded to a short period, as that error would grow with the number of blocks. When a source
runs out, the rest go on in a new phase at their relative weights.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import free_name, stored
from trendlake.operators.prefix import running_aggregate
from trendlake.sources.lake import read_table

BLOCK_DOCUMENTS = 32
#: Weights become whole numbers of about this total, finer than the floats they come from.
WHOLE = 1 << 62
#: Exponent on a source's size for its default weight: below 1, small sources count for more.
TEMPERATURE = 0.7
_BUCKET_BITS = 12


def whole_weights(weights: Mapping) -> dict:
    """Weights as whole numbers, at least 1 each, near ``WHOLE`` in total."""
    total = sum(weights.values())
    return {k: max(1, round(WHOLE * (w / total))) for k, w in weights.items()}


def one_period(weights: Mapping, blocks: Mapping) -> list:
    """The source of each slot, by earliest deadline among released blocks.

    Ends after one period, or before it with the first source's last block.
    """
    total = sum(weights.values())
    names = list(weights)
    coming = [(0, i, 1) for i in range(len(names))]
    ready: list = []
    slots: list = []
    while len(slots) < total:
        while coming and coming[0][0] <= len(slots):
            _, i, k = heapq.heappop(coming)
            heapq.heappush(ready, (-(-k * total // weights[names[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        slots.append(names[i])
        if k == blocks[names[i]]:
            break
        if k < weights[names[i]]:
            heapq.heappush(coming, (k * total // weights[names[i]], i, k + 1))
    return slots


def phases(blocks: Mapping, weights: Mapping) -> list[tuple]:
    """Rows ``source, first, last, weight, total, start, offsets`` that place every block.

    Blocks ``first`` to ``last`` of a source lie in one phase: block ``first + r`` goes to slot
    ``start + (r // weight) * total + offsets[r % weight]``.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    rows, start = [], 0
    while left:
        active = {s: weights[s] for s in left}
        total = sum(active.values())
        slots = one_period(active, left)
        offsets: dict = {s: array("q") for s in active}
        for t, s in enumerate(slots):
            offsets[s].append(t)
        # The phase ends with the first source's last block.
        end = len(slots)
        if end == total:
            end = min((n - 1) // active[s] * total + offsets[s][(n - 1) % active[s]] + 1 for s, n in left.items())
        for s in active:
            taken = end // total * active[s] + sum(t < end % total for t in offsets[s])
            if taken:
                rows.append((s, done[s], done[s] + taken - 1, active[s], total, start, offsets[s]))
            done[s] += taken
            left[s] -= taken
        left = {s: n for s, n in left.items() if n > 0}
        start += end
    return rows


def _schedule(spark: SparkSession, plan: list[tuple], targets: Mapping) -> DataFrame:
    """``from_source, at_block, slot, target_weight`` for each block of a plan."""
    kinds = pa.schema(
        [("from_source", pa.string()), ("at_block", pa.int64()), ("slot", pa.int64()), ("target_weight", pa.float64())]
    )
    parts = [kinds.empty_table()]
    for source, first, last, weight, total, start, offsets in plan:
        r = np.arange(last - first + 1)
        slots = start + r // weight * total + np.asarray(offsets)[r % weight]
        columns = [pa.repeat(pa.scalar(source, pa.string()), len(r)), r + first, slots, np.full(len(r), targets[source])]
        parts.append(pa.table(columns, schema=kinds))
    return stored(spark.createDataFrame(pa.concat_tables(parts)), "mix-schedule")


def mix(
    documents: DataFrame,
    weights: Mapping | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """``doc_id, source, target_weight, block, slot, position`` for each document.

    Reading documents by ``position`` gives the mix. Positions ascend without repeats; the last
    block of a source may leave some unused. ``weights`` names a weight per source; sources it
    leaves out, and all when it is None, get their size to the power of TEMPERATURE, scaled so
    that the default weights of all sources sum to 1. A null source is a source of its own.
    All rows are kept, repeated ones too.

    The driver works out the slot of each block, so it holds a few numbers per ``block_documents``
    documents.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source).cast("string").alias("source"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    powers = {s: n**TEMPERATURE for s, n in counts.items()}
    shares = {s: (weights or {}).get(s, p / sum(powers.values())) for s, p in powers.items()}
    unusable = [s for s, w in shares.items() if not w > 0]
    if unusable:
        raise ValueError(f"weights must be positive: {unusable}")
    slots = whole_weights(shares) if shares else {}
    plan = phases({s: -(-n // block_documents) for s, n in counts.items()}, slots)
    whole = sum(shares.values())
    schedule = _schedule(documents.sparkSession, plan, {s: w / whole for s, w in shares.items()})

    # Documents are numbered within their source in hashed order, bucket by bucket, so that a
    # source of any size is spread over many tasks.
    keyed = rows.withColumn("key", F.coalesce("source", F.lit(""))).withColumn("named", F.col("source").isNotNull())
    keyed = keyed.withColumn("h", F.xxhash64("doc_id")).withColumn("tie", F.monotonically_increasing_id())
    numbered = running_aggregate(
        keyed,
        ["key", "named"],
        ["h", "doc_id", "tie"],
        F.shiftright("h", 64 - _BUCKET_BITS),
        F.lit(1),
        "n",
        inclusive=False,
    )
    placed = numbered.withColumn("block", F.floor(F.col("n") / block_documents)).join(
        schedule, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("at_block"))
    )
    return placed.select(
        "doc_id",
        "source",
        "target_weight",
        "block",
        "slot",
        (F.col("slot") * block_documents + F.col("n") % block_documents).alias("position"),
    )


def in_mixed_order(
    documents: DataFrame, weights: Mapping | None = None, id_column: str = "doc_id", source: str = "source"
) -> DataFrame:
    """All documents, partitioned and sorted by their place in the mix, with columns unchanged.

    Rows that share an id are placed together, at the first of their positions.
    """
    taken = documents.columns
    place, key = free_name(taken, "position"), free_name(taken, "placed_id")
    order = mix(documents, weights, id_column, source).groupBy(F.col("doc_id").alias(key)).agg(F.min("position").alias(place))
    order = stored(order, "mix")
    joined = documents.join(order, F.col(id_column).eqNullSafe(F.col(key)))
    return joined.repartitionByRange(F.col(place)).sortWithinPartitions(place).select(*[F.col(f"`{c}`") for c in taken])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document's place in a mix of the stored sources."""
    return mix(read_table(spark, root, "documents"))
