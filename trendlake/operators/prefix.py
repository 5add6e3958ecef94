"""Running totals over an ordered key without folding a whole key in one task.

``running_aggregate`` adds, to each row, the sum or maximum of a value over the earlier rows
of its key. Rows are windowed per (key, bucket), where the bucket is any expression that
never decreases along the order (an hour of a timestamp, a block of sequence numbers). Each
bucket then adds the total of its key's earlier buckets, taken from one small row per
bucket. A key holding a large share of the data is therefore spread over as many tasks as it
has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: sum or max of ``value`` over the key's earlier rows (and this one if inclusive).

    Values must be non-negative for ``max``; an empty prefix gives 0. A frame that already
    carries a ``_bucket`` column (see ``bucketed``) is windowed on it and keeps it, so a chain
    of running totals stays on one partitioning.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate: {how}")
    agg = F.sum if how == "sum" else F.max
    zero = F.lit(0)
    keys = list(keys)
    made_bucket = "_bucket" not in df.columns
    d = df.withColumn("_bucket", bucket) if made_bucket else df
    d = d.withColumn("_v", value)
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end
    )
    d = d.withColumn("_local", agg("_v").over(local_w))
    totals = d.groupBy(*keys, "_bucket").agg(agg("_v").alias("_bt"))
    prior_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", agg("_bt").over(prior_w).alias("_prior"))
    joined = d.join(offsets, [*keys, "_bucket"])
    prior = F.coalesce(F.col("_prior"), zero)
    local = F.coalesce(F.col("_local"), zero)
    combined = prior + local if how == "sum" else F.greatest(prior, local)
    out = joined.withColumn(name, combined).drop("_v", "_local", "_prior")
    return out.drop("_bucket") if made_bucket else out


def bucketed(df: DataFrame, keys: Sequence[str], bucket: Column, num_partitions: int | None = None) -> DataFrame:
    """Add ``_bucket`` and hash-partition on (keys, bucket).

    Later grouping or windowing on (keys, bucket, ...) then reuses this partitioning instead
    of shuffling again.
    """
    d = df.withColumn("_bucket", bucket)
    cols = [*keys, "_bucket"]
    return d.repartition(num_partitions, *cols) if num_partitions else d.repartition(*cols)
