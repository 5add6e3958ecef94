"""Deduplication and rule-based validation.

``latest_per_key`` keeps the newest landed row per key. Spark plans ``row_number() = 1`` as a
partial group limit before the shuffle and a final one after it, so a hot key leaves each map
task as one row instead of being shipped whole to one reducer.

An expectation is a named predicate. A row passes when every predicate is true; a predicate
that evaluates to NULL counts as failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

Expectation = tuple[str, Column]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_row", F.row_number().over(w)).filter(F.col("_row") == 1).drop("_row")


def newest_first(ts: str, tie_break: Sequence[str | Column]) -> list[Column]:
    """Order by a landing time descending, then by tie-break columns ascending, NULLs last."""
    cols = [F.col(c) if isinstance(c, str) else c for c in tie_break]
    return [F.col(ts).desc()] + [c.asc_nulls_last() for c in cols]


def passes(expectations: Sequence[Expectation]) -> Column:
    cond = F.lit(True)
    for _, pred in expectations:
        cond = cond & F.coalesce(pred, F.lit(False))
    return cond


def failed_rules(expectations: Sequence[Expectation]) -> Column:
    """Names of the failed expectations, in declaration order."""
    return F.array_compact(
        F.array(
            *[F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in expectations]
        )
    )


def expect_or_drop(
    df: DataFrame, expectations: Sequence[Expectation], name: str = "expectations"
) -> tuple[DataFrame, Observation]:
    """Rows passing every expectation, and an observation of each expectation's failures.

    The observation is filled in by the first action on the returned frame, in the same pass.
    """
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in expectations],
    )
    return observed.filter(passes(expectations)), obs


def expectation_failures(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per expectation: (rule, failed_rows), from a single aggregation pass."""
    agg = df.agg(
        *[F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in expectations]
    )
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("failed_rows"))
                for n, _ in expectations
            ]
        )
    )
    return agg.select(stack)
