"""Connected components of a link table, by alternating large and small stars.

Every step is a grouped minimum and a join, so no component is ever gathered in one task. The
link table shrinks to one star per component, whose centre is the smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.columns import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.filter("v > u").join(least, "u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Needs u > v."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select("u", F.col("m").alias("v"))
    return moved.union(centre).filter("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(u, v)``; ``root`` is its component's smallest node.

    Self-links, repeated links and either direction are fine; null ends are dropped. An empty
    table gives no rows.
    """
    pairs = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = stored(pairs.filter("u is not null and v is not null and u <> v").distinct(), "links")

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = mark(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)), "links")
        after = mark(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
