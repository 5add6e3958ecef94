"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.sources.lake import new_workspace

WHITE_SPACE = r"[\x09-\x0D\x20]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def window_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` tokens, in order.

    A shorter, non-empty sequence gives the hash of the whole sequence. ``tokens`` must be a
    bound value (see ``let``), as it is indexed once per position.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - size),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]),
    )
    whole = F.when(F.size(tokens) > 0, F.array(F.xxhash64(tokens)))
    return F.when(F.size(tokens) >= size, runs).otherwise(F.coalesce(whole, F.array().cast("array<bigint>")))


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a frame to a new folder on shared storage and read it back.

    This cuts the lineage in a way that outlives executors, and gives the optimizer the
    frame's true size.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: Sequence[str], wanted: str) -> str:
    """``wanted``, with underscores put before it until no column has that name."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted = f"_{wanted}"
    return wanted
