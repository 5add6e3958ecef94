"""Standard terms of the feeds, and spelling variants of them.

A variant differs from its term only in case, in white space around it or in the kind of dash.
Everything else is an unknown value, which stays as it is and is left to a person to judge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import ustrip

Terms = Mapping[str, Sequence[str]]

#: Standard terms by feed and column.
VOCABULARY: dict[str, Terms] = {
    "trend_signals_raw": {
        "season": ("Spring/Summer", "Fall/Winter", "Pre-Fall", "Resort"),
        "colour": ("Pastel", "Neon", "Earth tones", "Monochrome", "Metallic"),
        "silhouette": ("Oversize", "Tailored", "Flowing", "Boxy", "Asymmetric"),
    },
    "inventory_raw": {"warehouse": ("MAD", "BCN", "LIS", "PAR", "NYC", "LON", "MIL")},
    "sales_history_raw": {"market": ("ES", "FR", "IT", "DE", "UK", "US", "JP", "BR")},
    "climate_raw": {
        "region": ("North", "South", "East", "West"),
        "season": ("Spring", "Summer", "Fall", "Winter"),
    },
}


def standard_term(value: Column, terms: Sequence[str]) -> Column:
    """The term that a value is a variant of, or NULL for unknown values."""
    key = F.lower(F.regexp_replace(ustrip(value), r"\p{Pd}", "-"))
    known = F.create_map(*[F.lit(x) for t in terms for x in (t.lower(), t)])
    return F.try_element_at(known, key)


def conformed(feed: DataFrame, columns: Terms) -> DataFrame:
    """The feed with variants replaced by their terms; all other values, rows and columns stay."""
    return feed.withColumns({c: F.coalesce(standard_term(F.col(c), terms), F.col(c)) for c, terms in columns.items()})


def value_report(feed: DataFrame, columns: Terms) -> DataFrame:
    """``column_name, raw_value, standard_value, row_count`` for every distinct value, in one pass."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    counts = (
        feed.select(F.inline(values))
        .filter("raw_value is not null")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    standard = F.coalesce(
        *[F.when(F.col("column_name") == c, standard_term(F.col("raw_value"), terms)) for c, terms in columns.items()]
    )
    return counts.select("column_name", "raw_value", standard.alias("standard_value"), "row_count")
