"""Conforming the landed feeds to standard terms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.vocabulary import VOCABULARY, conformed, value_report
from trendlake.plans.layers import _each, _lake
from trendlake.plans.reviews_sql import strip
from trendlake.sources.lake import Lake, read_table

_TERMS = ", ".join(
    f"('{table}', '{column}', '{term}')" for table, columns in VOCABULARY.items() for column, terms in columns.items() for term in terms
)
_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value FROM {table}"
    for table, columns in VOCABULARY.items()
    for column in columns
)
CONFORM_VOCABULARY = rf"""
WITH terms(table_name, column_name, term) AS (VALUES {_TERMS}),
  counts AS (
    SELECT table_name, column_name, raw_value, count(*) AS row_count FROM ({_VALUES})
    WHERE raw_value IS NOT NULL GROUP BY ALL)
SELECT c.table_name, c.column_name, raw_value, term AS standard_value, row_count
FROM counts c LEFT JOIN terms t ON t.table_name = c.table_name AND t.column_name = c.column_name
  AND lower(term) = lower(regexp_replace({strip("raw_value")}, '\p{{Pd}}', '-', 'g'))
"""


def conform_vocabulary(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Store each feed with standard terms in place of their variants, and report every value found.

    A value without a ``standard_value`` is unknown: it stays unchanged in the conformed feed.
    """
    lake = _lake(spark, lake, "conform_vocabulary")

    def conform(table: str) -> DataFrame:
        feed, columns = read_table(spark, root, table), VOCABULARY[table]
        lake.overwrite(conformed(feed, columns), "conformed", table)
        return value_report(feed, columns).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, _each(VOCABULARY, conform))
