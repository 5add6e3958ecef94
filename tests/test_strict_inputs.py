"""Strict parsing, one decision log, and a demand model that outlives a stopped run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlake.functions import parse
from trendlake.plans import layers


def test_a_final_line_break_is_not_a_number_or_time(spark):
    # Made-up feed values.
    row = spark.range(1).select(
        parse.to_int_strict(F.lit("12\n")), parse.to_double_strict(F.lit("1.5\n")),
        parse.to_date_strict(F.lit("2026-01-02\n")), parse.to_utc_timestamp_strict(F.lit("2026-01-02T03:04:05\n")),
        parse.to_int_strict(F.lit(" 12 ")),
    ).first()
    assert tuple(row) == (None, None, None, None, 12)


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a":1}', True), ('{"a":1,"a":2}', True), (' {"a":{"b":1,"b":[2]}} ', True), ("[1]", True), ("null", True),
        ("{'a':1}", False), ('{"a":1} x', False), ('{"a":1,"a":2} x', False), ('{"a":"x\ny","a":1}', False), ("1,2", False),
        ('{"a":1,"a":', False), ("", False), (" ", False), ('1], [2', False), (None, False),
    ],
)
def test_json_validity(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse.is_valid_json("t")).first()[0] is valid


def test_appended_decisions_count_in_the_next_refresh(spark, sf0001, lake):
    def count() -> int:
        rows = layers.gold_refresh(spark, sf0001, lake=lake).collect()
        return next(r.row_count for r in rows if r.table_name == "decisions")

    first = count()
    batch = spark.read.parquet(f"{sf0001}/decisions.parquet").limit(5)
    layers.append_decisions(lake, batch, layers.DEFAULT_AS_OF)
    assert count() == first + 5
