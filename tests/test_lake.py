"""Snapshot, append and typed-insert semantics of the lake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.gold import GOLD_TRENDS_SCHEMA


def test_overwrite_replaces_and_widens(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "id int, old string"), "bronze", "t")
    current = lake.read("bronze", "t")
    frame = current.filter("id = 2").drop("old").withColumn("note", F.lit("new"))
    stored = lake.overwrite(frame, "bronze", "t", merge_schema=True)
    assert stored.columns == ["id", "old", "note"]
    assert [tuple(r) for r in lake.read("bronze", "t").collect()] == [(2, None, "new")]


def test_rerun_gives_the_same_table(spark, lake):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    lake.overwrite(df, "silver", "t")
    lake.overwrite(df, "silver", "t")
    assert lake.read("silver", "t").count() == 2


def test_append_only_grows(spark, lake):
    schema = T.StructType([T.StructField("id", T.IntegerType())])
    assert lake.create_if_absent("gold", "log", schema).count() == 0
    lake.append(spark.createDataFrame([(1,)], schema), "gold", "log")
    lake.append(spark.createDataFrame([(2,)], schema), "gold", "log")
    assert sorted(r.id for r in lake.read("gold", "log").collect()) == [1, 2]


def test_typed_insert_fills_by_position_and_keeps_old_rows_on_overflow(spark, lake):
    rows = spark.createDataFrame(
        [("x", "S", "C", None, 3, None)],
        "a string, b string, c string, d string, n bigint, t timestamp",
    )
    stored = lake.insert_overwrite_typed(rows, "gold", "trends", GOLD_TRENDS_SCHEMA)
    assert stored.schema["signal_count"].dataType == T.IntegerType()
    assert [r.trend_id for r in stored.collect()] == ["x"]
    too_big = rows.withColumn("n", F.lit(3_000_000_000))
    with pytest.raises(ValueError):
        lake.insert_overwrite_typed(too_big, "gold", "trends", GOLD_TRENDS_SCHEMA)
    assert [r.signal_count for r in lake.read("gold", "trends").collect()] == [3]


def test_decision_log_only_grows(spark, sf0001, lake):
    from trendlake.plans import layers

    batch = spark.read.parquet(f"{sf0001}/decisions.parquet")
    first = layers.append_decisions(lake, batch, layers.DEFAULT_AS_OF).count()
    second = layers.append_decisions(lake, batch.limit(5), layers.DEFAULT_AS_OF).count()
    assert first == batch.count() and second == first + 5
    clean = lake.read("gold", "decisions")
    bad = clean.filter(F.col("comment").rlike("[\\r\\n\\x00]") | (F.length("comment") > 2000)).count()
    assert bad == 0


def test_damaged_version_log_is_an_error_not_an_absent_table(spark, lake, tmp_path):
    lake.overwrite(spark.range(3), "gold", "t")
    (tmp_path / "lake/gold/t/_log/part-damaged.parquet").write_bytes(b"not parquet, made up for the test")
    with pytest.raises(Exception, match="part-damaged"):
        lake.overwrite(spark.range(5), "gold", "t")
