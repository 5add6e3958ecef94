"""Standard terms: reported values match SQL, and conformed feeds change variants only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trendlake.operators.vocabulary import VOCABULARY, conformed, standard_term
from trendlake.plans import vocabulary
from trendlake.sources.lake import Lake, read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_values_match_reference_sql(spark, data_dir, tmp_path, tables):
    root, lake = f"{data_dir}/{tables}", Lake(spark, str(tmp_path))
    report = vocabulary.conform_vocabulary(spark, root, lake)
    assert_matches(report, vocabulary.CONFORM_VOCABULARY, root)
    for table, columns in VOCABULARY.items():
        raw, stored = read_table(spark, root, table), lake.read("conformed", table)
        assert stored.columns == raw.columns and stored.count() == raw.count()
        rest = [c for c in raw.columns if c not in columns]
        assert stored.select(rest).exceptAll(raw.select(rest)).isEmpty()


def test_only_variants_change(spark):
    values = ["pre–fall", " PRE-FALL\n", "Pre-Fall", "Pre Fall", "na", "", None]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, season string")
    terms = VOCABULARY["trend_signals_raw"]["season"]
    got = conformed(feed, {"season": terms}).orderBy("id").collect()
    assert [r.season for r in got] == ["Pre-Fall"] * 3 + ["Pre Fall", "na", "", None]
    same = spark.createDataFrame([(t,) for t in terms], "t string").filter(standard_term(F.col("t"), terms) == F.col("t"))
    assert same.count() == len(terms)
