"""Each layered job matches its DuckDB statement over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from trendlake.plans import layers, layers_sql


@pytest.mark.parametrize("name", sorted(layers_sql.DECLARED))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(layers, name)(spark, sf001)
    assert_matches(df, layers_sql.DECLARED[name], sf001)
