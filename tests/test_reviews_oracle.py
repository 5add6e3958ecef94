"""Request rules, approvals and task-log jobs match their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from trendlake.plans import reviews, reviews_sql


@pytest.mark.parametrize("name", sorted(reviews_sql.DECLARED))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(reviews, name)(spark, sf001)
    assert_matches(df, reviews_sql.DECLARED[name], sf001)
