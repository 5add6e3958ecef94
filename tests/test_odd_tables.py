"""The same statements hold on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from trendlake.plans import layers, layers_sql, retrieval, retrieval_sql, reviews, reviews_sql

CASES = [(layers, layers_sql.DECLARED, n) for n in sorted(layers_sql.DECLARED)] + [
    (reviews, reviews_sql.DECLARED, n) for n in sorted(reviews_sql.DECLARED)
]


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.mark.parametrize("module,statements,name", CASES, ids=[c[2] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd, module, statements, name):
    assert_matches(getattr(module, name)(spark, odd), statements[name], odd)


@pytest.mark.parametrize("name", ["trend_retrieval_topk", "embedding_sync"])
def test_odd_tables_match_reference_sql_for_retrieval(spark, odd, name):
    assert_matches(getattr(retrieval, name)(spark, odd), retrieval_sql.DECLARED[name], odd, digits=9)
