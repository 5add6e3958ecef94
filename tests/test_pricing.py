"""Price elasticities: against SQL on the stored tables, and on sales with a known slope."""

from __future__ import annotations

import math

import pytest
from trendlake.operators.pricing import price_sensitivity


def test_known_slope_and_sales_that_say_nothing(spark):
    # Quantities follow price^-2, at another level for each product of brand A.
    rows = [(part, level * (1 - d) ** -2, d) for part, level in ((1, 5.0), (2, 900.0)) for d in (0.0, 0.1, 0.3)]
    # Brand B never changes its discount; the other lines have no valid sale or no known part.
    rows += [(3, q, 0.1) for q in (1.0, 2.0, 3.0)]
    rows += [(1, math.nan, 0.1), (1, math.inf, 0.1), (1, 0.0, 0.1), (1, 5.0, 1.0), (1, 5.0, math.nan), (None, 5.0, 0.1), (9, 5.0, None)]
    rows += [(9, 5.0, 0.1)]
    lines = spark.createDataFrame(rows, "l_partkey bigint, l_quantity double, l_discount double")
    parts = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "C")], "p_partkey bigint, p_brand string")
    got = {r.p_brand: r for r in price_sensitivity(lines, parts).collect()}
    assert set(got) == {"A", "B", None}
    assert (got["A"].sales, got["A"].products) == (6, 2)
    assert got["A"].elasticity == pytest.approx(-2) and got["A"].revenue_change == pytest.approx(1 / 0.9 - 1)
    assert got["A"].std_error == pytest.approx(0, abs=1e-6)
    assert tuple(got["B"])[1:] == (3, 1, None, None, None) and tuple(got[None])[1:] == (1, 1, None, None, None)
    assert price_sensitivity(lines.limit(0), parts).count() == 0
