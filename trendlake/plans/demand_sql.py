"""DuckDB statements stating what the demand training set and the price report hold."""

from __future__ import annotations

from trendlake.plans.layers_sql import GOLD_TRENDS, SILVER_SALES_HISTORY

DEMAND_TRAINING_SET = f"""
WITH s AS (
  SELECT order_id, sku, market, month(sale_date)::INTEGER AS sale_month, units_sold,
    CASE WHEN month(sale_date) BETWEEN 1 AND 4 THEN 'Spring/Summer'
         WHEN month(sale_date) BETWEEN 5 AND 6 THEN 'Pre-Fall'
         WHEN month(sale_date) BETWEEN 7 AND 10 THEN 'Fall/Winter'
         WHEN month(sale_date) BETWEEN 11 AND 12 THEN 'Resort' END AS fashion_season
  FROM ({SILVER_SALES_HISTORY})),
t AS (SELECT season, sum(signal_count)::BIGINT AS n FROM ({GOLD_TRENDS}) GROUP BY season)
SELECT order_id, sku, market, sale_month, fashion_season, coalesce(t.n, 0)::BIGINT AS season_signal_count,
  units_sold
FROM s LEFT JOIN t ON t.season = s.fashion_season
"""

PRICE_SENSITIVITY = """
WITH s AS (
  SELECT l_partkey, l_discount AS d, ln(1 - l_discount) AS x, ln(l_quantity) AS y FROM lineitem
  WHERE l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0 AND l_discount >= 0 AND l_discount < 1),
c AS (
  SELECT l_partkey, d, x - avg(x) OVER p AS x, y - avg(y) OVER p AS y, min(d) OVER p < max(d) OVER p AS varied
  FROM s WINDOW p AS (PARTITION BY l_partkey)),
b AS (
  SELECT p_brand, count(*) AS sales, count(DISTINCT l_partkey) AS products,
    CASE WHEN bool_or(varied) THEN sum(x * y) / sum(x * x) END AS elasticity, sum(x * x) AS xx, sum(x * y) AS xy,
    sum(y * y) AS yy
  FROM c LEFT JOIN part ON p_partkey = l_partkey GROUP BY p_brand)
SELECT p_brand, sales, products, elasticity,
  CASE WHEN sales - products - 1 > 0
    THEN sqrt((yy - 2 * elasticity * xy + elasticity * elasticity * xx) / (sales - products - 1) / xx) END AS std_error,
  pow(0.9, 1 + elasticity) - 1 AS revenue_change
FROM b
"""

DECLARED = {"demand_training_set": DEMAND_TRAINING_SET}
