"""How units sold react to price, estimated within products from their discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of its price that a product keeps in the price cut whose effect is reported.
PRICE_AFTER_CUT = 0.9


def price_sensitivity(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Price elasticity of every brand, with its standard error and the effect of a 10% price cut.

    Log quantities are regressed on log prices, each taken relative to its product's mean. Every
    product is first reduced to its moments, so a product with a large share of all sales is
    summed up before the shuffle, and only one row per product meets the parts. Sales without a
    product, a positive finite quantity or a discount from 0 up to 1 don't count. Sales of
    unknown or unbranded parts form the NULL brand.
    """
    quantity, discount = F.col("l_quantity").cast("double"), F.col("l_discount").cast("double")
    # NaN sorts above infinity, so one bound excludes both.
    sales = lines.filter(
        F.col("l_partkey").isNotNull() & (quantity > 0) & (quantity < float("inf")) & (discount >= 0) & (discount < 1)
    ).select("l_partkey", discount.alias("d"), F.log(1 - discount).alias("x"), F.log(quantity).alias("y"))
    n = F.count(F.lit(1))
    varied = F.min("d") < F.max("d")
    products = sales.groupBy("l_partkey").agg(
        n.alias("n"),
        varied.alias("varied"),
        # Rounding must not make a slope of a single discount.
        F.when(varied, n * F.var_pop("x")).otherwise(0.0).alias("xx"),
        F.when(varied, n * F.covar_pop("x", "y")).otherwise(0.0).alias("xy"),
        (n * F.var_pop("y")).alias("yy"),
    )
    brands = (
        products.join(parts.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"), "left")
        .groupBy("p_brand")
        .agg(
            F.sum("n").alias("sales"),
            F.count(F.lit(1)).alias("products"),
            F.bool_or("varied").alias("varied"),
            *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")],
        )
    )
    free = F.col("sales") - F.col("products") - 1
    rest = F.greatest(F.col("yy") - F.col("elasticity") * F.col("xy"), F.lit(0.0))
    return brands.withColumn("elasticity", F.when(F.col("varied"), F.try_divide("xy", "xx"))).select(
        "p_brand",
        "sales",
        "products",
        "elasticity",
        F.when(free > 0, F.sqrt(F.try_divide(F.try_divide(rest, free), F.col("xx")))).alias("std_error"),
        (F.pow(F.lit(PRICE_AFTER_CUT), 1 + F.col("elasticity")) - 1).alias("revenue_change"),
    )
