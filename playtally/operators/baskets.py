"""Exact co-purchase counts for product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    desc,
    size,
    when,
)

from playtally.operators.joins import SkewedKeys
from playtally.storage.scratch import materialize

_PRODUCTS_PER_TILE = 256


def count_common_buyers(
    user_products: DataFrame,
    min_support: int,
    products_per_tile: int = _PRODUCTS_PER_TILE,
) -> DataFrame:
    """Find product pairs with at least ``min_support`` buyers in distinct (user, product) rows.

    Returns ``product_a`` < ``product_b``, ``buyers_a``, ``buyers_b`` and ``buyers_both``.

    Pair generation is quadratic in basket size, and a shared account can own the whole catalogue.
    Three optimisations limit the cost while keeping the result exact:

    * A pair with n common buyers is still found if any n - 1 baskets are excluded. The largest
      baskets are therefore never expanded, only checked against pairs generated from the rest.
    * Other large baskets are first pruned of products below the minimum support.
    * The pruned baskets are split into tiles that run in separate tasks.

    Pairs are aggregated map-side, so only the counts are shuffled.
    """
    basket_sizes = user_products.groupBy("user_id").count().orderBy(desc("count"))
    top_buyer_ids = [row.user_id for row in basket_sizes.take(min_support - 1)]
    is_top_buyer = col("user_id").isin(top_buyer_ids)
    frequent_products = materialize(
        user_products.groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            collect_set(when(is_top_buyer, col("user_id"))).alias("widest"),
        )
        .filter(col("buyers") >= min_support)
    )

    baskets = user_products.filter(~is_top_buyer)
    skewed_users = SkewedKeys.of(baskets, "user_id", products_per_tile)
    pruned = baskets.filter(skewed_users.contains("user_id")).join(
        frequent_products, "product_id", "left_semi"
    )
    baskets = baskets.filter(~skewed_users.contains("user_id")).unionByName(pruned)
    side_a, side_b = (
        baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab"
    )
    pairs = (
        skewed_users.join(side_a, side_b, "user_id")
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .count()
    )

    for side in "ab":
        product_stats = frequent_products.toDF(
            f"product_{side}", f"buyers_{side}", f"widest_{side}"
        )
        pairs = pairs.join(product_stats, f"product_{side}")
    buyers_both = col("count") + size(array_intersect("widest_a", "widest_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "buyers_a",
        "buyers_b",
        buyers_both.alias("buyers_both"),
    ).filter(col("buyers_both") >= min_support)
