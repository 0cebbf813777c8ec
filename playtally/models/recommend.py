"""Product recommendations from purchase history."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from playtally.functions import times
from playtally.operators import skew
from playtally.operators.history import drop_nulls
from playtally.operators.joins import SkewedKeys, salted_join
from playtally.operators.ordered import SkewAwareWindow, sum_before
from playtally.operators.ranking import top_n_per_group
from playtally.storage.scratch import materialize_with_metric, materialize_iteration

_ITERATIONS = 8
_L2_REGULARIZATION = 0.05


def recommend_products(
    purchases: DataFrame, cutoff: datetime, top_k: int = 5, num_factors: int = 6
) -> DataFrame:
    """Return each buyer's top unpurchased products, based on purchases before the cutoff.

    Latent factors come from a non-negative factorisation of the user-product matrix. A product's
    score for a buyer is its maximum score on any single factor. For a buyer of n products, the top
    recommendations therefore lie within the first n + ``top_k`` of each factor's ranking, so the
    result is exact without scoring every buyer against the whole catalogue.
    """
    valid_purchases = drop_nulls(purchases, "user_id", "product_id")
    train_purchases = valid_purchases.filter(
        col("event_time") < times.timestamp_literal(cutoff)
    )
    user_products, num_products = materialize_with_metric(
        train_purchases.select("user_id", "product_id").distinct(),
        count_distinct("product_id"),
    )
    if not num_products:
        return user_products.select("user_id", lit(1).alias("place"), "product_id")
    users, products = _factorise(user_products, num_factors)

    num_candidates = least(col("count") + top_k, lit(num_products))
    candidate_slots = (
        # Repartition before the explode, as adaptive coalescing cannot anticipate the fan-out.
        users.repartition(
            skew.get_shuffle_partitions(user_products.sparkSession), "user_id"
        )
        .select("user_id", "count", posexplode("factors").alias("taste", "liking"))
        .withColumn("position", explode(sequence(lit(0), num_candidates - 1)))
        .select("user_id", "liking", struct("taste", "position").alias("slot"))
    )
    scored = (
        salted_join(candidate_slots, _rank_products_by_factor(products), "slot")
        .groupBy("user_id", "product_id")
        .agg(
            F.max(col("liking") * col("fit")).alias("score"),
            F.max("buyers").alias("buyers"),
        )
        .join(user_products, ["user_id", "product_id"], "left_anti")
    )
    order = [desc("score"), desc("buyers"), "product_id"]
    return top_n_per_group(scored, ["user_id"], order, top_k).select(
        "user_id", "place", "product_id"
    )


def _factorise(
    user_products: DataFrame, num_factors: int
) -> tuple[DataFrame, DataFrame]:
    """Return users and products, each with non-negative ``factors`` and an interaction ``count``.

    Uses alternating least squares, clipped at zero. Each side's factors are a linear function of
    the summed factors it interacts with on the other side. Popular products therefore benefit from
    partial aggregation, and the model does not depend on partitioning.
    """
    indices = range(num_factors)
    initial_factors = (
        pmod(xxhash64("product_id", lit(i)), lit(1000)) / 1000 for i in indices
    )
    products = (
        user_products.select("product_id")
        .distinct()
        .withColumn("factors", array(*initial_factors))
    )
    with (
        SkewedKeys.of(user_products, "user_id").joining(
            user_products, "user_id"
        ) as join_users,
        SkewedKeys.of(user_products, "product_id").joining(
            user_products, "product_id"
        ) as join_products,
    ):
        for _ in range(_ITERATIONS):
            users = _solve_least_squares(
                join_products(products), products, "user_id", num_factors
            )
            products = _solve_least_squares(
                join_users(users), users, "product_id", num_factors
            )
    # Round to single precision so that floating-point noise from summation order does not break ties.
    rounded = col("factors").cast("array<float>")
    return users.withColumn("factors", rounded), products.withColumn("factors", rounded)


def _solve_least_squares(
    pairs: DataFrame, fixed_factors: DataFrame, key: str, num_factors: int
) -> DataFrame:
    indices = range(num_factors)
    moments = (f"sum(factors[{i}] * factors[{j}])" for i in indices for j in indices)
    gram = np.reshape(
        fixed_factors.selectExpr(*moments).first(), (num_factors, num_factors)
    )
    inverse = np.linalg.pinv(
        gram + _L2_REGULARIZATION * gram.trace() / num_factors * np.eye(num_factors)
    )

    sums = expr(f"array({', '.join(f'sum(factors[{i}])' for i in indices)})")
    summed = materialize_iteration(
        pairs.groupBy(key).agg(sums.alias("sums"), count("*").alias("count"))
    )
    solutions = (
        " + ".join(f"sums[{i}] * {row[i]:.17e}" for i in indices) for row in inverse
    )
    factors = ", ".join(f"greatest({solution}, 0)" for solution in solutions)
    return summed.selectExpr(key, "count", f"array({factors}) AS factors")


def _rank_products_by_factor(products: DataFrame) -> DataFrame:
    """Return each product's loading (``fit``) and ranking position (``slot``) per latent factor."""
    loadings = products.select(
        "product_id",
        col("count").alias("buyers"),
        posexplode("factors").alias("taste", "fit"),
    ).withColumns({"misfit": -col("fit"), "rarity": -col("buyers")})
    rank_window = SkewAwareWindow.of(
        loadings, ["taste"], ["misfit", "rarity", "product_id"]
    )
    ranked = rank_window.scan(loadings, position=sum_before(lit(1)))
    return ranked.select(
        struct("taste", "position").alias("slot"), "product_id", "buyers", "fit"
    )
