"""Revenue metrics. Refunds count as negative revenue, and records are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playtally.functions import money, times
from playtally.functions.names import upper_case
from playtally.operators.baskets import count_common_buyers
from playtally.operators.history import (
    filter_decided_matches,
    drop_nulls,
    deduplicate_records,
    explode_match_results,
    union_by_name,
)
from playtally.operators.joins import SkewedKeys, null_safe_join
from playtally.operators.ordered import as_of_join
from playtally.operators.ranking import rank_ranges, top_n_per_group
from playtally.storage.scratch import materialize

HORIZON_DAYS = (1, 7, 14, 30, 60)


def daily_monetization(inits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute daily revenue per active user and payer (ARPDAU, ARPPU) and payer share by country."""
    key_cols = [times.day_of(col("event_time")).alias("date"), "country", "user_id"]
    activity = union_by_name(
        drop_nulls(inits, "event_time").select(*key_cols),
        deduplicate_records(
            drop_nulls(purchases, "event_time"), *key_cols, "purchase_value"
        ),
    )
    user_totals = activity.groupBy("date", "country", "user_id").agg(
        count("record_id").alias("purchases"), money.revenue_or_zero().alias("revenue")
    )
    daily_totals = user_totals.groupBy("date", "country").agg(
        count("user_id").alias("active_users"),
        count(when(col("purchases") > 0, col("user_id"))).alias("payers"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return daily_totals.withColumns(
        {
            "arpdau": try_divide("revenue", "active_users"),
            "arppu": try_divide("revenue", "payers"),
            "payer_share": try_divide("payers", "active_users"),
        }
    )


def cohort_lifetime_value(
    inits: DataFrame, purchases: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute LTV by weekly cohort: revenue per user within each horizon of their first init."""
    first_inits = (
        drop_nulls(inits, "user_id", "event_time")
        .groupBy("user_id")
        .agg(F.min("event_time").alias("start"))
    )
    valid_purchases = drop_nulls(purchases, "user_id", "event_time")
    deduped_purchases = deduplicate_records(
        valid_purchases, "user_id", "event_time", "purchase_value"
    )
    joined = SkewedKeys.of(valid_purchases, "user_id").join(
        deduped_purchases, first_inits, "user_id", "right"
    )
    event_time = col("event_time")
    start = col("start")

    def sum_spend_within(days: int) -> Column:
        in_horizon = (event_time >= start) & (
            event_time < times.add_seconds(start, days * times.DAY)
        )
        spend = F.sum(when(in_horizon, zeroifnull(money.purchase_amount())))
        return struct(lit(days).alias("horizon_days"), spend.alias("spend"))

    spend_by_horizon = array(*map(sum_spend_within, horizons)).alias("spends")
    user_spend = joined.groupBy("user_id", "start").agg(spend_by_horizon)
    return (
        user_spend.select(
            times.week_start(start).alias("cohort_week"), inline("spends")
        )
        .groupBy("cohort_week", "horizon_days")
        .agg(
            count("*").alias("cohort_size"),
            count("spend").alias("payers"),
            zeroifnull(F.sum("spend")).alias("revenue"),
        )
        .withColumn("ltv", col("revenue") / col("cohort_size"))
    )


def revenue_by_platform(inits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute daily revenue by platform.

    Purchases have no platform field, so it comes from the buyer's latest init as of the purchase.
    """
    deduped_inits = deduplicate_records(
        drop_nulls(inits, "user_id", "event_time"), "user_id", "event_time", "platform"
    )
    init = struct(upper_case(col("platform")).alias("platform"))
    deduped_purchases = deduplicate_records(
        drop_nulls(purchases, "event_time"), "user_id", "event_time", "purchase_value"
    )
    return (
        as_of_join(
            deduped_purchases, deduped_inits.withColumn("init", init), "user_id", "init"
        )
        .groupBy(
            times.day_of(col("event_time")).alias("date"),
            col("init").isNotNull().alias("attributed"),
            "init.platform",
        )
        .agg(count("*").alias("purchases"), money.revenue_or_zero().alias("revenue"))
    )


def purchases_after_match(
    matches: DataFrame, purchases: DataFrame, lookback_seconds: int = 300
) -> DataFrame:
    """Attribute purchases to the buyer's latest win or loss within the lookback window.

    Results are aggregated by tier and outcome.
    """
    decided_matches = materialize(
        deduplicate_records(
            filter_decided_matches(drop_nulls(matches, "event_time")),
            "event_time",
            "game_tier",
            "winner",
            "loser",
        )
    )
    outcome = when(col("won"), "win").otherwise("loss").alias("outcome")
    match_result = struct("record_id", "event_time", "game_tier", outcome)
    valid_purchases = drop_nulls(purchases, "user_id", "event_time")
    deduped_purchases = deduplicate_records(
        valid_purchases, "user_id", "event_time", "purchase_value"
    )
    deadline = times.add_seconds(col("result.event_time"), lookback_seconds)
    attributed_totals = (
        as_of_join(
            deduped_purchases,
            explode_match_results(decided_matches).withColumn("result", match_result),
            "user_id",
            "result",
        )
        .filter(col("event_time") <= deadline)
        .groupBy("result.game_tier", "result.outcome")
        .agg(
            count_distinct("result.record_id").alias("converted"),
            count("*").alias("purchases"),
            money.revenue().alias("revenue"),
        )
    )
    # Each decided match contributes one win and one loss.
    outcomes = explode(lit(["win", "loss"])).alias("outcome")
    tier_counts = decided_matches.groupBy("game_tier").agg(count("*").alias("results"))
    report = null_safe_join(
        tier_counts.select("game_tier", outcomes, "results"),
        attributed_totals,
        ["game_tier", "outcome"],
        "left",
    )
    return report.fillna(0, ["converted", "purchases", "revenue"])


def top_products_by_country(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the top products per week and country by revenue in exact cents."""
    deduped_purchases = deduplicate_records(
        drop_nulls(purchases, "event_time", "product_id"),
        times.week_start(col("event_time")).alias("week_start"),
        "country",
        "product_id",
        "user_id",
        "purchase_value",
    )
    product_totals = deduped_purchases.groupBy(
        "week_start", "country", "product_id"
    ).agg(
        money.total_cents().alias("cents"),
        count("*").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
    )
    top_products = top_n_per_group(
        product_totals, ["week_start", "country"], [desc("cents"), "product_id"], top_n
    )
    revenue_cents = col("cents.exact").try_cast("bigint").alias("revenue_cents")
    return top_products.select(
        "week_start",
        "country",
        "place",
        "product_id",
        revenue_cents,
        "purchases",
        "buyers",
    )


def spender_concentration(purchases: DataFrame) -> DataFrame:
    """Compute revenue from the top 1%, 2%, etc. of users with positive net spend."""
    user_spend = (
        deduplicate_records(
            drop_nulls(purchases, "user_id"), "user_id", "purchase_value"
        )
        .groupBy("user_id")
        .agg(money.total_cents().alias("spend"))
        .filter(col("spend.size") > 0)
    )
    negated_spend = struct(
        *((-col("spend")[field]).alias(field) for field in ("size", "exact"))
    )
    spend_ranks = rank_ranges(
        user_spend.select(negated_spend.alias("negated")), [], "negated"
    )
    rank_offset = col("below")
    max_rank = col("through")
    total_payers = col("total")
    percentile = col("top_percent")
    spend = -col("negated.exact")

    def rank_to_percentile(rank: Column) -> Column:
        return call_function("div", rank * 100 + total_payers - 1, total_payers).cast(
            "int"
        )

    def percentile_to_max_rank(top_percent: Column) -> Column:
        return call_function("div", top_percent * total_payers, lit(100))

    # Payers with equal spend share one row, which can span several percentile bands.
    percentiles = explode(
        sequence(rank_to_percentile(rank_offset + 1), rank_to_percentile(max_rank))
    )
    band_rank_offset = percentile_to_max_rank(percentile - 1)
    band_max_rank = percentile_to_max_rank(percentile)
    payer_count = least(max_rank, band_max_rank) - greatest(
        rank_offset, band_rank_offset
    )
    bands = (
        spend_ranks.withColumn("top_percent", percentiles)
        .filter(payer_count > 0)
        .groupBy("top_percent")
        .agg(
            F.sum(payer_count).alias("payers"),
            when(every(spend.isNotNull()), F.sum(payer_count * spend)).alias("cents"),
            F.sum(payer_count * -col("negated.size")).alias("size"),
            (-F.max("negated")["exact"]).try_cast("bigint").alias("min_spend_cents"),
        )
    )
    # The unpartitioned windows are safe because at most 100 rows remain.
    cumulative_revenue = F.sum("size").over(Window.orderBy("top_percent"))
    total_revenue = F.sum("size").over(Window.partitionBy())
    return bands.select(
        "top_percent",
        "payers",
        col("cents").try_cast("bigint").alias("revenue_cents"),
        "min_spend_cents",
        (cumulative_revenue / total_revenue).alias("cumulative_share"),
    )


def product_affinity(purchases: DataFrame, min_common_buyers: int = 3) -> DataFrame:
    """Find product pairs with common buyers; ``lift`` above 1 means more overlap than by chance."""
    user_products = materialize(
        drop_nulls(purchases, "user_id", "product_id")
        .select("user_id", "product_id")
        .distinct()
    )
    total_buyers = user_products.agg(count_distinct("user_id")).scalar()
    lift = (col("buyers_both") / col("buyers_a")) * (total_buyers / col("buyers_b"))
    return count_common_buyers(user_products, min_common_buyers).withColumn(
        "lift", lift
    )
