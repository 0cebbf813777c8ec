"""Active user, retention and conversion metrics.

A user is active at the ``event_time`` of each of their init events; clock skew is not corrected.
Per-user windows run over distinct days or weeks, so partitions stay small even for skewed users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from playtally.functions import times
from playtally.functions.names import upper_case
from playtally.operators.enrich import join_country_names, upper_case_platforms
from playtally.operators.history import explode_player_ids, drop_nulls
from playtally.operators.joins import salted_join
from playtally.operators.ordered import (
    SkewAwareWindow,
    last_before,
    next_value,
    sum_before,
)

RETENTION_DAYS = (1, 3, 7, 14, 30)
_ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(inits: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each date with activity.

    Each visit covers the dates until the user's next visit, so users count once per date without
    replicating visits across 30 windows. Only counts pre-aggregated by day and gap are exploded.
    """
    active_days = _get_active_periods(inits, times.day_of(col("event_time")))
    gap_days = datediff(lead("period").over(_user_period_window()), "period")
    covered_days = least(gap_days, lit(max(_ROLLING_DAYS.values()))).alias("covers")
    interval_counts = (
        active_days.select("period", covered_days).groupBy("period", "covers").count()
    )
    exploded_counts = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("covers") - 1))
    )
    active_user_aggs = (
        F.sum(when(col("age") < window_days, col("count"))).alias(name)
        for name, window_days in _ROLLING_DAYS.items()
    )
    daily_counts = exploded_counts.groupBy(date_add("period", "age").alias("date")).agg(
        *active_user_aggs
    )
    return drop_nulls(daily_counts, "dau").withColumn(
        "stickiness", col("dau") / col("mau")
    )


def active_users_cube(inits: DataFrame, country_names: DataFrame) -> DataFrame:
    """Count daily active users by enriched country and platform, with exact subtotals.

    ``all_countries`` and ``all_platforms`` distinguish subtotal rows from groups with a null key.
    """
    valid_inits = drop_nulls(inits, "user_id", "event_time")
    enriched_inits = join_country_names(
        upper_case_platforms(valid_inits), country_names
    )
    inits_with_date = enriched_inits.withColumn("date", times.day_of(col("event_time")))
    grouping_sets = [
        ["date", "country", "platform"],
        ["date", "country"],
        ["date", "platform"],
        ["date"],
    ]
    return (
        inits_with_date.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (grouping("country") == 1).alias("all_countries"),
            (grouping("platform") == 1).alias("all_platforms"),
            count_distinct("user_id").alias("distinct_users"),
        )
        .select(
            "date",
            "all_countries",
            "all_platforms",
            "country",
            "platform",
            "distinct_users",
        )
    )


def weekly_growth_accounting(inits: DataFrame) -> DataFrame:
    """Count active users (split into new, retained and returned) and lapsed users per week."""
    week = col("period")
    active_weeks = _get_active_periods(
        inits, times.week_start(col("event_time"))
    ).select(
        week,
        datediff(week, lag(week).over(_user_period_window())).alias("days_away"),
        datediff(lead(week).over(_user_period_window()), week)
        .eqNullSafe(7)
        .alias("stays"),
    )
    gap_days = col("days_away")
    status = (
        when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~col("stays"), "lapsed")
    transitions = array(
        struct(week.alias("week_start"), status.alias("status")),
        struct(date_add(week, 7).alias("week_start"), lapsed_status.alias("status")),
    )
    return (
        drop_nulls(active_weeks.select(inline(transitions)), "status")
        .groupBy("week_start")
        .agg(
            count_if(col("status") != "lapsed").alias("active_users"),
            *(
                count_if(col("status") == name).alias(f"{name}_users")
                for name in ("new", "retained", "returned", "lapsed")
            ),
        )
    )


def cohort_retention(
    inits: DataFrame, retention_days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention: the share of each day's new users active exactly N days later.

    Days after the latest ``arrived_at`` are excluded because their retention is not yet known.
    """
    active_days = _get_active_periods(inits, times.day_of(col("event_time")))
    cohort_activity = active_days.withColumn(
        "cohort_date", F.min("period").over(Window.partitionBy("user_id"))
    )
    cohort_age = datediff("period", "cohort_date")
    retention_aggs = [
        struct(
            lit(day_no).alias("day_no"),
            count_if(cohort_age == day_no).alias("retained"),
        )
        for day_no in retention_days
    ]
    cohorts = cohort_activity.groupBy("cohort_date").agg(
        count_if(cohort_age == 0).alias("cohort_size"),
        array(*retention_aggs).alias("checkpoints"),
    )
    last_arrival_date = inits.agg(times.day_of(F.max("arrived_at"))).scalar()
    return (
        cohorts.select("cohort_date", "cohort_size", inline("checkpoints"))
        .filter(date_add("cohort_date", "day_no") <= last_arrival_date)
        .select("cohort_date", "day_no", "cohort_size", "retained")
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def conversion_funnel(
    inits: DataFrame,
    matches: DataFrame,
    purchases: DataFrame,
    deadline_seconds: int = times.WEEK,
) -> DataFrame:
    """Count new users who play and then pay before the deadline, by week and first platform."""
    first_init = F.min(struct("event_time", "record_id", "platform"))
    users = (
        drop_nulls(inits, "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            upper_case(first_init["platform"]).alias("platform"),
            first_init["event_time"].alias("start"),
        )
    )
    event_time = col("event_time")
    deadline = times.add_seconds(col("start"), deadline_seconds)

    def add_funnel_step(
        funnel: DataFrame, events: DataFrame, prev_step_col: str, step_col: str
    ) -> DataFrame:
        joined = salted_join(
            drop_nulls(events, "user_id", "event_time"), funnel, "user_id", "right"
        )
        in_window = (event_time >= col(prev_step_col)) & (event_time < deadline)
        return joined.groupBy(*funnel.columns).agg(
            F.min(when(in_window, event_time)).alias(step_col)
        )

    player_matches = matches.select(event_time, explode_player_ids("user_a", "user_b"))
    users = add_funnel_step(
        users, player_matches, prev_step_col="start", step_col="played_at"
    )
    users = add_funnel_step(
        users,
        purchases.select(event_time, "user_id"),
        prev_step_col="played_at",
        step_col="paid_at",
    )
    seconds_to_pay = times.seconds_between(col("start"), col("paid_at")).cast("double")
    return users.groupBy(
        times.week_start(col("start")).alias("cohort_week"), "platform"
    ).agg(
        count("*").alias("started"),
        count("played_at").alias("played"),
        count("paid_at").alias("paid"),
        avg(seconds_to_pay).alias("mean_seconds_to_pay"),
    )


def build_attribute_history(inits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country and platform for point-in-time lookups.

    ``valid_to`` is exclusive, and null for the current version. If a user has several inits with
    the same timestamp, the one with the highest ``record_id`` is used.
    """
    attributes = struct("country", upper_case(col("platform")).alias("platform"))
    snapshots = (
        drop_nulls(inits, "user_id", "event_time")
        .groupBy("user_id", col("event_time").alias("valid_from"))
        .agg(max_by(attributes, "record_id").alias("now"))
    )
    user_window = SkewAwareWindow.of(snapshots, ["user_id"], ["valid_from"])
    with_previous = user_window.scan(snapshots, before=last_before(col("now")))
    versions = user_window.scan(
        with_previous.filter(~col("now").eqNullSafe(col("before"))),
        earlier_versions=sum_before(lit(1)),
        valid_to=next_value(col("valid_from")),
    )
    version_no = (col("earlier_versions") + 1).alias("version_no")
    return versions.select("user_id", version_no, "now.*", "valid_from", "valid_to")


def _get_active_periods(inits: DataFrame, period: Column) -> DataFrame:
    valid_inits = drop_nulls(inits, "user_id", "event_time")
    return valid_inits.select("user_id", period.alias("period")).distinct()


def _user_period_window():
    return Window.partitionBy("user_id").orderBy("period")
