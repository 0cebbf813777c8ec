"""Predict churn and spend over the next two weeks from historical player snapshots.

A snapshot covers users who were active in the preceding two weeks. Its features come from activity
before the snapshot time, and its labels from the following two weeks. Models are trained on
snapshots whose labels were known at the cutoff, then used to score the snapshot at the cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from playtally.functions import money, times
from playtally.operators.history import (
    explode_player_ids,
    drop_nulls,
    deduplicate_records,
    union_by_name,
)
from playtally.storage.scratch import materialize

HORIZON_DAYS = 14
_TRAINING_DAYS_BACK = (14, 21, 28)
_LOOKBACK_DAYS = (3, 7, 14, 28)
_REGULARIZATION = 0.01


def predict_churn(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict ``churn_score``, the probability a recently active user is inactive for two weeks.

    ``churned`` is the observed outcome, and ``idle_seconds`` is the heuristic baseline.
    """
    snapshots = build_feature_snapshots(inits, matches, purchases, cutoff)
    train_df, test_df = _split_train_test(snapshots, col("churned").cast("double"))
    churn_rate = train_df.agg(coalesce(avg("label"), lit(0.0))).first()[0]
    if 0 < churn_rate < 1:
        # With so few features, Newton's method converges in a few passes; L-BFGS needs dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION, tol=1e-3
        )
        test_df = estimator.fit(train_df).transform(test_df)
        score = col("prediction")
    else:
        score = lit(churn_rate)
    return test_df.select(
        "user_id", "idle_seconds", "churned", score.alias("churn_score")
    )


def predict_spend(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``predicted_spend`` for each recently active user, with their past and actual spend.

    The model is fit on ln(1 + spend) so that a few high spenders do not dominate it.
    """
    snapshots = build_feature_snapshots(inits, matches, purchases, cutoff)
    train_df, test_df = _split_train_test(snapshots, _safe_log1p(col("actual_spend")))
    y_min, y_max = train_df.agg(
        zeroifnull(F.min("label")), zeroifnull(F.max("label"))
    ).first()
    if y_min < y_max:
        model = LinearRegression(regParam=_REGULARIZATION, solver="normal").fit(
            train_df
        )
        test_df = model.transform(test_df)
        log_spend = least(greatest("prediction", lit(y_min)), lit(y_max))
    else:
        log_spend = lit(y_max)
    predicted_spend = expm1(log_spend).alias("predicted_spend")
    return test_df.select("user_id", "past_spend", "actual_spend", predicted_spend)


def build_feature_snapshots(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row per snapshot (``days_back`` from the cutoff) and user active before it."""
    relative_day = col("day") + col("days_back")

    def sum_days(column: Column, first_day: int, last_day: int = -1) -> Column:
        return zeroifnull(
            F.sum(when(relative_day.between(first_day, last_day), column))
        )

    def mask_future(column: Column) -> Column:
        return when(relative_day < 0, column)

    init_count, spend = col("inits"), col("spend")
    as_of = times.add_seconds(
        times.timestamp_literal(cutoff), -col("days_back") * times.DAY
    )
    idle_seconds = times.whole_seconds_between(
        F.max(mask_future(col("last_init"))), as_of
    )
    metrics = init_count, signum(init_count), col("matches"), signum(spend), spend
    raw_features = [
        *(sum_days(metric, -days) for metric in metrics for days in _LOOKBACK_DAYS),
        F.sum(mask_future(spend)),
        F.max(mask_future(-relative_day)),
        idle_seconds / times.DAY,
    ]
    return materialize(
        _daily_activity(inits, matches, purchases, cutoff)
        .withColumn("days_back", explode(lit([0, *_TRAINING_DAYS_BACK])))
        .groupBy("user_id", "days_back")
        .agg(
            (sum_days(init_count, -HORIZON_DAYS) > 0).alias("is_active"),
            idle_seconds.alias("idle_seconds"),
            sum_days(spend, -HORIZON_DAYS).alias("past_spend"),
            array(idle_seconds / times.DAY, *map(_safe_log1p, raw_features)).alias(
                "features"
            ),
            (sum_days(init_count, 0, HORIZON_DAYS - 1) == 0).alias("churned"),
            sum_days(spend, 0, HORIZON_DAYS - 1).alias("actual_spend"),
        )
        .filter("is_active")
    )


def _daily_activity(
    inits: DataFrame, matches: DataFrame, purchases: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate inits, matches, spend and last init time by user and cutoff-relative ``day``."""
    event_time = col("event_time")
    paid_purchases = purchases.filter(money.purchase_amount() > 0)
    events = union_by_name(
        deduplicate_records(inits, event_time, "user_id").withColumn(
            "init_time", event_time
        ),
        deduplicate_records(matches, event_time, "user_a", "user_b").select(
            event_time,
            explode_player_ids("user_a", "user_b"),
            lit(True).alias("is_match"),
        ),
        deduplicate_records(paid_purchases, event_time, "user_id", "purchase_value"),
    )
    return (
        drop_nulls(events, "user_id", "event_time")
        .groupBy(
            "user_id", times.period_index(cutoff, event_time, times.DAY).alias("day")
        )
        .agg(
            count("init_time").alias("inits"),
            F.max("init_time").alias("last_init"),
            count("is_match").alias("matches"),
            money.revenue_or_zero().alias("spend"),
        )
    )


def _split_train_test(
    snapshots: DataFrame, label: Column
) -> tuple[DataFrame, DataFrame]:
    features_df = snapshots.withColumn("features", array_to_vector(col("features")))
    is_current = col("days_back") == 0
    train_df = features_df.filter(~is_current).select("features", label.alias("label"))
    return train_df, features_df.filter(is_current)


def _safe_log1p(amount: Column) -> Column:
    """Return ln(1 + amount), capped to stay finite if a sum of extreme purchases overflows."""
    return log1p(least(zeroifnull(amount), lit(1e300)))
