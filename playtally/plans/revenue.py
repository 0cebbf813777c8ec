"""Revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import revenue
from playtally.jobs.kpi_history import KpiHistory
from playtally.sources.tables import Tables
from playtally.storage.scratch import new_workspace_path


def kpi_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored purchase and match KPIs by minute, hour and day."""
    tables = Tables(spark, data_dir)
    history = KpiHistory(spark, new_workspace_path(spark, "kpi-history"))
    history.backfill(tables.purchases, tables.matches, tables.country_names)
    return history.read()


def daily_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per active user and per payer, by country."""
    tables = Tables(spark, data_dir)
    return revenue.daily_monetization(tables.inits, tables.purchases)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per acquired player after 1, 7, 14, 30 and 60 days."""
    tables = Tables(spark, data_dir)
    return revenue.cohort_lifetime_value(tables.inits, tables.purchases)


def revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by the platform of the buyer's latest init."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_by_platform(tables.inits, tables.purchases)


def purchases_after_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to a win or loss in the preceding five minutes."""
    tables = Tables(spark, data_dir)
    return revenue.purchases_after_match(tables.matches, tables.purchases)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five products by revenue for each week and country."""
    return revenue.top_products_by_country(Tables(spark, data_dir).purchases)


def spender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share by payer percentile (top 1%, 2% and so on)."""
    return revenue.spender_concentration(Tables(spark, data_dir).purchases)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are purchased by the same players."""
    return revenue.product_affinity(Tables(spark, data_dir).purchases)
