"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtally.quality import (
    audits,
    drift,
    log_health,
    settlement,
    timeliness,
    validation,
)
from playtally.sources.tables import Tables


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations of the documented schemas in the raw events."""
    return validation.find_violations(Tables(spark, data_dir).raw_log.read(spark))


def contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the documented schemas and of the schemas clients actually emit."""
    return validation.violation_counts(Tables(spark, data_dir).raw_log.read(spark))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw log, with first and last arrival times."""
    return drift.schema_drift(Tables(spark, data_dir).raw_log.read(spark))


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country values that are missing from the lookup table."""
    tables = Tables(spark, data_dir)
    return audits.unmapped_countries(
        tables.inits, tables.matches, tables.purchases, tables.country_names
    )


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema-valid match records that fail integrity checks, per day."""
    tables = Tables(spark, data_dir)
    return audits.match_integrity(tables.matches, tables.inits)


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the lag between event time and broker arrival."""
    tables = Tables(spark, data_dir)
    return timeliness.arrival_lag_percentiles(
        tables.inits, tables.matches, tables.purchases
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each watermark delay would drop."""
    return timeliness.watermark_losses(Tables(spark, data_dir).enriched_log.read(spark))


def live_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly live and settled revenue, reporting missed and duplicate purchases."""
    return settlement.reconcile_revenue(Tables(spark, data_dir).raw_log.read(spark))


def purchase_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes whose purchase count deviates from the trailing 30-minute baseline."""
    return timeliness.purchase_rate_anomalies(
        Tables(spark, data_dir).enriched_log.read(spark)
    )


def broker_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps in the raw log and classify each as a stall or low traffic."""
    return log_health.broker_silences(Tables(spark, data_dir).raw_log.read(spark))


def reject_rates_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that enrichment rejects, by hour and reason."""
    return log_health.reject_rates(Tables(spark, data_dir).raw_log.read(spark))
