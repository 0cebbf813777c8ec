"""Parquet output storage that stays consistent when a job is interrupted or rerun."""
