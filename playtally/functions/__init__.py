"""Shared column expressions for JSON parsing, UTC timestamps, revenue and name normalization."""
