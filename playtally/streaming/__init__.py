"""Structured Streaming jobs over message logs, and utilities for running and restarting them."""
