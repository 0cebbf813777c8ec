"""Predictive models. A model with a cutoff uses only events timestamped before it."""
