"""Data-quality checks that report issues without dropping any events."""
