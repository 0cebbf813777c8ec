"""DataFrame operators: decoding, enrichment, and skew-safe joins, scans and graph algorithms."""
