"""Event sources: message logs and the typed history tables."""
