"""Normalization of platform and country names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, create_map, lit, upper

# Country code-to-name mapping used by the enrichment service.
COUNTRY_NAMES = {
    "US": "United States",
    "PT": "Portugal",
    "GB": "United Kingdom",
    "BR": "Brazil",
    "FR": "France",
    "DE": "Germany",
    "IT": "Italy",
    "ES": "Spain",
}


def upper_case(text: Column) -> Column:
    """Uppercase using full Unicode rules; the collation avoids depending on the JVM locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def country_name(
    country: Column, names_by_code: Mapping[str, str] = COUNTRY_NAMES
) -> Column:
    """Map a country code to its name by exact match, leaving unmatched values unchanged."""
    lookup = create_map(*(lit(text) for pair in names_by_code.items() for text in pair))
    return coalesce(lookup.cast("map<string,string>")[country], country)
