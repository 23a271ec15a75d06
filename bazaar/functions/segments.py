"""Segment expressions: age bands, loyalty tiers and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import sentence_case

# Age band labels in report order; "unknown" is the band of a NULL age.
AGE_BANDS = ("under 18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+", "unknown")

# Two-letter country codes the cleansing expands, with their names.
COUNTRY_CODES = {
    "AE": "United Arab Emirates", "AU": "Australia", "BR": "Brazil", "CA": "Canada",
    "CH": "Switzerland", "DE": "Germany", "DK": "Denmark", "ES": "Spain", "FR": "France",
    "GB": "United Kingdom", "IN": "India", "IT": "Italy", "JP": "Japan", "KR": "South Korea",
    "MX": "Mexico", "NL": "Netherlands", "NO": "Norway", "SE": "Sweden", "SG": "Singapore",
    "US": "United States",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(c: str | Column) -> Column:
    a = _col(c)
    return (F.when(a.isNull(), "unknown")
            .when(a < 18, "under 18")
            .when(a <= 24, "18-24")
            .when(a <= 34, "25-34")
            .when(a <= 44, "35-44")
            .when(a <= 54, "45-54")
            .when(a <= 64, "55-64")
            .otherwise("65+"))


def age_band_order(c: str | Column) -> Column:
    """Position of a band label in :data:`AGE_BANDS`, for stable report ordering."""
    return F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), _col(c)).cast("int")


def loyalty_tier(c: str | Column) -> Column:
    """Tier in sentence case: ``bronze`` and ``  BRONZE`` both give ``Bronze``."""
    return sentence_case(c)


def country_name(c: str | Column) -> Column:
    """Expand a two-letter code (any case and padding) to its name; other values are
    trimmed and keep their case."""
    t = F.trim(_col(c))
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.upper(t)), t)
