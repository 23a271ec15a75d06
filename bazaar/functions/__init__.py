"""Column expressions shared by every job; all are built-in Spark expressions."""

from bazaar.functions.dates import parse_catalog_date
from bazaar.functions.ids import guid_order_key, is_guid, norm_id
from bazaar.functions.segments import AGE_BANDS, COUNTRY_CODES, age_band, age_band_order, country_name, loyalty_tier
from bazaar.functions.text import (
    category_key,
    conversion_flag,
    has_leading_padding,
    reduced_form,
    sentence_case,
    strip_spaces,
)

__all__ = [
    "AGE_BANDS", "COUNTRY_CODES", "age_band", "age_band_order", "category_key", "conversion_flag",
    "country_name", "guid_order_key", "has_leading_padding", "is_guid", "loyalty_tier", "norm_id",
    "parse_catalog_date", "reduced_form", "sentence_case", "strip_spaces",
]
