"""Parsing of the catalog's mixed-format ``date_added`` text.

Rule: trim spaces, then take the first format that gives a real calendar date:

1. ``yyyy-mm-dd``, optionally followed by a time of day;
2. ``dd-mm-yyyy`` (dashes mean day first);
3. ``mm/dd/yy`` (slashes mean month first), where years 50-99 are 1950-1999.

Anything else, including impossible dates such as 31-02-2023, is NULL. Each format is
guarded by a regular expression so that a lenient parse cannot match the wrong one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
DAY_FIRST = r"^\d{1,2}-\d{1,2}-\d{4}$"
MONTH_FIRST_SHORT_YEAR = r"^\d{1,2}/\d{1,2}/\d{2}$"

# Two-digit years from this one on belong to the previous century.
TWO_DIGIT_YEAR_PIVOT = 2050


def parse_catalog_date(c: str | Column) -> Column:
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.when(t.rlike(ISO_DATE), F.try_to_date(F.regexp_extract(t, ISO_DATE, 1), "yyyy-M-d"))
    day_first = F.when(t.rlike(DAY_FIRST), F.try_to_date(t, "d-M-yyyy"))
    short = F.try_to_date(t, "M/d/yy")
    short = F.when(F.year(short) >= TWO_DIGIT_YEAR_PIVOT, F.add_months(short, -1200)).otherwise(short)
    month_first = F.when(t.rlike(MONTH_FIRST_SHORT_YEAR), short)
    return F.coalesce(iso, day_first, month_first)
