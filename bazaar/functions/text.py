"""Text cleansing and comparison expressions.

Spark's ``trim`` strips only the space character, which is what the cleansing rules
want: tabs and non-breaking spaces survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove spaces (U+0020 only) from both ends."""
    return F.trim(_col(c))


def reduced_form(c: str | Column) -> Column:
    """Lower-case form with trailing spaces removed: how a case-blind comparison that
    ignores trailing padding sees a value. Leading spaces are kept."""
    return F.lower(F.rtrim(_col(c)))


def sentence_case(c: str | Column) -> Column:
    """Trim, then upper-case the first character and lower-case the rest.

    ``paid search`` becomes ``Paid search`` (not ``initcap``'s ``Paid Search``);
    NULL stays NULL.
    """
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def has_leading_padding(c: str | Column) -> Column:
    """A value that starts with a space and has a non-space character: padding that a
    comparison ignoring trailing spaces still sees."""
    v = _col(c)
    return v.startswith(" ") & (F.trim(v) != F.lit(""))


def conversion_flag(c: str | Column) -> Column:
    """``true``/``false`` in any case and padding become 1/0; anything else is NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "true", F.lit(1)).when(v == "false", F.lit(0)).otherwise(F.lit(None).cast("int"))


def category_key(c: str | Column) -> Column:
    """Category grouping key: trimmed and upper-cased, so case variants merge."""
    return F.upper(F.trim(_col(c)))
