"""Expressions over GUID identifiers.

Ids arrive in mixed case across tables, so every comparison goes through
:func:`norm_id`. All of these are built-in Catalyst expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, any case.
GUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

# 1-based (start, length) character ranges of a GUID in the order in which the source
# compares them: the last group first, then backwards through the byte pairs.
GUID_COMPARE_RANGES = ((25, 12), (20, 4), (17, 2), (15, 2), (12, 2), (10, 2), (7, 2), (5, 2),
                       (3, 2), (1, 2))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_id(c: str | Column) -> Column:
    """Upper-cased id, so that ids equal ignoring case compare equal."""
    return F.upper(_col(c))


def is_guid(c: str | Column) -> Column:
    """True when the value is a well-formed GUID, NULL when the value is NULL."""
    return _col(c).rlike(GUID_PATTERN)


def guid_order_key(c: str | Column) -> Column:
    """A string whose plain order is the source's order of GUIDs: last group first."""
    u = norm_id(c)
    return F.concat(*[F.substring(u, start, length) for start, length in GUID_COMPARE_RANGES])
