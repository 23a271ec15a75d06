"""Entity-resolution operators shared by the metrics.

* :func:`distinct_events` keeps one clickstream row per ``interaction_id``. Re-delivered
  events are exact copies, so it compares whole rows: that needs no sort. Callers select
  the columns they use first.
* :func:`resolve_accounts` gives one row per account id (ignoring case). An account whose
  rows differ in any attribute keeps its id but has NULL attributes. It uses ``min`` and
  ``max`` of a struct per key, a fixed-size aggregation buffer that is combined map-side,
  so a key repeated millions of times still costs one small buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import norm_id

USER_ATTRIBUTES = ("age", "gender", "country", "city", "signup_date", "income_level",
                   "preferred_category", "loyalty_tier")


def distinct_events(interactions: DataFrame, unique: bool = False) -> DataFrame:
    """One row per interaction id (upper-cased); exact repeats collapse. With ``unique``
    the input is already one row per event (a Silver table) and no shuffle is spent."""
    events = interactions.withColumn("interaction_id", norm_id("interaction_id"))
    return events if unique else events.distinct()


def resolve_accounts(users: DataFrame, attributes: tuple[str, ...] = USER_ATTRIBUTES) -> DataFrame:
    """Columns: ``user_id`` (upper-cased), ``consistent`` and the requested attributes,
    NULL for accounts whose rows differ."""
    row = F.struct(*[F.col(a) for a in USER_ATTRIBUTES])
    grouped = (users.select(norm_id("user_id").alias("user_id"), row.alias("_row"))
               .groupBy("user_id")
               .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi")))
    consistent = F.col("_lo").eqNullSafe(F.col("_hi"))
    return grouped.select(
        "user_id",
        consistent.alias("consistent"),
        *[F.when(consistent, F.col("_lo")[a]).alias(a) for a in attributes],
    )


def consistent_accounts(users: DataFrame, attributes: tuple[str, ...] = USER_ATTRIBUTES) -> DataFrame:
    """Only accounts whose rows are identical."""
    return resolve_accounts(users, attributes).filter("consistent").drop("consistent")
